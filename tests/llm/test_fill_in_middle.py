"""Infilling texts against a cut by regular expression."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings, strategies as st

from gavel.llm.fill_in_middle import mark_texts, original_text, rearrange

UNITS = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, row string, output int, id int"


def expected(doc_id, text, seed=42):
    text, units = text or "", UNITS.findall(text or "")
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_brute_force(spark):
    texts = [None, "", " ", "\n\t", "one", " one", "one ", "a b", "é ü 漢字  🙂 x\r\n", "holds <M> itself", "eight ch", "<P", "a <", "word " * 50_000]
    texts += [f"text {'of some words ' * (i % 7)}number {i}{' ' * (i % 3)}" for i in range(200)]
    rows = [(i, t, f"kept {i}", i, -i) for i, t in enumerate(texts)] + [(None, "no id here", "kept", 1, 1), (4, "one", "again", 2, 2)]
    got = rearrange(spark.createDataFrame(rows, SCHEMA).repartition(5)).withColumn("back", original_text()).collect()
    assert sorted((str(r.doc_id), r.row, r.id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got) == sorted(
        (str(i), row, own, *expected(i, t)) for i, t, row, _, own in rows
    )
    assert all(r.back == (r.text or "") for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    got = rearrange(spark.createDataFrame([], SCHEMA))
    assert got.columns == ["doc_id", "text", "row", "id", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    assert got.collect() == []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=" \t\r\n\x08\x0e\x1fab\x7f é漢🙂", max_size=30), min_size=1, max_size=6))
def test_unit_ends_lie_where_the_expression_cuts(texts):
    coded = [t.encode() for t in texts]
    starts, ends, inner = mark_texts(coded)
    for i, text in enumerate(texts):
        first, last = ends.before(starts[i : i + 2])
        at, want = 0, []
        for unit in UNITS.findall(text):
            at += len(unit.encode())
            want.append(at)
        assert (ends.find(np.arange(first + 1, last + 1)) + 1 - starts[i]).tolist() == want
        assert len(coded[i]) - np.diff(inner.before(starts[i : i + 2]))[0] == len(text)
