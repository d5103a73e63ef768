"""The corpus operators against brute force, the tokenizers library and held-out rows.

All texts, addresses and vectors here are made up for the tests.
"""

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gavel.llm import mixing
from gavel.llm.bpe import PairEncoder, encode_and_decode
from gavel.llm.components import connected_components
from gavel.llm.licenses import common_templates, scan_licenses
from gavel.llm.near_duplicates import equal_parts, near_duplicate_groups
from gavel.llm.neighbours import nearest_neighbours
from gavel.llm.quality import judge_quality
from gavel.llm.queries import URL_RULES, tokenizer_json
from gavel.llm.token_counts import count_tokens
from gavel.llm.toxicity import log_count_ratios, ngrams, score_toxicity
from gavel.llm.url_filters import judge_urls
from gavel.sources.storage import output_path, write_table

WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("", "n", "st", "r")]
ODD = [None, "", " \t\n", "One", "it's DON'T 12,345", "A <|endoftext|>b <|ENDOFTEXT|>", "İSTANBUL ΣΑΣ é\u0301 \x1c\x85 x", "日本語" * 300, "-" * 3000, "a " * 5000]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def texts(spark):
    rows = ODD + [" ".join(prose(i, 20 + i)) for i in range(40)]
    rows = [(i, t, "clash") for i, t in enumerate(rows)] + [(3, "One", "clash"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_token_counts_and_encodings_match_the_library(spark, texts):
    library = Tokenizer.from_str(tokenizer_json())
    counted = count_tokens(texts, tokenizer_json(), limit=40).collect()
    coded = encode_and_decode(texts, tokenizer_json()).collect()
    assert len(counted) == len(coded) == texts.count()
    for row in counted:
        n = len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((row.text or "").encode()), n, n > 40)
    for row in coded:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_scan_and_heap_merge_alike():
    coder = PairEncoder(tokenizer_json())
    for word in ("banana" * 15, "a" * 100, "thethethe", "x"):
        assert coder.merge(word) == coder.merge_long(word)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (103, 101), (7, 7), (None, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100, 103: 100}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(spark, words, percent, monkeypatch):
    monkeypatch.setattr("gavel.llm.near_duplicates.BLOCK_DOCS", 40)
    monkeypatch.setattr("gavel.llm.near_duplicates.PAIRED", 4)  # so that many shingles count as frequent
    monkeypatch.setattr("gavel.llm.near_duplicates.MANY_COPIES", 10)
    rows, chance = [], random.Random(5)
    shared = prose(999, 30)
    for group in range(12):
        base = prose(group, 60 + 10 * group)
        for _ in range(60 if group == 0 else 4):
            base = list(base)
            base[chance.randrange(len(base))] = "changed"
            rows.append(" ".join(base if chance.random() < 0.8 else shared + base))
    rows += [rows[0]] * 30 + ["", None, "two words", "TWO words", "one", " "]
    table = list(enumerate(rows, 10))
    got = near_duplicate_groups(spark.createDataFrame([*table, (None, "one")], "doc_id long, text string"), words, percent).collect()
    sets = {}
    for i, text in table:
        found = (text or "").lower().split()
        sets[i] = {tuple(found[j : j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_unrelated_texts_are_not_paired(spark, monkeypatch):
    """Texts that share common phrases only don't become candidates, however many they are."""
    stored = {}
    keep = lambda df, path, **options: stored.setdefault(path.rsplit("/", 1)[1], write_table(df, path, **options))
    monkeypatch.setattr("gavel.llm.near_duplicates.write_table", keep)
    phrases = [" ".join(prose(1000 + i, 6)) for i in range(3000)]
    rows = [(i, " ".join(random.Random(i).choices(phrases, k=40))) for i in range(600)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert all(r.component_id == r.doc_id for r in got)
    assert stored["met"].count() < len(rows) / 10


@pytest.mark.parametrize("percent", [60, 80, 90, 97, 100])
def test_linked_sets_have_equal_parts(percent):
    """Sets at the very limit of similarity share as many parts as the smaller claim says."""
    state = np.random.default_rng(percent)
    for n in [*range(1, 60), 200, 411, 1500]:
        for _ in range(5):
            whole = np.unique(state.integers(-(2**63), 2**63 - 1, n))
            dropped = state.permutation(n)[: (100 - percent) * n // 100]
            half = state.integers(0, len(dropped) + 1)
            a, b = np.delete(whole, dropped[:half]), np.delete(whole, dropped[half:])
            (x, asked), (y, also) = equal_parts(a, percent), equal_parts(b, percent)
            assert len(np.intersect1d(x, y)) >= min(asked, also) > 0


def test_nearest_neighbours(spark):
    random_state = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(random_state.normal(size=(1500, 16)))]
    vectors += [(2000 + i, vectors[50][1]) for i in range(300)]
    vectors += [(5000, None), (5050, [0.0] * 16), (5100, [None] + [1.0] * 15), (5150, [float("nan")] * 16), (5200, [1.0])]
    got = collections.defaultdict(list)
    for r in nearest_neighbours(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    ids = np.array([i for i, _ in vectors[:1800]])
    matrix = np.array([v for _, v in vectors[:1800]], np.float32).astype(float)
    norms, hits = np.sqrt((matrix**2).sum(axis=1)), 0
    for at in np.flatnonzero(ids % 50 == 0):
        score = (matrix * matrix[at]).sum(axis=1) / norms / norms[at]
        best = [ids[i] for i in np.lexsort((ids, -score)) if i != at][:5]
        rows = sorted(got.pop(ids[at]))
        assert [r for r, _, _ in rows] == [1, 2, 3, 4, 5]
        assert all(math.isclose(s, score[ids == v][0], abs_tol=1e-12) for _, v, s in rows)
        hits += len(set(best) & {v for _, v, _ in rows})
    assert not got and hits >= 0.9 * 5 * (ids % 50 == 0).sum()


def test_mixing_keeps_every_source_within_a_block(spark):
    sizes = {"a": 4000, "b": 900, "c": 300, None: 50, "rest": 20}
    rows = [(i, s, "text") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    weights = {"a": 0.5, "b": 0.3, "c": 0.15}
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, slot string"), weights, others=0.05).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(len(rows))) and len({r.position for r in mixed}) == len(rows)
    order = {r.slot: r.source if r.source in weights else "others" for r in mixed}
    assert sorted(order) == list(range(len(order)))
    shares, seen = weights | {"others": 0.05}, collections.Counter()
    ends = min(max(r.slot for r in mixed if (r.source if r.source in weights else "others") == s) for s in shares)
    for now in range(ends):
        seen[order[now]] += 1
        assert all(abs(seen[s] - (now + 1) * w) < 1 for s, w in shares.items())


@pytest.mark.parametrize("sources", [20, 150])
def test_mixing_follows_the_weights_for_long(sources):
    weights = {s: 1 / (s + 1.3) for s in range(sources)}
    share = np.array(list(weights.values())) / sum(weights.values())
    order = mixing.schedule({s: int(20_000 * share[s]) + 1 for s in weights}, weights)
    ends = min(np.flatnonzero(order == s)[-1] for s in weights)
    assert ends > 10_000
    seen = np.cumsum(order[:ends, None] == np.arange(sources), axis=0)
    assert np.abs(seen - np.arange(1, ends + 1)[:, None] * share).max() < 1


def test_every_source_has_its_own_weight(spark):
    sizes = {f"s{i:03}": i + 1 for i in range(120)}
    docs = spark.createDataFrame([(s,) for s, n in sizes.items() for _ in range(n)], "source string")
    assert mixing.smoothed_weights(docs) == {s: n**0.5 for s, n in sizes.items()}


def test_licenses(spark):
    rows = [
        ("a/LICENSE", "All rights reserved."),
        ("a/b/x.py", "print"),
        ("a/b/c/COPYING", "notes " * 30 + "licensed under the GNU General Public License, version 3."),
        ("a/b/c/d/e.py", None),
        ("a/b/c/d/f.py", "# Licensed under the Apache License, Version 2.0\n" + "code " * 50),
        ("z.py", "all rights"),
        (None, ""),
    ]
    got = scan_licenses(spark.createDataFrame(rows, "path string, text string"))
    assert {(r.path, r.own_license, r.license, r.license_folder) for r in got.collect()} == {
        ("a/LICENSE", "proprietary", "proprietary", None),
        ("a/b/x.py", None, "proprietary", "a/"),
        ("a/b/c/COPYING", "GPL-3.0", "GPL-3.0", None),
        ("a/b/c/d/e.py", None, "GPL-3.0", "a/b/c/"),
        ("a/b/c/d/f.py", "Apache-2.0", "Apache-2.0", None),
        ("z.py", None, None, None),
        (None, None, None, None),
    }


def test_reserved_rights_count_last_and_notices_cover_no_folder(spark):
    """Sentences made up for the test."""
    texts = {
        "All rights reserved. Licensed under the Apache License 2.0.": "Apache-2.0",
        "the court said all rights reserved to the states remain": None,
        "Copyright 2020 Somebody. All rights reserved": "proprietary",
        "// SPDX-License-Identifier: MIT": "MIT",
        "// SPDX-License-Identifier: ISC": None,
        "Released under the MIT License.": "MIT",
    }
    rows = [(f"same/folder/{i}", text) for i, text in enumerate(texts)] + [(f"same/folder/other{i}", "mit isc " * i) for i in range(40)]
    got = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [got[f"same/folder/{i}"] for i in range(len(texts))] == list(texts.values())
    assert len(got) == len(rows) and not any(got[f"same/folder/other{i}"] for i in range(40))


def test_every_form_of_a_license_is_found(spark):
    forms = [(name, text) for name, texts in common_templates().items() for text in texts]
    rows = [(f"{i}/notice", f"{'word ' * 12000}\n{text}.") for i, (_, text) in enumerate(forms)]
    rows += [(f"{i}/whole/1", f"Copyright (c) 2020 Somebody\n{text}") for i, (_, text) in enumerate(forms) if len(text.split()) > 100]
    rows += [(f"{i}/whole/2", "code") for i, (_, text) in enumerate(forms) if len(text.split()) > 100]
    rows += [("x", "Released under the BSD License."), ("y", "licensed under the GNU General Public License, version 2")]
    got = {r.path: (r.own_license, r.license) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got.pop("x") == got.pop("y") == (None, None)
    assert len([p for p in got if p.endswith("/2")]) == 4
    for path, found in got.items():
        name = forms[int(path.split("/")[0])][0]
        assert found == (None if path.endswith("/2") else name, name), path


def test_quality_measures_match_brute_force(spark, texts):
    good = "the cat and the dog of a house in that town was for it " * 1
    rows = [(i, good + " ".join(prose(i, 90)), "en") for i in range(30)]
    rows += [(100 + i, " ".join(w.upper() + "$$%" for w in prose(i, 90)), None) for i in range(3)]
    rows += [(200, "same line\nsame line\n \nx | y\nsame line " * 20, "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").unionByName(texts.select("doc_id", "text", F.lit(None).cast("string").alias("lang")))
    judged = judge_quality(docs).collect()
    assert len(judged) == docs.count()
    for r in judged:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        times = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if times[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    kept = {r.doc_id: r.kept for r in judged}
    assert not any(kept[100 + i] for i in range(3))


def test_texts_in_languages_without_a_reference_stay(spark):
    """Words of ordinary sentences in random order, made up for the test."""
    clean = {
        "it": "Il consiglio comunale ha approvato nuovi alberi per la piazza, e gli abitanti del quartiere li hanno piantati insieme.",
        "pl": "Rada miasta zatwierdziła dziesięć nowych drzew na placu, a mieszkańcy dzielnicy posadzili je razem przed zimą.",
        "ru": "Городской совет одобрил десять новых деревьев для площади, и жители района посадили их вместе до зимы.",
        "ko": "시의회는 광장에 나무 열 그루를 심기로 했고 동네 주민들은 겨울이 오기 전에 모두 함께 심었다.",
    }
    rows = [(lang, " ".join(random.Random(7).choices(text.split(), k=90))) for lang, text in clean.items()]
    rows += [("en", "the cat and the dog of a house in that town was for it " + " ".join(prose(i, 90))) for i in range(30)]
    rows += [("en", " ".join(w.upper() + "$$%" for w in prose(1, 90)))]
    judged = judge_quality(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert {r.lang for r in judged if r.kept} == {"en", *clean}
    assert not any(r.kept for r in judged if "$$%" in r.text)


def test_url_rules_match_brute_force(spark):
    hosts = ["example.com", "WWW.Example.com", "a.b.net", "net", "xnet", "com", "example.com:80", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en", "/en/", "/en/x/y?z=/es/", "/es/#a", "/fr//a")] + [None, "", "no-scheme/en/", "a://b.com/x://net/es/"]
    rules = spark.createDataFrame([*URL_RULES, (None, "/", "block"), ("example.com", "/en/", "block")], "host string, path string, verdict string")
    got = judge_urls(spark.createDataFrame([(u, 1) for u in urls + urls], "url string, host int"), rules).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        after = (r.url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", after)[0]
        path = re.match(r"[^?#]*", after[len(host) :])[0]
        fits = [(len(h + p), v, h + p) for h, p, v in URL_RULES if ("." + host.lower()).endswith("." + h) and path.startswith(p)]
        best = max(fits, default=(0, "allow", None))
        assert (r.host, r.path, r.rule, r.verdict) == (host.lower(), path, best[2], best[1])


def test_toxicity_on_held_out_rows(spark, texts):
    rude = ["stupid", "idiot", "scum"]
    rows = []
    for i in range(600):
        words = prose(i, 60)
        if i % 4 == 0:
            words[i % 50 : i % 50] = [rude[i % 3], rude[(i + 1) % 3]]
        rows.append((i + 100, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string").unionByName(texts.select("doc_id", "text"))
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 3] + [(1, None), (None, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    held = [(scores[i] >= 0.3, t == 1) for i, _, t in rows if i % 3 == 0]
    assert all(0 <= s <= 1 for s in scores.values())
    assert sum(a == b for a, b in held) >= 0.95 * len(held)


def test_all_ngrams_with_evidence_carry_weight(spark):
    """Made-up words: each of 400 is in a twentieth of the toxic texts and in no clean one."""
    words = [f"q{i:03}z{i * 7919 % 1000:03}" for i in range(400)]
    rows = [(" ".join(words[j] for j in range(i % 20, 400, 20)), 1) for i in range(400)] + [(" ".join(prose(i, 20)), 0) for i in range(400)]
    chosen = set(log_count_ratios(spark.createDataFrame(rows, "text string, toxic int"))[0].tolist())
    assert len(chosen) > 3000
    found = {x for w in words for x in ngrams(w.encode()).tolist()}
    assert len(found & chosen) > 0.95 * len(found)  # a few share their hash with one of a clean text


def test_pipeline_keeps_columns_and_one_of_each_group(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "position", "n_tokens", "ids", "decoded"]
    ids = [r.doc_id for r in result.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and len(ids) > 0.4 * docs.count()


def test_places_follow_the_stored_order(spark):
    import corpus_pipeline

    rows = spark.range(3000).repartition(7).orderBy(F.desc("id"))
    stored = write_table(rows, output_path(spark, "places"))
    assert [r.id for r in stored.repartition(5).select("id").collect()] != list(range(2999, -1, -1))
    assert [r.id for r in stored.select("id", corpus_pipeline.place().alias("p")).repartition(5).orderBy("p").collect()] == list(range(2999, -1, -1))


def test_different_texts_that_share_an_id_stay(spark):
    import corpus_pipeline

    texts = [" ".join(prose(i, 40)) for i in range(3)]
    rows = [(1, texts[0], "a"), (1, texts[1], "b"), (2, texts[0], "c"), (None, texts[2], "d"), (None, texts[2], "e"), (3, "", "f"), (4, None, "g")]
    docs = write_table(spark.createDataFrame(rows, "doc_id long, text string, key string"), output_path(spark, "shared_ids"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted([*texts, "", ""])
