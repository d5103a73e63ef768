"""Packed sequences hold every token once, without gaps and with little padding."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from gavel.llm.packing import WHITE, RankTokenizer, first_fit, pack_documents
from gavel.llm.queries import SEQUENCE_SPECIALS, tokenizer_json, tokenizer_ranks

RANKS = tokenizer_ranks(), SEQUENCE_SPECIALS
#: The same vocabulary in another library.
LIBRARY = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json"))
TOKENIZER = RankTokenizer(*RANKS)
SCHEMA = "doc_id long, text string, piece int, group string, length int"


def test_first_fit_equals_a_plain_search():
    random.seed(3)
    for n in (0, 1, 2, 3, 17, 400):
        sizes = sorted((random.randint(1, 100) for _ in range(n)), reverse=True)
        left, want = [100] * n, []
        for size in sizes:
            want.append(next(i for i, room in enumerate(left) if room >= size))
            left[want[-1]] -= size
        assert first_fit(sizes, 100) == want


def test_every_token_lies_in_one_sequence(spark):
    random.seed(5)
    texts = [None, "", "one", "a text with <|endoftext|> inside", "long text " * 3000, " \n "]
    texts += [" ".join(random.choices(["alpha", "beta", "Gamma", "naïve", "12,5"], k=random.randint(1, 90))) for _ in range(800)]
    rows = [(i, t, 1, "x", 2) for i, t in enumerate(texts)] + [(None, "no id", 1, None, 2), (7, texts[7], 1, "x", 2)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), *RANKS, 1, length=128).collect()

    pieces = sorted((str(i), at, ids[at : at + 128]) for i, t, *_ in rows for ids in [[*LIBRARY.encode(t or "", add_special_tokens=False).ids, 1]] for at in range(0, len(ids), 128))
    assert sorted((str(r.doc_id), r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == pieces
    assert all(r.length == len(r.ids) // 4 for r in got)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 128
    assert sum(r.length for r in got) > 0.97 * 128 * len(sequences)


def test_empty_table(spark):
    got = pack_documents(spark.createDataFrame([], SCHEMA), *RANKS, 1)
    assert got.columns == ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
    assert got.collect() == []


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=20), st.sampled_from([*WHITE.replace("-", ""), "  ", "\n\n", "\x1c", "\u200b", "<|endoftext|>", "'s", "don't", "12,5", "word"])), max_size=12).map("".join))
def test_ids_equal_those_of_another_library(text):
    assert np.frombuffer(TOKENIZER.encode(text), "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_every_character_is_cut_as_by_another_library():
    """Each character between words and white space."""
    texts = [f"a  {chr(i)}  b {chr(i)}c" for i in range(0x110000) if not 0xD800 <= i < 0xE000 and (i < 0x3100 or i % 97 == 0)]
    plain = LIBRARY.encode_batch(texts, add_special_tokens=False)
    assert all(np.frombuffer(TOKENIZER.encode(t), "<u4").tolist() == p.ids for t, p in zip(texts, plain))


def test_very_long_white_space():
    text = "one  <|endoftext|>" + " " * 1_500_000 + "two \n" * 3
    assert np.frombuffer(TOKENIZER.encode(text), "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids
