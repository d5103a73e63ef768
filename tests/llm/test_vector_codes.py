"""Vector codes and codebooks against a plain search over all entries."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavel.llm.hot_keys import join_by_key
from gavel.llm.vector_codes import Codebook, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, row string, vector int, Code int"


def plain_codes(vectors):
    """Codes, errors and codebooks of integer vectors in the order of their ids."""
    parts = vectors.reshape(len(vectors), 8, -1)
    books = parts[:16].swapaxes(0, 1).copy()
    near = lambda: np.stack([np.square(parts[:, i, None] - books[i]).sum(-1) for i in range(8)], 1)
    for _ in range(6):
        found = near().argmin(2)
        for i in range(8):
            for j in range(books.shape[1]):
                if (found[:, i] == j).any():
                    books[i, j] = parts[found[:, i] == j, i].sum(0) // (found[:, i] == j).sum()
    return near().argmin(2), near().min(2).sum(1), books


@pytest.mark.parametrize("n", [5, 700])
def test_codes_equal_plain_search(spark, n):
    made = np.random.default_rng(n).normal(size=(n, 24)).astype(np.float32)
    made[n // 2 :] = made[: n - n // 2]  # repeated vectors
    rows = [(i, v.tolist(), f"kept {i}", -i, i) for i, v in enumerate(made)]
    odd = [None, [math.nan] * 24, [1.0] * 23 + [math.inf], [None] + [1.0] * 23]
    rows += [(1000 + i, v, "odd", 0, 0) for i, v in enumerate(odd)]
    got, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(6))
    codes, errors, want = plain_codes(np.floor(4096 * made.astype(np.float64)).astype(np.int64))
    assert got.columns == ["vec_id", "embedding", "row", "vector", "code", "error"]
    assert [(r.vec_id, r.row, r.vector, r.code, r.error) for r in sorted(got.collect())] == [
        (i, f"kept {i}", -i, "".join(f"{c:02x}" for c in codes[i]), errors[i]) for i in range(n)
    ]
    assert (books == want).all()


def test_odd_vectors_have_codes(spark):
    """Empty, short and very large vectors, repeated ids and no id."""
    rows = [(1, [], "", 0, 0), (1, [2.0] * 3, "", 0, 0), (None, [3e38] * 9, "", 0, 0), (2, [-3e38] * 9, "", 0, 0)]
    got, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert [r.error for r in got.collect()] == [0] * 4
    assert books.shape == (8, 4, 2)
    got, books = compress_vectors(spark.createDataFrame(rows[:1], SCHEMA))
    assert [(r.code, r.error) for r in got.collect()] == [("00" * 8, 0)]


def test_empty_table(spark):
    got, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert got.collect() == [] and books.size == 0


def test_ties_take_the_first_entry():
    book = Codebook(np.array([[4, 0], [0, 0], [0, 0], [2, 2]]))
    found, distance = book.nearest(np.array([[0, 0], [2, 0], [4, 0], [2, 1], [-9, 50]]))
    assert found.tolist() == [1, 0, 0, 3, 3]
    assert distance.tolist() == [0, 4, 0, 1, 121 + 48 * 48]


def test_rows_of_frequent_and_rare_keys_get_their_total(spark):
    keys = ["hot"] * 5000 + [None] * 3000 + [f"rare {i % 1500}" for i in range(2000)]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i long, k string")
    totals = rows.groupBy("k").agg(F.max("i").alias("most"), F.count("*").alias("n"))
    got = join_by_key(rows, totals, "k").collect()
    last = {k: i for i, k in enumerate(keys)}
    assert sorted((r.i, r.most) for r in got) == [(i, last[k]) for i, k in enumerate(keys)]
