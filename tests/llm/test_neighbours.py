"""Nearest neighbours in parts within parts, against brute force. The vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from gavel.llm import neighbours


def test_large_parts_are_cut_again(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LARGE_PART", 900)
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 500)
    monkeypatch.setattr(neighbours, "SAMPLE", 2_000)
    monkeypatch.setattr(neighbours, "part_number", lambda vectors: 4)
    made = []
    split = neighbours.split_large_parts
    monkeypatch.setattr(neighbours, "split_large_parts", lambda *a: made.append(split(*a)) or made[0])

    random = np.random.default_rng(5)
    centres = random.normal(size=(60, 16))
    vectors = centres[random.integers(0, 60, 8_000)] + 0.4 * random.normal(size=(8_000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()

    index, _ = made[0]
    sizes = {r.part: r["count"] for r in index.groupBy("part").count().collect()}
    assert sum(sizes.values()) == len(vectors) and max(sizes.values()) <= 900
    assert min(sizes) >= neighbours.MAX_PARTS  # no part of the first cut is left

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit[::50] @ unit.T
    near[np.arange(len(near)), np.arange(0, len(vectors), 50)] = -2
    best = {(50 * i, int(j)) for i, row in enumerate(near) for j in np.argsort(-row)[:5]}
    assert len(found) == len(best)
    assert len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(best)
