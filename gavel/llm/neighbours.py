"""Nearest neighbours by cosine, searched in learnt partitions of the vectors.

A bounded sample of the vectors gives a neighbour graph, which is cut into parts of equal size
with few edges between them. A small neural network learns in which parts the neighbours of a
vector lie. It deals all vectors into parts, and sends a query to its most probable parts, as many
as hold most of the probability. The vectors there are compared with the query exactly.

A part that is still large is cut in the same way into parts of its own, by a network learnt from
its own vectors, and so on. A query so meets about as many vectors in a table of any size.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from gavel.sources.storage import output_path, write_table

#: Vectors that the parts are learnt from, at most, chosen by a hash of their id.
SAMPLE = 8_000
#: Neighbours of a vector in the graph, and most parts that are learnt at once.
GRAPH_NEIGHBOURS = 10
MAX_PARTS = 128
#: Vectors from which a part is cut again, and how often at most.
LARGE_PART = 50_000
LEVELS = 6
#: Units of the hidden layer, passes over the sample and their step size.
HIDDEN, PASSES, STEP = 128, 40, 0.003
#: Probability that the parts of a query must hold together.
MASS = 0.95
#: Vectors and queries that are compared in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray) -> np.ndarray:
    """The GRAPH_NEIGHBOURS nearest others of each unit vector."""
    k = min(GRAPH_NEIGHBOURS, len(vectors) - 1)
    found = []
    for start in range(0, len(vectors), 1000):
        near = vectors[start : start + 1000] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, seed: int = 7) -> np.ndarray:
    """A part for each vector: of nearly equal sizes, with most neighbours in one part.

    Starts from the nearest of randomly chosen vectors and then moves each vector to the part of
    most of its neighbours that has room.
    """
    random = np.random.default_rng(seed)
    room = math.ceil(1.05 * len(vectors) / parts)
    near = np.argsort(-(vectors @ vectors[random.choice(len(vectors), parts, replace=False)].T), axis=1)
    part, size = np.full(len(vectors), -1), np.zeros(parts, np.int64)
    for i in random.permutation(len(vectors)):
        part[i] = near[i][size[near[i]] < room][0]
        size[part[i]] += 1
    for _ in range(8):
        for i in random.permutation(len(vectors)):
            votes = np.bincount(part[graph[i]], minlength=parts) * ((size < room) | (np.arange(parts) == part[i]))
            best = votes.argmax()
            if votes[best] > votes[part[i]]:
                size[part[i]] -= 1
                size[best] += 1
                part[i] = best
    return part


class Router:
    """Gives the probability that neighbours of a unit vector lie in each part."""

    def __init__(self, vectors: np.ndarray, target: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        sizes = [(vectors.shape[1], HIDDEN), (HIDDEN,), (HIDDEN, target.shape[1]), (target.shape[1],)]
        self.layers = [random.normal(0, 1 / math.sqrt(s[0]), s) if len(s) > 1 else np.zeros(s) for s in sizes]
        mean, square, t = [np.zeros(s) for s in sizes], [np.zeros(s) for s in sizes], 0
        for _ in range(PASSES):
            order = random.permutation(len(vectors))
            for rows in np.array_split(order, math.ceil(len(order) / 256)):
                hidden, chance = self._run(vectors[rows])
                error = (chance - target[rows]) / len(rows)
                back = (error @ self.layers[2].T) * (hidden > 0) * math.sqrt(vectors.shape[1])
                slopes = [vectors[rows].T @ back, back.sum(axis=0) / math.sqrt(vectors.shape[1]), hidden.T @ error, error.sum(axis=0)]
                t += 1
                for layer, slope, m, s in zip(self.layers, slopes, mean, square):
                    m += 0.1 * (slope - m)
                    s += 0.001 * (slope**2 - s)
                    layer -= STEP * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)

    def _run(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(math.sqrt(vectors.shape[1]) * vectors @ self.layers[0] + self.layers[1], 0)
        scores = hidden @ self.layers[2] + self.layers[3]
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        return hidden, chance / chance.sum(axis=1, keepdims=True)

    def part(self, vectors: np.ndarray) -> np.ndarray:
        """The part that each vector is dealt to."""
        return self._run(_unit(vectors))[1].argmax(axis=1)

    def probed(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The parts that the neighbours of each vector are searched in."""
        chance = self._run(_unit(vectors))[1]
        order = np.argsort(-chance, axis=1)
        held = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
        return [o[: 2 + np.searchsorted(h, MASS)] for o, h in zip(order, held)]


def part_number(vectors: int) -> int:
    """The parts that so many vectors are cut into."""
    return max(1, min(MAX_PARTS, round(math.sqrt(vectors) / 8)))


def learn_parts(sample: np.ndarray, parts: int) -> Router:
    """A router to balanced parts of the sample's neighbour graph."""
    vectors = _unit(np.unique(sample, axis=0))
    if len(vectors) < 4 * parts:
        parts = 1
    if parts == 1:
        return Router(vectors, np.ones((len(vectors), 1)))
    graph = neighbour_graph(vectors)
    part = balanced_parts(vectors, graph, parts)
    target = np.zeros((len(vectors), parts))
    for column in graph.T:
        target[np.arange(len(vectors)), part[column]] += 1 / graph.shape[1]
    return Router(vectors, target)


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def split_large_parts(index: DataFrame, asked: DataFrame, size: int, path: str) -> tuple[DataFrame, DataFrame]:
    """Cuts parts of more than LARGE_PART vectors again, for the indexed vectors and the queries.

    Both have columns id, v and part. Each part is learnt in a task of its own, from a sample of
    about SAMPLE vectors at most; its vectors and queries are dealt in blocks that meet its router.
    """

    def learn(found: pa.Table) -> pa.Table:
        blocks, n = found["blocks"][0], found["n"][0].as_py()
        router = pickle.dumps(learn_parts(_matrix(found["v"], size), part_number(n)))
        return pa.table({"part": [found["part"][0]], "blocks": [blocks], "router": pa.array([router], pa.binary())})

    def inner(parts: Callable[[Router, np.ndarray], Iterable]) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def deal(there: pa.Table, routers: pa.Table) -> pa.Table:
            found = parts(pickle.loads(routers["router"][0].as_py()), _matrix(there["v"], size)) if there.num_rows else []
            first = (there["part"][0].as_py() + 1) * MAX_PARTS if there.num_rows else 0
            return there.select(["id", "v"]).append_column("parts", pa.array([first + np.atleast_1d(x) for x in found], pa.list_(pa.int64())))

        return deal

    for level in range(LEVELS):
        large = index.groupBy("part").agg(F.count("*").alias("n")).where(F.col("n") > LARGE_PART)
        large = write_table(large.withColumn("blocks", F.ceil(F.col("n") / BLOCK_VECTORS)), f"{path}/large{level}")
        if large.isEmpty():
            break
        marked = lambda rows: rows.join(F.broadcast(large), "part", "left")  # a row for each LARGE_PART vectors at most
        sample = marked(index).where(F.pmod(F.xxhash64("id"), "n") < SAMPLE)
        routers = write_table(sample.groupBy("part").applyInArrow(learn, "part long, blocks long, router binary"), f"{path}/routers{level}")
        routers = routers.select("part", "router", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))

        def cut(rows: DataFrame, parts: Callable, name: str) -> DataFrame:
            block = F.pmod(F.xxhash64("id", F.lit(level)), "blocks")
            mine = marked(rows).where("n is not null").select("id", "v", "part", block.alias("block"))
            dealt = mine.groupBy("part", "block").cogroup(routers.groupBy("part", "block")).applyInArrow(inner(parts), "id long, v array<double>, parts array<long>")
            rest = marked(rows).where("n is null").select("id", "v", "part")
            return write_table(rest.unionByName(dealt.select("id", "v", F.explode("parts").alias("part"))), f"{path}/{name}{level}")

        index, asked = cut(index, Router.part, "index"), cut(asked, Router.probed, "queries")
    return index, asked


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The k nearest rows of each row where ``queries`` is true: query_id, rank (from 1), vec_id, score.

    score is the cosine of the original vectors in double precision; equal scores go by the smaller
    id. A row is not its own neighbour; with k other rows or fewer, all are compared and returned.
    Vectors that are null, zero, or hold null or non-finite components take no part, nor do those
    of another length than most. Rows that repeat an id count once for each different vector.
    Other columns are not used; an empty table gives an empty table.
    """
    spark = vectors.sparkSession
    path = output_path(spark, "neighbours")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = (
        vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{embedding}`").cast("array<double>").alias("v"), queries.alias("asks"))
        .where("id is not null and size(v) > 0")
        .where(F.forall("v", finite) & F.exists("v", lambda x: x != 0))
    )
    length = whole.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").first()
    size = length.n if length else 1
    whole = whole.where(F.size("v") == size)

    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any row.
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    kept = whole.select("id", "v").distinct().withColumn("n", first).where(F.col("n") <= k + 1).select("id", "v")
    sample = kept.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()["v"]
    router = learn_parts(_matrix(sample, size), part_number(length.rows if length else 1)) if len(sample) > 1 else None
    shared = spark.sparkContext.broadcast(router)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch.column("v"), size)
                part = shared.value.part(found) if shared.value else np.zeros(len(found))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int64))], names=["id", "v", "part"])

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch.column("v"), size)
                probed = shared.value.probed(found) if shared.value else [[0]] * len(found)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(probed, pa.list_(pa.int64()))], names=["id", "v", "parts"])

    index = write_table(kept.mapInArrow(deal, "id long, v array<double>, part long"), f"{path}/index")
    asked = whole.where("asks").select("id", "v").distinct().mapInArrow(route, "id long, v array<double>, parts array<long>")
    asked = write_table(asked.select("id", "v", F.explode("parts").alias("part")), f"{path}/queries")
    index, asked = split_large_parts(index, asked, size, path)

    def blocks(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy("part").agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    # Every block of a part's vectors meets every block of its queries.
    counts = F.broadcast(blocks(index, BLOCK_VECTORS, "vs").join(blocks(asked, BLOCK_QUERIES, "qs"), "part"))  # a row for each part
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(counts, "part").select("id", "v", "part", own("qs").alias("qb"), each("vs").alias("vb"))
    right = index.join(counts, "part").select("id", "v", "part", own("vs").alias("vb"), each("qs").alias("qb"))

    def compare(asking: pa.Table, there: pa.Table) -> pa.Table:
        out = [[], [], []]
        if asking.num_rows and there.num_rows:
            a, b = _matrix(asking["v"], size), _matrix(there["v"], size)
            ids, norms, units = there["id"].to_numpy(), np.sqrt((b * b).sum(axis=1)), _unit(b).T
            for i, (query, v) in enumerate(zip(asking["id"].to_pylist(), a)):
                if i % 256 == 0:
                    near = _unit(a[i : i + 256]) @ units
                rough = np.where(ids == query, -2, near[i % 256])
                least = np.partition(rough, -k)[-k] if len(rough) > k else -1.5
                rows = np.flatnonzero((rough >= least - 1e-9) & (ids != query))
                # Summed alike for every row, so that equal vectors get equal scores.
                score = (b[rows] * v).sum(axis=1) / (norms[rows] * np.sqrt((v * v).sum()))
                best = np.lexsort((ids[rows], -score))[:k]
                out[0] += [query] * len(best)
                out[1] += ids[rows][best].tolist()
                out[2] += score[best].tolist()
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})

    keys = ["part", "vb", "qb"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
