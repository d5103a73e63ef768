"""Compress vectors to a few bytes each: one code for each of their parts.

Components become integers, and a vector is cut into equal parts. Each part position has a codebook
of up to 16 entries, moved in several rounds to the middle of the parts that are nearest to them.
A vector's code names the nearest entry for each of its parts. All sums are sums of integers, so the
codebooks don't depend on how the rows are spread over tasks.

The nearest entry is found by bitmasks. Along each dimension the entries' coordinates are sorted, and
a mask for each place in that order tells which entries come before it. An entry that is known gives
a first radius; the entries within it along one dimension are the difference of two masks, and the
intersection over all dimensions leaves few candidates, the nearest entry always among them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gavel.llm.texts import CARRIED, carried, unpacked

#: Integer steps in a component's unit, and the largest integer that a component becomes.
SCALE = 4096
LARGEST = 1 << 24
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Vectors that a task works on at a time.
ROWS = 20_000


def whole_components(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of integers; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out[np.arange(width) < lengths[:, None]] = np.clip(values, -LARGEST, LARGEST)
    return out


class Codebook:
    """The entries of one part position, with masks of the entries along each dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T
        bits = np.uint64(1) << order.T.astype(np.uint64)
        self.before = np.concatenate([np.zeros((len(bits), 1), np.uint64), np.bitwise_or.accumulate(bits, axis=1)], axis=1)
        # The dimension along which the entries differ most tells best which one is near.
        self.widest = int(np.argmax(np.ptp(entries, axis=0))) if entries.shape[1] else 0
        self.along_widest = order[:, self.widest] if entries.shape[1] else None

    def distance(self, parts: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return np.square(parts - self.entries[entry]).sum(axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each part, the first of several, and its squared distance."""
        count, width = self.entries.shape
        if not width:
            return np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        line = self.sorted[self.widest]
        guess = self.along_widest[np.searchsorted((line[1:] + line[:-1]) // 2, parts[:, self.widest])]
        radius = np.ceil(np.sqrt(self.distance(parts, guess))).astype(np.int64)
        inside = np.full(len(parts), ~np.uint64(0))
        for x, line, before in zip(parts.T, self.sorted, self.before):
            inside &= before[np.searchsorted(line, x + radius, "right")] ^ before[np.searchsorted(line, x - radius, "left")]
        found, best = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for entry in range(count):
            rows = np.flatnonzero(inside >> np.uint64(entry) & np.uint64(1))
            distance = self.distance(parts[rows], entry)
            nearer = distance < best[rows]
            found[rows[nearer]], best[rows[nearer]] = entry, distance[nearer]
        return found, best


def _batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry in the middle of the parts nearest to it."""
    parts, entries, width = books.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders, sums = [Codebook(b) for b in books], np.zeros((parts, entries, width + 1), np.int64)
        for batch in _batches(batches):
            vectors = whole_components(batch.column("vector"), parts * width).reshape(batch.num_rows, parts, width)
            for i, coder in enumerate(coders):
                found, _ = coder.nearest(vectors[:, i])
                np.add.at(sums[i], found, np.column_stack([vectors[:, i], np.ones(len(found), np.int64)]))
        yield pa.record_batch({"place": pa.array(np.arange(sums.size)), "total": pa.array(sums.ravel())})

    totals = rows.select("vector").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    sums[totals["place"].to_numpy()] = totals["total"].to_numpy()
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Adds code and error to every row that has a whole vector, and gives the codebooks.

    ``code`` has two hexadecimal digits for each of the PARTS parts, the index of its entry, and
    ``error`` is the squared distance of the vector from its entries, in steps of 1 / SCALE. The
    codebooks have the shape (part, entry, component) and start from the vectors with the smallest
    ids; of rows that repeat an id, the smaller vectors come first, and rows without an id last.

    Rows whose vector is null, or holds a null or a number that isn't finite, are left out. Vectors
    shorter than the longest, or than a multiple of PARTS, are filled up with zeros. Components
    beyond LARGEST / SCALE count as that number. Columns of the same names as the new ones are replaced; an
    empty table gives an empty table and codebooks without entries.
    """
    numbers = F.col(f"`{vector}`").cast("array<double>")
    unusable = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = carried(vectors.where(numbers.isNotNull() & ~unusable), ["code", "error"], id=F.col(f"`{vec_id}`"), vector=numbers)
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // PARTS)
    first = rows.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).toArrow()
    books = whole_components(first["vector"].combine_chunks(), PARTS * width).reshape(len(first), PARTS, width).swapaxes(0, 1)
    for _ in range(ROUNDS if len(first) else 0):
        books = _moved(rows, books)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = [Codebook(b) for b in books]
        for batch in _batches(batches):
            parts = whole_components(batch.column("vector"), PARTS * width).reshape(batch.num_rows, PARTS, width)
            found = [coder.nearest(parts[:, i]) for i, coder in enumerate(coders)]
            codes = np.column_stack([f for f, _ in found]).astype(np.uint8)
            yield pa.record_batch(
                {
                    CARRIED: batch.column(CARRIED),
                    "code": pa.array([c.tobytes().hex() for c in codes], pa.string()),
                    "error": pa.array(sum(e for _, e in found), pa.int64()),
                }
            )

    schema = StructType([rows.schema[CARRIED], StructField("code", StringType()), StructField("error", LongType())])
    return unpacked(rows.select(CARRIED, "vector").mapInArrow(encode, schema)), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
