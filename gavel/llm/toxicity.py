"""Toxicity scores from character n-grams, learnt from labelled documents.

A logistic regression over the n-grams that a text contains. Each n-gram enters with its naive
Bayes log-count ratio: how much more common it is in toxic than in clean training texts. N-grams
whose ratio could be chance get no weight, so that the length of a text says nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gavel.llm.texts import slices, utf8, without

#: Lengths of the n-grams in bytes, and rows of the hashed table.
LENGTHS = (3, 4, 5, 6)
FEATURES = 1 << 20
#: Labelled documents to learn from, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Least evidence for an n-gram to carry weight (a likelihood ratio, in nats).
EVIDENCE = 6.0
STEPS = 400
#: Training rows whose gradient is worked out at a time.
PART_ROWS = 1_000
PENALTY = 1e-4


def ngrams(data: bytes) -> np.ndarray:
    """The hashed n-grams of a text, with repeats; A-Z count as a-z, white space as one space."""
    line = np.frombuffer(b" " + b" ".join(data.lower().split()) + b" ", np.uint8).astype(np.uint32)
    found, value = [], np.zeros(len(line), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        if len(line) < n:
            break
        value = value[: len(line) - n + 1] * np.uint32(0x01000193) ^ line[n - 1 :] * np.uint32(0x9E3779B1)
        if n in LENGTHS:
            found.append((value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(12))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def distinct(data: bytes, known: np.ndarray) -> np.ndarray:
    """The distinct n-grams of a text for which ``known`` is true."""
    found = ngrams(data)
    return np.unique(found[known[found]])


def log_count_ratios(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams with enough evidence for either label, sorted, and their log-count ratios."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, FEATURES), np.int32)
        for batch in slices(batches, "text"):
            for data, toxic in zip(utf8(batch.column("text")), batch.column("toxic").to_pylist()):
                seen[toxic][np.unique(ngrams(data))] += 1
        met = np.flatnonzero(seen.any(axis=0))
        yield pa.record_batch({"feature": pa.array(met, pa.int32()), "clean": pa.array(seen[0, met]), "toxic": pa.array(seen[1, met])})

    size = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean, toxic = float(size.get(0, 0)), float(size.get(1, 0))
    if not clean or not toxic:
        return np.empty(0, np.int64), np.empty(0)
    counts = texts.mapInArrow(count, "feature int, clean int, toxic int").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    p, q = (F.col("toxic") + 0.5) / (toxic + 1), (F.col("clean") + 0.5) / (clean + 1)
    both = (F.col("toxic") + F.col("clean") + 1) / (toxic + clean + 2)
    part = lambda n, of, share: n * F.log(share / both) + (of - n) * F.log((1 - share) / (1 - both))
    evidence = part(F.col("toxic"), toxic, p) + part(F.col("clean"), clean, q)
    top = (
        counts.select("feature", F.log(p / q).alias("ratio"), evidence.alias("evidence"))
        .where(F.col("evidence") >= EVIDENCE)
        .toArrow()
    )
    features, ratios = top["feature"].to_numpy().astype(np.int64), top["ratio"].to_numpy()
    order = np.argsort(features)
    return features[order], ratios[order]


def fit(texts: DataFrame) -> tuple[np.ndarray, float]:
    """A weight for each hashed n-gram, and the bias, from rows (text, toxic)."""
    features, ratios = log_count_ratios(texts)
    known = np.zeros(FEATURES, bool)
    known[features] = True

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [np.searchsorted(features, distinct(x, known)) for x in utf8(batch.column("text"))]
            yield pa.record_batch({"toxic": batch.column("toxic"), "found": pa.array(found, pa.list_(pa.int32()))})

    rows = texts.mapInArrow(find, "toxic int, found array<int>").toArrow()
    toxic = rows["toxic"].to_numpy().astype(float)
    bias = float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)))
    weights = np.zeros(FEATURES, np.float32)
    if not len(features):
        return weights, bias
    parts = []  # where each part of the sample starts, and the row and n-gram of each of its entries
    for start in range(0, len(toxic), PART_ROWS):
        found = rows["found"].slice(start, PART_ROWS).combine_chunks()
        parts.append((start, np.repeat(np.arange(len(found), dtype=np.int32), found.value_lengths().to_numpy()), found.flatten().to_numpy()))
    # Adam on the whole sample; it has TRAINING_ROWS rows at most.
    own, mean, square = np.zeros(len(features) + 1), 0.0, 0.0
    own[-1] = bias
    for t in range(1, STEPS + 1):
        slope, scaled = np.append(PENALTY * own[:-1], 0.0), ratios * own[:-1]
        for start, row, column in parts:
            label = toxic[start : start + PART_ROWS]
            chance = 1 / (1 + np.exp(-np.clip(np.bincount(row, scaled[column], len(label)) + own[-1], -30, 30)))
            error = (chance - label) / len(toxic)
            slope[:-1] += ratios * np.bincount(column, error[row], len(features))
            slope[-1] += error.sum()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        own -= 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    weights[features] = own[:-1] * ratios
    return weights, float(own[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds score to every row of ``docs``: the chance, 0 to 1, that the text is toxic.

    ``labels`` has the id and toxic (0 or 1) of the documents to learn from; rows with another
    value or no text are left out, and TRAINING_ROWS of the rest are used at most. With one kind
    of label alone, or none, every text gets the same score, as a null or empty text does always.
    Repeated rows stay; a column score is replaced; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    usable = labels.where(F.col("toxic").isin(0, 1)).select(F.col(f"`{doc_id}`").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("id"), "id", "toxic").limit(TRAINING_ROWS)
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text")).where("text is not null").join(F.broadcast(chosen), "id")
    shared = spark.sparkContext.broadcast(fit(texts.select("text", "toxic")))

    rest = without(docs, "score")
    schema = StructType([*rest.schema.fields, StructField("score", DoubleType())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        known = weights != 0
        for batch in slices(batches, text):
            total = np.array([weights[distinct(x, known)].sum(dtype=np.float64) for x in utf8(batch.column(text))]) + bias
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=schema.names)

    return rest.mapInArrow(score, schema)
