"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut into units, words with the white space before them, and at two random units into a
prefix, a middle and a suffix. The middle moves to the end, behind markers for the three parts.

Units are found in the UTF-8 bytes, eight at a time: the bytes are viewed as 64-bit words, and
arithmetic on a whole word sets the top bit of each byte that ends a unit. Counting these bits gives
the number of units, and a search in the running counts gives the word that holds the wanted end.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gavel.llm.texts import CARRIED, carried, slices, unpacked, utf8

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def _each(byte: int) -> np.uint64:
    """A word with the same value in all eight bytes."""
    return np.uint64(byte * 0x0101010101010101)


TOP = _each(0x80)


class Marks:
    """Marked bytes of a text: the top bit of each is set in ``words``."""

    def __init__(self, words: np.ndarray):
        self.words = words
        counts = np.bitwise_count(words)
        self.before_word = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes come before each position."""
        low = (np.uint64(1) << (8 * (at & 7)).astype(np.uint64)) - np.uint64(1)
        return self.before_word[at >> 3] + np.bitwise_count(self.words[at >> 3] & low)

    def find(self, number: np.ndarray) -> np.ndarray:
        """The position of each marked byte with that number, counted from 1."""
        word = np.searchsorted(self.before_word, number, "left") - 1
        bits, left = self.words[word], number - self.before_word[word]
        for passed in range(1, 8):
            bits = np.where(left > passed, bits & (bits - np.uint64(1)), bits)
        lowest = bits & (~bits + np.uint64(1))
        return 8 * word + (np.bitwise_count(lowest - np.uint64(1)) >> 3)


def mark_texts(texts: list[bytes]) -> tuple[np.ndarray, Marks, Marks]:
    """Where each text starts when all are joined, with the end of the last; unit ends; inner bytes of characters."""
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    size = int(starts[-1])
    x = np.frombuffer(b"".join([*texts, b" " * (8 - size % 8)]), "<u8")
    low = x & _each(0x7F)
    control = (low + _each(0x80 - 0x09)) & ~(low + _each(0x80 - 0x0E))  # tab to carriage return
    space = ~((low ^ _each(0x20)) + _each(0x7F))
    white = (control | space) & ~x & TOP
    following = white >> np.uint64(8)
    following[:-1] |= white[1:] << np.uint64(56)
    following[-1] |= np.uint64(0x80 << 56)
    ends = ~white & following & TOP
    ends.view(np.uint8)[starts[1:][starts[1:] > starts[:-1]] - 1] |= 0x80
    return starts, Marks(ends), Marks(x & ~(x << np.uint64(1)) & TOP)


def draws(doc_id: object, seed: int) -> tuple[int, int, int, int]:
    """Four random numbers of 32 bits that depend on the seed and the id alone."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])


def rearrange(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds n_units, form, prefix_chars, middle_chars and output to every row.

    Of a hundred texts, about ``share`` are rearranged, and ``suffix_first`` of a hundred of these
    have the suffix before the prefix (form ``spm``), the others after it (``psm``). The rest keep
    their text (``plain``), as does a text that holds one of the markers. prefix_chars and
    middle_chars count characters, and are null where the form is plain.

    White space is space and tab to carriage return; what ends a text is a unit of its own. The
    choice depends on the seed and the id alone, so that rows which repeat an id are cut by the same
    numbers; a null id counts as an empty one. A null text counts as empty and gives an empty output.
    Columns of the same names as the new ones are replaced; an empty table gives an empty table.
    """
    new = [StructField("n_units", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()), StructField("output", StringType())]
    rows = carried(docs, [f.name for f in new], id=F.col(f"`{doc_id}`"), text=F.col(f"`{text}`"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = utf8(batch.column("text"))
            starts, ends, inner = mark_texts(texts)
            drawn = np.array([draws(i, seed) for i in batch.column("id").to_pylist()], np.int64)
            first = ends.before(starts[:-1])
            n = ends.before(starts[1:]) - first
            units = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
            cuts = np.repeat(starts[:-1, None], 2, axis=1)
            cuts[units > 0] = ends.find((first[:, None] + units)[units > 0]) + 1
            edges = np.column_stack([starts[:-1], cuts])
            chars = np.diff(edges - inner.before(edges), axis=1).tolist()

            forms, outputs = [], []
            for data, (a, b), (_, _, rearranged, order) in zip(texts, (cuts - starts[:-1, None]).tolist(), drawn.tolist()):
                prefix, middle, suffix = data[:a], data[a:b], data[b:]
                if not data or rearranged % 100 >= share or any(m in data for m in (PREFIX, SUFFIX, MIDDLE)):
                    forms.append("plain")
                    outputs.append(data)
                elif order % 100 < suffix_first:
                    forms.append("spm")
                    outputs.append(SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle)
                else:
                    forms.append("psm")
                    outputs.append(PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle)
            counted = [(None, None) if f == "plain" else c for f, c in zip(forms, chars)]
            yield pa.record_batch(
                {
                    CARRIED: batch.column(CARRIED),
                    "n_units": pa.array(n, pa.int64()),
                    "form": pa.array(forms, pa.string()),
                    "prefix_chars": pa.array([p for p, _ in counted], pa.int64()),
                    "middle_chars": pa.array([m for _, m in counted], pa.int64()),
                    "output": pa.array(outputs, pa.binary()).cast(pa.string()),
                }
            )

    return unpacked(rows.mapInArrow(cut, StructType([rows.schema[CARRIED], *new])))


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text from which ``rearrange`` made an output."""
    parts = F.split(F.col(f"`{output}`"), "<[PSM]>")
    return (
        F.when(F.col(f"`{form}`") == "spm", F.concat(parts[2], parts[3], parts[1]))
        .when(F.col(f"`{form}`") == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.col(f"`{output}`"))
    )
