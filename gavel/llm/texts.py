"""Small helpers that the text operators share.

A word is a longest run of characters other than the ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). ``bytes.split()`` cuts UTF-8 text at exactly these
characters, and ``bytes.lower()`` changes exactly A-Z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Bytes of text that a task turns into Python objects at a time.
SLICE_BYTES = 4_000_000
#: The column that holds all of a caller's columns while an operator works.
CARRIED = "row"


def slices(batches: Iterable[pa.RecordBatch], column: int | str) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of a slice stay near SLICE_BYTES; one text may exceed it."""
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        step = max(1, int(rows * SLICE_BYTES / max(batch.column(column).nbytes, 1)))
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def utf8(column: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes; null gives an empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def without(df: DataFrame, *names: str) -> DataFrame:
    """The rows without columns whose names, in any case, are about to be added."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def carried(df: DataFrame, added: Iterable[str], **own: Column) -> DataFrame:
    """The caller's columns in one, CARRIED, beside those that an operator works with.

    No name of the caller's then clashes with one of the operator's. Columns whose names, in any
    case, are among ``added`` are left out.
    """
    taken = {n.lower() for n in added}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(F.struct(*kept).alias(CARRIED), *[c.alias(n) for n, c in own.items()])


def unpacked(df: DataFrame) -> DataFrame:
    """The caller's columns by themselves again, before the others."""
    return df.select(f"{CARRIED}.*", *[c for c in df.columns if c != CARRIED])
