"""Where jobs write their tables, and how they write them.

Written tables go under the shared folder the cluster names in ``spark.checkpoint.dir``, so
that every executor can read them back and a lost executor never loses a finished table. Only a
local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CHECKPOINT_KEY = "spark.checkpoint.dir"
#: The column that names a row's part of a PartedTable.
PART = "part"


def shared_root(spark: SparkSession) -> str:
    """The shared output folder of this session.

    Reads ``spark.checkpoint.dir``, else the checkpoint folder that the session has been given.
    When neither is there and the session is local, a new folder is made and set as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not root:
        master = context.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for jobs that write tables"
            )
        root = tempfile.mkdtemp(prefix="gavel-")
        context.setCheckpointDir(root)
    return root


def output_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for a named output table under the shared root.

    With ``fresh`` each call gets its own folder, so concurrent or repeated runs never
    overwrite one another's results.
    """
    base = os.path.join(shared_root(spark), "tables", name)
    return os.path.join(base, uuid.uuid4().hex) if fresh else base


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> DataFrame:
    """Write a DataFrame as Parquet and return a DataFrame that reads the written files."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def source_stamp(df: DataFrame, return_rows: bool = False) -> str | tuple[str, int]:
    """Changes with the names, sizes or times of the files that the rows come from.

    With ``return_rows`` the number of rows comes beside it, from the same pass.
    """
    file = ["file_path", "file_size", "file_modification_time"]
    files = df.groupBy(*[f"_metadata.{c}" for c in file]).agg(F.count(F.lit(1)).alias("rows"))
    found = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*file)).alias("h"), F.sum("rows").alias("rows")).first()
    stamp = f"{found['n']}-{(found['h'] or 0) & (1 << 64) - 1:016x}"
    return (stamp, found["rows"] or 0) if return_rows else stamp


def _part_of(file: str) -> str:
    """The part that a stored file belongs to. Spark escapes it in the folder's name, and then the whole path."""
    return unquote(unquote(file).rsplit(f"/{PART}=", 1)[1].split("/")[0])


class PartedTable:
    """A stored table in parts, of which a change rewrites only those that it touches.

    Rows say in the text column PART which part they belong to. Each change writes the new content of
    its parts to a folder of its own, and then an entry that lists the folder of every part. The entry
    is one small file, so a change that breaks off leaves the table as it was, and readers see either
    all of it or nothing. Replaced parts stay until whoever keeps the storage removes their folders.
    """

    _ENTRY = "part string, folder string, changed boolean"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def version(self) -> int | None:
        """The number of the last change, or None before the first one."""
        try:
            files = self.spark.read.schema(self._ENTRY).parquet(f"{self.path}/versions").inputFiles()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return max((int(f.split("/version=")[1].split("/")[0]) for f in files), default=None)

    def _entry(self) -> list:
        version = self.version()
        return [] if version is None else self.spark.read.schema(self._ENTRY).parquet(f"{self.path}/versions/version={version}").collect()

    def parts(self) -> list[str]:
        return sorted(e["part"] for e in self._entry())

    def last_changed(self) -> list[str]:
        """The parts that the last change touched."""
        return sorted(e["part"] for e in self._entry() if e["changed"])

    def read(self, schema: StructType | str, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of some parts, or of all."""
        wanted = None if parts is None else set(parts)
        paths = [f"{self.path}/{e['folder']}/{PART}={e['part']}" for e in self._entry() if e["folder"] and (wanted is None or e["part"] in wanted)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, df: DataFrame, parts: Iterable[str], version: int | None = None) -> None:
        """Make the rows of ``df`` the new content of ``parts``, to which they all belong.

        ``df`` may read the present content. ``version`` is the number of this change, one after the
        last if it isn't given. A second change with the same number is an error, so of two that
        start from the same content only one succeeds.
        """
        before, touched, folder = {e["part"]: e["folder"] for e in self._entry()}, set(parts), uuid.uuid4().hex
        if version is None:
            last = self.version()
            version = 0 if last is None else last + 1
        # Streams run without adaptive execution, which would ignore the hint: every task would write a file for each part.
        adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        dealt = df.hint("rebalance", PART) if adaptive else df.repartition(PART)
        dealt.write.partitionBy(PART).parquet(f"{self.path}/{folder}")
        try:
            filled = {_part_of(f) for f in self.spark.read.schema(f"{PART} string").parquet(f"{self.path}/{folder}").inputFiles()}
        except AnalysisException as missing:
            if missing.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            filled = set()
        now = before | {p: folder if p in filled else None for p in touched}
        entry = self.spark.createDataFrame([(p, f, p in touched) for p, f in now.items()], self._ENTRY)
        entry.coalesce(1).write.mode("error").parquet(f"{self.path}/versions/version={version}")
