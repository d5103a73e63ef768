"""Sales tables as CSV files with a header line, written and read without losing a value.

An empty field is NULL and a quoted empty field is empty text. Quotes inside a text are doubled, so
commas, quotes, backslashes and line breaks survive, as do spaces at either end.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gavel.schema import SALES_COLUMNS, SALES_SCHEMA

_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# What the parser puts for an empty field. No text holds it, so empty text is never taken for NULL.
_NO_VALUE = "\u0000no value\u0000"


def write_sales_csv(sales: DataFrame, path: str) -> None:
    """Write the table as CSV files in the new folder ``path``."""
    sales.write.options(**_FORMAT, emptyValue='""').csv(path)


def _first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of a text file, or None if it is empty.

    It comes straight from the storage, as a Spark query would start a job for each file or read all lines.
    """
    jvm, settings = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(settings).getCodec(place)
    stream = place.getFileSystem(settings).open(place)
    try:
        plain = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(plain, "UTF-8")).readLine()
    finally:
        stream.close()


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path`` in groups that start with the same line. Empty files are left out."""
    # Spark gives the paths as in an address, with %20 for a space.
    files = sorted(unquote(f) for f in spark.read.text(path).inputFiles())
    groups = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        for file, header in zip(files, pool.map(lambda f: _first_line(spark, f), files)):
            if header is not None:
                groups[header].append(file)
    return list(groups.values())


def _read_group(spark: SparkSession, files: list[str]) -> DataFrame:
    """Files with the same header."""
    header = spark.read.options(**_FORMAT, multiLine=True).csv(files[0]).columns
    missing = [c for c in SALES_COLUMNS if c not in header]
    if missing:
        raise ValueError(f"the header of {files[0]} lacks {', '.join(missing)}")
    schema = StructType()
    for name in header:
        schema = schema.add(SALES_SCHEMA[name] if name in SALES_COLUMNS else name, None if name in SALES_COLUMNS else "string")
    rows = spark.read.schema(schema).options(
        **_FORMAT, multiLine=True, enforceSchema=False, mode="FAILFAST", nullValue=_NO_VALUE, emptyValue=""
    )
    return rows.csv(files).select(*SALES_COLUMNS)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of the sales table with the declared types.

    Columns go by the names in each file's header, in any order, and further columns are left out.
    A header without one of the sixteen names and a field that doesn't have its column's type are
    errors.
    """
    groups = [_read_group(spark, files) for files in _files_by_header(spark, path)]
    return reduce(DataFrame.unionByName, groups) if groups else spark.createDataFrame([], SALES_SCHEMA)
