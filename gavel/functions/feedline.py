"""Column expressions that split and validate raw result-file lines.

A result file is CSV text with a header of the sixteen sales column names. Each line is
classified as blank, header, valid data or rejected, entirely with JVM-side regular
expressions, so parsing runs inside whole-stage code generation with no Python worker.

Rules: one trailing carriage return and one leading byte-order mark are removed first. Fields
are separated by commas; a field may be double-quoted, may then hold commas, and writes a quote
inside as two quotes. A data line is valid when it is well formed in that sense, has exactly
sixteen fields, its whole-number fields are empty or an optional minus sign and digits within
32-bit range, and its decimal fields are empty or a decimal number. An empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.dates import parse_sale_timestamp
from gavel.schema import DECIMAL_FIELDS, INTEGER_FIELDS, SALES_COLUMNS, SALES_SCHEMA

HEADER_TEXT = ",".join(SALES_COLUMNS)

# A quoted field (quotes inside doubled) or an unquoted field without quotes or commas.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# Each field of a well-formed line: the text after the start of the line or after a comma.
_EACH_FIELD = r'(?<=^|,)("(?:[^"]|"")*+"|[^",]*+)'

_WHOLE_NUMBER = r"^-?[0-9]+$"
_DECIMAL_NUMBER = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"

BLANK, HEADER, VALID, REJECTED = "blank", "header", "valid", "rejected"
REASON_FIELD_COUNT, REASON_BAD_NUMBER = "field_count", "bad_number"


def clean_line(line="line") -> Column:
    """The line without one trailing carriage return and one leading byte-order mark."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "\r\\z", ""), "^\ufeff", "")


def split_fields(clean: Column) -> Column:
    """Array of the raw field texts of a well-formed line, quotes still in place.

    A line without any quote is split on commas directly; only quoted lines pay for the
    field-by-field regular expression.
    """
    return F.when(
        clean.contains('"'), F.regexp_extract_all(clean, F.lit(_EACH_FIELD), 1)
    ).otherwise(F.split(clean, ",", -1))


def field_value(raw: Column, i: int) -> Column:
    """Field ``i`` of a raw field array: quotes removed, doubled quotes undone, empty as NULL."""
    x = F.get(raw, i)
    body = F.regexp_replace(F.regexp_extract(x, r'(?s)^"(.*)"$', 1), '""', '"')
    value = F.when(x.startswith('"'), body).otherwise(x)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def is_well_formed(clean: Column) -> Column:
    """True when every field is either quoted or free of quotes and commas."""
    return ~clean.contains('"') | clean.rlike(_WELL_FORMED)


def classify_frame(df: DataFrame, line: str = "line") -> DataFrame:
    """``df`` with ``kind``, ``reason`` and ``fields`` of its ``line`` column.

    Two one-row ``inline`` generators produce first the cleaned text and raw field array, then
    the sixteen unquoted field values. A filter on ``kind`` (every consumer keeps only valid or
    only rejected lines) cannot be pushed below a generator's output, so each line is cleaned,
    split and unquoted exactly once and the validity rules read plain array elements; through
    plain projections Catalyst would inline the whole split into the filter once per use.
    """
    keep = [F.col(c) for c in df.columns]
    clean = clean_line(line)
    split = F.struct(
        clean.alias("_clean"),
        F.when(is_well_formed(clean), split_fields(clean)).alias("_raw"),
    )
    staged = df.select(*keep, F.inline(F.array(split)))
    raw = F.col("_raw")
    values = F.struct(
        _field_values(raw).alias("_values"), _has_sixteen(raw).alias("_sixteen")
    )
    staged = staged.select(*keep, "_clean", F.inline(F.array(values)))
    c = _classified(F.col("_clean"), F.col("_values"), F.col("_sixteen"))
    return staged.select(*keep, c.kind.alias("kind"), c.reason.alias("reason"),
                         c.fields.alias("fields"))


def _has_sixteen(raw: Column) -> Column:
    return F.coalesce(raw.isNotNull() & (F.size(raw) == len(SALES_COLUMNS)), F.lit(False))


def _field_values(raw: Column) -> Column:
    """The sixteen unquoted field values of a raw field array (NULL beyond its end)."""
    return F.array(*[field_value(raw, i) for i in range(len(SALES_COLUMNS))])


def _classified(clean: Column, values: Column, sixteen: Column) -> Column:
    """Classification struct of a cleaned line, its field values and the field-count check."""
    numbers_ok = F.lit(True)
    for name in INTEGER_FIELDS:
        v = F.get(values, SALES_COLUMNS.index(name))
        numbers_ok = numbers_ok & (
            v.isNull() | (v.rlike(_WHOLE_NUMBER) & v.try_cast("int").isNotNull())
        )
    for name in DECIMAL_FIELDS:
        v = F.get(values, SALES_COLUMNS.index(name))
        numbers_ok = numbers_ok & (v.isNull() | v.rlike(_DECIMAL_NUMBER))

    kind = (
        F.when(clean == "", F.lit(BLANK))
        .when(F.lower(clean) == HEADER_TEXT, F.lit(HEADER))
        .when(sixteen & numbers_ok, F.lit(VALID))
        .otherwise(F.lit(REJECTED))
    )
    reason = (
        F.when(kind != REJECTED, F.lit(None).cast("string"))
        .when(~sixteen, F.lit(REASON_FIELD_COUNT))
        .otherwise(F.lit(REASON_BAD_NUMBER))
    )
    return F.struct(
        kind.alias("kind"),
        reason.alias("reason"),
        F.when(kind == VALID, values).alias("fields"),
    )


def typed_fields(fields: Column) -> list[Column]:
    """The sixteen sales columns, typed by the declared sales schema, from a field array."""
    out = []
    for i, f in enumerate(SALES_SCHEMA.fields):
        out.append(F.get(fields, i).try_cast(f.dataType).alias(f.name))
    return out


def sale_time_ntz(saledate="saledate") -> Column:
    """Wall-clock sale time without a zone, comparable with arrival times of the feed."""
    return parse_sale_timestamp(saledate).cast("timestamp_ntz")
