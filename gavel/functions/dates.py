"""Sale-date expressions.

Sale dates arrive as text such as ``Tue Dec 16 2014 12:30:00 GMT-0800 (PST)``. The zone suffix is
dropped, never applied: the wall-clock time of the auction is what the reports use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day and month abbreviations followed by day, year and time, at the start of the text.
_SALE_TIME_SHAPE = r"^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})"
_SALE_TIME_FORMAT = "MMM dd yyyy HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_zone_suffix(saledate) -> Column:
    """The text before the first ``GMT``; the space in front of it stays. NULL stays NULL."""
    return F.regexp_replace(_col(saledate), "(?s)GMT.*", "")


def parse_sale_timestamp(saledate) -> Column:
    """Wall-clock sale time read from the start of the text, NULL when it is not a real time.

    The weekday name is only checked for shape; month, day, year and time must form a real
    date and time, so ``Feb 30`` and full month names give NULL.
    """
    text = F.regexp_extract(_col(saledate), _SALE_TIME_SHAPE, 1)
    return F.try_to_timestamp(F.nullif(text, F.lit("")), F.lit(_SALE_TIME_FORMAT))


def sale_year(saledate) -> Column:
    """Calendar year of the parsed sale time."""
    return F.year(parse_sale_timestamp(saledate))
