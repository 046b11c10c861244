"""Strict parsing of the crawler's time text.

The crawler stores ``time`` as the year, a hyphen and the page's
``MM-DD HH:mm``.  Only the exact shape ``yyyy-MM-dd HH:mm`` with a real
calendar date and clock time is a valid time; it is read as UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layout of a stored news time: yyyy-MM-dd HH:mm, ASCII digits only.
TIME_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"
# Year prefix the crawler wrote in front of the page's time text.
CRAWL_YEAR_PREFIX = "2016-"


def parse_news_time(col: Column) -> Column:
    """TIMESTAMP of an exact ``yyyy-MM-dd HH:mm`` in UTC, else NULL.

    Impossible dates (02-30, 02-29 in a common year) and clock times give
    NULL; the explicit ``+0000`` offset keeps the result independent of the
    session time zone.
    """
    stamped = F.concat(col, F.lit(" +0000"))
    return F.when(col.rlike(TIME_SHAPE),
                  F.try_to_timestamp(stamped, F.lit("yyyy-MM-dd HH:mm Z")))


def news_day(col: Column) -> Column:
    """Calendar DATE of a valid news time (its first ten characters), else NULL."""
    return F.when(parse_news_time(col).isNotNull(),
                  F.to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))


def page_time(col: Column, prefix: str = CRAWL_YEAR_PREFIX) -> Column:
    """The time text as shown on the page: the crawler's year prefix removed."""
    return F.when(col.startswith(prefix), F.substring(col, len(prefix) + 1, 1 << 30)).otherwise(col)


def complete_time(col: Column, year: int) -> Column:
    """Re-date a stored time with ``year``: ``<year>-<page time>``."""
    return F.concat(F.lit(f"{int(year):04d}-"), page_time(col))
