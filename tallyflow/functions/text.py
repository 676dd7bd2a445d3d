"""Text helpers for file locations and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_of_source(source) -> Column:
    """The first path segment after the host of a file location.

    ``https://feeds.example.test/prov-00-0002/data_json/x.json`` gives
    ``prov-00-0002``.
    """
    return F.regexp_extract(_col(source), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/([^/]*)", 1)


def month_of_key(date_key) -> Column:
    """The ``YYYY-MM`` prefix of a date key."""
    return F.substring(_col(date_key), 1, 7)


def year_text(date) -> Column:
    return F.date_format(_col(date), "yyyy")


def month_text(date) -> Column:
    return F.date_format(_col(date), "MM")


def week_start(date) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _col(date)).cast("date")
