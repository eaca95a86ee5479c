"""Time handling.

All stored times are wall-clock ``TIMESTAMP_NTZ`` values, so nothing here depends on
the session time zone. Raw API texts are checked against an exact layout first and
only then cast with ``try_cast``; under ANSI mode a plain cast of a zero date or a
slash date would fail the whole job instead of yielding null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw layouts accepted from the feeds.
GIF_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
LISTING_ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{4})?\z"
LISTING_SLASH_PATTERN = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_gif_time(raw: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a wall-clock time; zero dates and any other text give null."""
    raw = _col(raw)
    return F.when(raw.rlike(GIF_TIME_PATTERN), raw.try_cast("timestamp_ntz"))


def parse_listing_time(raw: Column | str) -> Column:
    """Listing publication text to a wall-clock time.

    Accepts ``yyyy-MM-ddTHH:mm:ss`` with an optional ``+hhmm``/``-hhmm`` offset, which is
    ignored (the clock fields are kept, not shifted), and ``yyyy/MM/dd HH:mm:ss``.
    Anything else, including empty text, zero dates and impossible calendar dates, is null.
    """
    raw = _col(raw)
    iso_clock = F.substring(raw, 1, 19)
    return (
        F.when(raw.rlike(LISTING_ISO_PATTERN), F.regexp_replace(iso_clock, "T", " ").try_cast("timestamp_ntz"))
        .when(raw.rlike(LISTING_SLASH_PATTERN), F.translate(raw, "/", "-").try_cast("timestamp_ntz"))
    )


def parse_mixed_dates(raw: Column | str, formats: tuple[str, ...] = ("yyyy-MM-dd", "yyyy/MM/dd", "M/d/yy")) -> Column:
    """Date text in any of ``formats``; the first format that parses wins, null if none does."""
    raw = _col(raw)
    return F.coalesce(*[F.try_to_date(raw, f) for f in formats])


def day_label(ts: Column | str) -> Column:
    """Calendar day of a time as ``yyyy-MM-dd`` text."""
    return F.to_date(_col(ts)).cast("string")


def as_date(value: str | _dt.date) -> _dt.date:
    """A ``yyyy-MM-dd`` or ``yyyy/MM/dd`` string, or a date, as a ``datetime.date``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value.replace("/", "-"))


def date_spine(spark: SparkSession, start: str | _dt.date, end: str | _dt.date, name: str = "date") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    The row count is ``end - start + 1`` and depends only on the parameters, never on data.
    ``sequence`` would count down for ``start > end``, so that case is refused.
    """
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"date spine start {s} is after end {e}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias(name)
    )
