"""Daily activity reports over tagged event sources.

An event is a ``(species, event_time, search_type)`` triple. Sources are filtered to a
half-open window before anything else, so the time predicate reaches the Parquet scan.
Counts are computed as conditional aggregates per day (one map-side-combined
aggregation instead of a pivot), and the result is joined to a date spine whose size
depends only on the window. Both the spine and the per-day counts are bounded by the
window's day count, which is what makes broadcasting the counts safe.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawprint.functions.times import as_date, date_spine, day_label
from pawprint.schemas import REPORT_MEASURES, REPORT_SERIES

EVENT_COLUMNS = ("species", "event_time", "search_type")


def ntz(value: str | _dt.date | _dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal that does not depend on the session time zone."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = f"{as_date(value).isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def in_window(df: DataFrame, time_col: str, start, end) -> DataFrame:
    """Rows with ``start 00:00 <= time < end 00:00``; null times drop out."""
    c = F.col(time_col)
    return df.where((c >= ntz(start)) & (c < ntz(end)))


def tag_source(df: DataFrame, time_col: str, source: str, species: str = "species") -> DataFrame:
    """Events of one source: ``species, event_time, search_type``."""
    return df.select(F.col(species).alias("species"), F.col(time_col).alias("event_time"), F.lit(source).alias("search_type"))


def union_events(frames: Sequence[DataFrame], distinct: bool = True) -> DataFrame:
    """Union of any number of tagged sources; with ``distinct``, each triple once."""
    u = reduce(DataFrame.unionByName, frames)
    return u.distinct() if distinct else u


def report_events(
    listings: DataFrame,
    gifs: DataFrame,
    start,
    end,
    species_values: Sequence[str] | None = None,
    distinct: bool = True,
) -> DataFrame:
    """The events a report counts: listings by publication time and GIFs by trending time."""
    parts = []
    for df, time_col, source in ((listings, "date_published", "adoption"), (gifs, "trending_datetime", "giphy")):
        part = in_window(df, time_col, start, end)
        if species_values is not None:
            part = part.where(F.col("species").isin(list(species_values)))
        parts.append(tag_source(part, time_col, source))
    return union_events(parts, distinct=distinct)


def daily_stats_long(events: DataFrame) -> DataFrame:
    """Sparse counts per (day, species, search_type); ``count`` counts non-null species."""
    return events.groupBy(
        day_label("event_time").alias("trending_post_date"), "species", "search_type"
    ).agg(F.count("species").alias("count")).select("trending_post_date", "count", "species", "search_type")


def _series_match(source: str, species: str) -> Column:
    return (F.col("search_type") == source) & (F.col("species") == species)


def daily_counts(events: DataFrame, series=REPORT_SERIES) -> DataFrame:
    """One row per day with events: a count per ``(name, source, species)`` series."""
    aggs = [F.count_if(_series_match(src, sp)).cast("long").alias(name) for name, src, sp in series]
    return events.groupBy(F.to_date("event_time").alias("day")).agg(*aggs)


def approx_daily_counts(events: DataFrame, series=REPORT_SERIES, rsd: float = 0.02) -> DataFrame:
    """As :func:`daily_counts` over non-distinct events, estimating the distinct times of
    each (day, source, species) with one HyperLogLog++ sketch per group (fixed size,
    merged map-side), then spreading the series into columns."""
    wanted = F.lit(False)
    for _, src, sp in series:
        wanted = wanted | _series_match(src, sp)
    per_group = events.where(wanted).groupBy(F.to_date("event_time").alias("day"), "search_type", "species").agg(
        F.approx_count_distinct("event_time", rsd).alias("n")
    )
    return spread_series(per_group, series)


def spread_series(counts: DataFrame, series=REPORT_SERIES) -> DataFrame:
    """One row per day with a column per series, from counts ``n`` per (day, source, species)."""
    aggs = [F.coalesce(F.sum(F.when(_series_match(src, sp), F.col("n"))), F.lit(0)).cast("long").alias(name) for name, src, sp in series]
    return counts.groupBy("day").agg(*aggs)


def fill_date_gaps(spark: SparkSession, counts: DataFrame, start, end, measures: Sequence[str] = REPORT_MEASURES) -> DataFrame:
    """Every day from ``start`` to ``end`` (both included), 0 where ``counts`` has no row."""
    spine = date_spine(spark, start, end, "day")
    joined = spine.join(F.broadcast(counts), "day", "left")
    return joined.select(
        F.col("day").cast("string").alias("date"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures],
    )


def daily_report(
    spark: SparkSession,
    listings: DataFrame,
    gifs: DataFrame,
    start,
    end,
    distinct: bool = True,
    include_end_row: bool = True,
    approximate: bool = False,
    series=REPORT_SERIES,
) -> DataFrame:
    """Dense wide report: one row per calendar day, a column per series.

    The window filter is half-open while the spine includes ``end``, so the last row is
    always zeros; ``include_end_row=False`` stops the spine a day earlier.
    """
    species_values = sorted({sp for _, _, sp in series})
    if approximate:
        events = report_events(listings, gifs, start, end, species_values, distinct=False)
        counts = approx_daily_counts(events, series)
    else:
        events = report_events(listings, gifs, start, end, species_values, distinct=distinct)
        counts = daily_counts(events, series)
    last = as_date(end) if include_end_row else as_date(end) - _dt.timedelta(days=1)
    return fill_date_gaps(spark, counts, start, last, [name for name, _, _ in series])


def unpivot_series(report: DataFrame, measures: Sequence[str] = REPORT_MEASURES) -> DataFrame:
    """One row per (date, series) with that measure's value."""
    return report.unpivot("date", list(measures), "series", "value")


def stack_series(report: DataFrame, bottom_to_top: Sequence[str] = ("dog_post", "cat_post")) -> DataFrame:
    """Bar stacking bounds: each series sits on the running total of those below it."""
    rank = F.create_map(*[x for i, m in enumerate(bottom_to_top) for x in (F.lit(m), F.lit(i))])
    long = unpivot_series(report, bottom_to_top).withColumn("_rank", rank[F.col("series")])
    w = Window.partitionBy("date").orderBy("_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upper = F.sum("value").over(w)
    return long.select("date", "series", (upper - F.col("value")).alias("lower"), upper.alias("upper"))


def group_by_measures(report: DataFrame, measures: Sequence[str] = ("cat_adoption", "dog_adoption")) -> DataFrame:
    """Days grouped by their tuple of ``measures``; ``dates`` is sorted ascending.

    A group's list is bounded by the report window's day count.
    """
    return report.groupBy(*measures).agg(
        F.count(F.lit(1)).alias("days"), F.sort_array(F.collect_list("date")).alias("dates")
    )


def daily_volume(df: DataFrame, time_col: str, start=None, end=None, count_all: bool = False) -> DataFrame:
    """Per species and day of ``time_col``: records, not distinct times.

    ``count_all`` counts every row and keeps a null day as its own group; otherwise rows
    are windowed and only non-null species count.
    """
    if start is not None:
        df = in_window(df, time_col, start, end)
    if count_all:
        return df.groupBy("species", F.to_date(time_col).alias("day")).agg(F.count(F.lit(1)).alias("daily_vol"))
    return df.groupBy("species", day_label(time_col).alias("day")).agg(F.count("species").alias("daily_vol"))


def zip_by_rank(df: DataFrame, group: str, sides: tuple[str, str], order: str, value: str) -> DataFrame:
    """Pair the k-th row of group ``sides[0]`` with the k-th row of group ``sides[1]`` in
    ``order``; rows beyond the shorter side drop. Output: ``k``, then ``<side>_day`` and
    ``<side>_vol`` per side (prefixes are the lower-cased side names).

    Each side is numbered in a window partitioned by ``group``; meant for daily
    aggregates, whose groups are bounded by their day count.
    """
    ranked = df.where(F.col(group).isin(*sides)).withColumn(
        "k", F.row_number().over(Window.partitionBy(group).orderBy(order)).cast("long")
    )
    a, b = (
        ranked.where(F.col(group) == side).select("k", F.col(order).alias(f"{side.lower()}_day"), F.col(value).alias(f"{side.lower()}_vol"))
        for side in sides
    )
    return a.join(b, "k")
