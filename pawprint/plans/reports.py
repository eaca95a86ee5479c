"""Daily activity reports over the keyed listing and GIF tables.

``daily_report`` is the main export: for each calendar day of a window, how many
adoption listings were published and how many GIF posts trended, for cats and dogs.
The other jobs are its variants and the chart inputs derived from it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.operators import ordering
from pawprint.operators import report as R
from pawprint.sinks.csv import read_report_csv, write_report_csv
from pawprint.sinks.workspace import Workspace
from pawprint.sources.tables import read_table

# The export window of the daily report, and the longer window of its first prototype.
REPORT_START, REPORT_END = "2021-04-01", "2021-04-08"
FULL_SPAN_START, FULL_SPAN_END = "2021-01-01", "2021-04-18"

LISTING_TIME = ("species", "date_published")
GIF_TIME = ("species", "trending_datetime")


def keyed_tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The keyed listing and GIF tables, pruned to species and time."""
    return (
        read_table(spark, source_dir, "listing_current", LISTING_TIME),
        read_table(spark, source_dir, "gif_current", GIF_TIME),
    )


def build_report(spark: SparkSession, listings: DataFrame, gifs: DataFrame, start=REPORT_START, end=REPORT_END, **options) -> DataFrame:
    """The dense wide report over any listing and GIF frames (see ``operators.report.daily_report``)."""
    return R.daily_report(spark, listings, gifs, start, end, **options)


def export_report(spark: SparkSession, report: DataFrame, path: str, dialect: str = "iso") -> DataFrame:
    """Write ``report`` as one CSV file in ``path`` and return the rows as read back."""
    write_report_csv(report, path, dialect)
    back = read_report_csv(spark, path, dialect)
    return back.select(F.col("date").cast("string").alias("date"), *back.columns[1:])


def daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship export: 2021-04-01 to 2021-04-08, distinct (species, time, source) events,
    written as one CSV file with a header and returned as read back."""
    listings, gifs = keyed_tables(spark, source_dir)
    report = build_report(spark, listings, gifs)
    ws = Workspace.for_job(spark, "daily_report", source_dir)
    return export_report(spark, report, ws.path("reports", "daily_report"))


def daily_report_full_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report over the prototype window, 2021-01-01 to 2021-04-18 (108 rows), exported as CSV."""
    listings, gifs = keyed_tables(spark, source_dir)
    report = build_report(spark, listings, gifs, FULL_SPAN_START, FULL_SPAN_END)
    ws = Workspace.for_job(spark, "daily_report_full_span", source_dir)
    return export_report(spark, report, ws.path("reports", "daily_report_full_span"))


def daily_report_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship report counting records, so listings at one instant count separately."""
    listings, gifs = keyed_tables(spark, source_dir)
    return build_report(spark, listings, gifs, distinct=False)


def approx_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full-span report with HyperLogLog++ distinct counts (2% relative standard error; far less below a few thousand distinct times per day)."""
    listings, gifs = keyed_tables(spark, source_dir)
    return build_report(spark, listings, gifs, FULL_SPAN_START, FULL_SPAN_END, approximate=True)


def distinct_union_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct (species, event_time, search_type) events in the full-span window."""
    listings, gifs = keyed_tables(spark, source_dir)
    return R.report_events(listings, gifs, FULL_SPAN_START, FULL_SPAN_END)


def daily_stats_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sparse counts per (day, species, search_type) over the distinct events of the export window.
    Every species value counts, not only cats and dogs."""
    listings, gifs = keyed_tables(spark, source_dir)
    return R.daily_stats_long(R.report_events(listings, gifs, REPORT_START, REPORT_END))


def order_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """``daily_stats_long`` in report order with an explicit 1-based ``position``."""
    stats = daily_stats_long(spark, source_dir)
    order = [F.col(c).asc_nulls_last() for c in ("trending_post_date", "species", "search_type")]
    return ordering.with_position(stats, "trending_post_date", order)


def daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings published per species and day in the full-span window, counting records."""
    listings = read_table(spark, source_dir, "listing_current", LISTING_TIME)
    return R.daily_volume(listings, "date_published", FULL_SPAN_START, FULL_SPAN_END).select("species", "day", "daily_vol")


def daily_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """GIF rows per species and trending day; never-trended GIFs form a null day."""
    gifs = read_table(spark, source_dir, "gif_current", GIF_TIME)
    return R.daily_volume(gifs, "trending_datetime", count_all=True).select("species", "day", "daily_vol")


def unpivot_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export report as one long series per measure, for charting."""
    listings, gifs = keyed_tables(spark, source_dir)
    return R.unpivot_series(build_report(spark, listings, gifs))


def stack_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bar bounds per day: dog posts at the bottom, cat posts stacked on top."""
    listings, gifs = keyed_tables(spark, source_dir)
    return R.stack_series(build_report(spark, listings, gifs))


def group_by_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-span report days grouped by their (cat_adoption, dog_adoption) pair."""
    listings, gifs = keyed_tables(spark, source_dir)
    return R.group_by_measures(build_report(spark, listings, gifs, FULL_SPAN_START, FULL_SPAN_END))


def zip_daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cat and dog daily listing volumes paired by rank of day (k-th with k-th)."""
    zipped = R.zip_by_rank(daily_volume(spark, source_dir), "species", ("Cat", "Dog"), "day", "daily_vol")
    return zipped.select("k", "cat_day", "cat_vol", "dog_day", "dog_vol")


def report_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the report in both dialects and return each file as read back, one row per (dialect, date)."""
    listings, gifs = keyed_tables(spark, source_dir)
    report = build_report(spark, listings, gifs)
    ws = Workspace.for_job(spark, "report_csv_roundtrip", source_dir)
    frames = []
    for dialect in ("iso", "us"):
        path = ws.path("reports", f"daily_report_{dialect}")
        write_report_csv(report, path, dialect)
        frames.append(read_report_csv(spark, path, dialect).select(F.lit(dialect).alias("dialect"), "*"))
    return frames[0].unionByName(frames[1])


def daily_volume_forecast(spark: SparkSession, source_dir: str, horizon_days: int = 14) -> DataFrame:
    """Forecast daily volumes per source and species for ``horizon_days`` after the full-span window.

    Fits a least-squares line to the dense daily series of the full-span window (days
    without events count as 0) with Spark's ``regr_slope``/``regr_intercept`` aggregates,
    and extends it; forecasts are clipped at 0. ``fit_days`` and ``mean`` describe the fit.
    """
    listings, gifs = keyed_tables(spark, source_dir)
    report = build_report(spark, listings, gifs, FULL_SPAN_START, FULL_SPAN_END, include_end_row=False)
    long = R.unpivot_series(report).withColumn("t", F.datediff(F.to_date("date"), F.lit(FULL_SPAN_START).cast("date")).cast("double"))
    fit = long.groupBy("series").agg(
        F.regr_slope(F.col("value").cast("double"), F.col("t")).alias("slope"),
        F.regr_intercept(F.col("value").cast("double"), F.col("t")).alias("intercept"),
        F.count(F.lit(1)).alias("fit_days"),
        F.avg("value").alias("mean"),
    )
    last = _dt.date.fromisoformat(FULL_SPAN_END)
    start = _dt.date.fromisoformat(FULL_SPAN_START)
    offset = (last - start).days
    out = fit.select("*", F.explode(F.sequence(F.lit(offset), F.lit(offset + horizon_days - 1))).alias("t"))
    forecast = F.greatest(F.lit(0.0), F.coalesce(F.col("intercept"), F.col("mean")) + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("t"))
    return out.select(
        F.date_add(F.lit(FULL_SPAN_START).cast("date"), F.col("t").cast("int")).cast("string").alias("date"),
        "series",
        forecast.alias("forecast"),
        "slope",
        "intercept",
        "mean",
        "fit_days",
    )


# Expected-result SQL (DuckDB, tables registered as views under their names) stating what
# each report returns; the tests compare the jobs with it.
_EVENTS_SQL = """
  SELECT species, date_published AS t, 'adoption' AS src FROM listing_current
  WHERE date_published >= TIMESTAMP '{start}' AND date_published < TIMESTAMP '{end}'
  UNION
  SELECT species, trending_datetime, 'giphy' FROM gif_current
  WHERE trending_datetime >= TIMESTAMP '{start}' AND trending_datetime < TIMESTAMP '{end}'
"""

_WIDE_SQL = """
WITH u AS ({events}),
spine AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d))
SELECT CAST(d AS VARCHAR) AS date,
  count(t) FILTER (WHERE src = 'adoption' AND species = 'Cat') AS cat_adoption,
  count(t) FILTER (WHERE src = 'adoption' AND species = 'Dog') AS dog_adoption,
  count(t) FILTER (WHERE src = 'giphy' AND species = 'Cat') AS cat_post,
  count(t) FILTER (WHERE src = 'giphy' AND species = 'Dog') AS dog_post
FROM spine LEFT JOIN u ON CAST(t AS DATE) = d
GROUP BY d
"""

DAILY_REPORT_SQL = _WIDE_SQL.format(events=_EVENTS_SQL.format(start=REPORT_START, end=REPORT_END), start=REPORT_START, end=REPORT_END)
DAILY_REPORT_FULL_SPAN_SQL = _WIDE_SQL.format(
    events=_EVENTS_SQL.format(start=FULL_SPAN_START, end=FULL_SPAN_END), start=FULL_SPAN_START, end=FULL_SPAN_END
)
DAILY_REPORT_RECORDS_SQL = _WIDE_SQL.format(
    events=_EVENTS_SQL.format(start=REPORT_START, end=REPORT_END).replace("UNION", "UNION ALL"), start=REPORT_START, end=REPORT_END
)
DISTINCT_UNION_EVENTS_SQL = (
    "SELECT species, t AS event_time, src AS search_type FROM ("
    + _EVENTS_SQL.format(start=FULL_SPAN_START, end=FULL_SPAN_END)
    + ")"
)
DAILY_STATS_LONG_SQL = f"""
SELECT CAST(CAST(t AS DATE) AS VARCHAR) AS trending_post_date, count(species) AS count, species, src AS search_type
FROM ({_EVENTS_SQL.format(start=REPORT_START, end=REPORT_END)}) u
GROUP BY 1, 3, 4
"""
ORDER_BY_DAY_SQL = f"""
SELECT row_number() OVER (ORDER BY trending_post_date NULLS LAST, species NULLS LAST, search_type NULLS LAST) AS position, *
FROM ({DAILY_STATS_LONG_SQL}) s
"""
DAILY_VOLUME_SQL = f"""
SELECT species, CAST(CAST(date_published AS DATE) AS VARCHAR) AS day, count(species) AS daily_vol
FROM listing_current
WHERE date_published >= TIMESTAMP '{FULL_SPAN_START}' AND date_published < TIMESTAMP '{FULL_SPAN_END}'
GROUP BY 1, 2
"""
DAILY_ROW_COUNT_SQL = """
SELECT species, CAST(trending_datetime AS DATE) AS day, count(*) AS daily_vol FROM gif_current GROUP BY 1, 2
"""
UNPIVOT_SERIES_SQL = f"""
SELECT date, series, value FROM ({DAILY_REPORT_SQL}) r
UNPIVOT (value FOR series IN (cat_adoption, dog_adoption, cat_post, dog_post))
"""
STACK_SERIES_SQL = f"""
SELECT date, 'dog_post' AS series, 0 AS lower, dog_post AS upper FROM ({DAILY_REPORT_SQL}) a
UNION ALL
SELECT date, 'cat_post', dog_post, dog_post + cat_post FROM ({DAILY_REPORT_SQL}) b
"""
GROUP_BY_MEASURES_SQL = f"""
SELECT cat_adoption, dog_adoption, count(*) AS days, list_sort(list(date)) AS dates
FROM ({DAILY_REPORT_FULL_SPAN_SQL}) r GROUP BY 1, 2
"""
ZIP_DAILY_SERIES_SQL = f"""
WITH v AS ({DAILY_VOLUME_SQL}),
c AS (SELECT row_number() OVER (ORDER BY day) AS k, day, daily_vol FROM v WHERE species = 'Cat'),
d AS (SELECT row_number() OVER (ORDER BY day) AS k, day, daily_vol FROM v WHERE species = 'Dog')
SELECT c.k, c.day AS cat_day, c.daily_vol AS cat_vol, d.day AS dog_day, d.daily_vol AS dog_vol FROM c JOIN d USING (k)
"""
REPORT_CSV_ROUNDTRIP_SQL = f"""
SELECT dialect, CAST(date AS DATE) AS date, cat_adoption, dog_adoption, cat_post, dog_post
FROM ({DAILY_REPORT_SQL}) r, (VALUES ('iso'), ('us')) d(dialect)
"""
