"""Reports kept current while the landed tables stream in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.operators import report as R
from pawprint.plans import reports as P
from pawprint.plans.gifs import ZERO_DATE
from pawprint.sinks.csv import write_report_csv
from pawprint.schemas import REPORT_SERIES
from pawprint.sinks.buckets import BucketedTable
from pawprint.sinks.files import write_table
from pawprint.sinks.workspace import Workspace
from pawprint.sources.pages import normalize_topic, parse_pages
from pawprint.sources.tables import stream_table
from pawprint.streaming.day_counts import DayCounts
from pawprint.streaming.ingest import GifStream, ListingStream, ingest_gif_stream, ingest_listing_stream


class LiveReport:
    """The full-span report from the counts that each batch brings up to date."""

    def __init__(self, spark: SparkSession, listings: BucketedTable, gifs: BucketedTable):
        self.spark = spark
        species = sorted({species for _, _, species in REPORT_SERIES})
        window = (P.FULL_SPAN_START, P.FULL_SPAN_END)
        self.counts = {
            "adoption": DayCounts(listings, "date_published", *window, species),
            "giphy": DayCounts(gifs, "trending_datetime", *window, species),
        }

    def rows(self) -> DataFrame:
        parts = [counts.current().withColumn("search_type", F.lit(source)) for source, counts in self.counts.items()]
        return R.fill_date_gaps(self.spark, R.spread_series(reduce(DataFrame.unionByName, parts)), P.FULL_SPAN_START, P.FULL_SPAN_END)


def streaming_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full-span report, brought up to date and exported after every batch of either stream.

    Late rows are merged when they arrive and counted on their own day; nothing is dropped
    for lateness, so no watermark is used.
    """
    ws = Workspace.for_job(spark, "streaming_daily_report", source_dir)
    report = LiveReport(spark, ListingStream(spark, ws, source_dir).keyed, GifStream(spark, ws, source_dir).keyed)
    path = ws.path("reports", "streaming_daily_report")

    def follow(source: str):
        def after_batch(job, batch: int) -> None:
            report.counts[source].update(batch)
            write_report_csv(report.rows(), path)

        return after_batch

    ingest_listing_stream(spark, ws, source_dir, after_batch=follow("adoption"))
    ingest_gif_stream(spark, ws, source_dir, after_batch=follow("giphy"))
    return report.rows()


def run_audit_rows(pages: DataFrame) -> DataFrame:
    """Per (run, topic): pages landed, unusable pages, items, zero dates and last fetch time."""
    parsed = parse_pages(pages).withColumn("topic", normalize_topic("topic"))
    items = F.coalesce(F.size("items"), F.lit(0))
    zeros = F.coalesce(F.size(F.filter("items", lambda x: x["trending_raw"] == ZERO_DATE)), F.lit(0))
    return parsed.groupBy("run_id", "topic").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_pages"),
        F.sum(F.when(F.col("reason").isNull(), items).otherwise(0)).cast("long").alias("items"),
        F.sum(F.when(F.col("reason").isNull(), zeros).otherwise(0)).cast("long").alias("zero_dates"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def audit_stream(spark: SparkSession, ws: Workspace, pages: DataFrame) -> DataFrame:
    """Run the audit aggregation over a stream of landed pages until it is exhausted and
    return the stored audit. The aggregation's state lives in the checkpoint; after each
    batch the complete, current audit replaces the stored table."""
    path = ("audit", "runs")

    def store(df: DataFrame, epoch: int) -> None:
        write_table(df, ws, *path)

    query = (
        run_audit_rows(pages)
        .writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", ws.path("checkpoints", "run_audit"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if ws.exists(ws.path(*path)):
        return spark.read.parquet(ws.path(*path))
    return run_audit_rows(spark.createDataFrame([], pages.schema))


def run_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collection-run audit kept current by a stateful streaming aggregation over landed pages."""
    ws = Workspace.for_job(spark, "run_audit", source_dir)
    return audit_stream(spark, ws, stream_table(spark, source_dir, "gif_search_pages"))


def _over_ingested(sql: str) -> str:
    """Point a report's SQL at the tables the listing and GIF ingests produce."""
    from pawprint.plans.gifs import GIF_SEARCH_INGEST_SQL
    from pawprint.plans.listings import LISTING_INGEST_SQL

    return sql.replace("FROM listing_current", f"FROM ({LISTING_INGEST_SQL}) lc").replace(
        "FROM gif_current", f"FROM ({GIF_SEARCH_INGEST_SQL}) gc"
    )


# Expected-result SQL (DuckDB).
STREAMING_DAILY_REPORT_SQL = _over_ingested(P.DAILY_REPORT_FULL_SPAN_SQL)

RUN_AUDIT_SQL = """
WITH p AS (SELECT *,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status' WHEN body IS NULL THEN 'no_body'
         WHEN NOT json_valid(body) THEN 'bad_json'
         WHEN json_type(body, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data' END AS reason
  FROM gif_search_pages)
SELECT run_id, lower(trim(topic)) AS topic, count(*) AS pages, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_pages,
  coalesce(sum(CASE WHEN reason IS NULL THEN json_array_length(json_extract(body, '$.data')) ELSE 0 END), 0) AS items,
  coalesce(sum(CASE WHEN reason IS NULL THEN len(list_filter(
      json_transform(json_extract(body, '$.data'), '[{"trending_datetime":"VARCHAR"}]'),
      lambda x: x.trending_datetime = '0000-00-00 00:00:00')) ELSE 0 END), 0) AS zero_dates,
  max(fetched_at) AS last_fetched_at
FROM p GROUP BY 1, 2
"""
