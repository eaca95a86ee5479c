"""The scheduled run: ingest both feeds, then build and export the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawprint.plans import listings as L
from pawprint.plans import reports as P
from pawprint.plans.gif_loads import load_search_pages
from pawprint.sinks.workspace import Workspace
from pawprint.sources.tables import read_table


def scheduled_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """GIF search ingest and listing ingest, then the daily report over the merged tables.

    Each load stages its batch, quarantines rejects, writes its audit and a new
    snapshot; the report is exported as CSV. Batch ids come from the staging tables as
    given, so running again after a stop rewrites the same batches and snapshots.
    """
    ws = Workspace.for_job(spark, "scheduled_run", source_dir)
    gifs = load_search_pages(spark, ws, source_dir)
    listing_batch = L.next_batch_id(read_table(spark, source_dir, "listing_stage", ["batch_id"]))
    listings = L.ingest_records(
        spark, ws, read_table(spark, source_dir, "listing_records"), read_table(spark, source_dir, "listing_current"), listing_batch
    )
    report = P.build_report(spark, listings, gifs)
    return P.export_report(spark, report, ws.path("reports", "daily_report"))


def _scheduled_run_sql() -> str:
    from pawprint.plans.gifs import GIF_SEARCH_INGEST_SQL
    from pawprint.plans.listings import LISTING_INGEST_SQL

    return P.DAILY_REPORT_SQL.replace("FROM listing_current", f"FROM ({LISTING_INGEST_SQL}) lc").replace(
        "FROM gif_current", f"FROM ({GIF_SEARCH_INGEST_SQL}) gc"
    )


# Expected-result SQL (DuckDB): the daily report over the tables the two ingests produce.
SCHEDULED_RUN_SQL = _scheduled_run_sql()
