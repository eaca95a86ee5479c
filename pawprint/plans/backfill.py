"""Listing loads month by month, each on the table the last one left, and what they changed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.operators.merge import classify_changes
from pawprint.operators.report import in_window
from pawprint.plans import listings as L
from pawprint.schemas import LISTING_COLUMNS, LISTING_KEY
from pawprint.sinks.workspace import Workspace
from pawprint.sources.tables import read_table

SPECIES = ("Cat", "Dog")
LOAD_MEASURES = ("landed_rows", "rejected_rows", "rows_before", "inserted_keys", "changed_keys", "unchanged_keys", "rows_after")


def month_of(records: DataFrame, month: dt.date) -> DataFrame:
    """The records fetched in the month that starts on ``month``; the scan skips the others."""
    return in_window(records, "fetched_at", month, (month + dt.timedelta(days=31)).replace(day=1))


def load_months(spark: SparkSession, ws: Workspace, source_dir: str) -> tuple[list[dt.date], list[DataFrame]]:
    """Load every month that has records; returns the months and the keyed table before the first and after each.

    A month's batch id is its place among the months, so a rerun rewrites the batches it finds.
    """
    records = read_table(spark, source_dir, "listing_records")
    months = sorted(r[0] for r in records.select(F.trunc("fetched_at", "month")).distinct().collect())
    tables = [read_table(spark, source_dir, "listing_current", LISTING_COLUMNS)]
    for batch, month in enumerate(months, start=1):
        tables.append(L.ingest_records(spark, ws, month_of(records, month), tables[-1], batch))
    return months, tables


def monthly_listing_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the listing table month by month and report what each load did to it."""
    ws = Workspace.for_job(spark, "monthly_listing_loads", source_dir)
    months, tables = load_months(spark, ws, source_dir)
    records = read_table(spark, source_dir, "listing_records")
    # One row for everything to count, named by the column that counts it.
    facts = [spark.createDataFrame([], "load_month date, measure string")]
    for batch, (month, before, after) in enumerate(zip(months, tables, tables[1:]), start=1):
        staged = spark.read.parquet(ws.path("stage", "listing_stage", f"batch_id={batch}"))
        changes = classify_changes(before, L.latest_records(staged), LISTING_KEY, LISTING_COLUMNS)
        change = F.when(F.col("change") == "updated", "changed").otherwise(F.col("change"))
        counted = {
            "landed_rows": month_of(records, month),
            "rejected_rows": spark.read.parquet(ws.path("rejects", "records", f"batch_id={batch}")),
            "rows_before": before,
            "rows_after": after,
        }
        facts += [rows.select(F.lit(month).alias("load_month"), F.lit(name).alias("measure")) for name, rows in counted.items()]
        facts.append(changes.select(F.lit(month).alias("load_month"), F.concat(change, F.lit("_keys")).alias("measure")))
    counts = [F.count_if(F.col("measure") == m).alias(m) for m in LOAD_MEASURES]
    return reduce(DataFrame.unionByName, facts).groupBy("load_month").agg(*counts)


def report_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each monthly load changed the adoption counts of days, to tell when a day's figures have settled."""
    months, tables = load_months(spark, Workspace.for_job(spark, "report_revisions", source_dir), source_dir)
    times = [
        t.where(F.col("species").isin(*SPECIES) & F.col("date_published").isNotNull()).select(F.lit(k).alias("load"), "species", "date_published")
        for k, t in enumerate(tables)
    ]
    day = F.to_date("date_published").alias("day")
    counts = reduce(DataFrame.unionByName, times).groupBy("load", day, "species").agg(F.countDistinct("date_published").alias("n"))
    # A count stands after its own load and before the next one.
    none = F.lit(0).cast("long")
    stands = F.array(
        F.struct(F.col("load").alias("load"), none.alias("count_before"), F.col("n").alias("count_after")),
        F.struct((F.col("load") + 1).alias("load"), F.col("n").alias("count_before"), none.alias("count_after")),
    )
    both = counts.select("day", "species", F.inline(stands)).groupBy("load", "day", "species").agg(
        F.sum("count_before").alias("count_before"), F.sum("count_after").alias("count_after")
    )
    changed = both.where(F.col("load").between(1, len(months)) & (F.col("count_before") != F.col("count_after")))
    load_month = F.get(F.array(*[F.lit(m) for m in months]).cast("array<date>"), F.col("load") - 1)
    return changed.select(load_month.alias("load_month"), "day", "species", "count_before", "count_after")
