"""Batch-by-batch GIF and listing ingestion that ends equal to the one-shot loads.

The keyed tables written by these streams carry ``_version``: the feed order of the
item or record each row holds. A late-arriving but older row therefore never
overrides a newer one, and the final table does not depend on how the input was cut
into batches. A batch rewrites only the key buckets that it touches. GIF pages may land in any order too (see ``plans.gif_loads``).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawprint.plans import gifs as G
from pawprint.plans import listings as L
from pawprint.plans.gif_loads import GifTables
from pawprint.schemas import GIF_COLUMNS, LISTING_COLUMNS, LISTING_KEY
from pawprint.sinks.buckets import BucketedTable
from pawprint.sinks.files import append_batch, first_batch_id, write_table
from pawprint.sinks.workspace import Workspace
from pawprint.sources.tables import read_table, stream_table

LISTING_VERSION = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("search_id", T.LongType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("animal_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("date_published", T.TimestampNTZType()),
    ]
)


AfterBatch = Callable[[Any, int], None]


def run_until_exhausted(stream: DataFrame, ws: Workspace, name: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now in micro-batches, checkpointed under the workspace."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", ws.path("checkpoints", name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class GifStream:
    """Incremental GIF search ingestion into ``ws``."""

    def __init__(self, spark: SparkSession, ws: Workspace, source_dir: str):
        self.tables = GifTables(ws, G.topic_settings(spark, source_dir), read_table(spark, source_dir, "gif_current", GIF_COLUMNS))
        self.first_batch = first_batch_id(ws, "gif_stage", lambda: G.next_batch_id(read_table(spark, source_dir, "gif_stage", ["batch_id"])))

    @property
    def keyed(self) -> BucketedTable:
        return self.tables.keyed

    def handle(self, pages: DataFrame, epoch: int) -> None:
        self.tables.load(pages, self.first_batch + epoch)

    def result(self) -> DataFrame:
        return self.tables.current().select(*GIF_COLUMNS)


class ListingStream:
    """Incremental listing ingestion into ``ws``."""

    def __init__(self, spark: SparkSession, ws: Workspace, source_dir: str):
        self.spark, self.ws = spark, ws
        initial = read_table(spark, source_dir, "listing_current", LISTING_COLUMNS)
        self.keyed = BucketedTable(ws, "listing_current", LISTING_KEY, initial.withColumn("_version", F.lit(None).cast(LISTING_VERSION)))
        self.first_batch = first_batch_id(ws, "listing_stage", lambda: L.next_batch_id(read_table(spark, source_dir, "listing_stage", ["batch_id"])))

    def handle(self, records: DataFrame, epoch: int) -> None:
        batch = self.first_batch + epoch
        ws = self.ws
        annotated = L.annotate(records).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_table(L.rejected(annotated), ws, "rejects", "records", f"batch_id={batch}")
            staged = append_batch(L.conformed(annotated), ws, "listing_stage", batch)
        finally:
            annotated.unpersist()
        self.keyed.update(batch, staged, lambda before: L.merge_records(before, staged, version=True))

    def result(self) -> DataFrame:
        return self.keyed.current().select(*LISTING_COLUMNS)


def ingest_gif_stream(spark: SparkSession, ws: Workspace, source_dir: str, landing: DataFrame | None = None, after_batch: AfterBatch | None = None) -> GifStream:
    """Take in all GIF pages that have landed; ``after_batch`` gets the job and each batch's id."""
    job = GifStream(spark, ws, source_dir)
    stream = landing if landing is not None else stream_table(spark, source_dir, "gif_search_pages")

    def handle(df: DataFrame, epoch: int) -> None:
        job.handle(df, epoch)
        if after_batch is not None:
            after_batch(job, job.first_batch + epoch)

    run_until_exhausted(stream, ws, "gif_search_pages", handle)
    return job


def ingest_listing_stream(spark: SparkSession, ws: Workspace, source_dir: str, landing: DataFrame | None = None, after_batch: AfterBatch | None = None) -> ListingStream:
    """Take in all listing records that have landed; ``after_batch`` gets the job and each batch's id."""
    job = ListingStream(spark, ws, source_dir)
    stream = landing if landing is not None else stream_table(spark, source_dir, "listing_records")

    def handle(df: DataFrame, epoch: int) -> None:
        job.handle(df, epoch)
        if after_batch is not None:
            after_batch(job, job.first_batch + epoch)

    run_until_exhausted(stream, ws, "listing_records", handle)
    return job


def incremental_gif_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """GIF search pages ingested as they land; the final keyed table equals the one-shot load's."""
    ws = Workspace.for_job(spark, "incremental_gif_ingest", source_dir)
    return ingest_gif_stream(spark, ws, source_dir).result()


def incremental_listing_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing records ingested as they land; the final keyed table equals the one-shot load's."""
    ws = Workspace.for_job(spark, "incremental_listing_ingest", source_dir)
    return ingest_listing_stream(spark, ws, source_dir).result()
