"""Writers for staged batches, snapshots and quarantines, all idempotent per batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.sinks.workspace import Workspace


def append_batch(df: DataFrame, ws: Workspace, table: str, batch_id: int) -> DataFrame:
    """Stage ``df`` as batch ``batch_id`` of ``table`` and return the staged rows as read back.

    Appends match columns by name. The batch folder is replaced whole, so rerunning or
    replaying a batch rewrites the same rows instead of staging them twice. Reading the
    batch back cuts the lineage: later steps start from stored rows.
    """
    path = ws.path("stage", table, f"batch_id={batch_id}")
    df.write.mode("overwrite").parquet(path)
    return ws.spark.read.parquet(path).withColumn("batch_id", F.lit(batch_id).cast("long"))


def write_snapshot(df: DataFrame, ws: Workspace, table: str, version: int) -> DataFrame:
    """Write ``df`` as snapshot ``version`` of ``table`` and return it as read back.

    Earlier snapshots, and earlier writes of this one, are left as they are, so readers of the previous version are
    unaffected; a snapshot only counts once Spark has committed it.
    """
    path = ws.new_snapshot_path(table, version)
    df.write.parquet(path)
    return ws.spark.read.parquet(path)


def write_table(df: DataFrame, ws: Workspace, *parts: str) -> DataFrame:
    """Replace a derived table (quarantine, audit) under the workspace and return it read back."""
    path = ws.path(*parts)
    df.write.mode("overwrite").parquet(path)
    return ws.spark.read.parquet(path)


def first_batch_id(ws: Workspace, table: str, next_id: Callable[[], int]) -> int:
    """The id of a stream's first batch, decided when the stream first starts.

    Staging may grow afterwards; a replayed batch must still get the id it had.
    """
    path = ws.path("first_batch", table)
    if not ws.committed(path):
        ws.spark.range(1).select(F.lit(next_id()).cast("long").alias("batch_id")).write.mode("overwrite").parquet(path)
    return ws.spark.read.parquet(path).first()["batch_id"]
