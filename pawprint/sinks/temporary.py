"""Intermediate results on the shared file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pawprint.sinks.workspace import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back.

    This cuts the lineage: when an executor is lost, later steps read the stored rows
    again instead of repeating the work before them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/pawprint-temporary/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
