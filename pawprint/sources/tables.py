"""Stored tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Declared schemas of the landed tables; everything else is read with its stored schema.
def _declared(name: str):
    from pawprint import schemas

    return {
        "listing_records": schemas.LISTING_RECORD,
        "gif_search_pages": schemas.GIF_PAGE,
        "gif_late_pages": schemas.GIF_PAGE,
        "trending_feed_pages": schemas.TRENDING_PAGE,
        "gif_topics": schemas.GIF_TOPICS,
    }.get(name)


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored table; selecting ``columns`` here lets the scan prune the rest.

    Landed tables are read with their declared schema, so a changed or extra field in
    the landed files cannot change the plan.
    """
    declared = _declared(name)
    reader = spark.read.schema(declared) if declared is not None else spark.read
    df = reader.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream: every part file of a table kept as a folder, or its single file.

    Landed tables use their declared schema; others take the dataset's schema as it is
    now, fixed for the stream.
    """
    schema = _declared(name) or spark.read.parquet(table_path(folder, name)).schema
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream_folder(spark, table_path(folder, name), schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_folder(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file that lands in ``folder`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; counts no further than ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that scans into fewer partitions than the cluster has cores.

    Parsing page bodies is CPU work per row; a landed table in a single unsplittable
    file would otherwise run it in one task. Large inputs already scan into many
    partitions and pass through unchanged, with no shuffle. Use it only in front of a
    persisted step: filters on computed columns are otherwise pushed below the
    repartition and the work runs before it anyway.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
