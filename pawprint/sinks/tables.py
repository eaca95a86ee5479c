"""Creating the staging and keyed tables a load writes into."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from pawprint import schemas

STAGE_LISTING = T.StructType([T.StructField("batch_id", T.LongType())] + list(schemas.LISTING_CURRENT.fields))
STAGE_GIF = T.StructType(
    [T.StructField("batch_id", T.LongType())]
    + [schemas.GIF_CURRENT[c] for c in ("species", "gif_id", "slug", "gif_url", "trending_datetime")]
)

TABLES = {
    "listing_stage": STAGE_LISTING,
    "listing_current": schemas.LISTING_CURRENT,
    "gif_stage": STAGE_GIF,
    "gif_current": schemas.GIF_CURRENT,
}


def create_tables(spark: SparkSession, folder: str, overwrite: bool = False) -> list[str]:
    """Write each staging and keyed table as an empty, typed Parquet dataset under ``folder``.

    Existing tables are kept unless ``overwrite``; returns the names of the tables written.
    Keys are not declared here: the merges enforce them and the key-violation jobs check them.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    written = []
    for name, schema in TABLES.items():
        path = f"{folder.rstrip('/')}/{name}.parquet"
        p = jvm.org.apache.hadoop.fs.Path(path)
        if not overwrite and p.getFileSystem(conf).exists(p):
            continue
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        written.append(name)
    return written
