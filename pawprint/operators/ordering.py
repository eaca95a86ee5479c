"""Ordering, positions and per-group slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, group: str, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total ``order`` that starts with the column ``group``.

    Rows are numbered within their group, such as a day, and the sizes of the groups before
    are added (one row per group), so no task takes more than one group.
    """
    within = df.withColumn("_within", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    sizes = df.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_size"))
    renamed = sizes.withColumnRenamed("_group", group)
    before = Window.orderBy(order[0]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = renamed.select(F.col(group).alias("_group"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return within.join(offsets, F.col(group).eqNullSafe(F.col("_group"))).select(
        (F.col("_offset") + F.col("_within")).cast("long").alias(name), *df.columns
    )


def first_rows_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle,
    so each map task forwards at most ``k`` rows per group and a hot group stays small.
    """
    col = rank or "_rank"
    out = df.withColumn(col, F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col(col) <= k)
    return out if rank else out.drop(col)
