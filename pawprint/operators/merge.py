"""Keyed merges (upserts) of a reduced source into a keyed table.

The source must already hold one row per key (see ``dedup.latest_per_key``). Keys compare
null-safely, so a null key part matches itself. Nothing is deleted: keys only in the target
keep their row. How the two sides are joined is Spark's choice, by their size in bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _on(keys: Sequence[str], left: str = "t", right: str = "s") -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str], version: str | None = None) -> DataFrame:
    """Insert new keys and overwrite every non-key column of matched keys, nulls included.

    ``columns`` are the output columns (keys included). With ``version`` (a column present
    on both sides) a matched key takes the source row only if its version is greater or
    the target's is null, and the winning version is kept in the output.
    """
    if version is None:
        t, s = target.select(*columns).alias("t"), source.select(*columns)
        return t.join(s.alias("s"), _on(keys), "left_anti").unionByName(s)
    keep = [*columns, version]
    t = target.select(*keep).withColumn("_in_target", F.lit(True)).alias("t")
    s = source.select(*keep).withColumn("_in_source", F.lit(True)).alias("s")
    newer = F.col("t._in_target").isNull() | F.col(f"t.{version}").isNull() | (F.col(f"s.{version}") > F.col(f"t.{version}"))
    take = F.col("s._in_source").isNotNull() & F.coalesce(newer, F.lit(False))
    return t.join(s, _on(keys), "full_outer").select(*[F.when(take, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in keep])


def classify_changes(before: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """What merging ``source`` into ``before`` does to each source key: ``inserted``, ``updated`` or ``unchanged``.

    Rows compare column by column with null equal to null.
    """
    s = source.select(*columns).alias("s")
    t = before.select(*columns).withColumn("_in_target", F.lit(True)).alias("t")
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
    change = F.when(F.col("t._in_target").isNull(), "inserted").when(differs, "updated").otherwise("unchanged")
    return s.join(t, _on(keys), "left_outer").select(*[F.col(f"s.{c}").alias(c) for c in keys], change.alias("change"))


def only_keys(rows: DataFrame, keyed: DataFrame, keys: Sequence[str], keep: bool = True) -> DataFrame:
    """The rows whose key is in ``keyed``, or the others if not ``keep``."""
    return rows.alias("t").join(keyed.alias("s"), _on(keys), "left_semi" if keep else "left_anti")


def lost_or_changed(before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The keys of ``before`` whose row is gone (``deleted``) or differs (``restored``), with their values in ``after``."""
    t = before.select(*columns).alias("t")
    s = after.select(*columns).withColumn("_in_after", F.lit(True)).alias("s")
    gone, values = F.col("s._in_after").isNull(), [c for c in columns if c not in keys]
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    change = F.when(gone, "deleted").otherwise("restored").alias("change")
    return t.join(s, _on(keys), "left_outer").where(gone | ~same).select(
        *[F.col(f"t.{c}").alias(c) for c in keys], change, *[F.col(f"s.{c}").alias(c) for c in values]
    )
