"""Deduplication and key checks.

Keyed reductions use ``max(struct(order..., values...))`` per key instead of a window:
it is a hash aggregate with a map-side partial step, so a key that holds a third of
all rows is reduced inside each map task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Identical rows over ``columns`` collapse to one; nulls are equal for distinctness."""
    return df.select(*columns).distinct()


def drop_all_duplicates(df: DataFrame, items: str, field: str) -> DataFrame:
    """Drop **every** element of the array column ``items`` whose ``field`` occurs more than
    once in that array (keep none), row by row.

    Each array is sorted once on ``field`` (stored as its own column so it is computed
    once), and every element is compared with its two neighbours: ``n log n`` per row and
    no shuffle. Null values of ``field`` are equal to each other. The result is in the
    elements' own order when their first field is their position.
    """
    tmp = f"_{items}_sorted"
    keyed = df.withColumn(tmp, F.array_sort(F.transform(F.col(items), lambda x: F.struct(x[field].alias("k"), x.alias("v")))))
    sorted_ = F.col(tmp)
    last = F.size(sorted_) - 1

    def repeated(x: Column, i: Column) -> Column:
        before = (i > 0) & F.get(sorted_, i - 1)["k"].eqNullSafe(x["k"])
        after = (i < last) & F.get(sorted_, i + 1)["k"].eqNullSafe(x["k"])
        return before | after

    marked = F.transform(sorted_, lambda x, i: F.struct(x["v"].alias("v"), repeated(x, i).alias("dup")))
    kept = F.array_sort(F.transform(F.filter(marked, lambda y: ~y["dup"]), lambda y: y["v"]))
    return keyed.withColumn(items, kept).drop(tmp)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    keep_order: bool = False,
) -> DataFrame:
    """One row per key: the row greatest by ``order``, ties broken by the greatest ``values``.

    Comparison is field by field with nulls lowest. With ``keep_order`` the winning
    ``order`` fields are returned as a struct column ``_version``.
    """
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)] + [F.col(c).alias(c) for c in values]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    out = [F.col(k) for k in keys] + [F.col(f"_best.{c}").alias(c) for c in values]
    if keep_order:
        out.append(F.struct(*[F.col(f"_best.o{i}").alias(c) for i, c in enumerate(order)]).alias("_version"))
    return best.select(*out)


def key_violations(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Keys a keyed merge cannot take as they are.

    Over the distinct rows of ``columns``: kind ``conflict`` for each key (``id_column``
    not null) with two or more distinct rows, and kind ``null_key`` for each value of the
    other key columns that has rows with a null ``id_column``; ``versions`` counts the
    distinct rows. Keys with one version give no row.
    """
    versions = distinct_rows(df, columns).groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"))
    kind = F.when(F.col(id_column).isNull(), F.lit("null_key")).otherwise(F.lit("conflict"))
    return versions.where(F.col(id_column).isNull() | (F.col("versions") > 1)).select(
        kind.alias("kind"), *keys, "versions"
    )


class KeyViolationError(ValueError):
    """A strict merge found null keys or keys with several versions."""


def require_unique_keys(df: DataFrame, keys: Sequence[str], id_column: str, columns: Sequence[str]) -> None:
    """Raise :class:`KeyViolationError` when :func:`key_violations` finds any row."""
    bad = key_violations(df, keys, id_column, columns).limit(5).collect()
    if bad:
        raise KeyViolationError(f"source keys cannot be merged as they are, e.g. {bad}")
