"""Page quotas: take whole pages in order until a row quota is reached."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prior_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column | None = None,
    name: str = "prior_rows",
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the group in ``order``.

    Without ``bucket`` this is one window per group. With ``bucket`` (an expression that
    never decreases along ``order`` within a group) the prefix sum is split in two exact
    levels: bucket totals, summed over earlier buckets in a window whose rows are
    buckets, plus a window inside each bucket. A group holding a large share of all rows
    is then spread over its buckets instead of being sorted in one task.
    """
    if bucket is None:
        w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(name, F.coalesce(F.sum(value).over(w), F.lit(0)).cast("long"))
    keyed = df.withColumn("_bucket", bucket)
    totals = keyed.groupBy(*group, "_bucket").agg(F.sum(value).alias("_bucket_rows"))
    over_buckets = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*group, "_bucket", F.coalesce(F.sum("_bucket_rows").over(over_buckets), F.lit(0)).alias("_before_bucket"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = keyed.withColumn("_within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (
        within.join(carried, [*group, "_bucket"])
        .withColumn(name, (F.col("_before_bucket") + F.col("_within")).cast("long"))
        .drop("_bucket", "_within", "_before_bucket")
    )


def page_quota(
    pages: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    rows: str,
    quota: Column | str,
    offset: str | None = None,
    offset_cap: Column | str | None = None,
    carried: Column | str | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Keep pages while the rows of all earlier pages in the group stay below ``quota``.

    ``prior_rows`` sums ``rows`` over every earlier page of the group in ``order``,
    kept or not, plus ``carried`` (rows staged for the group before this input, e.g. by
    earlier stream batches). A page is kept when ``prior_rows < quota`` and, if given,
    ``offset < offset_cap``; so the last kept page may overshoot the quota. The prefix
    sum runs over page-level rows, each with its item array; ``bucket``
    splits it as in :func:`prior_totals`.
    """
    out = prior_totals(pages, group, order, rows, bucket)
    if carried is not None:
        out = out.withColumn("prior_rows", F.col("prior_rows") + F.coalesce(_c(carried), F.lit(0)).cast("long"))
    keep = F.col("prior_rows") < _c(quota)
    if offset is not None and offset_cap is not None:
        keep = keep & (F.col(offset) < _c(offset_cap))
    return out.where(keep)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
