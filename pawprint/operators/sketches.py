"""Distinct counts over spans of days from one stored sketch per group and day.

The sketches are HyperLogLog, so those of several days combine into the sketch of all their
values, and a value seen on several days counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Logarithm of a sketch's registers: 2**13 of them keep the standard error near 1.2 %.
REGISTERS = 13


def daily_sketches(rows: DataFrame, groups: Sequence[str], day: str, value: str) -> DataFrame:
    """One row per group and day with the sketch of its distinct values; null values don't count."""
    return rows.groupBy(*groups, day).agg(F.hll_sketch_agg(value, REGISTERS).alias("sketch"))


def distinct_in_spans(sketches: DataFrame, groups: Sequence[str], day: str, spans: Sequence[int], name: str) -> DataFrame:
    """For each stored day and span, the estimated distinct values of that day and the days before it.

    A span of 7 takes in the day and the six calendar days before. Each sketch is sent to
    the later days that it counts for, so the work is the number of days times the longest span.
    """
    span = F.explode(F.array(*map(F.lit, spans))).alias("span_days")
    sent = sketches.select(*groups, F.col(day).alias("_from"), "sketch", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("_later"))
    sent = sent.withColumn(day, F.date_add("_from", F.col("_later"))).drop("_from")
    # Days without a sketch of their own have no row.
    wanted = sent.join(sketches.select(*groups, day), [*groups, day], "left_semi")
    within = wanted.select("*", span).where(F.col("_later") < F.col("span_days"))
    return within.groupBy(*groups, day, "span_days").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(name))
