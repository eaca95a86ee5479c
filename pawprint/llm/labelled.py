"""Which labelled rows a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS_PER_LABEL = 64


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: crc32 of its id as text leaves 2 when divided by 4."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def sample(labels: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """Up to ``rows_per_label`` rows of each label that may be learned from, the same ones each time."""
    known = labels.select("doc_id", label).where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    # The first rows of each part hold the first rows of all, so no task takes a whole label.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS_PER_LABEL))
    for group in ([label, part], [label]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        known = known.withColumn("place", place).where(F.col("place") <= rows_per_label).drop("place")
    return known
