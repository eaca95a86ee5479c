"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.sinks.temporary import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of ``links`` but the roots.

    ``links`` has two columns of ids. Each pass ties every node's larger neighbours to its
    least neighbour, then does the same among the smaller ones, until all nodes of a
    component hang on its least node. The number of passes grows with the logarithm of the
    longest chain; each pass is stored.
    """
    one, other = links.columns
    ties = links.where(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("node"), F.least(one, other).alias("root")
    )
    ties = stored(ties.distinct(), "ties")
    before = None
    while True:
        state = ties.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return ties
        before = state
        both = ties.union(ties.select("root", "node")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("root"))
        larger = both.where(F.col("next") > F.col("node")).join(least, "node").select(F.col("next").alias("node"), "root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("tie")
        ).select("tie.*")
        ties = stored(smaller.where(F.col("node") != F.col("root")).distinct(), "ties")
