"""Vectors in packed blocks, and a query set compared with all of them block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawprint.sources.tables import table_path

# Numbers in a packed block: a block of 64-dimensional vectors holds 8192 of them.
BLOCK_VALUES = 1 << 19
# Every so-many-th vector id is a query.
QUERY_STEP = 20
NEIGHBOURS = 20

FOUND_SCHEMA = "query_id long, vec_id long, score double"


def read_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "embeddings")).select("vec_id", "embedding")


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the vectors without null or non-finite components."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    )


def block_rows(n_dims: int) -> int:
    return max(1, BLOCK_VALUES // max(1, n_dims))


def parts(n_rows: int, n_dims: int) -> int:
    """Blocks that ``n_rows`` vectors are dealt to."""
    return max(1, -(-n_rows // block_rows(n_dims)))


def matrix(column: pd.Series, n_dims: int) -> np.ndarray:
    """Vectors as rows; a shorter vector is filled up with zeros."""
    out = np.zeros((len(column), n_dims))
    for k, vector in enumerate(column):
        out[k, : len(vector)] = vector
    return out


def unpacked(row: pd.Series, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and vectors of a packed block."""
    return np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["matrix"], "<f8").reshape(-1, n_dims)


def query_blocks(vectors: DataFrame, n_queries: int, n_dims: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """The query vectors packed into blocks; ``extra`` numeric columns are packed beside them."""

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        row = {"query_block": key[0], "ids": rows["vec_id"].to_numpy("<i8").tobytes(), "matrix": matrix(rows["vector"], n_dims).tobytes()}
        return pd.DataFrame([row | {c: rows[c].to_numpy("<f8").tobytes() for c in extra}])

    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(parts(n_queries, n_dims))).cast("int")
    schema = "query_block int, ids binary, matrix binary" + "".join(f", {c} binary" for c in extra)
    return vectors.groupBy(dealt.alias("query_block")).applyInPandas(pack, schema)


def search_blocks(
    queries: DataFrame, blocks: DataFrame, n_query_blocks: int, block_ids: list[int],
    search: Callable[[pd.Series, pd.Series], pd.DataFrame],
) -> DataFrame:
    """Run ``search`` on every pair of a query block and one of the vector blocks.

    Each pair is a group of its own, so a task holds two blocks at a time.
    """

    def one(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": np.array([], "i8"), "vec_id": np.array([], "i8"), "score": np.array([], "f8")})
        return search(left.iloc[0], right.iloc[0])

    wanted = F.array(*[F.lit(b) for b in block_ids])
    left = queries.withColumn("block", F.explode(wanted)).groupBy("query_block", "block")
    right = blocks.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))).groupBy("query_block", "block")
    return left.cogroup(right).applyInPandas(one, FOUND_SCHEMA)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties to the smaller id."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query over all blocks, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
