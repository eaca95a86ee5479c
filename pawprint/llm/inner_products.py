"""Exact search for the largest inner products, pruned by vector length.

Vectors are grouped into buckets of similar length. An inner product is at most the product
of two lengths, so once a query has k results, a bucket matters only if the angle that is
still needed for its length exists: the bucket's local cosine threshold. A high threshold
leaves few values possible in a query's largest coordinates, which prunes vectors one by
one; a low one only prunes by length. What remains is verified by exact products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.inputs import stored
from pawprint.llm.vectors import (
    NEIGHBOURS, QUERY_STEP, best, matrix, parts, query_blocks, ranked, read_vectors, search_blocks, unpacked, usable,
)

# Components are rounded down to multiples of 1 / SCALE, which makes products exact integers.
SCALE = 64
# Lengths in one bucket differ by at most this factor.
LENGTH_RATIO = 1.1
# Local cosine threshold from which coordinates prune better than lengths, and how many are used.
COORDINATE_FROM = 0.8
COORDINATES = 3
# Queries whose products with a block are held at once.
QUERIES_AT_ONCE = 256


def _possible(vectors: np.ndarray, lengths: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Rows that may reach ``cosine`` with ``query``, judged by the query's largest coordinates.

    Two unit vectors with that cosine differ in a coordinate by no more than the rest of
    their lengths allows.
    """
    unit = query / np.linalg.norm(query)
    kept = np.arange(len(vectors))
    for axis in np.argsort(-np.abs(unit))[:COORDINATES]:
        room = np.sqrt(max(0.0, 1 - unit[axis] ** 2) * max(0.0, 1 - cosine**2)) + 1e-9
        kept = kept[np.abs(vectors[kept, axis] / lengths[kept] - unit[axis] * cosine) <= room] if abs(unit[axis]) <= cosine else kept
    return kept


def search_bucket(query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Up to ``k`` best vectors of one bucket for each query, leaving out those sure to score under ``least``.

    The bucket's vectors are ordered by descending length.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    query_lengths = np.linalg.norm(queries, axis=1)
    # The length that a vector must have; rounding must not prune a tie.
    needed = np.where(query_lengths > 0, least / np.where(query_lengths > 0, query_lengths, 1) * (1 - 1e-12), -np.inf)
    needed[(query_lengths == 0) & (least > 0)] = np.inf
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def keep(query: int, rows: np.ndarray, scores: np.ndarray) -> None:
        others = ids[rows] != query_ids[query]
        rows, scores = rows[others], scores[others]
        top = best(scores, ids[rows], k)
        found.append((np.full(len(top), query_ids[query]), ids[rows[top]], scores[top]))

    alive = np.flatnonzero(needed <= lengths[0])
    cosines = needed / max(lengths[0], 1e-300)
    for query in alive[cosines[alive] >= COORDINATE_FROM]:
        rows = np.arange(np.searchsorted(-lengths, -needed[query], side="right"))
        rows = rows[_possible(vectors[rows], lengths[rows], queries[query], cosines[query])]
        keep(query, rows, vectors[rows] @ queries[query])
    by_length = alive[cosines[alive] < COORDINATE_FROM]
    for at in range(0, len(by_length), QUERIES_AT_ONCE):
        some = by_length[at : at + QUERIES_AT_ONCE]
        long_enough = np.searchsorted(-lengths, -needed[some], side="right")
        products = queries[some] @ vectors[: long_enough.max()].T
        for query, n, scores in zip(some, long_enough, products):
            keep(query, np.arange(n), scores[:n])
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], t) for t in ("i8", "i8", "f8")]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def largest_products(vectors: DataFrame, k: int = NEIGHBOURS, query_step: int = QUERY_STEP) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and integer ``score`` of each query's ``k`` largest inner products.

    Queries are the vectors whose ``vec_id`` is divisible by ``query_step``; a query never
    finds itself. Ties go to the smaller ``vec_id``. Components count as
    ``floor(SCALE * x)``. Vectors that are null or hold a null or non-finite component take
    no part; a shorter vector counts as filled up with zeros. Without queries or other
    vectors the result is empty.
    """
    whole = F.transform("vector", lambda x: F.floor(x * SCALE).cast("double"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = usable(vectors).withColumn("vector", whole)
    band = F.when(length > 0, F.floor(F.log(length) / np.log(LENGTH_RATIO))).otherwise(-1_000_000)
    rows = stored(rows.withColumn("band", band.cast("int")), "whole-vectors")

    # One row per band of lengths, however many vectors there are.
    query = F.col("vec_id") % query_step == 0
    bands = rows.groupBy("band").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dims"), F.count_if(query).alias("queries"))
    sizes = sorted(bands.collect(), key=lambda b: -b["band"])
    n_dims, n_queries = max((b["dims"] for b in sizes), default=0), sum(b["queries"] for b in sizes)
    first, blocks_before = {}, 0
    for b in sizes:
        first[b["band"]] = (blocks_before, parts(b["n"], n_dims))
        blocks_before += first[b["band"]][1]

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        packed = matrix(rows["vector"], n_dims)
        order = np.argsort(-np.linalg.norm(packed, axis=1), kind="stable")
        return pd.DataFrame([{"block": key[0], "ids": rows["vec_id"].to_numpy("<i8")[order].tobytes(), "matrix": packed[order].tobytes()}])

    block = F.lit(0)
    for name, (start, n) in first.items():
        block = F.when(F.col("band") == name, start + F.pmod(F.xxhash64("vec_id"), F.lit(n))).otherwise(block)
    blocks = stored(rows.groupBy(block.cast("int").alias("block")).applyInPandas(pack, "block int, ids binary, matrix binary"), "length-buckets")

    def search(queries: pd.Series, bucket: pd.Series) -> pd.DataFrame:
        query_ids, wanted = unpacked(queries, n_dims)
        return search_bucket(query_ids, wanted, np.frombuffer(queries["least"], "<f8"), *unpacked(bucket, n_dims), k)

    def searched(queries: DataFrame, block_ids: list[int]) -> DataFrame:
        packed = query_blocks(queries, n_queries, n_dims, ("least",))
        return search_blocks(packed, blocks, parts(n_queries, n_dims), block_ids, search)

    # The longest vectors give each query a score to beat in all other buckets.
    asked = rows.where(query).select("vec_id", "vector")
    start = stored(searched(asked.withColumn("least", F.lit(float("-inf"))), [0]), "first-products")
    if blocks_before > 1:
        full = start.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("kth"), F.count("*").alias("n")).where(F.col("n") == k)
        beaten = asked.join(full, "vec_id", "left").select("vec_id", "vector", F.coalesce("kth", F.lit(float("-inf"))).alias("least"))
        start = start.union(searched(beaten, list(range(1, blocks_before))))
    return ranked(start, k).withColumn("score", F.col("score").cast("long"))


def embedding_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth stored vector with all others."""
    return largest_products(read_vectors(spark, source_dir))
