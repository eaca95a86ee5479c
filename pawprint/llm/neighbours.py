"""Approximate nearest neighbours from a kd-tree over a few random projections.

Projecting on m Gaussian directions turns a distance d into a random one whose square, over
d squared, follows a chi-square law with m degrees of freedom. Vectors near a query in the
projection are verified leaf by leaf. The search stops once a vector closer than the k-th
found so far would, by that law, almost surely have come up already.

A largest inner product is a smallest distance after one more component is added that
brings every vector to the same length.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.inputs import stored
from pawprint.llm.vectors import (
    NEIGHBOURS, QUERY_STEP, best, matrix, parts, query_blocks, ranked, read_vectors, search_blocks, unpacked, usable,
)

# Projected dimensions; even, so that the chi-square law has a short closed form.
PROJECTIONS = 8
LEAF_ROWS = 64
# A closer vector may be missed with at most this probability.
MISSED = 0.02
SEED = 7


def directions(n_dims: int) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((n_dims + 1, PROJECTIONS))


def beyond(x: np.ndarray | float) -> np.ndarray | float:
    """The probability that a chi-square value with PROJECTIONS degrees of freedom exceeds ``x``."""
    half = np.minimum(np.asarray(x) / 2, 700)
    return np.exp(-half) * sum(half**i / factorial(i) for i in range(PROJECTIONS // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of the leaves of a kd-tree: the widest axis is halved at its median."""
    waiting, leaves = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        own = points[rows]
        axis = int(np.argmax(np.ptp(own, axis=0)))
        order = np.argpartition(own[:, axis], len(rows) // 2)
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def search_tree(query: np.ndarray, projected: np.ndarray, own_id: int, ids: np.ndarray, vectors: np.ndarray, tree: tuple, longest: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` best vectors found for one query."""
    lows, highs, starts, ends = tree
    away = np.square(np.maximum(0, np.maximum(lows - projected, projected - highs))).sum(1)
    order = np.argsort(away)
    length = query @ query + longest**2
    rows, scores = np.array([], np.int64), np.array([])
    at, step = 0, 4
    while at < len(order):
        new = np.concatenate([np.arange(starts[leaf], ends[leaf]) for leaf in order[at : at + step]])
        new = new[ids[new] != own_id]
        # Summed row by row, so that equal vectors get equal scores.
        rows, scores = np.concatenate([rows, new]), np.concatenate([scores, (vectors[new] * query).sum(1)])
        top = best(scores, ids[rows], k)
        rows, scores = rows[top], scores[top]
        at, step = at + step, 2 * step
        if at < len(order) and len(rows) == k:
            kth = max(length - 2 * scores[-1], 1e-12)
            if beyond(away[order[at]] / kth) <= MISSED:
                break
    return ids[rows], scores


def nearest_neighbours(vectors: DataFrame, k: int = NEIGHBOURS, query_step: int = QUERY_STEP) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (inner product) of each query's ``k`` nearest found.

    Queries are the vectors whose ``vec_id`` is divisible by ``query_step``; a query never
    finds itself. Ties go to the smaller ``vec_id``. Vectors that are null, zero, or hold a
    null or non-finite component take no part; a shorter vector counts as filled up with
    zeros. Without queries or other vectors the result is empty.
    """
    rows = usable(vectors).where(F.exists("vector", lambda x: x != 0))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    query = F.col("vec_id") % query_step == 0
    about = rows.agg(F.count("*"), F.count_if(query), F.max(F.size("vector")), F.max(length)).first()
    n_rows, n_queries, n_dims, longest = about[0], about[1], about[2] or 0, about[3] or 0.0
    n_blocks = parts(n_rows, n_dims)

    def index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        packed = matrix(rows["vector"], n_dims)
        added = np.sqrt(np.maximum(0, longest**2 - np.square(packed).sum(1)))
        points = np.column_stack([packed, added]) @ directions(n_dims)
        leaves = kd_leaves(points)
        order = np.concatenate(leaves)
        ends = np.cumsum([len(leaf) for leaf in leaves])
        boxes = np.stack([[points[leaf].min(0), points[leaf].max(0)] for leaf in leaves])
        return pd.DataFrame([{
            "block": key[0], "ids": rows["vec_id"].to_numpy("<i8")[order].tobytes(), "matrix": packed[order].tobytes(),
            "boxes": boxes.tobytes(), "ends": ends.astype("<i8").tobytes(),
        }])

    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    blocks = stored(rows.groupBy(dealt.alias("block")).applyInPandas(index, "block int, ids binary, matrix binary, boxes binary, ends binary"), "projection-trees")

    def search(queries: pd.Series, block: pd.Series) -> pd.DataFrame:
        query_ids, wanted = unpacked(queries, n_dims)
        ids, vectors = unpacked(block, n_dims)
        boxes = np.frombuffer(block["boxes"], "<f8").reshape(-1, 2, PROJECTIONS)
        ends = np.frombuffer(block["ends"], "<i8")
        tree = boxes[:, 0], boxes[:, 1], np.concatenate(([0], ends[:-1])), ends
        # Queries get 0 as the added component.
        projected = wanted @ directions(n_dims)[:-1]
        found = [search_tree(q, p, i, ids, vectors, tree, longest, k) for q, p, i in zip(wanted, projected, query_ids)]
        return pd.DataFrame({
            "query_id": np.repeat(query_ids, [len(i) for i, _ in found]),
            "vec_id": np.concatenate([i for i, _ in found]), "score": np.concatenate([s for _, s in found]),
        })

    queries = query_blocks(rows.where(query), n_queries, n_dims)
    return ranked(search_blocks(queries, blocks, parts(n_queries, n_dims), list(range(n_blocks)), search), k)


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest neighbours found for every twentieth stored vector."""
    return nearest_neighbours(read_vectors(spark, source_dir))
