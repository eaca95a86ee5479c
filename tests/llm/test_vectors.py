"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from pawprint.llm import inner_products, neighbours, vectors


@pytest.fixture(scope="module", params=["varied", "one length"])
def table(spark, request):
    """Made-up vectors with copies, a zero vector and some that take no part."""
    draw = np.random.default_rng(6)
    rows = draw.standard_normal((700, 16)) * np.exp(draw.standard_normal((700, 1)))
    if request.param == "one length":
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[100:160] = rows[100]
    rows[40] = 0
    data = [(k, [float(x) for x in row], "x") for k, row in enumerate(rows)]
    odd = [(2000, None, "x"), (2020, [1.0, None], "x"), (2040, [float("nan")] * 16, "x"), (2060, [float("inf")] * 16, "x")]
    return spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, score string"), rows


def expected(rows: np.ndarray, k: int = 20) -> dict[int, list[int]]:
    out = {}
    for query in range(0, len(rows), 20):
        scores = (rows * rows[query]).sum(1)
        scores[query] = -np.inf
        out[query] = np.lexsort((np.arange(len(rows)), -scores))[:k].tolist()
    return out


def found(df) -> dict[int, list[int]]:
    out: dict[int, list[int]] = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_largest_products_are_exact(table, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 16 * 150)
    df, rows = table
    assert found(inner_products.largest_products(df)) == expected(np.floor(64 * rows))


def test_neighbours_reach_the_recall(table, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 16 * 300)
    df, rows = table
    got, want = found(neighbours.nearest_neighbours(df)), expected(rows)
    del want[40]
    assert got.keys() == want.keys()
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.9


def test_tables_without_usable_vectors_give_nothing(table):
    df = table[0].where("vec_id >= 2000")
    assert inner_products.largest_products(df).count() == 0
    assert neighbours.nearest_neighbours(df).count() == 0
