"""Operators against brute-force Python versions on random small inputs (nulls and
repeats included)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pawprint.operators.dedup import drop_all_duplicates, latest_per_key
from pawprint.operators.merge import upsert
from tests.conftest import normalize

RAW = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "0000-00-00 00:00:00", " a", "A"]))
PAGES = st.lists(st.lists(RAW, max_size=8), min_size=1, max_size=6)
RUNS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@RUNS
@given(pages=PAGES)
def test_keep_none_dedup_matches_brute_force(spark, pages):
    rows = [(p, [(i, f"g{p}-{i}", raw) for i, raw in enumerate(items)]) for p, items in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, items array<struct<position:int, gif_id:string, trending_raw:string>>")
    got = {r.page_id: [x.position for x in r.items] for r in drop_all_duplicates(df, "items", "trending_raw").collect()}
    want = {p: [i for i, raw in enumerate(items) if items.count(raw) == 1] for p, items in enumerate(pages)}
    assert got == want


KEYED = st.lists(
    st.tuples(st.sampled_from(["Cat", "Dog", None]), st.integers(1, 4), st.integers(1, 3), st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))),
    min_size=1,
    max_size=25,
)


def _greatest(rows):
    # Nulls compare lowest, as in Spark's struct ordering.
    return max(rows, key=lambda r: (r[2], r[3] is not None, r[3] or ""))


@RUNS
@given(rows=KEYED)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "species string, id long, batch_id long, city string")
    got = {(r.species, r.id): r.city for r in latest_per_key(df, ["species", "id"], ["batch_id", "city"], ["city"]).collect()}
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    assert got == {k: _greatest(v)[3] for k, v in groups.items()}


@RUNS
@given(target=KEYED, source=KEYED)
def test_upsert_matches_brute_force(spark, target, source):
    def one_per_key(rows):
        seen = {}
        for r in rows:
            seen[(r[0], r[1])] = r
        return list(seen.values())

    t, s = one_per_key(target), one_per_key(source)
    schema = "species string, id long, batch_id long, city string"
    got = upsert(spark.createDataFrame(t, schema), spark.createDataFrame(s, schema), ["species", "id"], ["species", "id", "batch_id", "city"])
    merged = {(r[0], r[1]): r for r in t}
    merged.update({(r[0], r[1]): r for r in s})
    assert normalize(got.collect()) == normalize(merged.values())
