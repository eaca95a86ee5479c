"""Laws that hold whatever the input: batch-by-batch loads equal one-shot loads, replays
change nothing, results do not depend on the session time zone, approximate counts
stay within their bound, exported files have their dialect's exact bytes, and plans
keep filters at the scan and stay free of Python."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pawprint.plans import gifs as G
from pawprint.plans import listings as L
from pawprint.plans import reports as P
from pawprint.plans.gif_loads import gif_search_ingest
from pawprint.sinks.csv import read_report_csv, write_report_csv
from pawprint.sinks.workspace import Workspace
from pawprint.sources.tables import read_table, stream_folder
from pawprint.streaming.ingest import ingest_gif_stream, ingest_listing_stream
from tests.conftest import normalize


def _land(df, folder: str, parts: list) -> None:
    """Write each filter of ``df`` as its own file, in order, so a file stream sees them land one by one."""
    os.makedirs(folder)
    for i, cond in enumerate(parts):
        pq.write_table(df.where(cond).toArrow(), f"{folder}/{i:03d}.parquet")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="pawprint-case-")


def test_gif_stream_in_batches_equals_one_shot_and_replays_cleanly(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    pages = read_table(spark, source, "gif_search_pages")
    landing = f"{scratch}/landing"
    _land(pages, landing, [F.col("page_no") < 2, (F.col("page_no") >= 2) & (F.col("page_no") < 5), F.col("page_no") >= 5])
    ws = Workspace(spark, f"{scratch}/ws")
    stream = stream_folder(spark, landing, pages.schema, max_files_per_trigger=1)
    job = ingest_gif_stream(spark, ws, source, landing=stream)
    assert len(ws.versions("gif_current")) == 3
    one_shot = normalize(gif_search_ingest(spark, source).collect())
    assert normalize(job.result().collect()) == one_shot
    again = ingest_gif_stream(spark, ws, source, landing=stream_folder(spark, landing, pages.schema, max_files_per_trigger=1))
    assert normalize(again.result().collect()) == one_shot
    assert len(ws.versions("gif_current")) == 3


def test_listing_stream_in_any_order_equals_one_shot(spark, data_root, scratch):
    source = f"{data_root}/odd"
    records = read_table(spark, source, "listing_records")
    landing = f"{scratch}/landing"
    h = F.abs(F.hash("search_id", "position")) % 3
    _land(records, landing, [h == 2, h == 0, h == 1])
    ws = Workspace(spark, f"{scratch}/ws")
    job = ingest_listing_stream(spark, ws, source, landing=stream_folder(spark, landing, records.schema, max_files_per_trigger=1))
    assert normalize(job.result().collect()) == normalize(L.listing_ingest(spark, source).collect())


def test_ingest_reruns_give_the_same_table(spark, data_root):
    source = f"{data_root}/sf0.001"
    first = normalize(L.listing_ingest(spark, source).collect())
    assert normalize(L.listing_ingest(spark, source).collect()) == first
    merged = L.listing_ingest(spark, source)
    assert merged.groupBy("species", "id").count().where("count > 1").count() == 0


def test_reports_do_not_depend_on_the_session_time_zone(spark, data_root):
    source = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(normalize(P.daily_report_full_span(spark, source).collect()))
            results.append(normalize(L.parse_listing_times(spark, source).collect()))
        assert results[0] == results[2] == results[4]
        assert results[1] == results[3] == results[5]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approximate_report_within_bound(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    exact = {r.date: r for r in P.daily_report_full_span(spark, source).collect()}
    approx = {r.date: r for r in P.approx_daily_report(spark, source).collect()}
    assert set(exact) == set(approx) and len(exact) == 108
    for d, row in exact.items():
        for m in ("cat_adoption", "dog_adoption", "cat_post", "dog_post"):
            c, v = row[m], approx[d][m]
            assert abs(v - c) <= math.ceil(0.05 * c), (d, m, c, v)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approximate_distinct_gifs_within_bound(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    items = G.drop_zero_dates(spark, source).where(F.col("species").isNotNull() & F.col("gif_id").isNotNull())
    exact = {(r.species, r.day): r.n for r in items.groupBy("species", F.to_date("trending_datetime").alias("day")).agg(F.countDistinct("gif_id").alias("n")).collect()}
    approx = {(r.species, r.day): r.gifs for r in G.approx_daily_distinct_gifs(spark, source).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - c) <= math.ceil(0.05 * c) for k, c in exact.items())


def test_csv_dialects_have_exact_bytes(spark, data_root, scratch):
    report = P.build_report(spark, *P.keyed_tables(spark, f"{data_root}/sf0.001"))
    for dialect in ("iso", "us"):
        write_report_csv(report, f"{scratch}/{dialect}", dialect)
    (iso_file,) = glob.glob(f"{scratch}/iso/*.csv")
    (us_file,) = glob.glob(f"{scratch}/us/*.csv")
    iso = open(iso_file, "rb").read().decode()
    us = open(us_file, "rb").read().decode()
    assert iso.startswith("date,cat_adoption,dog_adoption,cat_post,dog_post\n2021-04-01,") and iso.endswith("\n") and "\r" not in iso
    assert us.startswith("date,cat_adoption,dog_adoption,cat_post,dog_post\r\n4/1/21,") and not us.endswith("\n")
    assert us.count("\r\n") == 8 and us.split("\r\n")[-1].startswith("4/8/21,")
    back = {d: normalize(read_report_csv(spark, f"{scratch}/{d}", d).collect()) for d in ("iso", "us")}
    assert back["iso"] == back["us"] and len(back["iso"]) == 8


def test_report_rows_equal_window_days(spark, data_root):
    source = f"{data_root}/sf0.001"
    listings, gifs = P.keyed_tables(spark, source)
    assert P.build_report(spark, listings, gifs, "2020-12-30", "2021-01-02").count() == 4
    assert P.build_report(spark, listings, gifs, "2021-04-01", "2021-04-01").count() == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_the_scan(spark, data_root):
    plan = _plan(P.daily_report_records(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(date_published), GreaterThanOrEqual(date_published" in plan
    assert "ReadSchema: struct<species:string,date_published:timestamp_ntz>" in plan


def test_slug_rules_reach_the_scan(spark, data_root):
    from pawprint.plans import staging as S

    plan = _plan(S.filter_slug_exclude(spark, f"{data_root}/sf0.001"))
    assert "StringContains(slug,cat)" in plan and "StringContains(slug,dogg)" in plan


def test_no_job_plan_runs_python(spark, data_root):
    source = f"{data_root}/sf0.001"
    jobs = [P.daily_report_records, P.daily_stats_long, G.gif_staged_items, G.page_quota, L.listing_conform, L.page_slice, G.trending_items]
    for job in jobs:
        df = job(read_table(spark, source, "trending_feed_pages")) if job is G.trending_items else job(spark, source)
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan, job.__name__


def test_arrival_lag_percentiles_are_within_rank_error(spark, data_root):
    source = f"{data_root}/odd"
    result = {r.species: r for r in L.listing_arrival_lag(spark, source, accuracy=10_000).collect()}
    records = read_table(spark, source, "listing_records").select("species", "fetched_at", "published_at").toPandas()
    from pawprint.functions.times import parse_listing_time

    parsed = read_table(spark, source, "listing_records").select(
        "species", "fetched_at", parse_listing_time("published_at").alias("t")
    ).where(F.col("t").isNotNull()).toPandas()
    assert len(records) >= len(parsed)
    parsed["lag"] = (parsed["fetched_at"] - parsed["t"]).dt.total_seconds() / 3600.0
    groups = {k: g["lag"].to_numpy() for k, g in parsed.groupby(parsed["species"].fillna("<null>"), dropna=False)}
    assert sum(r.records for r in result.values()) == len(parsed)
    for species, row in result.items():
        lags = groups["<null>" if species is None else species]
        n = len(lags)
        assert row.records == n and row.late_records == int((lags > 30 * 24).sum())
        assert abs(row.max_lag_hours - lags.max()) < 1e-6
        for q, v in ((0.5, row.median_lag_hours), (0.95, row.p95_lag_hours)):
            below, at_most = int((lags < v - 1e-9).sum()), int((lags <= v + 1e-9).sum())
            slack = n / 10_000 + 1
            assert below <= q * n + slack and at_most >= q * n - slack, (species, q)


def test_replayed_stream_batch_rewrites_the_same_output(spark, data_root, scratch):
    from pawprint.streaming.ingest import GifStream

    source = f"{data_root}/sf0.001"
    pages = read_table(spark, source, "gif_search_pages")
    ws = Workspace(spark, f"{scratch}/ws")
    job = GifStream(spark, ws, source)
    job.handle(pages.where(F.col("page_no") < 3), 0)
    job.handle(pages.where(F.col("page_no") >= 3), 1)
    first = normalize(job.result().collect())
    staged = normalize(spark.read.parquet(ws.path("stage", "gif_stage")).collect())
    job.handle(pages.where(F.col("page_no") >= 3), 1)
    assert normalize(job.result().collect()) == first
    assert normalize(spark.read.parquet(ws.path("stage", "gif_stage")).collect()) == staged
    assert first == normalize(gif_search_ingest(spark, source).collect())


def test_forecast_matches_a_brute_force_least_squares_fit(spark, data_root):
    import numpy as np

    source = f"{data_root}/odd"
    report = P.build_report(spark, *P.keyed_tables(spark, source), P.FULL_SPAN_START, P.FULL_SPAN_END, include_end_row=False)
    rows = sorted(report.collect())
    got = {(r.series, r.date): r for r in P.daily_volume_forecast(spark, source).collect()}
    assert len(got) == 4 * 14
    t = np.arange(len(rows), dtype=float)
    for series in ("cat_adoption", "dog_adoption", "cat_post", "dog_post"):
        y = np.array([r[series] for r in rows], dtype=float)
        slope, intercept = np.polyfit(t, y, 1)
        for h in range(14):
            day = (np.datetime64(P.FULL_SPAN_END) + h).astype(str)
            row = got[(series, day)]
            assert abs(row.slope - slope) < 1e-6 and abs(row.intercept - intercept) < 1e-6
            assert abs(row.forecast - max(0.0, intercept + slope * (len(rows) + h))) < 1e-6
            assert row.fit_days == len(rows)


def test_stream_restarted_after_more_files_land_equals_one_shot(spark, data_root, scratch):
    source = f"{data_root}/odd"
    records = read_table(spark, source, "listing_records")
    h = F.abs(F.hash("id", "position")) % 4
    ws = Workspace(spark, f"{scratch}/ws")
    first = f"{scratch}/landing"
    _land(records, first, [h == 0])
    ingest_listing_stream(spark, ws, source, landing=stream_folder(spark, first, records.schema, max_files_per_trigger=1))
    assert len(ws.versions("listing_current")) == 1
    for i, cond in enumerate([h == 1, h >= 2], start=1):
        pq.write_table(records.where(cond).toArrow(), f"{first}/{i:03d}.parquet")
    job = ingest_listing_stream(spark, ws, source, landing=stream_folder(spark, first, records.schema, max_files_per_trigger=1))
    assert len(ws.versions("listing_current")) == 3
    assert normalize(job.result().collect()) == normalize(L.listing_ingest(spark, source).collect())


def test_one_shot_rerun_stages_nothing_twice(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    spark.conf.set("pawprint.workspace.dir", f"{scratch}/ws")
    try:
        first = normalize(gif_search_ingest(spark, source).collect())
        ws = Workspace.for_job(spark, "gif_search_ingest", source)
        staged = normalize(spark.read.parquet(ws.path("stage", "gif_stage")).collect())
        assert normalize(gif_search_ingest(spark, source).collect()) == first
        assert normalize(spark.read.parquet(ws.path("stage", "gif_stage")).collect()) == staged
        assert len({r.batch_id for r in spark.read.parquet(ws.path("stage", "gif_stage")).select("batch_id").collect()}) == 1
    finally:
        spark.conf.unset("pawprint.workspace.dir")


def test_run_audit_state_carries_across_batches(spark, data_root, scratch):
    from pawprint.streaming.report import audit_stream, run_audit_rows

    source = f"{data_root}/sf0.001"
    pages = read_table(spark, source, "gif_search_pages")
    landing = f"{scratch}/landing"
    _land(pages, landing, [F.col("page_no") < 2, F.col("page_no") >= 2])
    ws = Workspace(spark, f"{scratch}/ws")
    got = audit_stream(spark, ws, stream_folder(spark, landing, pages.schema, max_files_per_trigger=1))
    assert normalize(got.collect()) == normalize(run_audit_rows(pages).collect())
