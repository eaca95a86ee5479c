"""Keyed tables in buckets, and the report that follows their changes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pawprint.operators.merge import upsert
from pawprint.plans import reports
from pawprint.sinks.buckets import BucketedTable
from pawprint.sinks.workspace import Workspace
from pawprint.sources.tables import read_table
from pawprint.streaming.ingest import GifStream, ListingStream
from pawprint.streaming.report import LiveReport
from tests.conftest import normalize

ROWS = "species string, id long, city string"


def test_a_batch_with_one_key_rewrites_one_bucket(spark, tmp_path):
    initial = spark.createDataFrame([("Cat", k, "old") for k in range(100)] + [(None, 1, "old")], ROWS)
    table = BucketedTable(Workspace(spark, str(tmp_path)), "t", ("species", "id"), initial)
    expected = [{tuple(r)[:2]: r.city for r in initial.collect()}]
    assert normalize(table.current().collect()) == normalize(initial.collect())
    for version, source in enumerate([[("Dog", 1, "new")], [("Cat", 7, None)], [(None, 1, "x")], []], start=1):
        rows = spark.createDataFrame(source, ROWS)
        table.update(version, rows, lambda before: upsert(before, rows, ["species", "id"], initial.columns))
        expected.append(expected[-1] | {r[:2]: r[2] for r in source})
    for version in range(1, 5):
        assert {tuple(r)[:2]: r.city for r in table.read(version).collect()} == expected[version]
    folders = [table._folders(version) for version in range(1, 5)]
    assert [sum(a[b] != c[b] for b in a) for a, c in zip(folders, folders[1:])] == [1, 1, 0]
    assert len({f.split("/")[2] for f in folders[3].values() if f}) == 3
    before, after = table.rewritten(2)
    assert normalize(after.exceptAll(before).collect()) == [("Cat", 7, None)]


def test_rows_may_leave_and_a_version_may_be_written_again(spark, tmp_path):
    initial = spark.createDataFrame([("Cat", k, "a") for k in range(4)], ROWS)
    table = BucketedTable(Workspace(spark, str(tmp_path)), "t", ("species", "id"), initial)
    for _ in range(2):
        table.update(1, initial, lambda before: before.where("id > 0"))
        assert table.update(2, initial, lambda before: before.where("id > 2")).count() == 1
        assert (table.current().count(), table.current(below=2).count(), table.current(below=1).count()) == (1, 3, 4)
    table.update(3, initial, lambda before: before.where("false"))
    assert table.current().count() == 0


def test_the_report_equals_a_rebuild_after_every_batch(spark, data_root, tmp_path):
    source, ws, draw = f"{data_root}/sf0.001", Workspace(spark, str(tmp_path)), random.Random(8)
    streams = {"adoption": ListingStream(spark, ws, source), "giphy": GifStream(spark, ws, source)}
    report = LiveReport(spark, streams["adoption"].keyed, streams["giphy"].keyed)

    def rebuilt():
        tables = [streams[name].keyed.current() for name in ("adoption", "giphy")]
        return normalize(reports.build_report(spark, *tables, reports.FULL_SPAN_START, reports.FULL_SPAN_END).collect())

    assert normalize(report.rows().collect()) == rebuilt()
    landed = {"adoption": read_table(spark, source, "listing_records"), "giphy": read_table(spark, source, "gif_search_pages")}
    order = {"adoption": F.col("search_id"), "giphy": F.col("page_id")}
    seen = set()
    for epoch in range(3):
        for name in draw.sample(["adoption", "giphy"], 2):
            part = landed[name].where(F.pmod(F.xxhash64(order[name]), F.lit(3)) == 2 - epoch)
            for _ in range(1 + epoch % 2):  # the second batch is replayed
                streams[name].handle(part, epoch)
                report.counts[name].update(streams[name].first_batch + epoch)
            found = normalize(report.rows().collect())
            assert found == rebuilt()
            seen.add(tuple(found))
    assert len(seen) > 3
