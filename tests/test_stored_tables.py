"""Tables kept as folders, loads that run again, and what the loads write beside their result."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from pawprint.functions.times import parse_gif_time, parse_listing_time
from pawprint.operators.conform import int_text
from pawprint.plans import listings, run
from pawprint.schemas import GIF_STAGE_COLUMNS, LISTING_COLUMNS
from pawprint.sinks.files import first_batch_id, write_snapshot
from pawprint.sinks.workspace import Workspace
from pawprint.sources.pages import parse_pages
from pawprint.streaming import ingest, report
from tests.conftest import normalize


@pytest.fixture(scope="module")
def split_tables(spark, data_root, tmp_path_factory):
    """The smallest tables, with the landed ones stored as several part files."""
    source, target = f"{data_root}/sf0.001", tmp_path_factory.mktemp("split")
    for name in ("gif_topics", "gif_stage", "gif_current", "listing_stage", "listing_current"):
        shutil.copy(f"{source}/{name}.parquet", target)
    for name in ("gif_search_pages", "listing_records"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return source, str(target)


@pytest.mark.parametrize("job", [report.run_audit, ingest.incremental_listing_ingest, report.streaming_daily_report])
def test_streams_read_tables_stored_as_folders(spark, split_tables, job):
    single, split = split_tables
    assert normalize(job(spark, split).collect()) == normalize(job(spark, single).collect())


def test_a_streams_first_batch_id_stays(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    assert first_batch_id(ws, "stage", lambda: 7) == 7
    assert first_batch_id(ws, "stage", lambda: 9) == 7


def test_writing_a_snapshot_again_leaves_the_first_readable(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    first = write_snapshot(spark.range(3), ws, "t", 1)
    second = write_snapshot(spark.range(5), ws, "t", 1)
    assert (first.count(), second.count()) == (3, 5)
    assert ws.versions("t") == [1] and ws.read_snapshot("t", 1).count() == 5


def test_load_audits_count_distinct_business_rows(spark, data_root):
    source = f"{data_root}/sf0.001"
    run.scheduled_run(spark, source)
    ws = Workspace.for_job(spark, "scheduled_run", source)
    for target, stage, columns in (("gif_current", "gif_stage", GIF_STAGE_COLUMNS), ("listing_current", "listing_stage", LISTING_COLUMNS)):
        audit = spark.read.parquet(ws.path("audit", target)).first()
        staged = spark.read.parquet(ws.path("stage", stage))
        assert (audit["target"], audit["staged_rows"]) == (target, staged.count())
        assert audit["distinct_rows"] == staged.select(*columns).distinct().count()
        assert audit["rows_after"] == audit["rows_before"] + audit["inserted_keys"]


def test_only_one_complete_json_value_is_a_usable_page(spark):
    # Page bodies made up for this test.
    good = '{"data":[{"id":"a"}]}'
    bodies = [good, f" {good}\n", f"{good} x", f"{good}{good}", f"{good},1", "{'data':[]}", '{"data":[{"id":NaN}]}', good[:-1], ""]
    pages = spark.createDataFrame([(k, 200, b) for k, b in enumerate(bodies)], "page_id long, http_status int, body string")
    found = {r.page_id: r.reason for r in parse_pages(pages).collect()}
    assert found == {0: None, 1: None} | dict.fromkeys(range(2, len(bodies)), "bad_json")


def test_values_that_end_in_a_newline_are_refused(spark):
    row = spark.range(1).select(
        parse_gif_time(F.lit("2021-04-01 09:00:00\n")), parse_listing_time(F.lit("2021-04-01T09:00:00+0000\n")), int_text(F.lit("12\n"))
    ).first()
    assert list(row) == [None, None, None]


def test_arrival_lag_does_not_depend_on_the_time_zone(spark, data_root):
    found = []
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append(normalize(listings.listing_arrival_lag(spark, f"{data_root}/sf0.001").collect()))
    assert found[0] == found[1] and found[0]
