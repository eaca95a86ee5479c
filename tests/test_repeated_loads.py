"""Loads that start from what the last one left."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pawprint.plans import backfill, gif_loads, gifs, listings, withdrawal
from pawprint.schemas import GIF_COLUMNS
from pawprint.sinks.workspace import Workspace
from pawprint.sources.tables import read_table
from tests.conftest import duck, normalize


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_pages_in_reverse_order_end_as_one_load(spark, data_root, tmp_path, folder):
    source = f"{data_root}/{folder}"
    pages = read_table(spark, source, "gif_search_pages")
    ws = Workspace(spark, str(tmp_path))
    tables = gif_loads.GifTables(ws, gifs.topic_settings(spark, source), read_table(spark, source, "gif_current"))
    for batch, part in enumerate(["page_no >= 4", "page_no BETWEEN 1 AND 3", "page_no < 1"], start=1):
        tables.load(pages.where(part), batch)
    want = normalize(duck(source).execute(gifs.GIF_SEARCH_INGEST_SQL).fetchall())
    assert normalize(tables.current().select(*GIF_COLUMNS).collect()) == want
    assert not ws.read_snapshot("gif_pages", 3).where("counted_before AND NOT counts").isEmpty()


def test_each_gif_load_is_staged_once_and_audited(spark, data_root):
    source = f"{data_root}/sf0.01"
    first = normalize(gif_loads.second_gif_load(spark, source).collect())
    ws = Workspace.for_job(spark, "second_gif_load", source)
    staged = spark.read.parquet(ws.path("stage", "gif_stage")).count()
    assert normalize(gif_loads.second_gif_load(spark, source).collect()) == first
    assert spark.read.parquet(ws.path("stage", "gif_stage")).count() == staged
    audits = spark.read.parquet(ws.path("audit", "gif_current")).orderBy("batch_id").collect()
    assert [a.batch_id for a in audits] == [1, 2]
    assert audits[1].rows_before == audits[0].rows_after and audits[1].rows_after == len(first)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_loads_and_revisions_follow_the_table_after_each_month(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    loads = backfill.monthly_listing_loads(spark, source).orderBy("load_month").collect()
    revisions = normalize(backfill.report_revisions(spark, source).collect())
    con = duck(source)
    before = {tuple(r[:2]): r for r in con.execute("SELECT species, id, * EXCLUDE (species, id) FROM listing_current").fetchall()}
    expected = []
    for load in loads:
        end = (load.load_month + dt.timedelta(days=31)).replace(day=1)
        landed = f"FROM (SELECT * FROM listing_records WHERE fetched_at < TIMESTAMP '{end}') landed"
        table = listings.LISTING_INGEST_SQL.replace("FROM listing_records", landed)
        after = {tuple(r[:2]): r for r in con.execute(f"SELECT species, id, * EXCLUDE (species, id) FROM ({table}) t").fetchall()}
        own = landed.replace("WHERE", f"WHERE fetched_at >= TIMESTAMP '{load.load_month}' AND")
        touched = set(con.execute(f"SELECT DISTINCT species, id FROM ({listings.LISTING_CONFORM_SQL.replace('FROM listing_records', own)}) c").fetchall())
        rejected = con.execute(f"SELECT count(*) FROM ({listings.LISTING_REJECTS_SQL.replace('FROM listing_records', own)}) r").fetchone()[0]
        inserted, changed = len(touched - set(before)), sum(k in before and before[k] != after[k] for k in touched)
        landed_rows = con.execute(f"SELECT count(*) {own}").fetchone()[0]
        want = (landed_rows, rejected, len(before), inserted, changed, len(touched) - inserted - changed, len(after))
        assert tuple(load)[1:] == want
        counts = [_counts(before), _counts(after)]
        for day, species in set(counts[0]) | set(counts[1]):
            n = [len(c.get((day, species), ())) for c in counts]
            if n[0] != n[1]:
                expected.append((load.load_month, day, species, *n))
        before = after
    assert len(loads) == spark.read.parquet(f"{source}/listing_records.parquet").select(F.trunc("fetched_at", "month")).distinct().count()
    assert revisions == normalize(expected)


def _counts(table):
    times = {}
    for row in table.values():
        if row[0] in ("Cat", "Dog") and row[-1] is not None:
            times.setdefault((row[-1].date(), row[0]), set()).add(row[-1])
    return times


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_withdrawn_month_leaves_the_table_of_all_others(spark, data_root, tmp_path, folder):
    source, month = f"{data_root}/{folder}", withdrawal.FAULTY_MONTH
    con = duck(source)
    others = f"FROM (SELECT * FROM listing_records WHERE date_trunc('month', fetched_at) <> DATE '{month}') landed"
    tables = [con.execute(sql).fetchall() for sql in (listings.LISTING_INGEST_SQL, listings.LISTING_INGEST_SQL.replace("FROM listing_records", others))]
    before, after = ({(r[1], r[0]): r[2:] for r in rows} for rows in tables)
    expected = [
        (*key, "restored" if key in after else "deleted", *after.get(key, (None,) * 5)) for key in before if before[key] != after.get(key)
    ]
    ws = Workspace(spark, str(tmp_path))
    for _ in range(2):
        loads, batch, changes = withdrawal.withdraw_month(spark, ws, source, month)
        assert normalize(changes.collect()) == normalize(expected) != []
        assert normalize(loads.current().collect()) == normalize(loads.replayed().collect()) == normalize(tables[1])
    assert loads.withdraw(batch).isEmpty()
    records = backfill.month_of(read_table(spark, source, "listing_records"), month)
    assert normalize(loads.load_again(batch, records).collect()) == normalize(tables[0])
    assert normalize(loads.replayed().collect()) == normalize(tables[0])
