"""Taking a faulty listing load back out of the keyed table while all other loads stay.

Staging keeps every load's rows, so nothing has to be landed again. A withdrawn load is
marked, not deleted: replays leave it out, and loading its records again lifts the mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.operators.merge import lost_or_changed, only_keys, upsert
from pawprint.plans import listings as L
from pawprint.plans.backfill import load_months
from pawprint.schemas import LISTING_COLUMNS, LISTING_KEY
from pawprint.sinks.files import write_snapshot
from pawprint.sinks.workspace import Workspace

FAULTY_MONTH = dt.date(2021, 6, 1)


class ListingLoads:
    """The keyed listing table of a workspace and the staged loads that it was made from.

    ``initial`` holds the rows from before the first load. Each change of the table is a new
    version; earlier ones stay readable.
    """

    def __init__(self, ws: Workspace, initial: DataFrame):
        self.ws, self.initial = ws, initial.select(*LISTING_COLUMNS)

    def withdrawn(self) -> set[int]:
        """Batch ids of the loads that don't count."""
        version = self.ws.latest_version("withdrawn_loads")
        return set() if version is None else {row["batch_id"] for row in self.ws.read_snapshot("withdrawn_loads", version).collect()}

    def _mark(self, batches: set[int]) -> None:
        marks = self.ws.spark.createDataFrame([(b,) for b in sorted(batches)], "batch_id long").coalesce(1)
        write_snapshot(marks, self.ws, "withdrawn_loads", (self.ws.latest_version("withdrawn_loads") or 0) + 1)

    def current(self) -> DataFrame:
        version = self.ws.latest_version("listing_current")
        return self.initial if version is None else self.ws.read_snapshot("listing_current", version)

    def staged(self) -> DataFrame:
        """The staged rows of all loads that count."""
        rows = self.ws.spark.read.parquet(self.ws.path("stage", "listing_stage"))
        return rows.where(~F.col("batch_id").isin(self.withdrawn()))

    def replayed(self) -> DataFrame:
        """The keyed table made anew from the initial rows and all loads that count."""
        return L.merge_records(self.initial, self.staged())

    def _touched(self, batch: int) -> DataFrame:
        """The keys that a load holds."""
        return self.ws.spark.read.parquet(self.ws.path("stage", "listing_stage", f"batch_id={batch}")).select(*LISTING_KEY).distinct()

    def _remerge(self, touched: DataFrame) -> DataFrame:
        """Merge some keys again from all loads that count; returns the table's new version."""
        before = self.current()
        latest = L.latest_records(only_keys(self.staged(), touched, LISTING_KEY))
        merged = upsert(only_keys(self.initial, touched, LISTING_KEY), latest, LISTING_KEY, LISTING_COLUMNS)
        others = only_keys(before, touched, LISTING_KEY, keep=False)
        return write_snapshot(others.unionByName(merged), self.ws, "listing_current", (self.ws.latest_version("listing_current") or 0) + 1)

    def withdraw(self, batch: int) -> DataFrame:
        """Take a load out of the table; returns the keys whose row goes or changes, with their values afterwards.

        Withdrawing a load twice changes nothing the second time.
        """
        before, touched = self.current(), self._touched(batch)
        self._mark(self.withdrawn() | {batch})
        return lost_or_changed(only_keys(before, touched, LISTING_KEY), self._remerge(touched), LISTING_KEY, LISTING_COLUMNS)

    def load_again(self, batch: int, records: DataFrame) -> DataFrame:
        """Load the records of a withdrawn load again, under its batch id; returns the table."""
        L.stage_records(self.ws, records, batch)
        self._mark(self.withdrawn() - {batch})
        return self._remerge(self._touched(batch))


def withdraw_month(spark: SparkSession, ws: Workspace, source_dir: str, month: dt.date) -> tuple[ListingLoads, int | None, DataFrame]:
    """Load all months, then withdraw one: the loads, that month's batch id if it had records, and what changed."""
    months, tables = load_months(spark, ws, source_dir)
    loads = ListingLoads(ws, tables[0])
    # The months were just loaded anew, so what an earlier run withdrew counts again.
    if loads.withdrawn():
        loads._mark(set())
    latest = ws.latest_version("listing_current") or 0
    if latest > len(months):
        write_snapshot(tables[-1], ws, "listing_current", latest + 1)
    if month not in months:
        return loads, None, lost_or_changed(tables[0].limit(0), tables[0], LISTING_KEY, LISTING_COLUMNS)
    batch = months.index(month) + 1
    return loads, batch, loads.withdraw(batch)


def withdraw_listing_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the load of June 2021 back out of the listing table and report the listings that this changes."""
    ws = Workspace.for_job(spark, "withdraw_listing_load", source_dir)
    return withdraw_month(spark, ws, source_dir, FAULTY_MONTH)[2]
