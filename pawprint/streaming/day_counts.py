"""Daily counts of distinct event times, kept current as a keyed table changes.

A day's count is the number of distinct times at which some key has its event. For every time
the number of its keys is kept, and the day's count changes only where that number leaves or
reaches zero. What a batch changed is found in the buckets that it rewrote, before and after.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.operators.report import in_window
from pawprint.sinks.buckets import BucketedTable
from pawprint.sinks.files import write_snapshot, write_table

TIME_KEY = ("species", "event_time")


class DayCounts:
    """Distinct values of ``time`` per species and day in a window of ``table``."""

    def __init__(self, table: BucketedTable, time: str, start, end, species: Sequence[str]):
        self.table, self.time, self.window, self.species = table, time, (start, end), list(species)
        none = table.ws.spark.createDataFrame([], "species string, event_time timestamp_ntz, keys long")
        self.times = BucketedTable(table.ws, f"{table.name}_times", TIME_KEY, none)
        self.name = f"{table.name}_days"

    def _keys_at_times(self, rows: DataFrame) -> DataFrame:
        wanted = in_window(rows, self.time, *self.window).where(F.col("species").isin(self.species))
        return wanted.groupBy("species", F.col(self.time).alias("event_time")).agg(F.count("*").alias("keys"))

    def update(self, batch: int) -> DataFrame:
        """Follow the table's version ``batch`` and return the counts; doing so again gives the same."""
        ws = self.table.ws
        before, after = map(self._keys_at_times, self.table.rewritten(batch))
        moved = _summed(after.unionByName(before.withColumn("keys", -F.col("keys")))).where(F.col("keys") != 0)
        moved = write_table(moved, ws, "changes", self.times.name, f"batch_id={batch}")
        self.times.update(batch, moved, lambda rows: _summed(rows.unionByName(moved)).where(F.col("keys") > 0))
        before, after = self.times.rewritten(batch)
        days = _per_day(after, 1).unionByName(_per_day(before, -1))
        last = ws.latest_version(self.name, below=batch)
        if last is not None:
            days = days.unionByName(ws.read_snapshot(self.name, last))
        counts = days.groupBy("day", "species").agg(F.sum("n").alias("n")).where(F.col("n") > 0)
        return write_snapshot(counts.coalesce(1), ws, self.name, batch)  # a row for each day and species of the window

    def current(self) -> DataFrame:
        """``day``, ``species`` and ``n`` after the last update, or of the table's initial rows."""
        last = self.table.ws.latest_version(self.name)
        return _per_day(self._keys_at_times(self.table.initial), 1) if last is None else self.table.ws.read_snapshot(self.name, last)


def _summed(times: DataFrame) -> DataFrame:
    return times.groupBy(*TIME_KEY).agg(F.sum("keys").alias("keys"))


def _per_day(times: DataFrame, sign: int) -> DataFrame:
    return times.groupBy(F.to_date("event_time").alias("day"), "species").agg((sign * F.count("*")).alias("n"))
