"""Collection runs that stop before their quota is reached, found while pages stream in.

A run has stalled on a topic when no page of it is fetched for half an hour although it still
lacks rows. Pages may land in any order, also long after their run. So every page leaves a
small row, a batch works out anew only the runs that it touches, and the newest fetch time of
all pages is the clock that tells whether a run's last page is old enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawprint.plans import gifs as G
from pawprint.schemas import GIF_PAGE
from pawprint.sinks.buckets import BucketedTable
from pawprint.sinks.files import write_snapshot, write_table
from pawprint.sinks.workspace import Workspace
from pawprint.sources.pages import normalize_topic, parse_pages
from pawprint.sources.tables import stream_table
from pawprint.streaming.ingest import run_until_exhausted

QUIET_MINUTES = 30
RUN_KEY = ("run_id", "topic")
FETCHES = "run_id long, topic string, fetched_at timestamp_ntz, quota int, rows long"
STALLS = "run_id long, topic string, stalled_at timestamp_ntz, staged_rows long, resumed_at timestamp_ntz"


def fetched_pages(pages: DataFrame, topics: DataFrame) -> DataFrame:
    """One small row per page of an active topic: when it was fetched, and the rows it adds towards the quota."""
    t = topics.where("active").select(F.col("topic").alias("_t"), F.col("rating").alias("_rating"), F.col("lang").alias("_lang"), "quota")
    known = parse_pages(pages).withColumn("topic", normalize_topic("topic")).join(t, F.col("topic") == F.col("_t"))
    good = F.col("reason").isNull() & (F.col("rating") == F.col("_rating")) & (F.col("lang") == F.col("_lang"))
    counted = G.counted_pages(known)
    return counted.select(*RUN_KEY, "fetched_at", "quota", F.when(good, F.col("staged_rows")).otherwise(0).cast("long").alias("rows"))


def quiet_times(fetches: DataFrame) -> DataFrame:
    """Times after which a run below its quota fetched nothing for long, or nothing at all so far."""
    times = fetches.groupBy(*RUN_KEY, "fetched_at").agg(F.sum("rows").alias("rows"), F.max("quota").alias("quota"))
    run = Window.partitionBy(*RUN_KEY).orderBy("fetched_at")
    placed = times.select(
        *RUN_KEY, F.col("fetched_at").alias("stalled_at"), F.sum("rows").over(run).alias("staged_rows"), "quota",
        F.lead("fetched_at").over(run).alias("resumed_at"),
    )
    long_after = F.coalesce(F.col("resumed_at") > _quiet_until(), F.lit(True))
    return placed.where((F.col("staged_rows") < F.col("quota")) & long_after).drop("quota")


def _quiet_until():
    return F.col("stalled_at") + F.expr(f"INTERVAL {QUIET_MINUTES} MINUTES")


class StallWatch:
    """Follows landed pages batch by batch; ``batch`` numbers rise, and a repeated one changes nothing."""

    def __init__(self, ws: Workspace, topics: DataFrame):
        self.ws, self.topics = ws, topics
        self.fetches = BucketedTable(ws, "run_fetches", RUN_KEY, ws.spark.createDataFrame([], FETCHES))
        self.quiet = BucketedTable(ws, "quiet_runs", RUN_KEY, ws.spark.createDataFrame([], STALLS))

    def take(self, pages: DataFrame, batch: int) -> DataFrame:
        """Take ``pages`` in and return the stalls that they reveal and no earlier batch has reported."""
        new = write_table(fetched_pages(pages, self.topics), self.ws, "landed", "run_fetches", f"batch_id={batch}")
        clock = pages.agg(F.max("fetched_at").alias("now"))
        last = self.ws.latest_version("clock", below=batch)
        if last is not None:
            clock = clock.unionByName(self.ws.read_snapshot("clock", last)).agg(F.max("now").alias("now"))
        write_snapshot(clock, self.ws, "clock", batch)
        self.fetches.update(batch, new, lambda rows: rows.unionByName(new))
        # Both tables have the same keys, so the runs of the rewritten buckets are complete here.
        touched = self.fetches.rewritten(batch)[1]
        runs = touched.join(new.select(*RUN_KEY).distinct(), list(RUN_KEY), "left_semi")
        self.quiet.update(batch, new, lambda rows: rows.join(new, list(RUN_KEY), "left_anti").unionByName(quiet_times(runs)))
        found = self.stalls(batch)
        path = self.ws.path("reports", "stalled_runs")
        if self.ws.exists(path):
            earlier = self.ws.spark.read.schema(f"{STALLS}, batch_id long").parquet(path)
            found = found.join(earlier.where(F.col("batch_id") < batch), ["run_id", "topic", "stalled_at"], "left_anti")
        return write_table(found, self.ws, "reports", "stalled_runs", f"batch_id={batch}")

    def stalls(self, batch: int | None = None) -> DataFrame:
        """All stalls after ``batch``, or after the latest one, each with the time at which the run went on."""
        batch = self.ws.latest_version("quiet_runs") if batch is None else batch
        if batch is None:
            return self.quiet.initial
        now = self.ws.read_snapshot("clock", batch).first()["now"]
        return self.quiet.read(batch).where(F.col("resumed_at").isNotNull() | (F.lit(now) > _quiet_until()))


def stalled_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs and topics that stopped below their quota, and when they went on, from both streams of search pages."""
    ws = Workspace.for_job(spark, "stalled_runs", source_dir)
    watch = StallWatch(ws, G.topic_settings(spark, source_dir))
    names = [field.name for field in GIF_PAGE]
    landed = [stream_table(spark, source_dir, name).select(*names) for name in ("gif_search_pages", "gif_late_pages")]
    run_until_exhausted(landed[0].unionByName(landed[1]), ws, "search_pages", lambda pages, epoch: watch.take(pages, epoch + 1))
    return watch.stalls()


# Expected-result SQL (DuckDB).
STALLED_RUNS_SQL = f"""
WITH pages AS (SELECT * FROM gif_search_pages UNION ALL BY NAME SELECT * FROM gif_late_pages),
counted AS (SELECT page_id, fetched_at, count(*) AS n FROM ({G.DROP_ALL_DUPLICATES_SQL.replace("gif_search_pages", "pages")}) d
  WHERE regexp_full_match(trending_raw, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND TRY_CAST(trending_raw AS TIMESTAMP) IS NOT NULL
  GROUP BY ALL),
fetches AS (SELECT p.run_id, t.topic, p.fetched_at, t.quota,
    CASE WHEN p.rating = t.rating AND p.lang = t.lang THEN coalesce(c.n, 0) ELSE 0 END AS n
  FROM pages p JOIN gif_topics t ON t.active AND lower(trim(p.topic)) = t.topic LEFT JOIN counted c ON c.page_id = p.page_id),
times AS (SELECT run_id, topic, fetched_at, max(quota) AS quota, sum(n) AS n FROM fetches GROUP BY ALL),
placed AS (SELECT *, sum(n) OVER w AS staged, lead(fetched_at) OVER w AS after FROM times WINDOW w AS (PARTITION BY run_id, topic ORDER BY fetched_at))
SELECT run_id, topic, fetched_at AS stalled_at, CAST(staged AS BIGINT) AS staged_rows, after AS resumed_at FROM placed
WHERE staged < quota AND coalesce(after, (SELECT max(fetched_at) FROM pages)) > fetched_at + INTERVAL {QUIET_MINUTES} MINUTE
"""
