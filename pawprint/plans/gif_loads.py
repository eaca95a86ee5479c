"""GIF search loads that build on each other, whatever order their pages land in.

A quota counts a run's pages in page order. A page that lands late therefore takes its
place before pages loaded earlier, and may push some of them out of the quota. For that,
every load leaves three tables beside its quarantine: the staged items, the keyed table
(each row with the order of the item it holds), and the pages with their row counts and
whether they count. The last is one small row per page, so a load finds what it pushes out
without reading any earlier page again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawprint.operators.quota import prior_totals
from pawprint.plans import gifs as G
from pawprint.plans.staging import merge_audit
from pawprint.schemas import GIF_COLUMNS, GIF_KEY, GIF_STAGE_COLUMNS
from pawprint.sinks.buckets import BucketedTable
from pawprint.sinks.files import append_batch, write_snapshot, write_table
from pawprint.sinks.workspace import Workspace
from pawprint.sources.pages import page_rejects, parse_pages
from pawprint.sources.tables import read_table, spread

GIF_VERSION = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)
PAGE = ["batch_id", "page_id"]
PAGE_ORDER = ["page_no", "page_id", "batch_id"]


class GifTables:
    """Lasting GIF tables in a workspace; ``initial`` is the keyed table before the first load."""

    def __init__(self, ws: Workspace, topics: DataFrame, initial: DataFrame):
        self.ws, self.topics = ws, topics
        self.initial = initial.select(*GIF_COLUMNS, F.lit(None).cast(GIF_VERSION).alias("_version"))
        self.keyed = BucketedTable(ws, "gif_current", GIF_KEY, self.initial)

    def current(self, below: int | None = None) -> DataFrame:
        """The keyed table that the latest load left, or the latest one before batch ``below``."""
        return self.keyed.current(below)

    def load(self, pages: DataFrame, batch: int) -> DataFrame:
        """Take ``pages`` in as batch ``batch`` and return the new keyed table.

        Only what earlier batches left is read, so loading a batch again rewrites the same rows.
        """
        parsed = parse_pages(spread(pages)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_table(page_rejects(parsed, "search"), self.ws, "rejects", "pages", f"batch_id={batch}")
            usable = G.with_topic_settings(parsed.where(F.col("reason").isNull()).drop("reason"), self.topics, active_only=True)
            clean = G.counted_pages(usable).withColumn("batch_id", F.lit(batch).cast("long"))
            counted = self._count_pages(clean, batch)
            kept = G.up_to_quota(clean, counted.where("counts"), PAGE_ORDER)
            items = G.checked_items(kept).persist(StorageLevel.MEMORY_AND_DISK)
            staged, rejected = G.staged_and_rejected(items)
            write_table(rejected, self.ws, "rejects", "items", f"batch_id={batch}")
            staged = append_batch(staged, self.ws, "gif_stage", batch)
            items.unpersist()
        finally:
            parsed.unpersist()
        return self._merge(staged, counted, batch)

    def _count_pages(self, clean: DataFrame, batch: int) -> DataFrame:
        """Every page so far: whether it ``counts`` towards its quota now, and whether it did before this batch."""
        pages = clean.select(
            "page_id", "run_id", "topic", "page_no", "request_offset", "quota", "offset_cap",
            "staged_rows", "batch_id", F.lit(False).alias("counted_before"),
        )
        last = self.ws.latest_version("gif_pages", below=batch)
        if last is not None:
            earlier = self.ws.read_snapshot("gif_pages", last)
            pages = pages.unionByName(earlier.drop("counted_before").withColumnRenamed("counts", "counted_before"))
        bucket = F.floor(F.col("page_no") / G.QUOTA_BUCKET_PAGES)
        placed = prior_totals(pages, ["run_id", "topic"], PAGE_ORDER, "staged_rows", bucket)
        counts = (F.col("prior_rows") < F.col("quota")) & (F.col("request_offset") < F.col("offset_cap"))
        return write_snapshot(placed.withColumn("counts", F.coalesce(counts, F.lit(False))).drop("prior_rows"), self.ws, "gif_pages", batch)

    def _merge(self, staged: DataFrame, pages: DataFrame, batch: int) -> DataFrame:
        """Write the keyed table with the staged items, and without items of pages that no longer count.

        A key that such a page touched starts again from its initial row and the items that still count.
        """
        pushed_out = pages.where(F.col("counted_before") & ~F.col("counts")).select(*PAGE)
        if pushed_out.isEmpty():
            return self.keyed.update(batch, staged, lambda before: G.merge_items(before, staged, version=True))
        stage = self.ws.spark.read.parquet(self.ws.path("stage", "gif_stage")).withColumn("batch_id", F.col("batch_id").cast("long"))
        earlier = stage.where(F.col("batch_id") < batch)
        touched = earlier.join(pushed_out, PAGE, "left_semi").select(*GIF_KEY).distinct()
        still = earlier.join(touched, list(GIF_KEY), "left_semi").join(pages.where("counts").select(*PAGE), PAGE, "left_semi")
        start = self.initial.join(touched, list(GIF_KEY), "left_semi")

        def merge(before: DataFrame) -> DataFrame:
            base = before.join(touched, list(GIF_KEY), "left_anti").unionByName(start)
            return G.merge_items(base, staged.unionByName(still), version=True)

        return self.keyed.update(batch, staged.select(*GIF_KEY).unionByName(touched), merge)

    def audit(self, batch: int) -> DataFrame:
        """Write and return one row on what a load did; ``removed_keys`` had no item left that counts."""
        before, after = self.current(below=batch), self.keyed.read(batch)
        staged = self.ws.spark.read.parquet(self.ws.path("stage", "gif_stage", f"batch_id={batch}"))
        merged = merge_audit("gif_current", before, staged, GIF_STAGE_COLUMNS, "gif_id", GIF_KEY)
        removed = before.join(after, list(GIF_KEY), "left_anti").agg(F.count("*").alias("removed_keys")).withColumn("target", F.lit("gif_current"))
        audit = merged.join(removed, "target").withColumn("rows_after", F.col("rows_after") - F.col("removed_keys"))
        return write_table(audit, self.ws, "audit", "gif_current", f"batch_id={batch}")


def load_search_pages(spark: SparkSession, ws: Workspace, source_dir: str) -> DataFrame:
    """Load the landed search pages into the keyed GIF table, as the batch after those already staged."""
    tables = GifTables(ws, G.topic_settings(spark, source_dir), read_table(spark, source_dir, "gif_current", GIF_COLUMNS))
    batch = G.next_batch_id(read_table(spark, source_dir, "gif_stage", ["batch_id"]))
    merged = tables.load(read_table(spark, source_dir, "gif_search_pages"), batch)
    tables.audit(batch)
    return merged.select(*GIF_COLUMNS)


def gif_search_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed search pages into the keyed GIF table, with quarantine, staging, snapshot and audit.

    Steps: parse bodies with the declared schema; quarantine unusable pages; keep pages
    of active topics; clean items per page; take pages by quota; quarantine invalid
    items; stage the rest under a new batch id; merge the batch into ``gif_current``
    (latest item per key wins) as a new version. A rerun over the same pages reuses the
    batch id and rewrites the same batch and version.
    """
    return load_search_pages(spark, Workspace.for_job(spark, "gif_search_ingest", source_dir), source_dir)


def second_gif_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed GIF table after a load of the search pages and a second one of pages that landed late.

    It equals one load over the pages of both tables. Of two pages with one id, the late one is the later.
    """
    ws = Workspace.for_job(spark, "second_gif_load", source_dir)
    tables = GifTables(ws, G.topic_settings(spark, source_dir), read_table(spark, source_dir, "gif_current", GIF_COLUMNS))
    for batch, landed in enumerate(("gif_search_pages", "gif_late_pages"), start=1):
        tables.load(read_table(spark, source_dir, landed), batch)
        tables.audit(batch)
    return tables.current().select(*GIF_COLUMNS)


# Expected-result SQL (DuckDB): one load over both tables, with page ids that keep the order of equal ones.
SECOND_GIF_LOAD_SQL = G.GIF_SEARCH_INGEST_SQL.replace(
    "FROM gif_search_pages",
    """FROM (SELECT * REPLACE (2 * page_id AS page_id) FROM gif_search_pages
  UNION ALL BY NAME SELECT * REPLACE (2 * page_id + 1 AS page_id) FROM gif_late_pages) both_tables""",
)
