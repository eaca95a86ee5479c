"""Merges of the staging tables into the keyed tables, and the checks around them.

Staging tables are append-only: every load adds a batch and nothing is ever removed,
so the same row can be staged many times and one key can have several versions. A
merge reduces the source to one version per key (latest batch wins, then the greatest
row), upserts it into the keyed table and writes the result as a new snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.functions.text import slug_any, slug_exclude
from pawprint.operators.dedup import distinct_rows, key_violations, latest_per_key, require_unique_keys
from pawprint.operators.merge import classify_changes, upsert
from pawprint.schemas import GIF_COLUMNS, GIF_KEY, GIF_STAGE_COLUMNS, GIF_VALUES, LISTING_COLUMNS, LISTING_KEY, LISTING_VALUES
from pawprint.sinks.files import write_snapshot
from pawprint.sinks.workspace import Workspace
from pawprint.sources.tables import read_table

GIF_SLUG_COLUMNS = ("gif_id", "gif_url", "slug", "trending_datetime")


def _listing_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "listing_stage")


def _gif_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "gif_stage")


def listing_source(stage: DataFrame, on_conflict: str = "latest") -> DataFrame:
    """One version per (species, id) of staged listings: greatest batch, then greatest row.

    ``on_conflict="fail"`` refuses staging with null ids or several versions of a key
    (what a table with a primary key refuses), raising ``KeyViolationError``.
    """
    if on_conflict == "fail":
        require_unique_keys(stage, LISTING_KEY, "id", LISTING_COLUMNS)
    keyed = stage.where(F.col("id").isNotNull())
    return latest_per_key(keyed, LISTING_KEY, ("batch_id", *LISTING_VALUES), LISTING_VALUES).select(*LISTING_COLUMNS)


def gif_source(stage: DataFrame, on_conflict: str = "latest") -> DataFrame:
    """One version per (species, gif_id) of staged GIFs: greatest batch, then greatest row.

    ``on_conflict="fail"`` refuses null ids or several versions of a key.
    """
    if on_conflict == "fail":
        require_unique_keys(stage, GIF_KEY, "gif_id", GIF_STAGE_COLUMNS)
    keyed = stage.where(F.col("gif_id").isNotNull())
    return latest_per_key(keyed, GIF_KEY, ("batch_id", *GIF_VALUES), GIF_VALUES).select(*GIF_COLUMNS)


def _snapshot_version(stage: DataFrame) -> int:
    """Snapshots of a stage merge are numbered by the newest batch they include."""
    top = stage.agg(F.max("batch_id")).first()[0]
    return int(top) if top is not None else 0


def distinct_stage_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged listing rows with exact repeats removed, batch ignored."""
    return distinct_rows(_listing_stage(spark, source_dir), LISTING_COLUMNS)


def listing_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null ids and (species, id) keys with several distinct staged versions."""
    return key_violations(_listing_stage(spark, source_dir), LISTING_KEY, "id", LISTING_COLUMNS)


def gif_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null GIF ids and (species, gif_id) keys with several distinct staged versions."""
    return key_violations(_gif_stage(spark, source_dir), GIF_KEY, "gif_id", GIF_STAGE_COLUMNS)


def merge_listing_stage(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(before, source, merged)`` of merging all listing staging into ``listing_current`` (lazy)."""
    before = read_table(spark, source_dir, "listing_current", LISTING_COLUMNS)
    stage = _listing_stage(spark, source_dir)
    source = listing_source(stage)
    return before, source, upsert(before, source, LISTING_KEY, LISTING_COLUMNS)


def merge_gif_stage(spark: SparkSession, source_dir: str, stage_filter=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(before, source, merged)`` of merging GIF staging (optionally filtered) into ``gif_current``."""
    before = read_table(spark, source_dir, "gif_current", GIF_COLUMNS)
    stage = _gif_stage(spark, source_dir)
    if stage_filter is not None:
        stage = stage.where(stage_filter)
    source = gif_source(stage)
    return before, source, upsert(before, source, GIF_KEY, GIF_COLUMNS)


def upsert_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge listing staging into the keyed listing table, written as a new snapshot."""
    _, _, merged = merge_listing_stage(spark, source_dir)
    ws = Workspace.for_job(spark, "upsert_listings", source_dir)
    return write_snapshot(merged, ws, "listing_current", _snapshot_version(_listing_stage(spark, source_dir)))


def upsert_gifs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge GIF staging into the keyed GIF table, written as a new snapshot."""
    _, _, merged = merge_gif_stage(spark, source_dir)
    ws = Workspace.for_job(spark, "upsert_gifs", source_dir)
    return write_snapshot(merged, ws, "gif_current", _snapshot_version(_gif_stage(spark, source_dir)))


def upsert_filtered_trending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert only staged GIFs whose slug passes the cat-or-dog rule; other keyed rows stay."""
    _, _, merged = merge_gif_stage(spark, source_dir, slug_exclude("slug"))
    ws = Workspace.for_job(spark, "upsert_filtered_trending", source_dir)
    return write_snapshot(merged, ws, "gif_current", _snapshot_version(_gif_stage(spark, source_dir)))


def replay_listing_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the keyed listing table from staging alone.

    Replaying the batches in order onto an empty table leaves each key with its row
    from the highest batch that holds it, so the replay is one keyed reduction over all
    of staging rather than a loop over batches.
    """
    stage = _listing_stage(spark, source_dir)
    ws = Workspace.for_job(spark, "replay_listing_stage", source_dir)
    return write_snapshot(listing_source(stage), ws, "listing_current", _snapshot_version(stage))


def replay_gif_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the keyed GIF table from staging alone (see :func:`replay_listing_stage`)."""
    stage = _gif_stage(spark, source_dir)
    ws = Workspace.for_job(spark, "replay_gif_stage", source_dir)
    return write_snapshot(gif_source(stage), ws, "gif_current", _snapshot_version(stage))


def listing_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged key classified as inserted, updated or unchanged by the listing merge."""
    before, source, _ = merge_listing_stage(spark, source_dir)
    return classify_changes(before, source, LISTING_KEY, LISTING_COLUMNS)


def merge_audit(target_name: str, before: DataFrame, stage: DataFrame, business: Sequence[str], id_column: str, keys: Sequence[str]) -> DataFrame:
    """One audit row for merging ``stage`` into ``before``: rows staged, distinct by their
    ``business`` columns, keys inserted and updated, and the table's rows before and after."""
    staged = stage.groupBy(*business).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("staged_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    s = stage.where(F.col(id_column).isNotNull()).select(*keys).distinct().withColumn("_s", F.lit(1)).alias("s")
    t = before.select(*keys).withColumn("_t", F.lit(1)).alias("t")
    same = reduce(lambda a, b: a & b, [F.col(f"s.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys])
    merged = t.join(s, same, "full_outer").agg(
        F.count("_t").alias("rows_before"),
        F.count_if(F.col("_t").isNull()).alias("inserted_keys"),
        F.count_if(F.col("_t").isNotNull() & F.col("_s").isNotNull()).alias("updated_keys"),
        F.count(F.lit(1)).alias("rows_after"),
    )
    # Both sides are one row of totals.
    totals = staged.withColumn("target", F.lit(target_name)).join(merged.withColumn("target", F.lit(target_name)), "target")
    return totals.select("target", "rows_before", "staged_rows", "distinct_rows", "inserted_keys", "updated_keys", "rows_after")


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows staged and rows added by each merge; updates add nothing."""
    listings = read_table(spark, source_dir, "listing_current", LISTING_COLUMNS)
    gifs = read_table(spark, source_dir, "gif_current", GIF_COLUMNS)
    listing = merge_audit("listing_current", listings, _listing_stage(spark, source_dir), LISTING_COLUMNS, "id", LISTING_KEY)
    gif = merge_audit("gif_current", gifs, _gif_stage(spark, source_dir), GIF_STAGE_COLUMNS, "gif_id", GIF_KEY)
    return listing.unionByName(gif)


TABLES = (
    "listing_records",
    "listing_stage",
    "listing_current",
    "gif_search_pages",
    "trending_feed_pages",
    "gif_stage",
    "gif_current",
    "gif_topics",
)


def table_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every landed, staged and keyed table (the check before and after a load)."""
    counts = [
        read_table(spark, source_dir, t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def filter_slug_any(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct staged GIF rows whose slug contains ``cat`` or ends with ``dog``."""
    return distinct_rows(_gif_stage(spark, source_dir).where(slug_any("slug")), GIF_SLUG_COLUMNS)


def filter_slug_exclude(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct staged GIF rows whose slug contains ``cat``, or ``dog`` but not ``dogg``."""
    return distinct_rows(_gif_stage(spark, source_dir).where(slug_exclude("slug")), GIF_SLUG_COLUMNS)


# Expected-result SQL (DuckDB) for the staging jobs.
_LISTING_SOURCE_SQL = """
SELECT id, species, age, gender, animal_id, city, date_published FROM (
  SELECT *, row_number() OVER (PARTITION BY species, id ORDER BY batch_id DESC, age DESC NULLS LAST,
    gender DESC NULLS LAST, animal_id DESC NULLS LAST, city DESC NULLS LAST, date_published DESC NULLS LAST) AS r
  FROM listing_stage WHERE id IS NOT NULL) s WHERE r = 1
"""
_GIF_SOURCE_SQL = """
SELECT gif_id, species, slug, gif_url, trending_datetime FROM (
  SELECT *, row_number() OVER (PARTITION BY species, gif_id ORDER BY batch_id DESC, slug DESC NULLS LAST,
    gif_url DESC NULLS LAST, trending_datetime DESC NULLS LAST) AS r
  FROM gif_stage WHERE gif_id IS NOT NULL {filter}) s WHERE r = 1
"""
_SLUG_EXCLUDE = "(slug LIKE '%cat%' OR (slug LIKE '%dog%' AND slug NOT LIKE '%dogg%'))"

DISTINCT_STAGE_ROWS_SQL = "SELECT DISTINCT id, species, age, gender, animal_id, city, date_published FROM listing_stage"
LISTING_KEY_VIOLATIONS_SQL = """
SELECT CASE WHEN id IS NULL THEN 'null_key' ELSE 'conflict' END AS kind, species, id, count(*) AS versions
FROM (SELECT DISTINCT id, species, age, gender, animal_id, city, date_published FROM listing_stage) d
GROUP BY species, id HAVING id IS NULL OR count(*) > 1
"""
GIF_KEY_VIOLATIONS_SQL = """
SELECT CASE WHEN gif_id IS NULL THEN 'null_key' ELSE 'conflict' END AS kind, species, gif_id, count(*) AS versions
FROM (SELECT DISTINCT species, gif_id, slug, gif_url, trending_datetime FROM gif_stage) d
GROUP BY species, gif_id HAVING gif_id IS NULL OR count(*) > 1
"""
UPSERT_LISTINGS_SQL = f"""
WITH s AS ({_LISTING_SOURCE_SQL})
SELECT * FROM s
UNION ALL
SELECT c.* FROM listing_current c WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.species = c.species AND s.id = c.id)
"""
REPLAY_LISTING_STAGE_SQL = _LISTING_SOURCE_SQL
_GIF_UPSERT_SQL = """
WITH s AS ({source})
SELECT * FROM s
UNION ALL
SELECT c.* FROM gif_current c WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.species = c.species AND s.gif_id = c.gif_id)
"""
UPSERT_GIFS_SQL = _GIF_UPSERT_SQL.format(source=_GIF_SOURCE_SQL.format(filter=""))
UPSERT_FILTERED_TRENDING_SQL = _GIF_UPSERT_SQL.format(source=_GIF_SOURCE_SQL.format(filter=f"AND {_SLUG_EXCLUDE}"))
REPLAY_GIF_STAGE_SQL = _GIF_SOURCE_SQL.format(filter="")
LISTING_CHANGES_SQL = f"""
WITH s AS ({_LISTING_SOURCE_SQL})
SELECT s.species, s.id,
  CASE WHEN c.id IS NULL THEN 'inserted'
       WHEN s.age IS NOT DISTINCT FROM c.age AND s.gender IS NOT DISTINCT FROM c.gender
        AND s.animal_id IS NOT DISTINCT FROM c.animal_id AND s.city IS NOT DISTINCT FROM c.city
        AND s.date_published IS NOT DISTINCT FROM c.date_published THEN 'unchanged'
       ELSE 'updated' END AS change
FROM s LEFT JOIN listing_current c ON c.species IS NOT DISTINCT FROM s.species AND c.id = s.id
"""
LOAD_AUDIT_SQL = f"""
WITH ls AS (SELECT DISTINCT species, id FROM listing_stage WHERE id IS NOT NULL),
gs AS (SELECT DISTINCT species, gif_id FROM gif_stage WHERE gif_id IS NOT NULL),
l AS (SELECT
  (SELECT count(*) FROM listing_current) AS rows_before,
  (SELECT count(*) FROM listing_stage) AS staged_rows,
  (SELECT count(*) FROM (SELECT DISTINCT id, species, age, gender, animal_id, city, date_published FROM listing_stage)) AS distinct_rows,
  (SELECT count(*) FROM ls WHERE NOT EXISTS (SELECT 1 FROM listing_current c WHERE c.species = ls.species AND c.id = ls.id)) AS inserted_keys,
  (SELECT count(*) FROM ls WHERE EXISTS (SELECT 1 FROM listing_current c WHERE c.species = ls.species AND c.id = ls.id)) AS updated_keys),
g AS (SELECT
  (SELECT count(*) FROM gif_current) AS rows_before,
  (SELECT count(*) FROM gif_stage) AS staged_rows,
  (SELECT count(*) FROM (SELECT DISTINCT species, gif_id, slug, gif_url, trending_datetime FROM gif_stage)) AS distinct_rows,
  (SELECT count(*) FROM gs WHERE NOT EXISTS (SELECT 1 FROM gif_current c WHERE c.species = gs.species AND c.gif_id = gs.gif_id)) AS inserted_keys,
  (SELECT count(*) FROM gs WHERE EXISTS (SELECT 1 FROM gif_current c WHERE c.species = gs.species AND c.gif_id = gs.gif_id)) AS updated_keys)
SELECT 'listing_current' AS target, rows_before, staged_rows, distinct_rows, inserted_keys, updated_keys, rows_before + inserted_keys AS rows_after FROM l
UNION ALL
SELECT 'gif_current', rows_before, staged_rows, distinct_rows, inserted_keys, updated_keys, rows_before + inserted_keys FROM g
"""
TABLE_COUNT_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLES)
FILTER_SLUG_ANY_SQL = "SELECT DISTINCT gif_id, gif_url, slug, trending_datetime FROM gif_stage WHERE slug LIKE '%cat%' OR slug LIKE '%dog'"
FILTER_SLUG_EXCLUDE_SQL = f"SELECT DISTINCT gif_id, gif_url, slug, trending_datetime FROM gif_stage WHERE {_SLUG_EXCLUDE}"
