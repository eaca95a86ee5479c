"""Listing ingestion: landed listing records to the keyed listing table.

Records arrive nested, one per search result. They are flattened to the staging
columns, validated against the staging table's types and widths (rejects keep all
their reasons), staged under a new batch id and merged on (species, id), the latest
record by its place in the feed winning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.functions.times import parse_listing_time
from pawprint.operators.conform import int_text, outside_int, reasons, too_long
from pawprint.operators.dedup import latest_per_key
from pawprint.operators.merge import upsert
from pawprint.operators.ordering import first_rows_per_group
from pawprint.operators.report import in_window
from pawprint.plans.staging import merge_audit
from pawprint.schemas import LISTING_COLUMNS, LISTING_KEY, LISTING_TEXT_LIMITS, LISTING_VALUES
from pawprint.sinks.files import append_batch, write_snapshot, write_table
from pawprint.sinks.workspace import Workspace
from pawprint.sources.listings import FEED_PLACE, flatten_listings
from pawprint.sources.listings import parse_listing_times as _parse_times
from pawprint.sources.tables import read_table

# The listing search as the pull issues it: requested types, status, radius and dates.
SEARCH_TYPES = ("cat", "dog")
SEARCH_STATUS = "adoptable"
SEARCH_DISTANCE = 50.0
SEARCH_AFTER, SEARCH_BEFORE = "2021-01-01", "2021-08-24"
# Rows one search returns: 1 result per page times 20 pages.
RESULTS_PER_SEARCH = 20

CONFORMED = ["id", "species", "age", "gender", "animal_id", "city", "date_published", *FEED_PLACE]
FEED_ORDER = ("fetched_at", "search_id", "page_no", "position")


def listing_rules() -> list[tuple[str, Column]]:
    """Staging rules of a flattened listing record, in reporting order; nulls pass every rule."""
    rules = [("id_range", outside_int("id"))]
    rules += [(reason, too_long(c, limit)) for c, limit, reason in LISTING_TEXT_LIMITS]
    rules.append(("animal_id", F.col("animal_id").isNotNull() & int_text("animal_id").isNull()))
    rules.append(("published_at", F.col("published_at").isNotNull() & F.col("date_published").isNull()))
    return rules


def annotate(records: DataFrame) -> DataFrame:
    """Flattened records with the array of broken rules in ``reasons``."""
    return flatten_listings(records).withColumn("reasons", reasons(listing_rules()))


def conformed(annotated: DataFrame) -> DataFrame:
    """Valid records typed as staged: 32-bit ``id`` and ``animal_id``, parsed time, feed place."""
    return annotated.where(F.size("reasons") == 0).select(
        F.col("id").cast("int").alias("id"),
        "species",
        "age",
        "gender",
        int_text("animal_id").alias("animal_id"),
        "city",
        "date_published",
        *FEED_PLACE,
    )


def rejected(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.size("reasons") > 0).select("id", "search_id", "page_no", "position", "reasons")


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "listing_records")


def parse_listing_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw publication texts with their parsed wall-clock time and day."""
    return _parse_times(_records(spark, source_dir))


def listing_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid listing records, flattened and typed, with their place in the feed."""
    return conformed(annotate(_records(spark, source_dir)))


def listing_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing records breaking the staging rules, each with all its reasons."""
    return rejected(annotate(_records(spark, source_dir)))


def filter_listing_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adoptable cats and dogs within the search radius, published in the search's dates."""
    records = _records(spark, source_dir).select(
        "id", "species", "animal_type", "status", "distance", "published_at", "search_id", "page_no", "position"
    )
    typed = records.where(
        F.col("animal_type").isin(*SEARCH_TYPES) & (F.col("status") == SEARCH_STATUS) & (F.col("distance") <= SEARCH_DISTANCE)
    ).withColumn("date_published", parse_listing_time("published_at"))
    return in_window(typed, "date_published", SEARCH_AFTER, SEARCH_BEFORE).select(
        "id", "species", "animal_type", "distance", "date_published", "search_id", "page_no", "position"
    )


def page_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first rows of each search in page and position order, as many as one pull returns."""
    records = _records(spark, source_dir).select("search_id", "page_no", "position", "id", "species", "fetched_at")
    order = [F.col(c).asc_nulls_first() for c in ("page_no", "position", "id", "fetched_at")]
    return first_rows_per_group(records, ["search_id"], order, RESULTS_PER_SEARCH)


# Records landing more than this many days after publication count as late.
LATE_AFTER_DAYS = 30


def listing_arrival_lag(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """How long after publication listing records land, per species.

    Over records with a parseable publication time: ``records``; ``late_records`` landing
    more than 30 days after publication; the median and 95th percentile of the lag in
    hours (``percentile_approx``, fixed memory per group, rank error at most
    1/``accuracy``); and the longest lag. It tells how far back a streaming report must
    keep reopening days.
    """
    times = _records(spark, source_dir).select("species", "fetched_at", parse_listing_time("published_at").alias("t"))
    # The difference of two wall-clock times, whatever the session's time zone.
    lag = (F.expr("CAST(CAST(fetched_at - t AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double") / 3600).alias("lag_hours")
    lags = times.where(F.col("t").isNotNull()).select("species", lag)
    return lags.groupBy("species").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag_hours") > LATE_AFTER_DAYS * 24).alias("late_records"),
        F.percentile_approx("lag_hours", 0.5, accuracy).alias("median_lag_hours"),
        F.percentile_approx("lag_hours", 0.95, accuracy).alias("p95_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
    )


def shelter_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct listings each shelter published per day, from the landed records.

    A record's day is the calendar day of its parsed publication time; records without
    one are left out. One shelter may hold a large share of all records: the
    aggregation combines map-side by (shelter, day, listing) before any shuffle.
    """
    rows = _records(spark, source_dir).select("organization_id", "id", parse_listing_time("published_at").alias("t"))
    return rows.where(F.col("t").isNotNull()).groupBy("organization_id", F.to_date("t").alias("day")).agg(
        F.countDistinct("id").alias("listings"), F.count(F.lit(1)).alias("records")
    )


def latest_records(valid: DataFrame, keep_order: bool = False) -> DataFrame:
    """The latest of the valid records of each key, typed as the keyed table.

    That is the greatest by feed order (fetched_at, search_id, page_no, position), then by
    its values; exact repeats cannot change a maximum, so they need no separate removal.
    """
    rows = valid.select(
        F.col("id").cast("long").alias("id"), "species", "age", "gender",
        F.col("animal_id").cast("long").alias("animal_id"), "city", "date_published", *FEED_PLACE,
    )
    latest = latest_per_key(rows, LISTING_KEY, (*FEED_ORDER, *LISTING_VALUES), LISTING_VALUES, keep_order=keep_order)
    return latest if keep_order else latest.select(*LISTING_COLUMNS)


def merge_records(target: DataFrame, valid: DataFrame, version: bool = False) -> DataFrame:
    """Merge valid records into a keyed listing table; each key takes its latest record.

    With ``version`` the target keeps ``_version`` and an
    older record never overrides a newer one already merged.
    """
    return upsert(target, latest_records(valid, version), LISTING_KEY, LISTING_COLUMNS, version="_version" if version else None)


def next_batch_id(stage: DataFrame) -> int:
    top = stage.agg(F.max("batch_id")).first()[0]
    return int(top) + 1 if top is not None else 1


def stage_records(ws: Workspace, records: DataFrame, batch: int) -> DataFrame:
    """Quarantine the rejected records and stage the valid ones as ``batch``; returns the staged rows."""
    annotated = annotate(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(rejected(annotated), ws, "rejects", "records", f"batch_id={batch}")
        return append_batch(conformed(annotated), ws, "listing_stage", batch)
    finally:
        annotated.unpersist()


def ingest_records(spark: SparkSession, ws: Workspace, records: DataFrame, current: DataFrame, batch: int) -> DataFrame:
    """One listing load: quarantine rejects, stage valid rows as ``batch``, merge, snapshot, audit."""
    staged = stage_records(ws, records, batch)
    before = current.select(*LISTING_COLUMNS)
    snapshot = write_snapshot(merge_records(before, staged), ws, "listing_current", batch)
    audit = merge_audit("listing_current", before, staged, LISTING_COLUMNS, "id", LISTING_KEY)
    write_table(audit, ws, "audit", "listing_current", f"batch_id={batch}")
    return snapshot


def listing_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed listing records into the keyed listing table, latest record per (species, id).

    A rerun over the same records reuses the batch id and rewrites the same batch,
    quarantine, snapshot and audit.
    """
    ws = Workspace.for_job(spark, "listing_ingest", source_dir)
    batch = next_batch_id(read_table(spark, source_dir, "listing_stage", ["batch_id"]))
    current = read_table(spark, source_dir, "listing_current")
    return ingest_records(spark, ws, _records(spark, source_dir), current, batch)


# Expected-result SQL (DuckDB) for the listing jobs.
_PARSE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([+-][0-9]{{4}})?')"
    " THEN TRY_CAST(replace(substr({c}, 1, 19), 'T', ' ') AS TIMESTAMP)"
    " WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
    " THEN TRY_CAST(replace({c}, '/', '-') AS TIMESTAMP) END"
).format(c="published_at")
_ANIMAL_ID_SQL = "CASE WHEN regexp_full_match(animal_id, '[+-]?[0-9]+') THEN TRY_CAST(animal_id AS INTEGER) END"
_REASONS_SQL = f"""list_filter([
  CASE WHEN id < -2147483648 OR id > 2147483647 THEN 'id_range' END,
  CASE WHEN length(rtrim(species)) > 4 THEN 'species_length' END,
  CASE WHEN length(rtrim(age)) > 10 THEN 'age_length' END,
  CASE WHEN length(rtrim(gender)) > 6 THEN 'gender_length' END,
  CASE WHEN animal_id IS NOT NULL AND ({_ANIMAL_ID_SQL}) IS NULL THEN 'animal_id' END,
  CASE WHEN published_at IS NOT NULL AND ({_PARSE_SQL}) IS NULL THEN 'published_at' END], lambda x: x IS NOT NULL)"""

SHELTER_DAILY_VOLUME_SQL = f"""
SELECT organization_id, CAST(t AS DATE) AS day, count(DISTINCT id) AS listings, count(*) AS records
FROM (SELECT organization_id, id, {_PARSE_SQL} AS t FROM listing_records) r WHERE t IS NOT NULL GROUP BY 1, 2
"""
PARSE_LISTING_TIMES_SQL = f"""
SELECT id, published_at, {_PARSE_SQL} AS date_published, CAST({_PARSE_SQL} AS DATE) AS day FROM listing_records
"""
_ANNOTATED_SQL = f"SELECT *, {_REASONS_SQL} AS reasons FROM listing_records"
LISTING_CONFORM_SQL = f"""
SELECT CAST(id AS INTEGER) AS id, species, age, gender, {_ANIMAL_ID_SQL} AS animal_id, contact.address.city AS city,
  {_PARSE_SQL} AS date_published, search_id, page_no, position, fetched_at
FROM ({_ANNOTATED_SQL}) a WHERE len(reasons) = 0
"""
LISTING_REJECTS_SQL = f"SELECT id, search_id, page_no, position, reasons FROM ({_ANNOTATED_SQL}) a WHERE len(reasons) > 0"
FILTER_LISTING_SEARCH_SQL = f"""
SELECT id, species, animal_type, distance, date_published, search_id, page_no, position FROM (
  SELECT *, {_PARSE_SQL} AS date_published FROM listing_records
  WHERE animal_type IN ('cat', 'dog') AND status = 'adoptable' AND distance <= 50) r
WHERE date_published >= TIMESTAMP '{SEARCH_AFTER}' AND date_published < TIMESTAMP '{SEARCH_BEFORE}'
"""
PAGE_SLICE_SQL = f"""
SELECT search_id, page_no, position, id, species, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY page_no NULLS FIRST, position NULLS FIRST, id NULLS FIRST, fetched_at NULLS FIRST) AS r
  FROM listing_records) s WHERE r <= {RESULTS_PER_SEARCH}
"""
LISTING_INGEST_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({LISTING_CONFORM_SQL}) c),
s AS (SELECT CAST(id AS BIGINT) AS id, species, age, gender, CAST(animal_id AS BIGINT) AS animal_id, city, date_published FROM (
  SELECT *, row_number() OVER (PARTITION BY species, id ORDER BY fetched_at DESC NULLS LAST, search_id DESC NULLS LAST,
    page_no DESC NULLS LAST, position DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST, animal_id DESC NULLS LAST,
    city DESC NULLS LAST, date_published DESC NULLS LAST) AS r FROM v) x WHERE r = 1)
SELECT * FROM s
UNION ALL
SELECT c.* FROM listing_current c
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.species IS NOT DISTINCT FROM c.species AND s.id = c.id)
"""
