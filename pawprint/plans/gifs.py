"""GIF search ingestion: landed response pages to the keyed GIF table.

A landed page stays one row until its items are final. Parsing, the keep-none
removal of repeated trending times and the per-page staged-row count all work on the
page's item array in place, so the only shuffles of the load are the page-level quota
window (one small row per page) and the keyed reduction before the merge. The load
itself is in ``plans.gif_loads``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.functions.text import species_from_slug
from pawprint.functions.times import parse_gif_time
from pawprint.operators.conform import reasons, too_long
from pawprint.operators.dedup import drop_all_duplicates as drop_repeated, latest_per_key
from pawprint.operators.merge import upsert
from pawprint.operators.quota import page_quota as take_pages, prior_totals
from pawprint.schemas import GIF_COLUMNS, GIF_KEY, GIF_TEXT_LIMIT, GIF_VALUES
from pawprint.sinks.files import append_batch, write_snapshot, write_table
from pawprint.sinks.workspace import Workspace
from pawprint.sources.pages import explode_items, normalize_topic, page_rejects, parse_pages
from pawprint.sources.tables import read_table, row_count_at_most

ZERO_DATE = "0000-00-00 00:00:00"
PAGE_COLUMNS = ["page_id", "run_id", "topic", "species", "rating", "lang", "page_no", "request_offset", "fetched_at"]
ITEM_COLUMNS = PAGE_COLUMNS + ["position", "gif_id", "slug", "gif_url", "trending_raw"]
STAGED_COLUMNS = ["page_id", "position", "run_id", "topic", "species", "fetched_at", "gif_id", "slug", "gif_url", "trending_datetime"]
ITEM_ORDER = ("fetched_at", "page_id", "batch_id", "position")

# Configuration tables larger than this are joined without broadcasting.
CONFIG_BROADCAST_ROWS = 10_000

# Pages per bucket of the quota's two-level prefix sum (see ``operators.quota.prior_totals``).
QUOTA_BUCKET_PAGES = 1024


def topic_settings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The search configuration, broadcast when it is as small as a configuration should be."""
    topics = read_table(spark, source_dir, "gif_topics")
    return F.broadcast(topics) if row_count_at_most(topics, CONFIG_BROADCAST_ROWS) else topics


def with_topic_settings(pages: DataFrame, topics: DataFrame, active_only: bool) -> DataFrame:
    """Normalize each page's topic and attach its configured species, quota and cap.

    With ``active_only`` a page keeps only if an active topic matches it with the same
    rating and language; otherwise every page is kept and unknown topics get nulls.
    """
    t = topics.select(
        F.col("topic").alias("_t"),
        F.col("species"),
        F.col("rating").alias("_rating"),
        F.col("lang").alias("_lang"),
        "quota",
        "offset_cap",
        "active",
    )
    p = pages.withColumn("topic", normalize_topic("topic"))
    if active_only:
        cond = (p["topic"] == t["_t"]) & t["active"] & (p["rating"] == t["_rating"]) & (p["lang"] == t["_lang"])
        joined = p.join(t, cond, "inner")
    else:
        joined = p.join(t, p["topic"] == t["_t"], "left")
    return joined.drop("_t", "_rating", "_lang", "active")


def parsed_search_pages(spark: SparkSession, pages: DataFrame, topics: DataFrame, active_only: bool = False) -> DataFrame:
    """Usable search pages, one row each, with their ``items`` array and topic settings."""
    parsed = parse_pages(pages).where(F.col("reason").isNull()).drop("reason")
    return with_topic_settings(parsed, topics, active_only)


def clean_items(pages: DataFrame, items: str = "items", out: str = "clean") -> DataFrame:
    """Add ``out``: a page's items after keep-none removal of repeated raw times, then of
    unparseable times; each kept item gains its typed ``trending_datetime``."""
    deduped = drop_repeated(pages.withColumn(out, F.col(items)), out, "trending_raw")
    typed = F.transform(F.col(out), lambda x: x.withField("trending_datetime", parse_gif_time(x["trending_raw"])))
    return deduped.withColumn(out, F.filter(typed, lambda x: x["trending_datetime"].isNotNull()))


def explode(pages: DataFrame, items: str = "items", columns=PAGE_COLUMNS) -> DataFrame:
    """One row per element of each page's ``items`` array (see ``sources.pages.explode_items``)."""
    return explode_items(pages, list(columns), items)


def _item_pages(spark: SparkSession, source_dir: str, active_only: bool) -> DataFrame:
    """All search pages with their items; unusable ones have none, so exploding drops them without a filter."""
    pages = parse_pages(read_table(spark, source_dir, "gif_search_pages"))
    return with_topic_settings(pages, topic_settings(spark, source_dir), active_only)


def _search(spark: SparkSession, source_dir: str, active_only: bool) -> DataFrame:
    pages = read_table(spark, source_dir, "gif_search_pages")
    return parsed_search_pages(spark, pages, topic_settings(spark, source_dir), active_only)


def gif_search_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per item of every usable search page, with page identity, topic and species."""
    return explode(_item_pages(spark, source_dir, active_only=False)).select(*ITEM_COLUMNS)


def filter_gif_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of pages requested with an active topic's rating and language."""
    return explode(_item_pages(spark, source_dir, active_only=True)).select(*ITEM_COLUMNS)


def drop_all_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items whose raw trending time occurs exactly once in their page."""
    pages = _search(spark, source_dir, active_only=False)
    return explode(drop_repeated(pages, "items", "trending_raw")).select(*ITEM_COLUMNS)


def drop_zero_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items whose raw trending time is a real ``yyyy-MM-dd HH:mm:ss`` time, typed."""
    items = gif_search_items(spark, source_dir)
    return items.withColumn("trending_datetime", parse_gif_time("trending_raw")).where(F.col("trending_datetime").isNotNull())


def quota_pages(counted: DataFrame) -> DataFrame:
    """Pages of each (run, topic) taken in page order while earlier pages staged fewer
    rows than the topic's quota, below its offset cap; adds ``prior_rows``. Each page is one
    small row here; ``up_to_quota`` brings the items back."""
    return take_pages(
        counted.select("page_id", "run_id", "topic", "page_no", "staged_rows", "quota", "request_offset", "offset_cap"),
        group=["run_id", "topic"],
        order=["page_no", "page_id"],
        rows="staged_rows",
        quota="quota",
        offset="request_offset",
        offset_cap="offset_cap",
        bucket=F.floor(F.col("page_no") / QUOTA_BUCKET_PAGES),
    )


def counted_pages(pages: DataFrame) -> DataFrame:
    """Pages with their clean items and the number of them, ``staged_rows``."""
    return clean_items(pages).withColumn("staged_rows", F.size("clean").cast("long"))


def up_to_quota(pages: DataFrame, kept: DataFrame, order=("page_no", "page_id")) -> DataFrame:
    """The pages that ``kept`` names, with all their columns.

    A quota is used up in page order, so the last kept page of each run and topic tells
    which ones are kept; that is one row for each, instead of one for each page.
    """
    last = kept.groupBy("run_id", "topic").agg(F.max(F.struct(*order)).alias("last_page"))
    within = (F.struct(*order) <= F.col("last_page")) & (F.col("request_offset") < F.col("offset_cap"))
    return pages.join(last, ["run_id", "topic"]).where(within).drop("last_page")


def page_quota(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages kept by the per-run, per-topic staging quota."""
    kept = quota_pages(counted_pages(_search(spark, source_dir, active_only=True)))
    return kept.select("page_id", "run_id", "topic", "page_no", "staged_rows", "prior_rows")


def item_rules(prefix: str = "") -> list[tuple[str, Column]]:
    """Rules a staged GIF item must pass: a non-empty id and text within the column width."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    return [
        ("gif_id_missing", c("gif_id").isNull() | (c("gif_id") == "")),
        ("gif_id_length", F.coalesce(F.length(c("gif_id")) > GIF_TEXT_LIMIT, F.lit(False))),
        ("slug_length", F.coalesce(F.length(c("slug")) > GIF_TEXT_LIMIT, F.lit(False))),
        ("gif_url_length", F.coalesce(F.length(c("gif_url")) > GIF_TEXT_LIMIT, F.lit(False))),
    ]


def checked_items(kept_pages: DataFrame) -> DataFrame:
    """The clean items of kept pages, each with the item rules it breaks in ``reasons``."""
    return explode(kept_pages, "clean", PAGE_COLUMNS).withColumn("reasons", reasons(item_rules()))


def staged_and_rejected(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the clean items of kept pages into staged items and item rejects with reasons."""
    staged = items.where(F.size("reasons") == 0).select(*STAGED_COLUMNS)
    rejected = items.where(F.size("reasons") > 0).select("page_id", "position", "gif_id", "reasons")
    return staged, rejected


def _kept_items(spark: SparkSession, source_dir: str) -> DataFrame:
    pages = counted_pages(_search(spark, source_dir, active_only=True))
    return checked_items(up_to_quota(pages, quota_pages(pages)))


def gif_staged_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The items the search ingest stages: cleaned, validated and capped per run and topic."""
    return staged_and_rejected(_kept_items(spark, source_dir))[0]


def gif_topic_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct GIFs and staged items per search topic (not species) and trending day.

    Compares the narrower searches (kitten, puppy) with the broad ones (cat, dog) that
    share a species label; counted on the items the search load stages.
    """
    staged = gif_staged_items(spark, source_dir)
    return staged.groupBy("topic", F.to_date("trending_datetime").alias("day")).agg(
        F.countDistinct("gif_id").alias("gifs"), F.count(F.lit(1)).alias("items")
    )


def gif_item_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items the search load quarantines: on kept pages and clean, but with a missing or
    empty id or text wider than the stored columns; each with every rule it breaks."""
    return staged_and_rejected(_kept_items(spark, source_dir))[1]


def merge_items(target: DataFrame, staged: DataFrame, version: bool = False) -> DataFrame:
    """Merge staged items into a keyed GIF table: each key takes its latest item's values.

    With ``version`` the target carries ``_version`` (the order of the item it holds) and
    an older item never overrides a newer one, which keeps batch-by-batch loads equal to
    a one-shot load.
    """
    latest = latest_per_key(staged, GIF_KEY, ITEM_ORDER, GIF_VALUES, keep_order=version)
    if version:
        return upsert(target, latest, GIF_KEY, GIF_COLUMNS, version="_version")
    return upsert(target, latest.select(*GIF_COLUMNS), GIF_KEY, GIF_COLUMNS)


def next_batch_id(stage: DataFrame) -> int:
    """The batch id after the newest one already staged."""
    top = stage.agg(F.max("batch_id")).first()[0]
    return int(top) + 1 if top is not None else 1


def approx_daily_distinct_gifs(spark: SparkSession, source_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct GIFs per species and trending day over every usable page."""
    items = drop_zero_dates(spark, source_dir).where(F.col("species").isNotNull() & F.col("gif_id").isNotNull())
    return items.groupBy("species", F.to_date("trending_datetime").alias("day")).agg(
        F.approx_count_distinct("gif_id", rsd).cast("long").alias("gifs")
    )


def gif_page_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of unusable pages of both feeds, with the first reason that applies."""
    search = page_rejects(parse_pages(read_table(spark, source_dir, "gif_search_pages")), "search")
    trending = page_rejects(parse_pages(read_table(spark, source_dir, "trending_feed_pages")), "trending")
    return search.unionByName(trending)


def request_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every search request per active topic: offsets at a fixed page stride below the cap."""
    topics = read_table(spark, source_dir, "gif_topics").where(F.col("active") & (F.col("page_size") > 0))
    pages = F.ceil(F.col("offset_cap") / F.col("page_size")).cast("long")
    numbered = topics.select(
        "topic", "species", "rating", "lang", "page_size",
        F.explode(F.when(pages > 0, F.sequence(F.lit(0).cast("long"), pages - 1)).otherwise(F.array().cast("array<bigint>"))).alias("page_no"),
    )
    return numbered.withColumn("request_offset", F.col("page_no") * F.col("page_size")).where(F.col("request_offset") < F.col("offset_cap")).select(
        "topic", "species", "rating", "lang", "page_size", "page_no", "request_offset"
    )


def run_request_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search requests that each collection run still has to make for the active topics.

    Those are pages that failed or are missing, and the page after the last one, as long as
    the rows of the good pages before them stay below the topic's quota.
    """
    group = ["run_id", "topic"]
    pages = read_table(spark, source_dir, "gif_search_pages").withColumn("topic", normalize_topic("topic"))
    landed = pages.groupBy(*group, "page_no").agg(F.count("*").alias("attempts"))
    good = clean_items(_search(spark, source_dir, active_only=True)).groupBy(*group, "page_no").agg(F.sum(F.size("clean")).alias("staged_rows"))
    # Every run has to ask for every active topic: runs times a small configuration table.
    asked = pages.select("run_id").distinct().crossJoin(topic_settings(spark, source_dir).where("active"))
    last = asked.join(landed.groupBy(*group).agg(F.max("page_no").alias("last")), group, "left")
    below_cap = F.when(F.col("page_size") > 0, F.ceil(F.col("offset_cap") / F.nullif("page_size", F.lit(0))))
    end = F.greatest(F.lit(0), F.least(F.coalesce(F.col("last") + 1, F.lit(0)), below_cap))
    settings = F.struct("page_size", "rating", "lang", "quota", "offset_cap").alias("settings")
    candidates = last.select(*group, settings, F.explode(F.sequence(F.lit(0).cast("long"), end.cast("long"))).alias("page_no"))
    known = candidates.unionByName(landed, True).unionByName(good.withColumn("good", F.lit(True)), True)
    by_page = known.groupBy(*group, "page_no").agg(
        F.max("settings").alias("settings"), F.max("good").alias("good"),
        F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"), F.coalesce(F.sum("staged_rows"), F.lit(0)).alias("staged_rows"),
    )
    bucket = F.floor(F.col("page_no") / QUOTA_BUCKET_PAGES)
    placed = prior_totals(by_page, group, ["page_no"], "staged_rows", bucket, "rows_before").select(
        *group, "page_no", (F.col("page_no") * F.col("settings.page_size")).alias("request_offset"), "settings.*", "attempts", "rows_before", "good"
    )
    open_ = F.col("good").isNull() & (F.col("rows_before") < F.col("quota")) & (F.col("request_offset") < F.col("offset_cap"))
    return placed.where(open_).select(*group, "page_no", "request_offset", "page_size", "rating", "lang", "attempts", "rows_before")


def trending_items(pages: DataFrame) -> DataFrame:
    """Clean items of the topic-less trending feed, one row per species the slug marks."""
    usable = parse_pages(pages).where(F.col("reason").isNull())
    cleaned = clean_items(usable.select("page_id", "fetched_at", "items"))
    items = explode_items(cleaned, ["page_id", "fetched_at"], "clean")
    return items.select("*", F.explode(species_from_slug("slug")).alias("species"))


def trending_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trending feed into the keyed GIF table, for GIFs whose slug marks them as cat or dog."""
    ws = Workspace.for_job(spark, "trending_ingest", source_dir)
    pages = read_table(spark, source_dir, "trending_feed_pages")
    batch = next_batch_id(read_table(spark, source_dir, "gif_stage", ["batch_id"]))
    write_table(page_rejects(parse_pages(pages), "trending"), ws, "rejects", "pages", f"batch_id={batch}")
    staged = append_batch(
        trending_items(pages).select("page_id", "position", "species", "fetched_at", "gif_id", "slug", "gif_url", "trending_datetime"),
        ws, "gif_stage", batch,
    )
    merged = merge_items(read_table(spark, source_dir, "gif_current", GIF_COLUMNS), staged)
    return write_snapshot(merged, ws, "gif_current", batch)


# Expected-result SQL (DuckDB) for the GIF jobs, built from shared steps.
_ITEM_JSON = '[{"id":"VARCHAR","slug":"VARCHAR","bitly_gif_url":"VARCHAR","trending_datetime":"VARCHAR"}]'
_VALID_TIME = "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND TRY_CAST({c} AS TIMESTAMP) IS NOT NULL)"


def _reason_sql(table: str) -> str:
    return f"""SELECT *,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status' WHEN body IS NULL THEN 'no_body'
         WHEN NOT json_valid(body) THEN 'bad_json'
         WHEN json_type(body, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data' END AS reason
  FROM {table}"""


_SEARCH_ITEMS_SQL = f"""
WITH p AS ({_reason_sql("gif_search_pages")}),
u AS (SELECT *, json_transform(json_extract(body, '$.data'), '{_ITEM_JSON}') AS items FROM p WHERE reason IS NULL),
i AS (SELECT page_id, run_id, lower(trim(topic)) AS topic, rating, lang, page_no, request_offset, fetched_at,
        unnest(items) AS it, generate_subscripts(items, 1) - 1 AS position FROM u)
SELECT page_id, run_id, i.topic, g.species, i.rating, i.lang, page_no, request_offset, fetched_at, CAST(position AS INT) AS position,
  it.id AS gif_id, it.slug AS slug, it.bitly_gif_url AS gif_url, it.trending_datetime AS trending_raw
FROM i LEFT JOIN gif_topics g ON g.topic = i.topic
"""
GIF_SEARCH_ITEMS_SQL = _SEARCH_ITEMS_SQL
_ACTIVE = "EXISTS (SELECT 1 FROM gif_topics g2 WHERE g2.topic = x.topic AND g2.active AND g2.rating = x.rating AND g2.lang = x.lang)"
FILTER_GIF_SEARCH_SQL = f"SELECT * FROM ({_SEARCH_ITEMS_SQL}) x WHERE {_ACTIVE}"
DROP_ALL_DUPLICATES_SQL = f"""
SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY page_id, trending_raw) AS n FROM ({_SEARCH_ITEMS_SQL}) x) d WHERE n = 1
"""
DROP_ZERO_DATES_SQL = f"""
SELECT *, CAST(trending_raw AS TIMESTAMP) AS trending_datetime FROM ({_SEARCH_ITEMS_SQL}) x WHERE {_VALID_TIME.format(c="trending_raw")}
"""
_CLEAN_ACTIVE_ITEMS_SQL = f"""
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY page_id, trending_raw) AS n FROM ({FILTER_GIF_SEARCH_SQL}) x) d
WHERE n = 1 AND {_VALID_TIME.format(c="trending_raw")}
"""
_ACTIVE_PAGES_SQL = f"""
SELECT p.page_id, p.run_id, lower(trim(p.topic)) AS topic, p.page_no, p.request_offset, g.quota, g.offset_cap
FROM ({_reason_sql("gif_search_pages")}) p JOIN gif_topics g
  ON g.topic = lower(trim(p.topic)) AND g.active AND g.rating = p.rating AND g.lang = p.lang
WHERE p.reason IS NULL
"""
PAGE_QUOTA_SQL = f"""
WITH c AS (SELECT page_id, count(*) AS n FROM ({_CLEAN_ACTIVE_ITEMS_SQL}) i GROUP BY page_id),
pc AS (SELECT p.*, coalesce(c.n, 0) AS staged_rows FROM ({_ACTIVE_PAGES_SQL}) p LEFT JOIN c USING (page_id)),
w AS (SELECT *, coalesce(sum(staged_rows) OVER (PARTITION BY run_id, topic ORDER BY page_no, page_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_rows FROM pc)
SELECT page_id, run_id, topic, page_no, staged_rows, prior_rows FROM w WHERE prior_rows < quota AND request_offset < offset_cap
"""
GIF_STAGED_ITEMS_SQL = f"""
SELECT page_id, position, run_id, topic, species, fetched_at, gif_id, slug, gif_url, CAST(trending_raw AS TIMESTAMP) AS trending_datetime
FROM ({_CLEAN_ACTIVE_ITEMS_SQL}) i
WHERE page_id IN (SELECT page_id FROM ({PAGE_QUOTA_SQL}) q)
  AND gif_id IS NOT NULL AND gif_id <> '' AND length(gif_id) <= 255
  AND coalesce(length(slug), 0) <= 255 AND coalesce(length(gif_url), 0) <= 255
"""


def _merge_items_sql(items: str) -> str:
    return f"""
WITH s AS (SELECT gif_id, species, slug, gif_url, trending_datetime FROM (
  SELECT *, row_number() OVER (PARTITION BY species, gif_id ORDER BY fetched_at DESC, page_id DESC, position DESC) AS r
  FROM ({items}) i) x WHERE r = 1)
SELECT * FROM s
UNION ALL
SELECT c.gif_id, c.species, c.slug, c.gif_url, c.trending_datetime FROM gif_current c
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.species IS NOT DISTINCT FROM c.species AND s.gif_id IS NOT DISTINCT FROM c.gif_id)
"""


GIF_SEARCH_INGEST_SQL = _merge_items_sql(GIF_STAGED_ITEMS_SQL)
_TRENDING_ITEMS_SQL = f"""
WITH p AS ({_reason_sql("trending_feed_pages")}),
u AS (SELECT *, json_transform(json_extract(body, '$.data'), '{_ITEM_JSON}') AS items FROM p WHERE reason IS NULL),
i AS (SELECT page_id, fetched_at, unnest(items) AS it, generate_subscripts(items, 1) - 1 AS position FROM u),
f AS (SELECT page_id, fetched_at, position, it.id AS gif_id, it.slug AS slug, it.bitly_gif_url AS gif_url, it.trending_datetime AS raw,
        count(*) OVER (PARTITION BY page_id, it.trending_datetime) AS n FROM i)
SELECT page_id, fetched_at, position, gif_id, slug, gif_url, CAST(raw AS TIMESTAMP) AS trending_datetime, 'Cat' AS species
FROM f WHERE n = 1 AND {_VALID_TIME.format(c="raw")} AND slug LIKE '%cat%'
UNION ALL
SELECT page_id, fetched_at, position, gif_id, slug, gif_url, CAST(raw AS TIMESTAMP), 'Dog'
FROM f WHERE n = 1 AND {_VALID_TIME.format(c="raw")} AND slug LIKE '%dog%' AND slug NOT LIKE '%dogg%'
"""
TRENDING_INGEST_SQL = _merge_items_sql(_TRENDING_ITEMS_SQL)
GIF_PAGE_REJECTS_SQL = f"""
SELECT 'search' AS feed, page_id, http_status, reason FROM ({_reason_sql("gif_search_pages")}) a WHERE reason IS NOT NULL
UNION ALL
SELECT 'trending', page_id, http_status, reason FROM ({_reason_sql("trending_feed_pages")}) b WHERE reason IS NOT NULL
"""
GIF_TOPIC_DAILY_VOLUME_SQL = f"""
SELECT topic, CAST(trending_datetime AS DATE) AS day, count(DISTINCT gif_id) AS gifs, count(*) AS items
FROM ({GIF_STAGED_ITEMS_SQL}) s GROUP BY 1, 2
"""
GIF_ITEM_REJECTS_SQL = f"""
SELECT page_id, position, gif_id, list_filter([
    CASE WHEN gif_id IS NULL OR gif_id = '' THEN 'gif_id_missing' END,
    CASE WHEN length(gif_id) > 255 THEN 'gif_id_length' END,
    CASE WHEN length(slug) > 255 THEN 'slug_length' END,
    CASE WHEN length(gif_url) > 255 THEN 'gif_url_length' END], lambda x: x IS NOT NULL) AS reasons
FROM ({_CLEAN_ACTIVE_ITEMS_SQL}) i
WHERE page_id IN (SELECT page_id FROM ({PAGE_QUOTA_SQL}) q)
  AND (gif_id IS NULL OR gif_id = '' OR length(gif_id) > 255 OR length(slug) > 255 OR length(gif_url) > 255)
"""
RUN_REQUEST_BACKLOG_SQL = f"""
WITH c AS (SELECT page_id, count(*) AS n FROM ({_CLEAN_ACTIVE_ITEMS_SQL}) i GROUP BY page_id),
good AS (SELECT p.run_id, p.topic, p.page_no, coalesce(c.n, 0) AS n FROM ({_ACTIVE_PAGES_SQL}) p LEFT JOIN c USING (page_id)),
landed AS (SELECT run_id, lower(trim(topic)) AS topic, page_no FROM gif_search_pages),
ends AS (SELECT r.run_id, g.*, coalesce((SELECT max(page_no) FROM landed l WHERE l.run_id = r.run_id AND l.topic = g.topic), -1) + 1 AS stop
  FROM (SELECT DISTINCT run_id FROM landed) r, gif_topics g WHERE g.active),
asked AS (SELECT *, unnest(generate_series(0, stop)) AS page_no FROM ends),
counted AS (SELECT a.run_id, a.topic, a.page_no, a.page_no * a.page_size AS request_offset, a.page_size, a.rating, a.lang,
    (SELECT count(*) FROM landed l WHERE l.run_id = a.run_id AND l.topic = a.topic AND l.page_no = a.page_no) AS attempts,
    coalesce((SELECT sum(n) FROM good b WHERE b.run_id = a.run_id AND b.topic = a.topic AND b.page_no < a.page_no), 0) AS rows_before,
    a.quota, a.offset_cap FROM asked a)
SELECT * EXCLUDE (quota, offset_cap) FROM counted d
WHERE rows_before < quota AND request_offset < offset_cap
  AND NOT EXISTS (SELECT 1 FROM good b WHERE b.run_id = d.run_id AND b.topic = d.topic AND b.page_no = d.page_no)
"""
REQUEST_MANIFEST_SQL = """
SELECT topic, species, rating, lang, page_size, n AS page_no, n * page_size AS request_offset
FROM gif_topics, generate_series(0, 100000) s(n)
WHERE active AND page_size > 0 AND n * page_size < offset_cap
"""
