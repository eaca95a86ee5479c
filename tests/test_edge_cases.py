"""Edge cases of each operator on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawprint.functions.text import slug_any, slug_exclude, species_from_slug
from pawprint.functions.times import date_spine, parse_gif_time, parse_listing_time, parse_mixed_dates
from pawprint.operators import report as R
from pawprint.operators.conform import split_valid
from pawprint.operators.dedup import KeyViolationError, drop_all_duplicates, key_violations, latest_per_key, require_unique_keys
from pawprint.operators.merge import upsert
from pawprint.operators.ordering import first_rows_per_group, with_position
from pawprint.operators.quota import page_quota
from pawprint.plans import gifs as G
from pawprint.plans import listings as L
from pawprint.schemas import GIF_COLUMNS, GIF_KEY, LISTING_COLUMNS, LISTING_CURRENT, LISTING_KEY
from pawprint.sources.pages import parse_pages

ITEMS = "array<struct<position:int, gif_id:string, trending_raw:string>>"
ZERO = "0000-00-00 00:00:00"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_keep_none_dedup_is_scoped_to_one_page(spark):
    pages = spark.createDataFrame(
        [
            (1, [(0, "a", "2021-04-01 10:00:00"), (1, "b", "2021-04-01 10:00:00"), (2, "c", "2021-04-01 11:00:00"), (3, "d", ZERO), (4, "e", ZERO)]),
            (2, [(0, "x", "2021-04-01 10:00:00")]),
            (3, [(0, "y", "2021-04-01 10:00:00")]),
            (4, [(0, "z", ZERO), (1, "n1", None), (2, "n2", None)]),
            (5, []),
        ],
        f"page_id long, items {ITEMS}",
    )
    out = drop_all_duplicates(pages, "items", "trending_raw").select("page_id", F.col("items.gif_id").alias("ids"))
    got = {r.page_id: r.ids for r in out.collect()}
    assert got == {1: ["c"], 2: ["x"], 3: ["y"], 4: ["z"], 5: []}


def test_lone_zero_date_survives_dedup_but_not_the_date_check(spark):
    pages = spark.createDataFrame([(1, [(0, "z", ZERO), (1, "ok", "2021-04-02 09:00:00")])], f"page_id long, items {ITEMS}")
    deduped = drop_all_duplicates(pages, "items", "trending_raw")
    assert deduped.first().items[0].gif_id == "z"
    typed = deduped.select(F.inline("items")).where(parse_gif_time("trending_raw").isNotNull())
    assert [r.gif_id for r in typed.collect()] == ["ok"]


def test_gif_time_parsing_is_strict(spark):
    df = spark.createDataFrame(
        [("2021-04-02 09:00:00",), (ZERO,), ("2021-02-30 00:00:00",), ("2021-04-02T09:00:00",), (" 2021-04-02 09:00:00",), (None,)], "raw string"
    )
    got = [r.t for r in df.select(parse_gif_time("raw").alias("t")).collect()]
    assert got == [ts("2021-04-02 09:00:00"), None, None, None, None, None]


def test_listing_time_parsing_keeps_the_clock_and_ignores_offsets(spark):
    texts = [
        "2021-04-06T09:00:00+0000",
        "2021-04-06T09:00:00-0400",
        "2021/04/06 10:00:00",
        "2021-04-06T09:00:00",
        "0000-00-00T00:00:00+0000",
        "",
        "2021-02-30T00:00:00+0000",
        "06/04/2021 10:00",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r.t for r in df.select(parse_listing_time("raw").alias("t")).collect()]
    assert got == [ts("2021-04-06 09:00:00"), ts("2021-04-06 09:00:00"), ts("2021-04-06 10:00:00"), ts("2021-04-06 09:00:00"), None, None, None, None, None]


def test_page_classification(spark):
    # Response bodies are made up for this test, including the deliberately truncated one.
    item = {"id": "g1", "slug": "funny-cat", "bitly_gif_url": "u", "trending_datetime": "2021-04-01 10:00:00"}
    rows = [
        (1, 200, json.dumps({"data": [item], "meta": {"status": 200}})),
        (2, 200, '{"data": []}'),
        (3, 200, '{"data":[{"id": "g2", "slug": "x'),
        (4, 429, '{"message": "rate limited"}'),
        (5, 503, None),
        (6, 200, None),
        (7, 200, '{"data": null, "meta": {}}'),
        (8, 200, '{"message": "no data here"}'),
        (9, 200, '{"data": {"id": "g3"}}'),
    ]
    pages = spark.createDataFrame(rows, "page_id long, http_status int, body string")
    got = {r.page_id: (r.reason, None if r.items is None else len(r.items)) for r in parse_pages(pages).collect()}
    assert got == {
        1: (None, 1),
        2: (None, 0),
        3: ("bad_json", None),
        4: ("http_status", None),
        5: ("http_status", None),
        6: ("no_body", None),
        7: ("no_data", None),
        8: ("no_data", None),
        9: ("no_data", None),
    }


def _records(spark, rows):
    schema = "id long, species string, age string, gender string, animal_id string, contact struct<address:struct<city:string>>, published_at string, search_id long, page_no long, position int, fetched_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_listing_rules_list_every_reason(spark):
    # Listing records are made up for this test; the broken ones break rules on purpose.
    fetched = ts("2021-05-01 00:00:00")
    rows = [
        (1, "Rabbit", "Adult", "Female", "12", None, "2021-04-06T09:00:00+0000", 1, 1, 0, fetched),
        (2, "Cat", "Adult", "Unknown", "12", None, None, 1, 1, 1, fetched),
        (3000000000, "Dog", "Young", "Male", "A-01234", {"address": {"city": "Oslo"}}, "0000-00-00T00:00:00+0000", 1, 1, 2, fetched),
        (4, "Cat  ", "Senior", "Male", "", {"address": {"city": None}}, "", 1, 1, 3, fetched),
        (5, None, None, None, None, None, "2021/04/06 10:00:00", 1, 1, 4, fetched),
        (6, "Dog", "Baby", "Female", "-2147483648", {"address": {"city": "Bergen"}}, "2021-04-06T09:00:00-0400", 1, 1, 5, fetched),
    ]
    annotated = L.annotate(_records(spark, rows))
    rejects = {r.id: r.reasons for r in L.rejected(annotated).collect()}
    assert rejects == {
        1: ["species_length"],
        2: ["gender_length"],
        3000000000: ["id_range", "animal_id", "published_at"],
        4: ["animal_id", "published_at"],
    }
    valid = {r.id: r for r in L.conformed(annotated).collect()}
    assert set(valid) == {5, 6}
    assert valid[6].animal_id == -(2**31) and valid[6].city == "Bergen"
    assert valid[5].date_published == ts("2021-04-06 10:00:00") and valid[5].city is None
    assert annotated.count() == len(rejects) + len(valid)


def test_split_valid_partitions_the_input(spark):
    df = spark.range(10).withColumn("v", F.col("id") % 3)
    valid, rejects = split_valid(df, [("zero", F.col("v") == 0), ("even", F.col("id") % 2 == 0)])
    assert valid.count() + rejects.count() == 10
    assert {r.id: r.reasons for r in rejects.collect()}[0] == ["zero", "even"]


def _listing_table(spark, rows):
    return spark.createDataFrame(rows, LISTING_CURRENT)


def test_upsert_inserts_updates_with_nulls_and_keeps_the_rest(spark):
    # Listings and cities are made up for this test.
    t0 = ts("2021-04-01 09:00:00")
    target = _listing_table(spark, [(1, "Cat", "Adult", "Female", 11, "Oslo", t0), (2, "Dog", "Young", "Male", 12, "Bergen", t0)])
    source = _listing_table(spark, [(1, "Cat", "Senior", "Female", 11, None, t0), (3, "Dog", "Baby", "Male", 13, "Molde", t0)])
    got = {(r.species, r.id): r for r in upsert(target, source, LISTING_KEY, LISTING_COLUMNS).collect()}
    assert set(got) == {("Cat", 1), ("Dog", 2), ("Dog", 3)}
    assert got[("Cat", 1)].city is None and got[("Cat", 1)].age == "Senior"
    assert got[("Dog", 2)].city == "Bergen"


def test_upsert_is_idempotent_and_keys_stay_unique(spark):
    t0 = ts("2021-04-01 09:00:00")
    target = _listing_table(spark, [(1, "Cat", "Adult", "Female", 11, "Oslo", t0)])
    source = _listing_table(spark, [(1, "Cat", "Adult", "Female", 11, "Hamar", t0), (1, "Dog", "Adult", "Female", 11, "Hamar", t0)])
    once = upsert(target, source, LISTING_KEY, LISTING_COLUMNS)
    twice = upsert(once, source, LISTING_KEY, LISTING_COLUMNS)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.groupBy(*LISTING_KEY).count().where("count > 1").count() == 0


def test_null_key_parts_match_themselves(spark):
    t0 = ts("2021-04-01 09:00:00")
    target = _listing_table(spark, [(7, None, "Adult", "Female", 11, "Oslo", t0)])
    source = _listing_table(spark, [(7, None, "Adult", "Female", 11, "Hamar", t0)])
    got = upsert(target, source, LISTING_KEY, LISTING_COLUMNS).collect()
    assert len(got) == 1 and got[0].city == "Hamar"


def test_gif_update_keeps_species_per_key(spark):
    schema = "gif_id string, species string, slug string, gif_url string, trending_datetime timestamp_ntz"
    target = spark.createDataFrame([("g1", "Cat", "old-cat", "u1", None)], schema)
    # The same GIF found under both topics becomes one row per species.
    source = spark.createDataFrame([("g1", "Cat", "new-cat", "u1", None), ("g1", "Dog", "new-cat", "u1", None)], schema)
    got = {(r.species, r.gif_id): r.slug for r in upsert(target, source, GIF_KEY, GIF_COLUMNS).collect()}
    assert got == {("Cat", "g1"): "new-cat", ("Dog", "g1"): "new-cat"}


def test_versioned_upsert_never_takes_an_older_row(spark):
    schema = "species string, id long, v long, city string"
    target = spark.createDataFrame([("Cat", 1, 5, "new")], schema).withColumn("_version", F.struct("v"))
    source = spark.createDataFrame([("Cat", 1, 3, "old"), ("Cat", 2, 1, "x")], schema).withColumn("_version", F.struct("v"))
    base = target.select("species", "id", "city", "_version")
    src = source.select("species", "id", "city", "_version")
    got = {r.id: r.city for r in upsert(base, src, ["species", "id"], ["species", "id", "city"], version="_version").collect()}
    assert got == {1: "new", 2: "x"}


def test_latest_per_key_breaks_ties_by_greatest_values_nulls_lowest(spark):
    df = spark.createDataFrame(
        [("Cat", 1, 2, "Oslo"), ("Cat", 1, 2, None), ("Cat", 1, 1, "Zz"), ("Dog", 1, 1, None)], "species string, id long, batch_id long, city string"
    )
    got = {(r.species, r.id): r.city for r in latest_per_key(df, ["species", "id"], ["batch_id", "city"], ["city"]).collect()}
    assert got == {("Cat", 1): "Oslo", ("Dog", 1): None}


def test_key_violations_and_strict_merge(spark):
    t0 = ts("2021-04-01 09:00:00")
    stage = _listing_table(
        spark,
        [(1, "Cat", "Adult", "F", 1, "Oslo", t0), (1, "Cat", "Adult", "F", 1, "Oslo", t0), (1, "Cat", "Adult", "F", 1, "Bergen", t0), (None, "Dog", "Baby", "M", 2, None, t0), (3, "Dog", "Baby", "M", 3, None, t0)],
    )
    got = {(r.kind, r.species, r.id): r.versions for r in key_violations(stage, LISTING_KEY, "id", LISTING_COLUMNS).collect()}
    assert got == {("conflict", "Cat", 1): 2, ("null_key", "Dog", None): 1}
    with pytest.raises(KeyViolationError):
        require_unique_keys(stage, LISTING_KEY, "id", LISTING_COLUMNS)
    require_unique_keys(stage.where("id = 3"), LISTING_KEY, "id", LISTING_COLUMNS)


SLUGS = ["funny-cat", "hot-dog", "dog-park", "doggo", "vacation-dogg", "Cat-bird", None]


def test_slug_rules(spark):
    df = spark.createDataFrame([(s,) for s in SLUGS], "slug string")
    assert [r.slug for r in df.where(slug_any("slug")).collect()] == ["funny-cat", "hot-dog", "vacation-dogg"]
    assert [r.slug for r in df.where(slug_exclude("slug")).collect()] == ["funny-cat", "hot-dog", "dog-park", "vacation-dogg"]
    labels = {r.slug: r.s for r in df.select("slug", species_from_slug("slug").alias("s")).collect()}
    assert labels["vacation-dogg"] == ["Cat"] and labels["dog-park"] == ["Dog"] and labels["doggo"] == [] and labels[None] == []
    both = spark.createDataFrame([("cat-and-dog",)], "slug string").select(species_from_slug("slug").alias("s")).first().s
    assert both == ["Cat", "Dog"]


@pytest.mark.parametrize("rows,kept", [([90, 90, 90, 90], [0, 1, 2]), ([100, 100, 100], [0, 1]), ([0, 0, 250, 5], [0, 1, 2])])
def test_page_quota(spark, rows, kept):
    pages = spark.createDataFrame([(i, 1, "cat", i, n, 100 * i) for i, n in enumerate(rows)], "page_id long, run_id long, topic string, page_no long, n long, off long")
    out = page_quota(pages, ["run_id", "topic"], ["page_no", "page_id"], "n", F.lit(200), "off", F.lit(5000))
    assert sorted(r.page_id for r in out.collect()) == kept


def test_bucketed_prefix_sum_equals_single_window(spark):
    from pawprint.operators.quota import prior_totals

    # One hot group with many pages (some landed twice) and a few small ones.
    rows = [(0, p, p * 7 % 5) for p in range(300)] + [(0, p, 1) for p in range(0, 300, 37)] + [(g, p, 2) for g in (1, 2) for p in range(4)]
    df = spark.createDataFrame([(i, g, p, n) for i, (g, p, n) in enumerate(rows)], "page_id long, g long, page_no long, n long")
    one = {r.page_id: r.prior_rows for r in prior_totals(df, ["g"], ["page_no", "page_id"], "n").collect()}
    two = {r.page_id: r.prior_rows for r in prior_totals(df, ["g"], ["page_no", "page_id"], "n", F.floor(F.col("page_no") / 16)).collect()}
    assert one == two and len(one) == len(rows)


def test_page_quota_respects_the_offset_cap_and_carried_rows(spark):
    pages = spark.createDataFrame([(0, 1, "cat", 0, 10, 0), (1, 1, "cat", 1, 10, 100), (2, 1, "cat", 2, 10, 200)], "page_id long, run_id long, topic string, page_no long, n long, off long")
    capped = page_quota(pages, ["run_id", "topic"], ["page_no", "page_id"], "n", F.lit(200), "off", F.lit(150))
    assert sorted(r.page_id for r in capped.collect()) == [0, 1]
    carried = page_quota(pages, ["run_id", "topic"], ["page_no", "page_id"], "n", F.lit(200), "off", F.lit(5000), carried=F.lit(185))
    assert sorted((r.page_id, r.prior_rows) for r in carried.collect()) == [(0, 185), (1, 195)]


def test_zip_by_rank_pairs_kth_rows(spark):
    vol = spark.createDataFrame([("Cat", "1", 5), ("Cat", "2", 6), ("Cat", "3", 7), ("Dog", "2", 1), ("Dog", "5", 2), ("Bird", "1", 9)], "species string, day string, n long")
    got = sorted((r.k, r.cat_day, r.dog_day) for r in R.zip_by_rank(vol, "species", ("Cat", "Dog"), "day", "n").collect())
    assert got == [(1, "1", "2"), (2, "2", "5")]


def test_window_bounds_are_half_open(spark):
    df = spark.createDataFrame([(ts("2021-01-01 00:00:00"),), (ts("2021-08-24 00:00:00"),), (ts("2021-08-23 23:59:59"),), (None,)], "t timestamp_ntz")
    got = [r.t for r in R.in_window(df, "t", "2021-01-01", "2021-08-24").collect()]
    assert got == [ts("2021-01-01 00:00:00"), ts("2021-08-23 23:59:59")]


def test_distance_limit_is_inclusive(spark):
    df = spark.createDataFrame([(50.0,), (50.0001,), (None,), (0.0,)], "distance double")
    assert df.where(F.col("distance") <= L.SEARCH_DISTANCE).count() == 2


def test_count_species_versus_count_rows(spark):
    t = ts("2021-04-02 09:00:00")
    df = spark.createDataFrame([("Cat", t), (None, t)], "species string, t timestamp_ntz")
    assert sum(r.daily_vol for r in R.daily_volume(df, "t", "2021-04-01", "2021-04-03").collect()) == 1
    assert sum(r.daily_vol for r in R.daily_volume(df, "t", count_all=True).collect()) == 2


def test_date_spine(spark):
    assert date_spine(spark, "2021-01-01", "2021-04-18").count() == 108
    assert date_spine(spark, "2021-04-08", "2021-04-08").count() == 1
    with pytest.raises(ValueError):
        date_spine(spark, "2021-04-09", "2021-04-08")


def test_golden_report(spark):
    """A hand-built input (made up for this test) whose report is the eight-row export
    the charts were drawn from."""
    listing_schema = "species string, date_published timestamp_ntz"
    gif_schema = "species string, trending_datetime timestamp_ntz"

    def d(text: str) -> dt.datetime:
        return ts(f"2021-{text}")

    listings = spark.createDataFrame(
        [("Dog", d(x)) for x in ["04-01 00:00:00", "04-04 09:00:00", "04-04 10:00:00", "04-05 09:00:00", "04-06 09:00:00", "04-06 10:00:00"]]
        + [("Cat", d(x)) for x in ["04-06 09:00:00", "04-06 09:00:00", "04-06 10:00:00", "04-06 11:00:00", "04-06 12:00:00"]]
        + [("Cat", d("03-31 23:59:59")), ("Cat", d("04-08 00:00:00")), ("Bird", d("04-02 09:00:00"))],
        listing_schema,
    )
    gifs = spark.createDataFrame([("Dog", d(x)) for x in ["04-01 00:00:00", "04-07 09:00:00", "04-07 23:59:59"]], gif_schema)
    got = [tuple(r) for r in R.daily_report(spark, listings, gifs, "2021-04-01", "2021-04-08").orderBy("date").collect()]
    assert got == [
        ("2021-04-01", 0, 1, 0, 1),
        ("2021-04-02", 0, 0, 0, 0),
        ("2021-04-03", 0, 0, 0, 0),
        ("2021-04-04", 0, 2, 0, 0),
        ("2021-04-05", 0, 1, 0, 0),
        ("2021-04-06", 4, 2, 0, 0),
        ("2021-04-07", 0, 0, 0, 2),
        ("2021-04-08", 0, 0, 0, 0),
    ]
    records = R.daily_report(spark, listings, gifs, "2021-04-01", "2021-04-08", distinct=False).orderBy("date").collect()
    assert records[5].cat_adoption == 5
    short = R.daily_report(spark, listings, gifs, "2021-04-01", "2021-04-08", include_end_row=False)
    assert short.count() == 7


def test_positions_are_consecutive_across_ranges(spark):
    n = 400_000
    v = F.col("id") * 7919 % n
    df = spark.range(0, n, 1, 7).select((v / 1000).cast("long").alias("day"), v.alias("v"), F.sha1(F.col("id").cast("string")).alias("other"))
    out = with_position(df, "day", [F.col("day"), F.col("v")])
    assert out.count() == n
    assert out.where(F.col("position") != F.col("v") + 1).count() == 0


def test_first_rows_per_group_matches_brute_force(spark):
    rows = [(g, i, (i * 37) % 11) for g in range(3) for i in range(50 if g == 0 else 5)]
    df = spark.createDataFrame(rows, "g long, i long, o long")
    got = sorted((r.g, r.i) for r in first_rows_per_group(df, ["g"], [F.col("o"), F.col("i")], 4).collect())
    want = []
    for g in range(3):
        group = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        want += [(g, r[1]) for r in group[:4]]
    want.sort()
    assert got == want


def test_gif_item_rules(spark):
    long = "x" * 256
    df = spark.createDataFrame([("ok", "s", "u"), ("", "s", "u"), (None, "s", "u"), (long, long, long), ("ok", None, None)], "gif_id string, slug string, gif_url string")
    got = [r.r for r in df.select(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in G.item_rules()])).alias("r")).collect()]
    assert got == [[], ["gif_id_missing"], ["gif_id_missing"], ["gif_id_length", "slug_length", "gif_url_length"], []]


def test_mixed_date_formats(spark):
    df = spark.createDataFrame([("2021-04-01",), ("2021/04/08",), ("4/1/21",), ("12/31/20",), ("2021-02-30",), ("",), (None,)], "raw string")
    got = [r.d for r in df.select(parse_mixed_dates("raw").alias("d")).collect()]
    assert got == [dt.date(2021, 4, 1), dt.date(2021, 4, 8), dt.date(2021, 4, 1), dt.date(2020, 12, 31), None, None, None]


def test_strict_modes_raise(spark):
    from pawprint.operators.conform import InvalidRowsError
    from pawprint.plans.staging import listing_source

    t0 = ts("2021-04-01 09:00:00")
    stage = _listing_table(spark, [(1, "Cat", "A", "F", 1, "Oslo", t0), (1, "Cat", "A", "F", 1, "Bergen", t0)]).withColumn("batch_id", F.lit(1).cast("long"))
    assert listing_source(stage).count() == 1
    with pytest.raises(KeyViolationError):
        listing_source(stage, on_conflict="fail")
    df = spark.range(3)
    with pytest.raises(InvalidRowsError):
        split_valid(df, [("big", F.col("id") > 1)], on_invalid="fail")
    valid, _ = split_valid(df, [("big", F.col("id") > 5)], on_invalid="fail")
    assert valid.count() == 3


def test_create_tables_writes_typed_empty_tables(spark):
    import tempfile

    from pawprint.sinks.tables import TABLES, create_tables

    folder = tempfile.mkdtemp(prefix="pawprint-tables-")
    assert sorted(create_tables(spark, folder)) == sorted(TABLES)
    assert create_tables(spark, folder) == []
    for name, schema in TABLES.items():
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        assert df.count() == 0 and [f.name for f in df.schema] == [f.name for f in schema]
