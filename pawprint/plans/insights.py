"""Questions about adoptions and GIFs that the landed tables can answer beyond the daily report."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawprint.functions.text import species_from_slug
from pawprint.functions.times import parse_listing_time
from pawprint.operators.hazards import hazard_ratios
from pawprint.operators.linkage import link_records
from pawprint.plans import listings, reports
from pawprint.schemas import GIF_COLUMNS, LISTING_COLUMNS, LISTING_KEY, LISTING_VALUES
from pawprint.sources.pages import explode_items, parse_pages
from pawprint.sources.tables import read_table

SPECIES = ("Cat", "Dog")
LONGEST_LAG_DAYS = 14


AGES = ("Adult", "Baby", "Young", "Senior")
GENDERS = ("Male", "Female")
SIZES = ("Medium", "Small", "Large", "Extra Large")
# What tells one animal's listings from another's, whoever lists it.
TRAITS = ("species", "gender", "size", "age")
TOLD = ("name", "description", *TRAITS)


def listing_waits(records: DataFrame, *more: Column) -> DataFrame:
    """Per cat or dog listing: ``wait_days``, ``adopted_on`` (null while it waits) and ``more`` aggregates of its records.

    A listing waits from its first publication day to the day it was first seen adopted;
    one not adopted yet counts as waiting up to the day it was last seen.
    """
    seen = records.where(F.col("species").isin(*SPECIES)).groupBy("species", "id").agg(
        F.to_date(F.min(parse_listing_time("published_at"))).alias("start"),
        F.to_date(F.min(F.when(F.col("status") == "adopted", F.col("fetched_at")))).alias("adopted_on"),
        F.to_date(F.max("fetched_at")).alias("last_seen"),
        *more,
    )
    days = F.greatest(F.lit(0), F.datediff(F.coalesce("adopted_on", "last_seen"), "start"))
    return seen.where(F.col("start").isNotNull()).withColumn("wait_days", days).drop("start", "last_seen")


def adoption_wait_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long cats and dogs wait to be adopted: a Kaplan-Meier estimate per species."""
    records = read_table(spark, source_dir, "listing_records", ["species", "id", "status", "published_at", "fetched_at"])
    waits = listing_waits(records)
    # From here on there is one row per species and number of days.
    counts = waits.groupBy("species", "wait_days").agg(F.count("*").alias("n"), F.count("adopted_on").alias("adopted"))
    longer = Window.partitionBy("species").orderBy(F.desc("wait_days"))
    shorter = Window.partitionBy("species").orderBy("wait_days")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(longer)).where(F.col("adopted") > 0)
    share = F.product(1 - F.col("adopted") / F.col("at_risk")).over(shorter)
    return at_risk.select("species", "wait_days", "at_risk", "adopted", share.alias("share_waiting"))


def adoption_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """How age, gender and size change how soon cats and dogs are adopted, counting those still waiting.

    A hazard ratio above 1 means adopted sooner than adult, male or medium-sized animals are.
    """
    levels = {"age": AGES, "gender": GENDERS, "size": SIZES}
    columns = ["species", "id", "status", "published_at", "fetched_at", *levels]
    # A listing's first known level; later records may correct or lose it.
    first = [F.min(F.when(F.col(a).isin(*known), F.struct("fetched_at", a)))[a].alias(a) for a, known in levels.items()]
    waits = listing_waits(read_table(spark, source_dir, "listing_records", columns), *first).dropna(subset=list(levels))
    ratios = hazard_ratios(waits.withColumn("ended", F.col("adopted_on").isNotNull()), "species", SPECIES, levels)
    return ratios.withColumnRenamed("ended", "adopted")


def latest_listings(records: DataFrame) -> DataFrame:
    """Each listing id's latest record by its place in the feed."""
    fields = F.struct(*records.columns)
    place = F.struct("fetched_at", "search_id", "page_no", "position", F.xxhash64(fields))
    # Two parts, so that a query that only needs what tells animals apart doesn't shuffle the rest.
    told, rest = F.struct(*TOLD), F.struct(*[c for c in records.columns if c not in ("id", *TOLD)])
    latest = records.groupBy("id").agg(F.max_by(told, place).alias("told"), F.max_by(rest, place).alias("rest"))
    return latest.select("id", "told.*", "rest.*").select(*records.columns)


def animals(listings: DataFrame) -> DataFrame:
    """``listings`` with ``animal``, the least id among the listings of the same animal.

    An animal that another shelter lists again has a new id there. Its description, name and
    traits tell; ids, shelters and contacts don't count.
    """
    return link_records(listings, "id", "name", "description", TRAITS, "animal")


def gif_adoption_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether GIF activity runs ahead of adoption listings: their correlation at lags of up to two weeks.

    With a positive ``lag_days`` the posts come first.
    """
    tables = read_table(spark, source_dir, "listing_current", LISTING_COLUMNS), read_table(spark, source_dir, "gif_current", GIF_COLUMNS)
    report = reports.build_report(spark, *tables, reports.FULL_SPAN_START, reports.FULL_SPAN_END)
    days = report.where(F.to_date("date") < F.lit(reports.FULL_SPAN_END).cast("date")).select(
        F.to_date("date").alias("day"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("species"), F.col(f"{s.lower()}_post").alias("posts"), F.col(f"{s.lower()}_adoption").alias("adoptions")) for s in SPECIES])).alias("x"),
    ).select("day", "x.*")
    lags = F.explode(F.sequence(F.lit(-LONGEST_LAG_DAYS), F.lit(LONGEST_LAG_DAYS))).alias("lag_days")
    posts = days.select("species", "day", "posts", lags).withColumn("day", F.date_add("day", F.col("lag_days")))
    pairs = posts.join(days.select("species", "day", "adoptions"), ["species", "day"]).groupBy("species", "lag_days")
    varied = (F.min("posts") < F.max("posts")) & (F.min("adoptions") < F.max("adoptions"))
    return pairs.agg(F.count("*").alias("pairs"), F.when(varied, F.corr("posts", "adoptions")).alias("correlation"))


def missed_pet_gifs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cat and dog GIFs of the trending feed, and whether the topic searches had them first, later or never."""

    def items(table: str) -> DataFrame:
        found = explode_items(parse_pages(read_table(spark, source_dir, table)), ["page_id", "fetched_at"])
        return found.where(F.col("gif_id") != "")

    trending = items("trending_feed_pages").select("gif_id", "page_id", "fetched_at", F.explode(species_from_slug("slug")).alias("species"))
    trending = trending.groupBy("species", "gif_id").agg(
        F.countDistinct("page_id").alias("trending_pages"), F.min("fetched_at").alias("trending_first")
    )
    searched = items("gif_search_pages").groupBy("gif_id").agg(F.min("fetched_at").alias("search_first"))
    outcome = F.when(F.col("search_first").isNull(), "missed").when(F.col("search_first") > F.col("trending_first"), "later").otherwise("found")
    return trending.join(searched, "gif_id", "left").select(
        "species", "gif_id", "trending_pages", "trending_first", "search_first", outcome.alias("outcome")
    )


def listing_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each listing with the time span in which it held."""
    rows = listings.listing_conform(spark, source_dir)
    # Of several records fetched at one time, the one that a load takes as latest.
    order = F.struct(*[c for c in listings.FEED_ORDER if c != "fetched_at"], *LISTING_VALUES)
    at_once = rows.groupBy(*LISTING_KEY, "fetched_at").agg(F.max(order).alias("x"))
    by_time = Window.partitionBy(*LISTING_KEY).orderBy("fetched_at")
    values = F.struct(*[F.col(f"x.{c}").alias(c) for c in LISTING_VALUES])
    changed = at_once.select(*LISTING_KEY, "fetched_at", values.alias("now")).withColumn("before", F.lag("now").over(by_time))
    versions = changed.where(~F.col("now").eqNullSafe(F.col("before")))
    return versions.select(
        "species", F.col("id").cast("long").alias("id"), F.row_number().over(by_time).cast("long").alias("version"),
        "now.age", "now.gender", F.col("now.animal_id").cast("long").alias("animal_id"), "now.city", "now.date_published",
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_time).alias("valid_to"),
    )


def _city_key(name: Column) -> Column:
    """What all spellings of a city share: lower case, no accents, single spaces, no state behind a comma."""

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        bare = names.str.lower().str.normalize("NFD").str.replace(r"[̀-ͯ]", "", regex=True)
        return bare.str.replace(r"\s+", " ", regex=True).str.strip().str.replace(r" ?, ?[a-z]{2}$", "", regex=True)

    return plain(name)


def adoptable_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cats and dogs still up for adoption per city, each city under its most frequent spelling."""
    columns = ["species", "id", "status", "fetched_at", "search_id", "page_no", "position", F.col("contact.address.city").alias("city")]
    records = read_table(spark, source_dir, "listing_records").select(*columns).where(F.col("species").isin(*SPECIES))
    last = F.max(F.struct("fetched_at", "search_id", "page_no", "position", "status", "city")).alias("last")
    open_ = records.groupBy("species", "id").agg(last).where(F.col("last.status") == "adoptable")
    spellings = open_.groupBy(F.col("last.city").alias("spelling"), "species").agg(F.count("*").alias("n"))
    # From here on there is one row per spelling and species.
    keyed = spellings.withColumn("key", F.nullif(_city_key(F.col("spelling")), F.lit("")))
    often = keyed.where(F.col("key").isNotNull()).groupBy("key", "spelling").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("n"), "spelling"))
    names = often.withColumn("rank", rank).where("rank = 1").select("key", F.col("spelling").alias("city"))
    return keyed.groupBy("key", "species").agg(F.sum("n").alias("listings")).join(names, "key", "left").select("city", "species", "listings")
