"""Landed listing records: nested search results, flattened to the staging columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.functions.times import parse_listing_time

FEED_PLACE = ("search_id", "page_no", "position", "fetched_at")


def flatten_listings(records: DataFrame) -> DataFrame:
    """Keep the fields the load stores: ``contact.address.city`` becomes ``city``; the raw
    ``published_at`` text is kept next to its parsed ``date_published``."""
    return records.select(
        "id",
        "species",
        "age",
        "gender",
        "animal_id",
        F.col("contact.address.city").alias("city"),
        "published_at",
        parse_listing_time("published_at").alias("date_published"),
        *FEED_PLACE,
    )


def parse_listing_times(records: DataFrame) -> DataFrame:
    """Raw publication text next to its wall-clock time and calendar day."""
    t = parse_listing_time("published_at")
    return records.select("id", "published_at", t.alias("date_published"), F.to_date(t).alias("day"))
