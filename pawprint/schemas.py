"""Declared schemas and storage rules of the landed, staged and keyed tables.

Landed JSON is always read with these schemas, never inferred, so a new or missing
field in a response cannot change the plan. Length limits are the stored tables'
column widths; ``conform`` enforces them because a cast alone never checks length.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One element of a GIF search response's ``data`` array: only the fields the load uses.
GIF_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("bitly_gif_url", T.StringType()),
        T.StructField("trending_datetime", T.StringType()),
    ]
)

# A GIF response body; malformed text lands in ``_corrupt_record``.
GIF_BODY = T.StructType(
    [
        T.StructField("data", T.ArrayType(GIF_ITEM)),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

# A landed listing record, nested as the listing search returns it.
LISTING_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("organization_id", T.StringType()),
        T.StructField("animal_id", T.StringType()),
        T.StructField("species", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
        T.StructField(
            "contact",
            T.StructType(
                [
                    T.StructField("email", T.StringType()),
                    T.StructField("phone", T.StringType()),
                    T.StructField(
                        "address",
                        T.StructType(
                            [
                                T.StructField("city", T.StringType()),
                                T.StructField("state", T.StringType()),
                                T.StructField("postcode", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField("published_at", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("search_id", T.LongType()),
        T.StructField("animal_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("search_distance", T.IntegerType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("results_per_page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

GIF_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("request_offset", T.LongType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

TRENDING_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

GIF_TOPICS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("species", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("quota", T.IntegerType()),
        T.StructField("offset_cap", T.IntegerType()),
        T.StructField("active", T.BooleanType()),
    ]
)

# Keyed tables: business columns in stored order, and their keys.
LISTING_COLUMNS = ("id", "species", "age", "gender", "animal_id", "city", "date_published")
LISTING_KEY = ("species", "id")
LISTING_VALUES = ("age", "gender", "animal_id", "city", "date_published")

GIF_COLUMNS = ("gif_id", "species", "slug", "gif_url", "trending_datetime")
GIF_KEY = ("species", "gif_id")
GIF_VALUES = ("slug", "gif_url", "trending_datetime")
GIF_STAGE_COLUMNS = ("species", "gif_id", "slug", "gif_url", "trending_datetime")

LISTING_CURRENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("species", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("animal_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("date_published", T.TimestampNTZType()),
    ]
)

GIF_CURRENT = T.StructType(
    [
        T.StructField("gif_id", T.StringType()),
        T.StructField("species", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("gif_url", T.StringType()),
        T.StructField("trending_datetime", T.TimestampNTZType()),
    ]
)

# Widths of the staged listing text columns (characters, trailing spaces ignored).
LISTING_TEXT_LIMITS = (("species", 4, "species_length"), ("age", 10, "age_length"), ("gender", 6, "gender_length"))

# Width of every staged GIF text column.
GIF_TEXT_LIMIT = 255

# The wide daily report.
REPORT = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("cat_adoption", T.LongType()),
        T.StructField("dog_adoption", T.LongType()),
        T.StructField("cat_post", T.LongType()),
        T.StructField("dog_post", T.LongType()),
    ]
)

# Measures of the wide report: (column, source tag, species value counted).
REPORT_SERIES = (
    ("cat_adoption", "adoption", "Cat"),
    ("dog_adoption", "adoption", "Dog"),
    ("cat_post", "giphy", "Cat"),
    ("dog_post", "giphy", "Dog"),
)
REPORT_MEASURES = tuple(name for name, _, _ in REPORT_SERIES)
