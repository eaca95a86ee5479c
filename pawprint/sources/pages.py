"""Landed GIF response pages.

A landed page is one row: the request that was made plus the raw response body. The
body is parsed with a declared schema into an array of items *inside that row*, so
page-scoped steps (repeated-time removal, per-page counts) run without any shuffle
and a page is never split across tasks or stream batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawprint.schemas import GIF_BODY

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", **_STRICT}

ITEM_FIELDS = ("position", "gif_id", "slug", "gif_url", "trending_raw")


def _one_json_value(body: Column) -> Column:
    """Whether a text is exactly one JSON value.

    The parser stops after the first value and ignores what follows. With a mark behind the
    text, in one array, anything but a single complete value displaces the mark.
    """
    mark = F.sha1(body)
    values = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(values) == 2) & (F.try_element_at(values, F.lit(2)) == mark), F.lit(False))


def _page_reason(http_status: Column, body: Column, parsed: Column) -> Column:
    """Why a page yields no items, or null when it is usable.

    The declared-schema parse settles the common case; only pages it cannot read are
    re-read as generic JSON to tell broken text from a body without a ``data`` array.
    """
    clean = parsed.isNotNull() & parsed["_corrupt_record"].isNull() & parsed["data"].isNotNull()
    variant = F.try_parse_json(body)
    data_is_array = F.try_variant_get(variant, "$.data", "array<variant>").isNotNull()
    return (
        F.when(F.coalesce(http_status, F.lit(-1)) != 200, F.lit("http_status"))
        .when(body.isNull(), F.lit("no_body"))
        .when(~_one_json_value(body), F.lit("bad_json"))
        .when(clean, F.lit(None).cast("string"))
        .when(variant.isNull(), F.lit("bad_json"))
        .when(~data_is_array, F.lit("no_data"))
    )


def _items_of(parsed: Column, body: Column) -> Column:
    """Array of ``struct(position, gif_id, slug, gif_url, trending_raw)`` in page order."""
    data = F.coalesce(
        parsed["data"],
        F.try_variant_get(F.try_parse_json(body), "$.data", "array<struct<id string, slug string, bitly_gif_url string, trending_datetime string>>"),
    )
    return F.transform(
        data,
        lambda x, i: F.struct(
            i.alias("position"),
            x["id"].alias("gif_id"),
            x["slug"].alias("slug"),
            x["bitly_gif_url"].alias("gif_url"),
            x["trending_datetime"].alias("trending_raw"),
        ),
    )


def parse_pages(pages: DataFrame, body: str = "body", status: str = "http_status") -> DataFrame:
    """Add ``reason`` (null for a usable page) and ``items`` (null unless usable) to landed pages."""
    parsed = F.from_json(F.col(body), GIF_BODY, _PARSE_OPTIONS)
    staged = pages.withColumn("_parsed", parsed)
    reason = _page_reason(F.col(status), F.col(body), F.col("_parsed"))
    return (
        staged.withColumn("reason", reason)
        .withColumn("items", F.when(F.col("reason").isNull(), _items_of(F.col("_parsed"), F.col(body))))
        .drop("_parsed", body)
    )


def page_rejects(parsed_pages: DataFrame, feed: str) -> DataFrame:
    """Quarantine rows: ``feed, page_id, http_status, reason`` of every unusable page."""
    return parsed_pages.where(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "page_id", "http_status", "reason"
    )


def normalize_topic(topic: Column | str = "topic") -> Column:
    """Search term as configured: trimmed and lower-cased."""
    c = F.col(topic) if isinstance(topic, str) else topic
    return F.lower(F.trim(c))


def explode_items(pages: DataFrame, page_columns: list[str], items: str = "items") -> DataFrame:
    """One row per element of each page's item array, page columns first.

    ``inline_outer`` plus a filter on the always-set ``position`` is used instead of
    ``inline``: for ``inline`` the optimizer infers a ``size(items) > 0`` filter and
    copies the whole array expression into it, which re-evaluates per-page array work.
    """
    return pages.select(*page_columns, F.inline_outer(F.col(items))).where(F.col("position").isNotNull())
