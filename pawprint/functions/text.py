"""Slug rules that decide whether a GIF is about cats or dogs.

Matching is exact and case-sensitive on the raw slug, the way SQL ``LIKE`` treats it:
``vacation`` contains ``cat``; ``%dog`` is a suffix test. A null slug gives a null
predicate, which a filter treats as no match. The predicates are plain ``contains`` and
``endswith`` tests so that Spark can push them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slug_any(slug: Column | str = "slug") -> Column:
    """Slug contains ``cat`` anywhere or ends with ``dog`` (``LIKE '%cat%' OR LIKE '%dog'``)."""
    s = _col(slug)
    return s.contains("cat") | s.endswith("dog")


def slug_exclude(slug: Column | str = "slug") -> Column:
    """Slug contains ``cat``, or contains ``dog`` but not ``dogg`` (``a OR (b AND NOT c)``)."""
    s = _col(slug)
    return s.contains("cat") | (s.contains("dog") & ~s.contains("dogg"))


def contains_any_rule(c: Column | str, include: str, exclude: Sequence[str] = ()) -> Column:
    """``c`` contains ``include`` and none of ``exclude``; null for a null ``c``."""
    c = _col(c)
    cond = c.contains(include)
    for x in exclude:
        cond = cond & ~c.contains(x)
    return cond


# Species labels given to trending-feed GIFs by their slug: (label, required fragment, excluded fragments).
SLUG_SPECIES_RULES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("Cat", "cat", ()),
    ("Dog", "dog", ("dogg",)),
)


def species_from_slug(slug: Column | str = "slug", rules=SLUG_SPECIES_RULES) -> Column:
    """Array of every species label whose rule the slug passes (empty when none does)."""
    return F.array_compact(F.array(*[F.when(contains_any_rule(slug, inc, exc), F.lit(label)) for label, inc, exc in rules]))
