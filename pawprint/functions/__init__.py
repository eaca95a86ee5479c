"""Column expressions shared by the jobs: time parsing, day labels and text rules."""

from pawprint.functions.times import (
    date_spine,
    day_label,
    parse_gif_time,
    parse_listing_time,
    parse_mixed_dates,
)
from pawprint.functions.text import contains_any_rule, slug_any, slug_exclude, species_from_slug

__all__ = [
    "contains_any_rule",
    "date_spine",
    "day_label",
    "parse_gif_time",
    "parse_listing_time",
    "parse_mixed_dates",
    "slug_any",
    "slug_exclude",
    "species_from_slug",
]
