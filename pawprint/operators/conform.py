"""Validation against the stored tables' types and widths.

Instead of failing a whole append on the first bad row, every row is checked by every
rule and the broken rules are listed in order; valid rows and rejects are two filters
of one annotated frame, so together they are exactly the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


def too_long(c: Column | str, limit: int) -> Column:
    """Text longer than ``limit`` characters once trailing spaces are removed; null passes."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.length(F.rtrim(c)) > limit, F.lit(False))


def outside_int(c: Column | str) -> Column:
    """A whole number outside the 32-bit signed range; null passes."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce((c < INT_MIN) | (c > INT_MAX), F.lit(False))


def int_text(c: Column | str) -> Column:
    """Optionally signed decimal text as a 32-bit integer, null when it is not one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(SIGNED_INTEGER), c.try_cast("int"))


def reasons(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of broken rules, in the given order (empty when none is broken)."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))


class InvalidRowsError(ValueError):
    """Validation in ``fail`` mode found rows breaking a rule."""


def split_valid(
    df: DataFrame,
    rules: Sequence[tuple[str, Column]],
    column: str = "reasons",
    on_invalid: str = "reject",
) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)``: rows breaking no rule, and rows with their ``reasons``.

    With ``on_invalid="fail"`` any broken rule raises :class:`InvalidRowsError` instead
    (this runs a job that looks for one invalid row).
    """
    annotated = df.withColumn(column, reasons(rules))
    valid = annotated.where(F.size(column) == 0).drop(column)
    rejects = annotated.where(F.size(column) > 0)
    if on_invalid == "fail":
        sample = rejects.limit(3).collect()
        if sample:
            raise InvalidRowsError(f"rows break the staging rules, e.g. {sample}")
    elif on_invalid != "reject":
        raise ValueError(f"on_invalid must be 'reject' or 'fail', not {on_invalid!r}")
    return valid, rejects
