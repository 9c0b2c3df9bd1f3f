"""Display formatting of report numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = ["format_quantity", "format_ratio", "format_share"]


def format_quantity(c, unit: str) -> Column:
    """Truncate toward zero, add thousands commas and append the unit."""
    v = F.col(c) if isinstance(c, str) else c
    return F.when(v.isNotNull(),
                  F.concat(F.format_number(v.cast("long"), 0), F.lit(unit)))


def format_ratio(c, unit: str) -> Column:
    """Whole percent, rounding half to even; null stays null."""
    v = F.col(c) if isinstance(c, str) else c
    return F.when(v.isNotNull(),
                  F.concat(F.bround(v, 0).cast("long").cast("string"), F.lit(unit)))


def format_share(word, c, unit: str) -> Column:
    """``word(12.3%)``: one decimal, rounding half to even; null share gives null."""
    w = F.col(word) if isinstance(word, str) else word
    v = F.col(c) if isinstance(c, str) else c
    rounded = F.format_string("%.1f", F.bround(v, 1))
    return F.when(v.isNotNull(), F.concat(w, F.lit("("), rounded, F.lit(unit), F.lit(")")))
