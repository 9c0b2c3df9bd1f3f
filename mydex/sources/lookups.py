"""Lookup tables: size-checked broadcast and report variables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups at or below this many rows are broadcast; larger ones are joined
# with a shuffle so that executor memory never holds an unbounded table.
BROADCAST_MAX_ROWS = 100_000


def checked_broadcast(df: DataFrame, count_of: DataFrame | None = None,
                      max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count (or that of ``count_of``) is small.

    The count runs on the lookup alone, never on the fact table.
    """
    n = (count_of if count_of is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df


def resolve_report_variables(variables: DataFrame) -> DataFrame:
    """One value per (model, key): that of the row with the smallest pos."""
    return (variables.groupBy("model", "key")
            .agg(F.min_by("value", "pos").alias("value"))
            .select("model", "key", "value"))


def report_settings(variables: DataFrame) -> dict:
    """Units and percentile ranks as Python values for building report expressions.

    The resolved variables table has one row per (model, key), a handful of
    rows, so it is collected.
    """
    rows = resolve_report_variables(variables).collect()
    resolved = {(r["model"], r["key"]): r["value"] for r in rows}
    from mydex import labels
    units = {k: resolved.get(("common", k), v) for k, v in labels.DEFAULT_UNITS.items()}
    ranks = {k: float(resolved.get(("shopping_section1", k), v)) for k, v in labels.DEFAULT_RANKS.items()}
    return {"units": units, "ranks": ranks}
