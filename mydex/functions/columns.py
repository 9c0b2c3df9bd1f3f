"""Scalar column helpers.

Each helper returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mydex import labels

__all__ = [
    "scrub_text", "blank_to_null", "decode_gender", "normalize_status",
    "is_cancel_status", "year_of", "month_of", "category_levels",
    "proposal_of", "stem_of", "number_or_null", "parse_created", "scheme_of",
    "null_safe_join",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scrub_text(c) -> Column:
    """Delete CR, LF and tab; then a value of exactly two spaces becomes ''."""
    cleaned = F.regexp_replace(_col(c), "[\r\n\t]", "")
    return F.when(cleaned == "  ", F.lit("")).otherwise(cleaned)


def blank_to_null(c) -> Column:
    """'' becomes null; other values pass through."""
    return F.nullif(_col(c), F.lit(""))


def decode_gender(c) -> Column:
    """Gender code compared as text: '0' → 'F', '1' → 'M', anything else kept."""
    g = _col(c)
    return F.when(g == "0", "F").when(g == "1", "M").otherwise(g)


def is_cancel_status(c) -> Column:
    """True when a status contains any of the cancellation words."""
    s = _col(c)
    cond = None
    for word in labels.CANCEL_WORDS:
        term = s.contains(word)
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def normalize_status(c) -> Column:
    """Statuses containing a cancellation word become 'cancel'."""
    return F.when(is_cancel_status(c), F.lit(labels.CANCEL)).otherwise(_col(c))


def year_of(date) -> Column:
    """Characters 1-4 of a date text, whatever its separators."""
    return F.substring(_col(date), 1, 4)


def month_of(date) -> Column:
    """Characters 6-7 of a date text, whatever its separators."""
    return F.substring(_col(date), 6, 2)


def category_levels(categories, max_levels: int = 4) -> list[Column]:
    """Split an array of ``{category}`` structs into null-padded level columns.

    More levels than ``max_levels`` fail the job with a clear error.
    """
    arr = _col(categories)
    guard = F.when(F.size(arr) > max_levels,
                   F.raise_error(F.lit(f"more than {max_levels} category levels")))
    out = []
    for i in range(max_levels):
        level = F.get(arr, i)["category"]
        if i == 0:
            level = F.coalesce(guard.cast("string"), level)
        out.append(level.alias(f"category{i + 1}"))
    return out


def proposal_of(file_name) -> Column:
    """The proposal (survey campaign): file name text before the first '/'."""
    return F.substring_index(_col(file_name), "/", 1)


def stem_of(file_name) -> Column:
    """File stem: base name after the last '/' up to the first '.json'."""
    base = F.substring_index(_col(file_name), "/", -1)
    return F.substring_index(base, ".json", 1)


NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number_or_null(c) -> Column:
    """Decimal text as a double; anything else (``10d``, ``NaN``, ``Infinity``) becomes null."""
    return F.when(_col(c).cast("string").rlike(NUMBER), _col(c).try_cast("double"))


def parse_created(c) -> Column:
    """Client creation time as a UTC timestamp.

    Accepts ISO text with milliseconds and 'Z', epoch milliseconds as digits,
    and 'yyyy-MM-dd HH:mm:ss'; anything else gives null.
    """
    s = _col(c)
    iso = F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    plain = F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))
    epoch = F.when(s.rlike("^[0-9]+$"),
                   F.timestamp_millis(s.try_cast("long")))
    return F.coalesce(
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"), iso),
        epoch,
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), plain),
    )


def scheme_of(record_json) -> Column:
    """The ``identifier.scheme`` tag of one record held as JSON text."""
    return F.get_json_object(_col(record_json), "$.identifier.scheme")


def null_safe_join(left, right, keys: list[str], how: str = "inner"):
    """Join on ``keys`` where null equals null, keeping one copy of each key."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
