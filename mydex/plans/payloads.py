"""Jobs over whole payloads: the field profile and the copy for analysts."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from mydex.operators import payloads
from mydex.sources import tables


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that arrives in the payloads, with its JSON types and counts."""
    return payloads.payload_field_profile(tables.read_deliveries(spark, tables_dir))


def deidentify_exports(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """All valid submissions with personal identifiers replaced by tokens that still link.

    Pass the same secret ``key`` to get the same tokens in every run.  Without
    one a random key is drawn and forgotten, so tokens link within this copy only.
    """
    return payloads.deidentify(tables.read_deliveries(spark, tables_dir), key or secrets.token_bytes(32))
