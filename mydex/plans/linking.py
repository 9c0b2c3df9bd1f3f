"""Identity linking job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mydex.operators import linking
from mydex.plans.shopping import lines_of


def linked_user_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that share market orders, grouped into connected components."""
    return linking.linked_user_groups(lines_of(spark, tables_dir))
