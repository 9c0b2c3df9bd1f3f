"""Shopping jobs: purchase lines, the cleaning steps, the item and order tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mydex.operators import envelopes, marts, shopping
from mydex.session import scratch_path
from mydex.sources import tables


def envelopes_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, distinct envelopes with parsed groups."""
    return envelopes.valid_envelopes(tables.read_deliveries(spark, tables_dir))


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shopping.shopping_lines(envelopes_of(spark, tables_dir))


def stages_of(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The cleaning steps.

    The newest-snapshot lines are persisted because the next step reads them
    twice.  They spill to disk rather than fail, and lost blocks are
    recomputed from the plan.
    """
    return shopping.cleaning_stages(lines_of(spark, tables_dir),
                                    tables.read_keyword_rules(spark, tables_dir),
                                    tables.read_market_aliases(spark, tables_dir),
                                    share=lambda df: df.persist(StorageLevel.MEMORY_AND_DISK))


def kept_lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept lines, persisted for plans that read them several times."""
    return stages_of(spark, tables_dir)["kept_lines"].persist(StorageLevel.MEMORY_AND_DISK)


def items_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item table for plans that read it once."""
    return shopping.item_table(stages_of(spark, tables_dir)["kept_lines"])


def shopping_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market purchase lines, one row per order detail."""
    return lines_of(spark, tables_dir)


def dedup_uncategorized_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages_of(spark, tables_dir)["dedup_uncategorized_lines"]


def keep_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages_of(spark, tables_dir)["keep_latest_snapshot"]


def repair_leaf_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages_of(spark, tables_dir)["repair_leaf_category"]


def net_item_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages_of(spark, tables_dir)["net_item_count"]


def drop_status_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages_of(spark, tables_dir)["drop_status_conflicts"]


def normalize_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages_of(spark, tables_dir)["normalize_market"]


def classify_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages_of(spark, tables_dir)["classify_by_keyword"]


def status_conflict_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line groups that status-conflict removal drops, with the reason."""
    return shopping.status_conflict_audit(stages_of(spark, tables_dir)["status_input"])


def preprocess_shopping(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the item and order tables of every proposal; the stored item table.

    The tables replace earlier ones in ``out_dir`` (by default a new folder
    under the checkpoint folder).  ``marts.month_facet`` and
    ``marts.category_facet`` list what the item table holds.
    """
    out = out_dir or scratch_path(spark, "shopping")
    kept = kept_lines_of(spark, tables_dir)
    shopping.item_table(kept).write.mode("overwrite").parquet(f"{out}/items")
    marts.shopping_order_table(kept).write.mode("overwrite").parquet(f"{out}/orders")
    kept.unpersist()
    return spark.read.parquet(f"{out}/items")


def shopping_order_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.shopping_order_table(kept_lines_of(spark, tables_dir))


def order_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.order_category_mix(items_of(spark, tables_dir))


def shopping_month_facet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.month_facet(items_of(spark, tables_dir))


def shopping_category_facet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.category_facet(items_of(spark, tables_dir))


def keyword_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct names each keyword rule classified, 0 for unused rules."""
    classified = stages_of(spark, tables_dir)["classified"]
    hits = (classified.filter(F.col("_rule_pos").isNotNull())
            .groupBy(F.col("_rule_pos").alias("rule_pos"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("name").alias("names")))
    rules = tables.read_keyword_rules(spark, tables_dir).select("rule_pos", "keyword")
    return (rules.join(hits, "rule_pos", "left")
            .select("rule_pos", "keyword",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("names", F.lit(0)).cast("bigint").alias("names")))
