"""Learning jobs: product category model and next-month spend forecast."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from mydex.operators import learning, marts
from mydex.plans.shopping import kept_lines_of, lines_of
from mydex.session import scratch_path

log = logging.getLogger(__name__)


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names to learn from, stored once because fitting and scoring read them several times."""
    path = scratch_path(spark, "product-names")
    lines_of(spark, tables_dir).select("sub_id", "name", "category1").write.parquet(path)
    return spark.read.parquet(path)


def product_category_accuracy(spark: SparkSession, tables_dir: str) -> float:
    """Hold-out accuracy of the category learner on names unseen in training."""
    train, holdout = learning.training_split(_names(spark, tables_dir))
    return learning.holdout_accuracy(learning.fit_product_category(train), train, holdout)


def learn_product_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted top-level category of every name that arrives uncategorised.

    The share of unseen hold-out lines that the model gets right is logged as
    a warning, the level shown without any logging set-up.
    """
    lines = _names(spark, tables_dir)
    train, holdout = learning.training_split(lines)
    model = learning.fit_product_category(train)
    log.warning("product category hold-out accuracy: %.4f", learning.holdout_accuracy(model, train, holdout))
    return learning.predict_category(model, learning.unlabelled_names(lines))


def predict_next_month_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.next_month_spend(marts.shopping_order_table(kept_lines_of(spark, tables_dir)))
