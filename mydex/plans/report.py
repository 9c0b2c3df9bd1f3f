"""Report jobs over the item and order tables and the report requests."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from mydex.operators import marts, report
from mydex.operators.shopping import item_table
from mydex.plans.shopping import items_of, kept_lines_of
from mydex.sources import lookups, tables


def _inputs(spark: SparkSession, tables_dir: str):
    kept = kept_lines_of(spark, tables_dir)
    return item_table(kept), marts.shopping_order_table(kept), tables.read_report_requests(spark, tables_dir)


def resolve_report_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.resolve_report_variables(tables.read_report_variables(spark, tables_dir))


def report_buyer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, orders, req = _inputs(spark, tables_dir)
    return report.buyer_spend(items, orders, req)


def report_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.funnel(report_buyer_spend(spark, tables_dir))


def report_funnel_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funnel with ratios that start afresh in each year."""
    return report.funnel(report_buyer_spend(spark, tables_dir), per_year=True)


def report_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranks = lookups.report_settings(tables.read_report_variables(spark, tables_dir))["ranks"]
    return report.distribution(report_buyer_spend(spark, tables_dir), ranks["q1"], ranks["q3"])


def report_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.breakdown(items_of(spark, tables_dir), tables.read_report_requests(spark, tables_dir))


def analyze_shopping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rendered three-section report JSON of every request."""
    settings = lookups.report_settings(tables.read_report_variables(spark, tables_dir))
    items, orders, req = _inputs(spark, tables_dir)
    spend = report.buyer_spend(items, orders, req).persist(StorageLevel.MEMORY_AND_DISK)   # for two sections
    return report.render_report(report.funnel(spend),
                                report.distribution(spend, settings["ranks"]["q1"], settings["ranks"]["q3"]),
                                report.breakdown(items, req), settings["units"])
