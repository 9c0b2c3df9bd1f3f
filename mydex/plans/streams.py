"""Streaming jobs run over the submissions table as their landing source.

Each run takes fresh output and checkpoint folders under the shared
checkpoint folder, processes everything available and returns the final
table.  Pointing ``source`` at a landing folder and reusing the folders
continues a stream across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mydex.session import scratch_path
from mydex.sources import tables
from mydex.streaming import jobs


# Submission files in the tables folder that the stream picks up.
SOURCE_PATTERN = "submissions*.parquet"


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_dedup_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream-dedup")
    return jobs.dedup_deliveries(spark, tables_dir, out, ckpt, pattern=SOURCE_PATTERN)


def stream_daily_created_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream-daily")
    return jobs.daily_created_counts_stream(spark, tables_dir, out, ckpt, pattern=SOURCE_PATTERN)


def stream_preprocess_shopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream-items")
    return jobs.preprocess_shopping_stream(
        spark, tables_dir, out, ckpt,
        tables.read_keyword_rules(spark, tables_dir), tables.read_market_aliases(spark, tables_dir),
        pattern=SOURCE_PATTERN)


def stream_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream-monthly")
    return jobs.monthly_spend_stream(
        spark, tables_dir, out, ckpt,
        tables.read_keyword_rules(spark, tables_dir), tables.read_market_aliases(spark, tables_dir),
        pattern=SOURCE_PATTERN)


def stream_convert_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream-convert")
    return jobs.convert_exports_stream(spark, tables_dir, out, ckpt, pattern=SOURCE_PATTERN)
