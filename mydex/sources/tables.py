"""Readers of the input tables.

Every reader declares its columns, so Parquet scans read only what the job
needs and never infer types.  ``tables_dir`` is the folder that holds one
``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mydex.sources.lookups import checked_broadcast

SUBMISSION_COLUMNS = ["sub_id", "file_name", "user_ref", "create_at", "received_at", "payload"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered rows of ``submissions``, redeliveries included."""
    return read_table(spark, tables_dir, "submissions").select(*SUBMISSION_COLUMNS)


# Redelivered ids up to this many are sent to the tasks (about 100 MB); more are joined with a shuffle.
REPEATED_MAX_ROWS = 1_000_000


def read_deliveries(spark: SparkSession, tables_dir: str, name: str = "submissions") -> DataFrame:
    """One row per ``sub_id`` of a submissions table: rows sharing a sub_id are identical copies.

    Only the ids are grouped to find those delivered more than once; of their
    copies the first by file and row is kept.  The payloads stay where they
    were read, in the order of the files.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    table = read_table(spark, tables_dir, name)
    repeated = (table.select("sub_id", place.alias("place")).groupBy("sub_id")
                .agg(F.min("place").alias("_kept"), F.count(F.lit(1)).alias("_copies"))
                .filter("_copies > 1").select("sub_id", "_kept"))
    return (table.select(*SUBMISSION_COLUMNS, place.alias("_place"))
            .join(checked_broadcast(repeated, max_rows=REPEATED_MAX_ROWS), "sub_id", "left")
            .filter(F.col("_kept").isNull() | (F.col("_kept") == F.col("_place")))
            .select(*SUBMISSION_COLUMNS))


def read_all_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deliveries of current and archived submissions together."""
    return read_deliveries(spark, tables_dir).unionByName(
        read_deliveries(spark, tables_dir, "archive_submissions"))


def read_keyword_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "keyword_rules").select(
        F.col("rule_pos").cast("int"), "keyword",
        "category1", "category2", "category3", "category4")


def read_market_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_aliases").select("keyword", "name_market")


def read_report_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_variables").select(
        F.col("pos").cast("int"), "model", "key", "value")


def read_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_requests").select(
        F.col("request_id").cast("bigint"), "proposal", "month", "cate1", "cate2")
