"""End-to-end pipelines over encrypted export files and stored marts.

These are the three jobs a data team runs on delivered files:

* ``convert_files``: decrypt export files and write the nine domain tables
  and the quarantine as CSV exports, pooled under one output name or one
  name per file, with a row-count manifest;
* ``preprocess_files``: decrypt one proposal's files, clean their purchase
  histories and store the item and order tables (``write_marts``),
  returning the month and category facets;
* ``analyze_marts``: read the stored tables back (``read_marts``) and build
  the three report sections for one request.

Decryption runs one task per file; everything after the envelopes are
exploded is the same plan as the table-driven jobs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mydex.functions.columns import stem_of
from mydex.operators import envelopes, marts, report, shopping
from mydex.plans import exports
from mydex.sources import encrypted, lookups
from mydex.sources.exports import MAX_ROWS_PER_SHARD

ENVELOPE_POS_BITS = 32


def envelopes_from_files(spark: SparkSession, paths: str | list[str], key_hex: str, iv_hex: str,
                         proposal: str, name: str | None = None, merge: bool = True,
                         strict: bool = False) -> DataFrame:
    """Decrypted envelopes in the shape of the submissions table.

    ``file_name`` is ``<proposal>/<output name>.json``: with ``merge`` every
    file is pooled under ``name`` (default: the first file's stem), otherwise
    each file keeps its own stem.  ``sub_id`` numbers envelopes in file-path
    then array order, which is the input order the cleaning steps break ties
    by.  Files that fail to decrypt are reported (``strict`` makes that an
    error); the decrypted files are persisted so that the report and the
    pipeline decrypt each file once.
    """
    files = encrypted.read_encrypted(spark, paths)
    decrypted = encrypted.decrypted_or_report(
        encrypted.decrypt_files(files, key_hex, iv_hex).persist(StorageLevel.MEMORY_AND_DISK), strict)
    # One row per file (path only, the content is not read) to number the files in path order.
    order = (files.select("path").withColumn("stem", stem_of(F.col("path")))
             .withColumn("_file", F.dense_rank().over(Window.orderBy("path")).cast("bigint")))
    if merge:
        first = F.first("stem").over(Window.orderBy("_file").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing))
        order = order.withColumn("_out", F.lit(name) if name else first)
    else:
        order = order.withColumn("_out", F.col("stem"))
    env = encrypted.envelopes_from_text(decrypted.join(F.broadcast(order.drop("stem")), "path"),
                                        carry=["_file", "_out"])
    return env.select(
        (F.shiftleft(F.col("_file"), ENVELOPE_POS_BITS) + F.col("envelope_pos")).alias("sub_id"),
        F.concat(F.lit(f"{proposal}/"), F.col("_out"), F.lit(".json")).alias("file_name"),
        "user_ref", "create_at", F.current_timestamp().alias("received_at"), "payload")


def convert_files(spark: SparkSession, paths: str | list[str], key_hex: str, iv_hex: str,
                  out_dir: str, name: str | None = None, merge: bool = True,
                  max_rows: int = MAX_ROWS_PER_SHARD) -> DataFrame:
    """Decrypt export files and write the domain tables as CSV; the manifest.

    A rerun into the same ``out_dir`` replaces the export that readers find there.
    """
    deliveries = envelopes_from_files(spark, paths, key_hex, iv_hex, "exports", name, merge)
    return exports.convert_deliveries(spark, deliveries, out_dir, max_rows)


# Quotes are doubled, blanks kept, and null has a mark of its own, apart from ''.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def write_marts(items: DataFrame, orders: DataFrame, out_dir: str, proposal: str,
                fmt: str = "parquet") -> None:
    """Store one proposal's item and order tables under ``out_dir``.

    Parquet tables are partitioned by month so a report reads only its
    month; ``fmt='csv'`` writes CSV with a header instead.  Existing tables
    of the proposal are replaced.
    """
    for df, table in [(items, "shopping_item"), (orders, "shopping_order")]:
        w = df.write.mode("overwrite")
        if fmt == "csv":
            w.options(**CSV_OPTIONS).csv(f"{out_dir}/{table}_{proposal}")
        else:
            w.partitionBy("month").parquet(f"{out_dir}/{table}_{proposal}")


def _schema(columns: list[str], types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in columns])


ITEM_TYPES = {"cnt_item": T.LongType(), "o_payment": T.DoubleType(), "cost": T.DoubleType(),
              "price": T.DoubleType(), "qty": T.DoubleType()}
ORDER_TYPES = {"cnt_order": T.LongType(), "cnt_item": T.LongType(), "sum_qty": T.DoubleType(),
               "sum_cost": T.DoubleType(), "o_saved": T.DoubleType(), "o_shipping": T.DoubleType(),
               "o_payment": T.DoubleType()}


def read_marts(spark: SparkSession, out_dir: str, proposal: str,
               fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Read a proposal's stored item and order tables with their declared types.

    Partition values are read as text, so a month stays '07' rather than 7,
    and the columns come back in table order.
    """
    out = []
    for table, columns, types in [("shopping_item", shopping.ITEM_COLUMNS, ITEM_TYPES),
                                  ("shopping_order", marts.ORDER_COLUMNS, ORDER_TYPES)]:
        schema = _schema(columns, types)
        path = f"{out_dir}/{table}_{proposal}"
        if fmt == "csv":
            df = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
        else:
            df = spark.read.schema(schema).parquet(path)
        out.append(df.select(*columns))
    return out[0], out[1]


def preprocess_files(spark: SparkSession, paths: str | list[str], key_hex: str, iv_hex: str,
                     proposal: str, rules: DataFrame, aliases: DataFrame, out_dir: str,
                     fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Clean one proposal's encrypted purchase histories and store its marts.

    Returns the month facet and the category facet of the stored items.
    """
    deliveries = envelopes_from_files(spark, paths, key_hex, iv_hex, proposal)
    lines = shopping.shopping_lines(envelopes.valid_envelopes(deliveries))
    kept = shopping.cleaning_stages(lines, rules, aliases)["kept_lines"]
    write_marts(shopping.item_table(kept), marts.shopping_order_table(kept), out_dir, proposal, fmt)
    items, _ = read_marts(spark, out_dir, proposal, fmt)
    return marts.month_facet(items), marts.category_facet(items)


def analyze_marts(spark: SparkSession, out_dir: str, proposal: str, month: str, cate1: str,
                  cate2: str, variables: DataFrame, fmt: str = "parquet") -> DataFrame:
    """The rendered three-section report of one request over stored marts.

    The request is one row; its zero-padded month filters both tables, so
    only that month's partitions of the stored tables are read.
    """
    items, orders = read_marts(spark, out_dir, proposal, fmt)
    padded = month.rjust(2, "0")
    items = items.filter(F.col("month") == padded)
    orders = orders.filter(F.col("month") == padded)
    request = spark.createDataFrame([(0, proposal, month, cate1, cate2)],
                                    "request_id bigint, proposal string, month string, "
                                    "cate1 string, cate2 string")
    settings = lookups.report_settings(variables)
    spend = report.buyer_spend(items, orders, request)
    ranks = settings["ranks"]
    return report.render_report(report.funnel(spend), report.distribution(spend, ranks["q1"], ranks["q3"]),
                                report.breakdown(items, request), settings["units"])
