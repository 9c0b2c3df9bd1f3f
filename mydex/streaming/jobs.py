"""Streaming jobs: arriving submissions kept as current tables.

Submissions arrive as Parquet files in a landing folder.  Every job reads
them with Structured Streaming and drops redelivered ``sub_id`` values with
streaming state (kept in the checkpoint, so a restart never re-emits one).

* Append-only outputs (distinct deliveries, flattened domain rows) go to the
  file sink, whose commit log makes them exactly-once across restarts.
* Outputs that are restated when late data arrives (the item table, buyer
  monthly totals, daily counts) are written per micro-batch as a new version
  of the keys the batch touched (``batch_id=N`` folders); the current table
  keeps, per key, the rows of its newest version.  A replayed batch finds
  its committed versions and skips them.  The shopping marts are maintained
  by ``operators.incremental``, which restates only the order scopes and
  buyers a batch affects.

The final tables equal the batch jobs over all distinct deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mydex.functions.columns import parse_created
from mydex.operators import analytics, domains, envelopes, incremental, marts, shopping
from mydex.plans.convert import envelope_records
from mydex.sources import exports as sink
from mydex.sources.versions import path_exists, read_versions, write_version

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("sub_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("user_ref", T.StringType()), T.StructField("create_at", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("payload", T.StringType()),
])


def submission_stream(spark: SparkSession, source: str, pattern: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Arriving submissions in folder ``source``, each sub_id passed on once (state in the checkpoint).

    ``pattern`` names the files, or the folders of part files, to read there.
    """
    reader = spark.readStream.schema(SUBMISSION_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{source}/{pattern}" if pattern else source).dropDuplicates(["sub_id"])


def run_until_caught_up(writer) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def current_version(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Rows of the newest version of each key (versions that wrote their own keys)."""
    v = spark.read.parquet(path)
    latest = v.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return v.join(latest, keys + ["batch_id"], "left_semi").drop("batch_id")


# ---------------------------------------------------------------- deliveries

def dedup_deliveries(spark: SparkSession, source: str, out: str, checkpoint: str,
                     pattern: str | None = None) -> DataFrame:
    """Every distinct sub_id exactly once, with its delivery columns."""
    s = submission_stream(spark, source, pattern).select("sub_id", "file_name", "user_ref", "create_at", "received_at")
    run_until_caught_up(s.writeStream.format("parquet").option("path", out)
                        .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.schema(s.schema).parquet(out)


def _incremental_marts(spark: SparkSession, source: str, state: str, checkpoint: str,
                       rules: DataFrame, aliases: DataFrame, pattern: str | None = None,
                       orders: bool = True) -> None:
    """Fold every micro-batch of new deliveries into the incremental mart state.

    Deliveries whose payload cannot be read go to the ``quarantine`` table beside it.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_version(spark, envelopes.quarantined_payloads(batch), f"{state}/quarantine", batch_id)
        incremental.apply_batch(spark, state, batch_id, batch, rules, aliases, orders)

    run_until_caught_up(submission_stream(spark, source, pattern).writeStream.foreachBatch(on_batch)
                        .option("checkpointLocation", checkpoint))


def _no_kept_lines(spark: SparkSession, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """An empty kept-lines table (before any delivery has arrived)."""
    empty = spark.createDataFrame([], SUBMISSION_SCHEMA)
    return shopping.cleaning_stages(shopping.shopping_lines(envelopes.valid_envelopes(empty)),
                                    rules, aliases)["kept_lines"]


def preprocess_shopping_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                               rules: DataFrame, aliases: DataFrame, pattern: str | None = None) -> DataFrame:
    """The item table kept current as submissions arrive.

    Each micro-batch restates only the order scopes it touches (and those
    whose leaf repair it changes); see ``operators.incremental``.
    """
    _incremental_marts(spark, source, out, checkpoint, rules, aliases, pattern, orders=False)
    kept = incremental.kept_lines(spark, out)
    return shopping.item_table(kept if kept is not None else _no_kept_lines(spark, rules, aliases))


def monthly_spend_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                         rules: DataFrame, aliases: DataFrame, pattern: str | None = None) -> DataFrame:
    """Each buyer's monthly totals kept current, late resubmissions included.

    Each micro-batch writes new month-total rows for the buyers whose lines it
    restated, so consumers see updates as totals change.
    """
    _incremental_marts(spark, source, out, checkpoint, rules, aliases, pattern)
    totals = incremental.month_totals(spark, out)
    if totals is None:
        return incremental.month_rows_of(marts.shopping_order_table(_no_kept_lines(spark, rules, aliases)))
    return totals


def _day(c) -> F.Column:
    return F.to_date(parse_created(c))


def daily_created_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                                pattern: str | None = None) -> DataFrame:
    """Distinct envelopes, users and valid envelopes per UTC creation day.

    Each micro-batch stores one narrow row per new delivery (day, sub_id,
    user, valid) and recounts only the days it touched, from the stored rows
    of those days; late envelopes simply touch an old day again.
    """
    store = f"{out}/deliveries"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        day = _day(F.col("create_at"))
        facts = batch.select(F.coalesce(day.cast("string"), F.lit("none")).alias("_day_key"),
                             day.alias("day"), "sub_id", "user_ref",
                             envelopes.is_valid_payload(F.col("payload")).alias("valid"))
        write_version(spark, facts, store, batch_id)
        stored = read_versions(spark, store, batch_id)
        touched = stored.filter(F.col("batch_id") == batch_id).select("_day_key").distinct()
        counts = (stored.join(touched, "_day_key", "left_semi")
                  .groupBy("_day_key", "day")
                  .agg(F.count(F.lit(1)).alias("submissions"),
                       F.count_distinct("user_ref").alias("users"),
                       F.count_if("valid").alias("valid")))
        write_version(spark, counts, f"{out}/current", batch_id)

    run_until_caught_up(submission_stream(spark, source, pattern).writeStream.foreachBatch(on_batch)
                        .option("checkpointLocation", checkpoint))
    if not path_exists(spark, f"{out}/current"):
        return spark.createDataFrame([], "day date, submissions bigint, users bigint, valid bigint")
    return current_version(spark, f"{out}/current", ["_day_key"]).select(
        "day", "submissions", "users", "valid")


def convert_exports_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           pattern: str | None = None) -> DataFrame:
    """Flatten arriving envelopes into the domain tables (exactly-once appends).

    Returns the manifest of rows per (stem, data_type) written so far.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        recs = envelope_records(batch, with_stem=True).persist()
        try:
            for data_type, flatten in domains.FLATTENERS.items():
                write_version(spark, flatten(recs), f"{out}/{data_type}", batch_id)
            q = analytics.quarantine_unidentified(envelopes.valid_envelopes(batch))
            write_version(spark, sink.quarantine_lines(q), f"{out}/quarantine", batch_id)
        finally:
            recs.unpersist()

    run_until_caught_up(submission_stream(spark, source, pattern).writeStream.foreachBatch(on_batch)
                        .option("checkpointLocation", checkpoint))
    result = spark.createDataFrame([], "stem string, data_type string, row_count bigint")
    for data_type in domains.FLATTENERS:
        path = f"{out}/{data_type}"
        if path_exists(spark, path):
            result = result.unionByName(
                spark.read.parquet(path).groupBy("stem").agg(F.count(F.lit(1)).alias("row_count"))
                .select("stem", F.lit(data_type).alias("data_type"), "row_count"))
    return result
