"""Incremental and streaming jobs must end where the batch jobs are.

Each streaming job reads the submissions table as its landing folder and
processes everything available; its final table is compared with the batch
job over all distinct deliveries.  The merge job splits the deliveries in
two, and incremental maintenance folds them in arrival-ordered batches (the
last one twice); both must equal a full rebuild.
"""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from mydex.plans import analytics, convert, learning, shopping, streams
from mydex.sources import tables

from support import rows_of, tables_dir

SCALES = ["odd", "sf0.001"]


@pytest.mark.parametrize("scale", SCALES)
def test_stream_preprocess_equals_batch(spark, scale):
    d = tables_dir(scale)
    assert rows_of(streams.stream_preprocess_shopping(spark, d)) == rows_of(
        shopping.preprocess_shopping(spark, d))


@pytest.mark.parametrize("scale", SCALES)
def test_stream_monthly_spend_equals_month_rows(spark, scale):
    d = tables_dir(scale)
    cols = ["proposal", "id", "year", "month", "cnt_order", "cnt_item", "sum_cost", "o_payment"]
    month_rows = shopping.shopping_order_table(spark, d).filter(F.col("name_market") == "월합계")
    assert rows_of(streams.stream_monthly_spend(spark, d)) == rows_of(month_rows, cols)


@pytest.mark.parametrize("scale", SCALES)
def test_stream_dedup_emits_each_delivery_once(spark, scale):
    d = tables_dir(scale)
    out = streams.stream_dedup_deliveries(spark, d)
    cols = ["sub_id", "file_name", "user_ref", "create_at", "received_at"]
    assert rows_of(out) == rows_of(tables.read_deliveries(spark, d), cols)


@pytest.mark.parametrize("scale", SCALES)
def test_stream_daily_counts_equal_batch(spark, scale):
    from mydex.functions.columns import parse_created
    from mydex.operators.envelopes import is_valid_payload
    d = tables_dir(scale)
    batch = (tables.read_deliveries(spark, d)
             .groupBy(F.to_date(parse_created(F.col("create_at"))).alias("day"))
             .agg(F.count(F.lit(1)).alias("submissions"),
                  F.count_distinct("user_ref").alias("users"),
                  F.count_if(is_valid_payload(F.col("payload"))).alias("valid")))
    assert rows_of(streams.stream_daily_created_counts(spark, d)) == rows_of(batch)


def test_product_category_holdout_accuracy(spark):
    accuracy = learning.product_category_accuracy(spark, tables_dir("sf0.01"))
    assert accuracy >= 0.9


@pytest.mark.parametrize("scale", SCALES)
def test_latest_profile_is_one_per_user(spark, scale):
    d = tables_dir(scale)
    p = convert.latest_user_profile(spark, d)
    assert p.count() == p.select("user_ref").distinct().count()
    assert p.filter(F.col("user_ref").isNull()).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_markets_bounds(spark, scale):
    d = tables_dir(scale)
    lines = shopping.shopping_lines(spark, d).filter(F.col("date").isNotNull())
    exact = (lines.groupBy(F.substring("date", 1, 4).alias("year"),
                           F.substring("date", 6, 2).alias("month"), "name_market")
             .agg(F.count(F.lit(1)).alias("n")))
    totals = exact.groupBy("year", "month").agg(F.sum("n").alias("total"))
    e = exact.join(totals, ["year", "month"])
    got = analytics.approx_top_markets(spark, d)
    j = e.join(got, ["year", "month", "name_market"], "left")
    missing = j.filter((F.col("n") >= F.col("total") * 0.01) & F.col("lines_est").isNull()).count()
    too_small = j.filter(F.col("lines_est").isNotNull() & (F.col("n") < F.col("total") * 0.009)).count()
    off = j.filter(F.col("lines_est").isNotNull()
                   & ((F.col("lines_est") < F.col("n"))
                      | (F.col("lines_est") > F.col("n") + F.col("total") * 0.001))).count()
    assert (missing, too_small, off) == (0, 0, 0)


def test_streams_resume_after_stop_with_new_files(spark, tmp_path):
    """Half of the deliveries land, the streams run and stop; the rest (with
    redeliveries) land and the same streams resume from their checkpoints."""
    from mydex.streaming import jobs
    d = tables_dir("odd")
    subs = tables.read_submissions(spark, d)
    micros = F.unix_micros("received_at")
    cut = subs.agg(F.percentile_approx(micros, 0.5, 1000)).first()[0]
    landing = str(tmp_path / "landing")
    rules, aliases = tables.read_keyword_rules(spark, d), tables.read_market_aliases(spark, d)
    state = {name: (str(tmp_path / name / "out"), str(tmp_path / name / "ckpt"))
             for name in ["items", "dedup"]}

    def run():
        items = jobs.preprocess_shopping_stream(spark, landing, *state["items"], rules, aliases)
        dedup = jobs.dedup_deliveries(spark, landing, *state["dedup"])
        return items, dedup

    os.makedirs(landing)

    def land(df, name):
        stage = str(tmp_path / f"stage-{name}")
        df.write.parquet(stage)
        for i, f in enumerate(sorted(glob.glob(f"{stage}/*.parquet"))):
            shutil.copy(f, f"{landing}/{name}-{i}.parquet")

    empty_items, _ = run()
    assert empty_items.count() == 0
    land(subs.filter(micros <= cut), "a")
    run()
    land(subs.filter(micros > cut), "b")
    land(subs.filter(micros <= cut).limit(5), "c")  # redelivered rows
    items, dedup = run()
    assert rows_of(items) == rows_of(shopping.preprocess_shopping(spark, d))
    cols = ["sub_id", "file_name", "user_ref", "create_at", "received_at"]
    assert rows_of(dedup) == rows_of(tables.read_deliveries(spark, d), cols)
