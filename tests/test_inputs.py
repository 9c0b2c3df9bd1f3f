"""Reading deliveries: folders of part files, redeliveries, number text, odd payloads and months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mydex.operators import envelopes, linking, report
from mydex.plans import convert, streams
from mydex.sources import tables

from support import rows_of, tables_dir


@pytest.fixture(scope="module")
def parted(spark, tmp_path_factory):
    """The small tables with submissions as a folder of part files, and with none at all."""
    folder, empty = (str(tmp_path_factory.mktemp(name)) for name in ("parted", "empty"))
    for name in ("submissions", "keyword_rules", "market_aliases"):
        table = spark.read.parquet(f"{tables_dir('odd')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
        if name != "submissions":
            table.write.parquet(f"{empty}/{name}.parquet")
    return folder, empty


@pytest.mark.parametrize("job", [streams.stream_dedup_deliveries, streams.stream_daily_created_counts,
                                 streams.stream_preprocess_shopping, streams.stream_monthly_spend,
                                 streams.stream_convert_exports])
def test_streams_read_folders_of_part_files(spark, parted, job):
    folder, empty = parted
    whole = job(spark, tables_dir("odd"))
    assert whole.count() > 0
    assert rows_of(job(spark, folder)) == rows_of(whole)
    assert job(spark, empty).count() == 0


def test_one_copy_of_each_delivery_without_moving_payloads(spark, parted):
    got = tables.read_deliveries(spark, parted[0])
    want = tables.read_submissions(spark, tables_dir("odd")).dropDuplicates(["sub_id"])
    assert rows_of(got) == rows_of(want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "payload" in line and ("Sort" in line or "Join [" in line)]


def deliveries(spark, payloads):
    rows = [(i, "p/f.json", "u", None, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "sub_id long, file_name string, user_ref string, create_at string, "
                                       "received_at timestamp, payload string")


def test_numbers_keep_their_text(spark):
    from mydex.operators import domains
    # A made-up order whose amounts would change if they were read as numbers.
    payload = ('{"data": [[{"identifier": {"scheme": "OpenMarket"}, "orders": [{"amount": 1.50, "savedAmount": 1e5, '
               '"paymentAmount": 12345678901234567.89, "shippingCost": -0, "orderNumber": "a \\"7\\" 8"}]}]]}')
    row = domains.open_market(convert.envelope_records(deliveries(spark, [payload]))).first()
    assert (row.order_amount, row.order_saved_amount, row.order_payment_total, row.order_shipping_cost,
            row.order_number) == ("1.50", "1e5", "12345678901234567.89", "-0", 'a "7" 8')


def test_only_one_whole_object_is_valid(spark):
    payloads = ['{"data": []}', ' {"data": []}\n', '{"data": []} xyz', '{"data": []} {}', '{"data": []}, {}', '[]', '{"da', None]
    got = envelopes.parse_submissions(deliveries(spark, payloads)).orderBy("sub_id").collect()
    assert [r.valid for r in got] == [True, True] + [False] * 6


def test_long_months_match_nothing(spark):
    requests = spark.createDataFrame([(i, "p", m, "a", "b") for i, m in enumerate(["7", "07", "123", "100", None])],
                                     "request_id long, proposal string, month string, cate1 string, cate2 string")
    assert [r.month for r in report.padded_requests(requests).orderBy("request_id").collect()] == [
        "07", "07", "123", "100", None]


def test_a_long_chain_of_users_is_one_group(spark):
    users = spark.range(1000).select(F.format_string("u%04d", "id").alias("id"), F.lit("m").alias("name_market"),
                                     F.explode(F.array("id", F.col("id") + 1)).alias("order_number"))
    groups = linking.linked_user_groups(users).collect()
    assert {(r.group_id, r.size) for r in groups} == {("u0000", 1000)} and len(groups) == 1000
