"""Steps that several queries share read and move their rows once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mydex.operators import analytics, shopping

from support import rows_of

# Made-up purchase lines: an order number that two users submitted, and lines without one.
LINES = [
    ("p", 1, 0, "a", "2024-01-01", "m", "2024-01-01", "o1", "tea", "x", "done", None),
    ("p", 1, 1, "a", "2024-01-01", "m", "2024-01-01", "o1", "tea", "x", "done", "food"),
    ("p", 2, 0, "b", "2024-02-01", "m", "2024-01-01", "o1", "tea", "x", "done", "food"),
    ("p", 3, 0, "a", "2024-01-01", None, "2024-01-01", None, "cup", None, "done", "home"),
    ("p", 4, 0, "b", "2024-03-01", None, "2024-01-01", None, "cup", None, "done", "home"),
    ("p", 5, 0, "b", None, None, "2024-01-01", None, "cup", None, "done", "home"),
    ("p", 6, 0, "b", "2024-01-01", "m", "2024-01-01", None, "cup", None, "done", "home"),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, "proposal string, sub_id long, pos long, id string, create_at string, name_market string, "
                                        "date string, order_number string, name string, option string, status string, "
                                        "category1 string").withColumn("o_payment", F.lit(1.0))


def cleaned(lines):
    latest = shopping.keep_latest_snapshot(shopping.dedup_uncategorized(lines))
    return latest, shopping.drop_status_conflicts(shopping.net_item_count(latest))


def test_lines_of_an_order_are_moved_once(lines):
    _, last = cleaned(shopping.by_scope(lines))
    plan = last._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_lines_brought_together_are_cleaned_alike(lines):
    latest, last = cleaned(shopping.by_scope(lines))
    assert [r["sub_id"] for r in latest.orderBy("sub_id").collect()] == [2, 4, 5, 6]
    for got, want in zip((latest, last), cleaned(lines)):
        assert rows_of(got.drop(shopping.PRODUCT)) == rows_of(want)


def test_searches_are_worked_out_once(spark):
    made = spark.sparkContext.accumulator(0)

    def keyword(n):
        made.add(1)
        return ["tea", "cup"][n % 2]

    search = spark.range(20, numPartitions=2).select(
        F.lit("a").alias("user_id"), F.udf(keyword).asNondeterministic()("id").alias("keyword"), F.lit("2024-01-01").alias("use_date"))
    bought = spark.createDataFrame([("a", "2024.01.05", "Green TEA"), ("a", "2024-01-09", "cup")], "id string, date string, name string")
    found = analytics.search_to_purchase(search, bought)
    assert rows_of(found) == [("cup", 10, 0, 0.0), ("tea", 10, 10, 1.0)]
    assert made.value == 20
