"""Category learner output and the next-month spend forecast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mydex.operators.learning import fit_product_category, next_month_spend, predict_category
from mydex.operators import learning as operators
from mydex.plans import learning, shopping

from support import tables_dir


def test_category_predictions_cover_unlabelled_names(spark):
    d = tables_dir("sf0.01")
    lines = shopping.shopping_lines(spark, d)
    names = {r["name"] for r in lines.filter(F.col("category1").isNull() & F.col("name").isNotNull())
             .select("name").distinct().collect()}
    seen = {r["category1"] for r in lines.filter(F.col("category1").isNotNull() & F.col("name").isNotNull())
            .select("category1").distinct().collect()}
    out = learning.learn_product_category(spark, d).collect()
    assert len(out) == len(names) and {r["name"] for r in out} == names
    assert all(r["predicted"] in seen and 0.0 <= r["confidence"] <= 1.0 for r in out)


def test_repeated_names_are_read_once_and_weigh_as_many(spark, monkeypatch):
    # Made-up names: "set" is sold as food once and as home three times.
    rows = [("green tea", "food")] * 5 + [("set", "food")] + [("set", "home")] * 3 + [("tea cup", "home")]
    train = spark.createDataFrame(rows, "name string, category1 string")
    read, tokens = spark.sparkContext.accumulator(0), operators.name_tokens

    def noted(name):
        read.add(1)
        return name
    note = F.udf(noted).asNondeterministic()
    monkeypatch.setattr(operators, "_with_tokens", lambda df: df.withColumn("_n", note("name")).withColumn("tokens", tokens("_n")))
    model = fit_product_category(train)
    assert read.value == 4
    names = spark.createDataFrame([("set",), ("green tea",)], "name string")
    predicted = predict_category(model, names.distinct())
    assert {r["name"]: r["predicted"] for r in predicted.collect()} == {"set": "home", "green tea": "food"}
    assert predicted.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert [round(2.718281828459045 ** x, 6) for x in model.stages[1].pi] == pytest.approx([6.1 / 10.2, 4.1 / 10.2], abs=1e-5)


def test_forecast_follows_a_linear_trend(spark):
    # Made-up buyer-month totals: one buyer rising by 100 a month, one flat, one with one month.
    rows = [("p", "a", "2023", f"{m:02d}", "월합계", 1000.0 + 100 * m) for m in range(1, 7)]
    rows += [("p", "b", "2023", f"{m:02d}", "월합계", 500.0) for m in (3, 5, 11)]
    rows += [("p", "c", "2024", "12", "월합계", 70.0), ("p", "c", "2024", "12", "shop", 70.0)]
    orders = spark.createDataFrame(rows, "proposal string, id string, year string, month string, "
                                         "name_market string, o_payment double")
    got = {r["id"]: r for r in next_month_spend(orders).collect()}
    assert (got["a"]["next_year"], got["a"]["next_month"]) == ("2023", "07")
    assert got["a"]["forecast"] == pytest.approx(1700.0)
    assert (got["b"]["next_year"], got["b"]["next_month"], got["b"]["forecast"]) == ("2023", "12", 500.0)
    assert (got["c"]["next_year"], got["c"]["next_month"], got["c"]["forecast"]) == ("2025", "01", 70.0)
    assert got["c"]["months_observed"] == 1
