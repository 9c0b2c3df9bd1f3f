"""The rendered report JSON restates the three numeric sections with units and formats."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mydex.operators import report as R
from mydex.plans import report
from mydex.plans.report import _inputs

from support import tables_dir


def qty(x, unit):
    return None if x is None else f"{int(x):,}{unit}"


def ratio(x, unit):
    return None if x is None else f"{int(Decimal(repr(x)).quantize(Decimal('1'), ROUND_HALF_EVEN))}{unit}"


def share(word, x, unit):
    if x is None or word is None:
        return None
    return f"{word}({Decimal(repr(x)).quantize(Decimal('0.1'), ROUND_HALF_EVEN)}{unit})"


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_report_sections(spark, scale):
    d = tables_dir(scale)
    units = {(r["model"], r["key"]): r["value"] for r in report.resolve_report_variables(spark, d).collect()}
    person = units.get(("common", "person"), "명")
    money = units.get(("common", "money_kr"), "원")
    item = units.get(("common", "item"), "개")
    pct = units.get(("common", "percent"), "%")
    docs = {r["request_id"]: json.loads(r["report_json"])["data"]
            for r in report.analyze_shopping_report(spark, d).collect()}

    s1 = {}
    for r in report.report_funnel(spark, d).collect():
        s1.setdefault(r["request_id"], []).append(
            (r["year"], r["month"], r["cate"], r["label"], qty(r["buyers"], person), ratio(r["per_id"], pct),
             qty(r["money"], money), ratio(r["per_money"], pct), qty(r["item"], item), ratio(r["per_item"], pct)))
    s3 = {}
    for r in report.report_breakdown(spark, d).collect():
        s3.setdefault(r["request_id"], []).append(
            (r["year"], r["month"], r["cate"], r["word"], qty(r["money"], money),
             share(r["word"], r["share_money"], pct), qty(r["item"], item), share(r["word"], r["share_item"], pct)))
    s2 = {}
    for r in report.report_distribution(spark, d).collect():
        unit = money if r["type"] == "소비금액" else item
        s2.setdefault(r["request_id"], []).append(
            (r["year"], r["month"], r["cate"], r["label"], r["type"], qty(r["cnt_id"], person),
             *[qty(r[c], unit) for c in ["total", "avg", "min", "q1", "median", "q3", "max"]]))
    assert set(docs) == set(s1) | set(s3)
    for rid, doc in docs.items():
        for name, want in [("shopping_section1", s1), ("shopping_section2", s2), ("shopping_section3", s3)]:
            got = sorted((tuple(x.values()) for x in doc[name]), key=repr)
            assert got == sorted(want.get(rid, []), key=repr)


def test_per_year_ratios_and_shares(spark):
    d = tables_dir("sf0.01")
    items, orders, requests = _inputs(spark, d)
    spend = R.buyer_spend(items, orders, requests)
    f = R.funnel(spend, per_year=True)
    first = Window.partitionBy("request_id", "year").orderBy("month", "cate", "label")
    firsts = f.withColumn("_r", F.row_number().over(first)).filter("_r = 1")
    assert firsts.filter(F.col("per_id").isNotNull()).count() == 0
    b = R.breakdown(items, requests, per_year=True)
    top = b.groupBy("request_id", "cate", "year").agg(F.max("share_money").alias("m"))
    assert top.filter(F.col("m").isNotNull() & (F.abs(F.col("m") - 100) > 1e-9)).count() == 0


def test_sections_of_one_report_share_the_buyers_spend(spark, monkeypatch):
    """What buyers spent is worked out once for the funnel and the distribution."""
    read = []
    settings = {"ranks": {"q1": 25.0, "q3": 75.0}, "units": {}}
    monkeypatch.setattr(report, "_inputs", lambda *_: (None, None, None))
    monkeypatch.setattr(report.tables, "read_report_variables", lambda *_: None)
    monkeypatch.setattr(report.lookups, "report_settings", lambda _: settings)
    monkeypatch.setattr(report.report, "buyer_spend", lambda *_: spark.range(1))
    monkeypatch.setattr(report.report, "funnel", read.append)
    monkeypatch.setattr(report.report, "distribution", lambda spend, *_: read.append(spend))
    monkeypatch.setattr(report.report, "breakdown", lambda *_: None)
    monkeypatch.setattr(report.report, "render_report", lambda *_: None)
    report.analyze_shopping_report(spark, "tables")
    assert read[0] is read[1] and read[0].is_cached
    read[0].unpersist()
