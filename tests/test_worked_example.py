"""A small shop history worked out by hand: item table, order table and the three report sections."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from mydex.operators import envelopes, marts, report, shopping
from mydex.plans.pipelines import read_marts, write_marts

U = "미분류"
# Made-up purchases: (user, created, [(market, order, date, payment, shipping, saved,
# [(name, price, quantity, amount, status, categories)])]).
UPLOADS = [
    ("u1", "2022-08-01", [
        ("shop-a", "A", "2022-07-03", 23000, 3000, None, [
            ("apple", 5000, 2, 10000, "done", "food/fruit/apple"), ("apple", 5000, 2, 10000, "done", ""),
            ("kimchi dumpling", 10000, 1, 10000, "done", "")]),
        ("shop-a", "B", "2022-07-10", 0, None, None, [("soap", 2000, 1, 2000, "주문취소", "home/bath/soap")]),
        ("Beta", "C", "2022-08-01", 4000, None, None, [("soap", 2000, 2, 4000, "done", "home/bath/soap")])]),
    ("u2", "2022-08-02", [("Beta", "D", "2022-07-15", 17000, None, 100, [
        ("brush", 3000, 1, 3000, "done", "home/bath/brush"), ("brush", 3000, 1, 3000, "반품완료", "home/bath/brush"),
        ("fuji", 6000, 2, 12500, "done", "food/fruit/apple/fuji"), ("umbrella", 5000, 1, 5000, "done", "")])]),
    ("u3", "2022-07-20", [("Beta", "D", "2022-07-15", 17000, None, 100, [
        ("fuji", 6000, 2, 12500, "done", "food/fruit/apple/fuji")])]),
]
RULES = [(0, "dumpling", "food", "frozen", "dumpling", "gyoza"), (1, "kimchi", "food", "side", "kimchi", "kimchi")]


def payload(orders):
    def detail(name, price, count, amount, status, path):
        return {"name": name, "unitAmount": price, "count": count, "amount": amount, "status": status, "option": None,
                "categories": [{"category": c} for c in path.split("/") if c]}
    return json.dumps({"data": [[
        {"identifier": {"scheme": "OpenMarket"}, "name": market, "orders": [
            {"orderNumber": number, "date": date, "paymentAmount": paid, "shippingCost": shipping,
             "savedAmount": saved, "details": [detail(*d) for d in details]}]}
        for market, number, date, paid, shipping, saved, details in orders]]})


@pytest.fixture(scope="module")
def kept(spark):
    deliveries = spark.createDataFrame(
        [(i, "p/a.json", user, created, None, payload(orders)) for i, (user, created, orders) in enumerate(UPLOADS)],
        "sub_id long, file_name string, user_ref string, create_at string, received_at timestamp, payload string")
    rules = spark.createDataFrame(RULES, "rule_pos int, keyword string, category1 string, category2 string, "
                                         "category3 string, category4 string")
    aliases = spark.createDataFrame([("shop-a", "Alpha")], "keyword string, name_market string")
    lines = shopping.shopping_lines(envelopes.valid_envelopes(deliveries))
    return shopping.cleaning_stages(lines, rules, aliases)["kept_lines"].persist()


def test_item_table(kept):
    rows = shopping.item_table(kept).select("id", "order_number", "name", "cost", "category4").collect()
    assert sorted(map(tuple, rows)) == [
        ("u1", "A", "apple", 10000, f"apple({U})"), ("u1", "A", "kimchi dumpling", 10000, "gyoza"),
        ("u1", "C", "soap", 4000, "soap"), ("u2", "D", "fuji", 12000, "fuji"), ("u2", "D", "umbrella", 5000, U)]


def test_order_table(kept):
    month, life = "월합계", "기간총계"
    rows = marts.shopping_order_table(kept).drop("proposal").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([
        ("2022", "07", "u1", "Alpha", "A", None, 2, 3, 20000, 0, 3000, 23000, "food(2)", "2022-08-01"),
        ("2022", "07", "u2", "Beta", "D", None, 3, 3, 17000, 600, 0, 17000, f"food(1); {U}(1)", "2022-08-02"),
        ("2022", "08", "u1", "Beta", "C", None, 1, 2, 4000, 0, 0, 4000, "home(1)", "2022-08-01"),
        ("2022", "07", "u1", month, "07월 합계", 1, 2, 3, 20000, 0, 3000, 23000, "food(2)", month),
        ("2022", "07", "u2", month, "07월 합계", 1, 3, 3, 17000, 600, 0, 17000, f"food(1); {U}(1)", month),
        ("2022", "08", "u1", month, "08월 합계", 1, 1, 2, 4000, 0, 0, 4000, "home(1)", month),
        ("0000", "00", "u1", life, life, 2, 3, 5, 24000, 0, 3000, 27000, "food(2); home(1)", life),
        ("0000", "00", "u2", life, life, 1, 3, 3, 17000, 600, 0, 17000, f"food(1); {U}(1)", life),
    ], key=lambda r: repr(tuple(float(v) if i in (7, 8, 9, 10, 11) else v for i, v in enumerate(r))))


def test_report_sections(spark, kept):
    items, orders = shopping.item_table(kept), marts.shopping_order_table(kept)
    request = spark.createDataFrame([(1, "p", "7", "food", "fruit")],
                                    "request_id long, proposal string, month string, cate1 string, cate2 string")
    spend = report.buyer_spend(items, orders, request).persist()
    funnel = report.funnel(spend).sort("cate").select("label", "buyers", "money", "item", F.round("per_money")).collect()
    assert [tuple(r) for r in funnel] == [
        ("전체", 2, 40000, 5, None), ("food", 2, 32000, 3, 80), ("fruit", 2, 22000, 2, 69)]
    spread = report.distribution(spend).filter(F.col("type") == "소비금액").sort("cate")
    assert [tuple(r) for r in spread.select("avg", "min", "q1", "median", "q3", "max").collect()] == [
        (20000, 17000, 18500, 20000, 21500, 23000), (16000, 12000, 14000, 16000, 18000, 20000),
        (11000, 10000, 10500, 11000, 11500, 12000)]
    shares = report.breakdown(items, request).select("cate", "word", "money", "item", F.round("share_money", 1)).collect()
    assert {tuple(r) for r in shares if r["cate"].startswith("cate0")} == {
        ("cate0_c1", "food", 32000, 3, 100), ("cate0_c1", U, 5000, 1, 15.6), ("cate0_market", "Alpha", 20000, 2, 100),
        ("cate0_market", "Beta", 17000, 2, 85), ("cate0_total", "전체", 37000, 4, 100)}
    assert {tuple(r)[:4] for r in shares if r["cate"] == "cate1_c4"} == {
        ("cate1_c4", f"apple({U})", 10000, 1), ("cate1_c4", "fuji", 12000, 1), ("cate1_c4", "gyoza", 10000, 1)}
    assert len(shares) == 16


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_stored_tables_come_back_whole(spark, kept, tmp_path, fmt):
    # Made-up values that CSV could lose: '' against null, outer blanks, quotes and line breaks.
    items = shopping.item_table(kept).withColumn("name", F.when(F.col("name") == "soap", ' "a",\n').otherwise(F.col("name")))
    items = items.withColumn("category4", F.when(F.col("name") == "fuji", F.lit(None)).otherwise(F.col("category4")))
    orders = marts.shopping_order_table(kept)
    write_marts(items, orders, str(tmp_path), "p", fmt)
    for got, want in zip(read_marts(spark, str(tmp_path), "p", fmt), (items, orders)):
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_fifth_category_level_and_repeated_alias_fail(spark, kept):
    deep = [("u", "x", [("m", "A", "2022-07-03", 1, 0, 0, [("n", 1, 1, 1, "done", "a/b/c/d/e")])])]
    env = spark.createDataFrame([(1, "p/a.json", "u", None, None, payload(deep[0][2]))],
                                "sub_id long, file_name string, user_ref string, create_at string, "
                                "received_at timestamp, payload string")
    with pytest.raises(Exception, match="category levels"):
        shopping.shopping_lines(envelopes.valid_envelopes(env)).collect()
    twice = spark.createDataFrame([("Beta", "B"), ("Beta", "C")], "keyword string, name_market string")
    with pytest.raises(Exception, match="duplicate market alias"):
        shopping.normalize_market(kept, twice).collect()
