"""Market loyalty, infant findings, regional spend and per-year ratios against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from mydex import labels
from mydex.plans import analytics, convert, report, shopping

from support import rows_of, tables_dir


def test_buyer_market_loyalty(spark):
    d = tables_dir("odd")
    markets, buyers = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for r in shopping.shopping_order_table(spark, d).collect():
        if r.name_market not in (labels.MONTH_TOTAL, labels.LIFETIME_TOTAL):
            buyers[r.proposal, r.id, r.year][r.name_market].append(r.o_payment or 0)
    got = {(r.proposal, r.id, r.year): r for r in analytics.buyer_market_loyalty(spark, d).collect()}
    assert set(got) == set(buyers) and got
    for key, markets in buyers.items():
        name, paid = min(markets.items(), key=lambda m: (-len(m[1]), -sum(m[1]), m[0] or ""))
        total = sum(map(sum, markets.values()))
        assert (got[key].name_market, got[key].orders) == (name, len(paid))
        assert got[key].share == (pytest.approx(100 * sum(paid) / total) if total else None)


def test_checkup_infant_findings(spark):
    d = tables_dir("odd")
    rows = analytics.checkup_infant_findings(spark, d).collect()
    found = [r for r in convert.convert_checkup_infant(spark, d).collect() if r.result_type is not None]
    current = Counter((r.result_type, r.judgement) for r in found)
    users = Counter(key for key, _ in {((r.result_type, r.judgement), r.user_id) for r in found if r.user_id is not None})
    got = {(r.result_type, r.judgement): r for r in rows}
    assert len(got) == len(rows) > 0
    assert all(got[key].findings >= n and users[key] <= got[key].users <= got[key].findings for key, n in current.items())


def test_region_gender_spend(spark):
    d = tables_dir("odd")
    people = {r.user_ref: (r.user_region, r.user_gender) for r in convert.latest_user_profile(spark, d).collect()}
    want = defaultdict(lambda: [set(), 0.0, 0])
    for r in shopping.preprocess_shopping(spark, d).collect():
        group = want[people.get(r.id, (None, None))]
        group[0].update({r.id} - {None})
        group[1] += r.cost or 0
        group[2] += 1
    got = {(r.user_region, r.user_gender): r for r in analytics.region_gender_spend(spark, d).collect()}
    assert {k: (r.buyers, round(r.money or 0, 4), r.lines) for k, r in got.items()} == {
        k: (len(ids), round(money, 4), lines) for k, (ids, money, lines) in want.items()}


def test_each_year_starts_without_ratios(spark):
    d = tables_dir("odd")
    years, whole = report.report_funnel_per_year(spark, d), report.report_funnel(spark, d)
    values = ["request_id", "year", "month", "cate", "label", "buyers", "money", "item"]
    assert rows_of(years, values) == rows_of(whole, values)
    first = {}
    for r in sorted(years.collect(), key=lambda r: (r.request_id, r.year, r.cate)):
        if (r.request_id, r.year) not in first:
            first[r.request_id, r.year] = (r.per_id, r.per_money, r.per_item)
    assert set(first.values()) <= {(None, None, None)}
