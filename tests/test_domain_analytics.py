"""Domain analyses against plain-Python aggregations of the flattened tables.

The flattened tables are checked on their own (test_brute_force); here each
analysis is recomputed from their collected rows with dictionaries.
"""

from __future__ import annotations

import datetime
import re
from collections import defaultdict

import pytest

from mydex.plans import analytics, convert, linking, shopping

from support import normalize, rows_of, tables_dir

SCALES = ["odd", "sf0.001"]
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def num(text_value):
    if text_value is None or not NUMBER.fullmatch(text_value.strip()):
        return None
    return float(text_value)


def add(a, b):
    return b if a is None else (a if b is None else a + b)


def expect(rows):
    return sorted((tuple(normalize(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_bank_monthly_cashflow(spark, scale):
    d = tables_dir(scale)
    groups = {}
    for r in convert.convert_bank(spark, d).filter("data_category = 'Transactions'").collect():
        t = r["transaction_time"]
        if t is not None and t.isdigit():
            month = (datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=int(t))).strftime("%Y-%m")
        elif t is not None and re.fullmatch(r"\d{4}-\d{2}", t[:7]):
            month = t[:7]
        else:
            month = None
        k = (r["user_id"], r["transaction_currency"], r["transaction_type"], month)
        g = groups.setdefault(k, [0, None])
        g[0] += 1
        g[1] = add(g[1], num(r["transaction_amount"]))
    got = analytics.bank_monthly_cashflow(spark, d)
    assert rows_of(got) == expect([k + tuple(v) for k, v in groups.items()])


@pytest.mark.parametrize("scale", SCALES)
def test_card_store_and_foreign_share(spark, scale):
    d = tables_dir(scale)
    stores, users = {}, {}
    for r in convert.convert_card(spark, d).filter("data_category IS NOT NULL").collect():
        name = r["transaction_store_name"]
        store = name.strip(" \t") if name is not None else None
        k = (r["user_id"], store or None)
        krw = num(r["transaction_approved_amount_krw"])
        g = stores.setdefault(k, [0, None, 0])
        g[0] += 1
        g[1] = add(g[1], krw)
        g[2] += r["data_category"] == "ForeignTransactions"
        u = users.setdefault(r["user_id"], [None, None])
        if r["data_category"] == "DomesticTransactions":
            u[0] = add(u[0], krw)
        elif r["data_category"] == "ForeignTransactions":
            u[1] = add(u[1], krw)
    assert rows_of(analytics.card_spend_by_store(spark, d)) == expect([k + tuple(v) for k, v in stores.items()])
    shares = []
    for user, (dom, frn) in users.items():
        total = None if dom is None or frn is None else dom + frn
        shares.append((user, dom, frn, frn / total if total else None))
    assert rows_of(analytics.card_foreign_share(spark, d)) == expect(shares)


@pytest.mark.parametrize("scale", SCALES)
def test_stock_holdings_value(spark, scale):
    d = tables_dir(scale)
    groups = {}
    for r in convert.convert_stock(spark, d).filter("data_category = 'Assets'").collect():
        g = groups.setdefault((r["user_id"], r["assets_currency"]), [0, None, None])
        g[0] += 1
        g[1] = add(g[1], num(r["assets_purchase_amount"]))
        g[2] = add(g[2], num(r["assets_valuation_amount"]))
    rows = [k + (n, p, v, None if p is None or v is None else v - p) for k, (n, p, v) in groups.items()]
    assert rows_of(analytics.stock_holdings_value(spark, d)) == expect(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_insurance_coverage_summary(spark, scale):
    d = tables_dir(scale)
    groups = {}
    for r in convert.convert_insurance(spark, d).filter("coverage_name IS NOT NULL").collect():
        g = groups.setdefault((r["user_id"], r["coverage_status"]), [0, set(), None])
        g[0] += 1
        if r["contract_policy_number"] is not None:
            g[1].add(r["contract_policy_number"])
        g[2] = add(g[2], num(r["coverage_amount"]))
    rows = [k + (n, len(p), a) for k, (n, p, a) in groups.items()]
    assert rows_of(analytics.insurance_coverage_summary(spark, d)) == expect(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_medication_summary(spark, scale):
    d = tables_dir(scale)
    groups = {}
    for r in convert.convert_medical_records(spark, d).filter("medicine_name IS NOT NULL").collect():
        g = groups.setdefault((r["user_id"], r["medicine_name"]), [0, None, set()])
        g[0] += 1
        g[1] = add(g[1], num(r["medicine_medication_days"]))
        if r["hospital_name"] is not None:
            g[2].add(r["hospital_name"])
    rows = [k + (n, days, len(h)) for k, (n, days, h) in groups.items()]
    assert rows_of(analytics.medication_summary(spark, d)) == expect(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_search_keyword_trends(spark, scale):
    d = tables_dir(scale)
    groups = {}
    for r in convert.convert_search_keywords(spark, d).collect():
        kw = r["keyword"]
        if kw is None or not kw.strip(" "):
            continue
        head = (r["use_date"] or "")[:7]
        month = head if re.fullmatch(r"\d{4}-\d{2}", head) else None
        g = groups.setdefault((r["platform_name"], kw.strip(" ").lower(), month), [0, set()])
        g[0] += 1
        if r["user_id"] is not None:
            g[1].add(r["user_id"])
    rows = [k + (n, len(u)) for k, (n, u) in groups.items()]
    assert rows_of(analytics.search_keyword_trends(spark, d)) == expect(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_latest_checkup_metrics(spark, scale):
    d = tables_dir(scale)
    metrics = ["height", "weight", "bmi", "high_blood_pressure", "low_blood_pressure",
               "fasting_blood_glucose", "total_cholesterol"]
    best = {}
    for r in convert.convert_checkup_general(spark, d).filter("data_category = 'preview'").collect():
        if r["user_id"] is None or r["checkup_date"] is None:
            continue
        key = (re.sub(r"[-./]", "", r["checkup_date"]), r["data_created"] or "",
               # least bmi text wins a tie, nulls last
               tuple(-ord(ch) for ch in r["bmi"]) + (1,) if r["bmi"] is not None else (float("-inf"),))
        row = (r["user_id"], r["checkup_date"], *[r[m] for m in metrics])
        if r["user_id"] not in best or key > best[r["user_id"]][0]:
            best[r["user_id"]] = (key, row)
    assert rows_of(analytics.latest_checkup_metrics(spark, d)) == expect([v[1] for v in best.values()])


@pytest.mark.parametrize("scale", SCALES)
def test_app_install_popularity(spark, scale):
    d = tables_dir(scale)
    apps, with_apps = defaultdict(set), set()
    for r in convert.latest_user_profile(spark, d).collect():
        if r["user_installed_app"] is None:
            continue
        with_apps.add(r["user_ref"])
        for app in r["user_installed_app"].split("/"):
            if app:
                apps[app].add(r["user_ref"])
    rows = [(a, len(u), len(u) / len(with_apps)) for a, u in apps.items()]
    assert rows_of(analytics.app_install_popularity(spark, d)) == expect(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_linked_user_groups(spark, scale):
    d = tables_dir(scale)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    first_user = {}
    for r in shopping.shopping_lines(spark, d).select("id", "name_market", "order_number").collect():
        if not r["id"] or r["name_market"] is None or r["order_number"] is None:
            continue
        parent.setdefault(r["id"], r["id"])
        k = (r["name_market"], r["order_number"])
        if k in first_user:
            a, b = find(first_user[k]), find(r["id"])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_user[k] = r["id"]
    comps = defaultdict(list)
    for u in parent:
        comps[find(u)].append(u)
    rows = [(u, min(members), len(members)) for members in comps.values() if len(members) > 1
            for u in members]
    assert rows_of(linking.linked_user_groups(spark, d)) == expect(rows)
