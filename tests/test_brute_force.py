"""Envelope and flattening jobs against plain-Python versions of the same rules.

Each reference below reads the submissions table with pyarrow, parses every
payload with ``json`` and loops over groups and records, which is slow but
easy to check by eye.  The Spark jobs must give the same rows.
"""

from __future__ import annotations

import datetime
import json
import re

import pyarrow.parquet as pq
import pytest

from mydex.operators import domains as D
from mydex.operators.domains import MARKET, MARKET_DETAIL, MARKET_ORDER, SEARCH, SEARCH_KEYWORD
from mydex.plans import analytics, convert

from support import normalize, rows_of, tables_dir

SCALES = ["odd", "sf0.001"]


def deliveries(scale):
    rows = pq.read_table(f"{tables_dir(scale)}/submissions.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["sub_id"], r)
    return list(seen.values())


def parsed(payload):
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def list_groups(obj):
    data = obj.get("data")
    return data if isinstance(data, list) else []


def text(v):
    """A JSON leaf as the text a flat table holds."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    return str(v)


def scheme(record):
    ident = record.get("identifier") if isinstance(record, dict) else None
    return text(ident.get("scheme")) if isinstance(ident, dict) else None


def profile(obj):
    holding = [g for g in list_groups(obj)
               if isinstance(g, list) and any(scheme(r) == "UserInfo" for r in g)]
    if not holding:
        return (None,) * 9
    info = next(r for r in holding[-1] if scheme(r) == "UserInfo")
    gender = text(info.get("gender"))
    gender = {"0": "F", "1": "M"}.get(gender, gender)
    apps = info.get("installedAppList")
    app_text = None if apps is None else "/".join(
        text(a.get("name")) for a in apps if a.get("name") is not None)
    return (gender, text(info.get("birthDate")), text(info.get("regionOfResidence")),
            text(info.get("email")), app_text, text(info.get("deviceModel")),
            text(info.get("mobileNetworkOperator")), text(info.get("name")),
            text(info.get("phoneNumber")))


def records(scale):
    """(delivery, profile, record) for every record of a list group of a valid envelope."""
    for d in deliveries(scale):
        obj = parsed(d["payload"])
        if obj is None:
            continue
        prof = profile(obj)
        for g in list_groups(obj):
            if isinstance(g, list):
                for r in g:
                    yield d, prof, r


def scrub(v):
    if v is None:
        return None
    v = re.sub("[\r\n\t]", "", v)
    return "" if v == "  " else v


@pytest.mark.parametrize("scale", SCALES)
def test_parse_submissions(spark, scale):
    expected = []
    for d in deliveries(scale):
        obj = parsed(d["payload"])
        proposal = d["file_name"].split("/")[0]
        stem = d["file_name"].split("/")[-1].split(".json")[0]
        if obj is None:
            counts = (None, None, None)
        else:
            groups = list_groups(obj)
            lists = [g for g in groups if isinstance(g, list)]
            counts = (len(lists), sum(len(g) for g in lists), len(groups) - len(lists))
        expected.append((d["sub_id"], proposal, stem, d["user_ref"], d["create_at"],
                         obj is not None) + counts)
    df = convert.parse_submissions(spark, tables_dir(scale))
    assert rows_of(df) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_user_profiles(spark, scale):
    expected = [(d["sub_id"],) + profile(obj) for d in deliveries(scale)
                if (obj := parsed(d["payload"])) is not None]
    df = convert.user_profiles(spark, tables_dir(scale))
    assert rows_of(df) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_scheme_inventory(spark, scale):
    groups = {}
    for d, _, r in records(scale):
        key = (d["file_name"].split("/")[0], scheme(r))
        g = groups.setdefault(key, [0, set(), set()])
        g[0] += 1
        g[1].add(d["sub_id"])
        if d["user_ref"] is not None:
            g[2].add(d["user_ref"])
    expected = [k + (v[0], len(v[1]), len(v[2])) for k, v in groups.items()]
    df = analytics.scheme_inventory(spark, tables_dir(scale))
    assert rows_of(df) == sorted(expected, key=repr)


def created_time(s):
    if s is None:
        return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z", s):
        return datetime.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S.%fZ")
    if re.fullmatch(r"\d+", s):
        return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=int(s))
    if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
        return datetime.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_submission_latency(spark, scale):
    months = {}
    for d in deliveries(scale):
        received = d["received_at"]
        if received.tzinfo is not None:
            received = received.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        m = months.setdefault(received.strftime("%Y-%m"), [0, 0, 0, None])
        m[0] += 1
        created = created_time(d["create_at"])
        if created is None:
            m[1] += 1
            continue
        delay = (received - created).total_seconds() / 86400
        m[2] += delay > 7
        m[3] = delay if m[3] is None else max(m[3], delay)
    expected = [tuple(normalize(x) for x in (k, *v)) for k, v in months.items()]
    df = analytics.submission_latency(spark, tables_dir(scale))
    assert rows_of(df) == sorted(expected, key=repr)


def fields(node, fmap):
    node = node if isinstance(node, dict) else {}
    return tuple(text(node.get(key)) for _, key in fmap)


def children(node, key):
    value = node.get(key) if isinstance(node, dict) else None
    return value if isinstance(value, list) and value else [None]


@pytest.mark.parametrize("scale", SCALES)
def test_convert_search_keywords(spark, scale):
    expected = []
    for d, prof, r in records(scale):
        if scheme(r) != "KeywordEngine":
            continue
        for kw in children(r, "keywords"):
            row = fields(kw, SEARCH_KEYWORD)
            row = row[:1] + (scrub(row[1]),) + row[2:]
            expected.append(("KeywordEngine", d["create_at"], d["user_ref"])
                            + fields(r, SEARCH) + row + prof)
    df = convert.convert_search_keywords(spark, tables_dir(scale))
    assert rows_of(df) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_convert_open_market(spark, scale):
    expected = []
    for d, prof, r in records(scale):
        if scheme(r) != "OpenMarket":
            continue
        for order in children(r, "orders"):
            for detail in children(order, "details"):
                status, cancelled, price, qty, amount, name, option = fields(detail, MARKET_DETAIL)
                option = None if option == "" else option
                cats = (detail or {}).get("categories") or []
                levels = tuple(text(c.get("category")) for c in cats) + (None,) * (4 - len(cats))
                expected.append(("OpenMarket", d["create_at"], d["user_ref"])
                                + fields(r, MARKET) + fields(order, MARKET_ORDER)
                                + (scrub(status), cancelled, price, qty, amount, scrub(name),
                                   scrub(option)) + levels + prof)
    df = convert.convert_open_market(spark, tables_dir(scale))
    assert rows_of(df) == sorted(expected, key=repr)


# ------------------------------------------------------------ other domains

def base_row(d, prof, data_type, columns):
    row = dict.fromkeys(columns)
    row.update(data_type=data_type, data_created=d["create_at"], user_id=d["user_ref"])
    row.update(zip(["user_gender", "user_birth", "user_region", "user_email", "user_installed_app",
                    "user_device_model", "user_mobile_carrier", "user_name", "user_phone_number"], prof))
    return row


def fill(row, node, fmap):
    for col, value in zip([c for c, _ in fmap], fields(node, fmap)):
        row[col] = value
    return row


def items(node, key):
    value = node.get(key) if isinstance(node, dict) else None
    return value if isinstance(value, list) else []


def check(spark, scale, job, expected_dicts):
    df = job(spark, tables_dir(scale))
    expected = [tuple(normalize(r[c]) for c in df.columns) for r in expected_dicts]
    assert rows_of(df) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_convert_medical_records(spark, scale):
    df_cols = convert.convert_medical_records(spark, tables_dir(scale)).columns
    out = []
    for d, prof, r in records(scale):
        if scheme(r) == "MedicalRecord":
            for m in children(r, "medicines"):
                out.append(fill(fill(base_row(d, prof, "MedicalRecord", df_cols), r, D.MEDICAL), m, D.MEDICINE))
    check(spark, scale, convert.convert_medical_records, out)


def stacked_rows(row, kids):
    """One copy of ``row`` per (tag, child, field map); one untagged row when there are none."""
    if not kids:
        return [dict(row, data_category=None)]
    return [fill(dict(row, data_category=tag), child, fmap) for tag, child, fmap in kids]


def account_rows(d, prof, r, data_type, parent_scheme, columns, account_map, kid_specs):
    if scheme(r) == parent_scheme:
        parent, accounts = r, children(r, "accounts")
    else:
        parent, accounts = None, [r]
    out = []
    for acc in accounts:
        row = fill(fill(base_row(d, prof, data_type, columns), parent, D.INSTITUTION), acc, account_map)
        kids = [(tag, c, fmap) for key, tag, fmap in kid_specs for c in items(acc, key)]
        out += stacked_rows(row, kids)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_convert_stock(spark, scale):
    cols = convert.convert_stock(spark, tables_dir(scale)).columns
    out = []
    for d, prof, r in records(scale):
        if scheme(r) in ("FPStock", "FPStockAccount"):
            out += account_rows(d, prof, r, "FPStock", "FPStock", cols, D.STOCK_ACCOUNT,
                                [("basics", "Basics", D.STOCK_BASICS), ("assets", "Assets", D.STOCK_ASSETS)])
    check(spark, scale, convert.convert_stock, out)


@pytest.mark.parametrize("scale", SCALES)
def test_convert_bank(spark, scale):
    cols = convert.convert_bank(spark, tables_dir(scale)).columns
    out = []
    for d, prof, r in records(scale):
        if scheme(r) in ("FPBank", "FPBankAccount"):
            out += account_rows(d, prof, r, "FPBank", "FPBank", cols, D.BANK_ACCOUNT,
                                [("basics", "Basics", D.BANK_BASICS), ("details", "Details", D.BANK_DETAILS),
                                 ("transactions", "Transactions", D.BANK_TRANSACTIONS)])
    check(spark, scale, convert.convert_bank, out)


@pytest.mark.parametrize("scale", SCALES)
def test_convert_card(spark, scale):
    cols = convert.convert_card(spark, tables_dir(scale)).columns
    out = []
    for d, prof, r in records(scale):
        if scheme(r) in ("FPCard", "FPCardAccount"):
            out += account_rows(d, prof, r, "FPCard_account_transaction", "FPCard", cols, D.CARD_ACCOUNT,
                                [("domesticTransactions", "DomesticTransactions", D.CARD_TRANSACTION),
                                 ("foreignTransactions", "ForeignTransactions", D.CARD_TRANSACTION)])
    check(spark, scale, convert.convert_card, out)


@pytest.mark.parametrize("scale", SCALES)
def test_convert_insurance(spark, scale):
    cols = convert.convert_insurance(spark, tables_dir(scale)).columns
    out = []
    for d, prof, r in records(scale):
        s = scheme(r)
        if s not in ("FPInsurance", "FPInsuranceContract", "FPInsuranceCarContract"):
            continue
        parent = r if s == "FPInsurance" else None
        contracts = items(r, "contracts") if parent else ([r] if s == "FPInsuranceContract" else [])
        cars = items(r, "carContracts") if parent else ([r] if s == "FPInsuranceCarContract" else [])
        row = fill(base_row(d, prof, "FPInsurance", cols), parent, D.INSTITUTION)
        if not contracts and not cars:
            out.append(dict(row, data_category=None))
        for c in contracts:
            crow = fill(dict(row, data_category="Contract"), c, D.INSURANCE_CONTRACT)
            for cov in children(c, "coverages"):
                out.append(fill(dict(crow), cov, D.COVERAGE))
        for c in cars:
            out.append(fill(dict(row, data_category="CarContract"), c, D.INSURANCE_CAR_CONTRACT))
    check(spark, scale, convert.convert_insurance, out)


@pytest.mark.parametrize("scale", SCALES)
def test_convert_checkup_general(spark, scale):
    cols = convert.convert_checkup_general(spark, tables_dir(scale)).columns
    out = []
    for d, prof, r in records(scale):
        if scheme(r) != "MedicalCheckup":
            continue
        row = base_row(d, prof, "MedicalCheckup_general", cols)
        row["checkup_target"] = text(r.get("checkupTarget"))
        kids = ([("reference", c, D.CHECKUP_REFERENCE) for c in items(r, "references")]
                + [("preview", c, D.CHECKUP_PREVIEW) for c in items(r, "previews")]
                + [("result", c, D.CHECKUP_RESULT) for c in items(r, "results")
                   if isinstance(c, dict) and text(c.get("type")) == "0"])
        for tag, child, fmap in kids:
            x = fill(dict(row, data_category=tag), child, fmap)
            x["opinion"] = scrub(x["opinion"])
            out.append(x)
    check(spark, scale, convert.convert_checkup_general, out)


@pytest.mark.parametrize("scale", SCALES)
def test_convert_checkup_infant(spark, scale):
    cols = convert.convert_checkup_infant(spark, tables_dir(scale)).columns
    out = []
    for d, prof, r in records(scale):
        if scheme(r) != "MedicalCheckup":
            continue
        for res in items(r, "results"):
            if not isinstance(res, dict) or text(res.get("type")) not in ("1", "2"):
                continue
            for key in D.INFANT_CHECKUP_ARRAYS:
                for chk in items(res, key):
                    row = fill(fill(dict(base_row(d, prof, "MedicalCheckup_infant", cols), data_category=key),
                                    res, D.CHECKUP_RESULT), chk, D.INFANT_CHECKUP)
                    findings = [(tag, f) for arr, tag in D.INFANT_FINDING_ARRAYS for f in items(chk, arr)]
                    for tag, f in findings or [(None, None)]:
                        x = fill(dict(row, result_type=tag), f, D.INFANT_FINDING)
                        for c in ("opinion", "oral_analysis", "oral_etc"):
                            x[c] = scrub(x[c])
                        out.append(x)
    check(spark, scale, convert.convert_checkup_infant, out)


def iso_day(text_value, separators="-"):
    if text_value is None:
        return None
    head = text_value[:10]
    for sep in separators:
        head = head.replace(sep, "-")
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", head):
        return None
    try:
        return datetime.date.fromisoformat(head)
    except ValueError:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_search_to_purchase(spark, scale):
    from mydex.plans import shopping
    d = tables_dir(scale)
    searches = []
    for r in convert.convert_search_keywords(spark, d).select("user_id", "keyword", "use_date").collect():
        kw = (r["keyword"] or "").strip(" ").lower()
        day = iso_day(r["use_date"])
        if r["user_id"] is not None and kw and day is not None:
            searches.append((r["user_id"], kw, day))
    buys = {}
    for r in shopping.kept_lines_of(spark, d).select("id", "name", "date").collect():
        day = iso_day(r["date"], "-./")
        if r["id"] is not None and r["name"] is not None and day is not None:
            buys.setdefault(r["id"], []).append((r["name"].lower(), day))
    totals = {}
    for user, kw, day in searches:
        hit = any(kw in name and 0 <= (bday - day).days <= 7 for name, bday in buys.get(user, []))
        t = totals.setdefault(kw, [0, 0])
        t[0] += 1
        t[1] += hit
    expected = [tuple(normalize(x) for x in (kw, n, c, c / n)) for kw, (n, c) in totals.items()]
    assert rows_of(analytics.search_to_purchase(spark, d)) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_latest_user_profile(spark, scale):
    best = {}
    for d in deliveries(scale):
        obj = parsed(d["payload"])
        if obj is None or d["user_ref"] is None:
            continue
        prof = profile(obj)
        if all(v is None for v in prof):
            continue
        created = created_time(d["create_at"])
        key = (created is not None, created or datetime.datetime.min, d["sub_id"])
        if d["user_ref"] not in best or key > best[d["user_ref"]][0]:
            best[d["user_ref"]] = (key, (d["user_ref"], d["sub_id"]) + prof)
    df = convert.latest_user_profile(spark, tables_dir(scale))
    assert rows_of(df) == sorted((v[1] for v in best.values()), key=repr)


KNOWN = {"UserInfo", "OpenMarket", "KeywordEngine", "MedicalRecord", "MedicalCheckup", "FPStock",
         "FPStockAccount", "FPBank", "FPBankAccount", "FPCard", "FPCardAccount", "FPInsurance",
         "FPInsuranceContract", "FPInsuranceCarContract"}


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_unidentified(spark, scale):
    expected = []
    for d in deliveries(scale):
        obj = parsed(d["payload"])
        if obj is None:
            continue
        groups = list_groups(obj)
        kept = [[r for r in g if scheme(r) not in KNOWN] for g in groups if isinstance(g, list)]
        kept = [g for g in kept if g]
        if len(groups) == 1 and isinstance(groups[0], list) and any(scheme(r) == "UserInfo" for r in groups[0]):
            kept = [[]] + kept
        if kept:
            canon = tuple(tuple(json.dumps(r, sort_keys=True) for r in g) for g in kept)
            expected.append((d["sub_id"], d["user_ref"], d["create_at"], canon, sum(len(g) for g in kept)))
    got = []
    for r in analytics.quarantine_unidentified(spark, tables_dir(scale)).collect():
        canon = tuple(tuple(json.dumps(json.loads(x), sort_keys=True) for x in g) for g in r["groups"])
        got.append((r["sub_id"], r["id"], r["create_at"], canon, r["n_records"]))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
