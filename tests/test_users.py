"""Net worth and timelines of users on made-up bank, brokerage and market records."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from mydex.operators.users import event_day
from mydex.plans import users

SCHEMA = "sub_id long, file_name string, user_ref string, create_at string, received_at timestamp, payload string"


def record(scheme, **fields):
    return {"identifier": {"scheme": scheme}, **fields}


def bank(number, *balances):
    return record("FPBankAccount", accountNumber=number, companyCode=None,
                  details=[{"balance": b, "currency": c} for b, c in balances])


@pytest.fixture
def folder(spark, tmp_path):
    """Writes made-up deliveries of (user, created, records) as the submissions table of a new folder."""
    def write(*deliveries):
        rows = [(i, "p/a.json", user, created, None, json.dumps({"data": [records]}))
                for i, (user, created, records) in enumerate(deliveries)]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/submissions.parquet")
        return str(tmp_path)
    return write


def test_newest_state_of_each_account_counts(spark, folder):
    stock = record("FPStockAccount", accountNumber="1", basics=[{"deposit": "5", "currency": "KRW", "mortgageAmount": 2}],
                   assets=[{"valuationAmount": 30, "currency": "usd"}, {"valuationAmount": "?", "currency": None}])
    d = folder(("u", "2024-01-02 00:00:00", [bank("1", ("100", "krw"), (7, "KRW")), bank("2", (1, "KRW"))]),
               ("u", "2024-01-01 00:00:00", [bank("1", (999, "KRW"))]),
               ("u", None, [bank("1", (888, "KRW"))]),
               ("u", "2024-01-03 00:00:00", [bank("2"), stock]),
               ("u", "2024-01-03 00:00:00", [stock]),
               ("", "2024-01-03 00:00:00", [bank("3", (1, "KRW"))]))
    got = {tuple(r) for r in users.user_net_worth(spark, d).collect()}
    assert got == {("u", "KRW", 112.0, 0.0, 2.0, 110.0), ("u", "USD", 0.0, 30.0, 0.0, 30.0),
                   ("u", None, 0.0, 0.0, 0.0, 0.0)}


def test_timeline_gaps_skip_events_of_the_same_day(spark, folder):
    search = record("KeywordEngine", keywords=[{"name": "tea", "dateTime": "20240105"},
                                               {"name": "cup", "dateTime": "soon"}])
    market = record("OpenMarket", orders=[{"date": "2024.01.01", "details": [{"name": "tea", "unitAmount": "x"}] * 2}])
    got = sorted(tuple(r) for r in users.user_timeline(spark, folder(("u", None, [search, market]))).collect())
    first, later = datetime.date(2024, 1, 1), datetime.date(2024, 1, 5)
    assert [r for r in got if r[2] == "order"] == [("u", first, "order", "tea", None, None)] * 2
    assert [r for r in got if r[2] == "search"] == [("u", later, "search", "tea", None, 4)]


def test_days_are_read_from_the_known_forms(spark):
    texts = ["2024-02-29", "2024/02/29 10:00", "2024.02.29T1", "20240229", "1709164800000",
             "2023-02-29", "2024-02/29", "2024-02-299", "", None]
    days = spark.createDataFrame([(t,) for t in texts], "t string").select(event_day("t")).collect()
    assert [r[0] for r in days] == [datetime.date(2024, 2, 29)] * 5 + [None] * 5
