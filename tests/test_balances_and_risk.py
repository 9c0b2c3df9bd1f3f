"""Balance history and re-identification counts against plain-Python versions."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from itertools import combinations

from mydex.operators.profiles import SHARED_ATTRIBUTES, reidentification_risk
from mydex.operators.users import bank_balance_history
from mydex.plans import analytics, users

from support import rows_of, tables_dir

BANK = ("data_category string, user_id string, account_company_code string, account_number string, "
        "transaction_currency string, transaction_time string, transaction_balance string")


def balances(rows):
    """(user, currency, month) -> (accounts, balance) by walking every month."""
    seen = []
    for category, user, company, number, currency, time, balance in rows:
        try:
            value = float(balance)
            at = (datetime.fromtimestamp(int(time) / 1000, timezone.utc).replace(tzinfo=None) if len(time) == 13
                  else datetime.strptime(time, "%Y-%m-%d %H:%M:%S"))
        except (TypeError, ValueError):
            continue
        if category == "Transactions" and user and number:
            seen.append((user, currency and currency.upper(), (company, number), at, value))
    out = {}
    for user, currency in {(s[0], s[1]) for s in seen}:
        last = max(s[3] for s in seen if s[0] == user)
        first = min(s[3] for s in seen if s[:2] == (user, currency))
        for month in range(first.year * 12 + first.month - 1, last.year * 12 + last.month):
            state = {}
            for s in sorted((s for s in seen if s[:2] == (user, currency)), key=lambda s: s[3:]):
                if s[3].year * 12 + s[3].month - 1 <= month:
                    state[s[2]] = s[4]
            out[user, currency, f"{month // 12}-{month % 12 + 1:02d}"] = (len(state), sum(state.values()))
    return out


def test_balances_of_made_up_accounts(spark):
    rows = [("Transactions", "u", "c", "1", "krw", "2023-11-30 23:59:59", "10"),
            ("Transactions", "u", "c", "1", "KRW", "2023-11-30 23:59:59", "12"),
            ("Transactions", "u", None, "1", "KRW", "2024-02-01 00:00:00", "-5.5"),
            ("Transactions", "u", None, "1", "KRW", "2024-02-01 00:00:00", "-5.5"),
            ("Transactions", "u", "c", "2", "USD", "1711929600000", "7"),
            ("Transactions", "u", "c", "2", None, "2024-01-31 10:00:00", "7"),
            ("Transactions", "u", "c", "3", "KRW", "2024-01-15", "7"), ("Transactions", "u", "c", "3", "KRW", None, "7"),
            ("Transactions", "u", "c", "3", "KRW", "2024-01-31 10:00:00", "7d"), ("Basic", "u", "c", "3", "KRW", "1711929600000", "7"),
            ("Transactions", "", "c", "3", "KRW", "1711929600000", "7"), ("Transactions", "v", "c", "", "KRW", "1711929600000", "7"),
            ("Transactions", "v", "c", "1", "KRW", "1711929600000", "7")]
    got = {(r.user_id, r.currency, r.month): (r.accounts, r.balance)
           for r in bank_balance_history(spark.createDataFrame(rows, BANK)).collect()}
    assert got == balances(rows)


def test_balances_of_submissions(spark):
    d = tables_dir("odd")
    table = analytics._domain(spark, d, "FPBank").select(*[c.split(" ")[0] for c in BANK.split(", ")])
    got = {(r.user_id, r.currency, r.month): (r.accounts, round(r.balance, 3)) for r in users.bank_balance_history(spark, d).collect()}
    assert got == {k: (n, round(b, 3)) for k, (n, b) in balances([tuple(r) for r in table.collect()]).items()}


def test_risk_of_every_combination(spark):
    """Profiles made up for the test, with null and empty values."""
    rows = [(("F", "M", None)[i % 3], ("1990", "")[i % 2], "x" if i < 12 else None, None, str(i // 4), "c") for i in range(20)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SHARED_ATTRIBUTES))
    want = []
    for size in range(1, 7):
        for chosen in combinations(range(6), size):
            groups = Counter(tuple(r[i] for i in chosen) for r in rows).values()
            want.append((",".join(SHARED_ATTRIBUTES[i] for i in chosen), len(groups), sum(g == 1 for g in groups),
                         sum(g for g in groups if g < 5)))
    assert rows_of(reidentification_risk(table)) == sorted(want, key=repr)
    assert {r[1:] for r in rows_of(reidentification_risk(table.limit(0)))} == {(0, 0, 0)}
