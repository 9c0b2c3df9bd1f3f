"""Field profile and de-identified copies, on a made-up payload with known results and on the tables."""

from __future__ import annotations

import json

from mydex.operators import payloads
from mydex.plans.payloads import deidentify_exports
from mydex.sources import tables

from support import tables_dir

SCHEMA = "sub_id long, file_name string, user_ref string, create_at string, received_at timestamp, payload string"
# Made-up people, accounts and numbers.
PAYLOAD = ('{"data": [[{"identifier": {"scheme": "UserInfo"}, "name": "Kim", "email": "", "installedAppList": '
           '[{"name": "Kim"}]}, {"identifier": {"scheme": "New"}, "a.b": [1.50, "1.50", null, []], "deep": '
           '{"accountNumber": 12345678901234567890.10, "doctor": null}}], {"cardId": "Kim"}]}')


def one(spark, payload=PAYLOAD, user="Kim"):
    return spark.createDataFrame([(1, "p/a.json", user, None, None, payload),
                                  (2, "p/a.json", None, "x", None, '{"data": null}'),
                                  (3, "p/a.json", "", "x", None, "{broken")], SCHEMA)


def test_profile_counts_every_value(spark):
    got = {tuple(r) for r in payloads.payload_field_profile(one(spark)).collect()}
    assert {r for r in got if r[0] == "New"} == {
        ("New", "identifier", "object", 1, 1), ("New", "identifier.scheme", "string", 1, 1),
        ("New", "a.b", "array", 1, 1), ("New", "a.b[]", "number", 1, 1), ("New", "a.b[]", "string", 1, 1),
        ("New", "a.b[]", "null", 1, 1), ("New", "a.b[]", "array", 1, 1), ("New", "deep", "object", 1, 1),
        ("New", "deep.accountNumber", "number", 1, 1), ("New", "deep.doctor", "null", 1, 1)}


def test_tokens_link_and_the_rest_stays(spark):
    rows = {r["sub_id"]: r for r in payloads.deidentify(one(spark), b"k").collect()}
    assert set(rows) == {1, 2} and rows[2]["user_token"] is None
    kim, account = payloads.token_of("Kim", b"k"), payloads.token_of("12345678901234567890.10", b"k")
    assert rows[1]["user_token"] == kim != payloads.token_of("Kim", b"other")
    want = (PAYLOAD.replace('"name": "Kim", "email"', f'"name": "{kim}", "email"')
            .replace('"cardId": "Kim"', f'"cardId": "{kim}"').replace("12345678901234567890.10", f'"{account}"'))
    assert payloads.parse(rows[1]["payload"]) == payloads.parse(want)
    assert "1.50," in rows[1]["payload"]


def test_no_account_number_is_left(spark):
    def numbers(value):
        for k, v in value.items() if isinstance(value, dict) else enumerate(value if isinstance(value, list) else []):
            if k == "accountNumber" and v:
                yield str(v)
            yield from numbers(v)

    d = tables_dir("odd")
    rows = deidentify_exports(spark, d, b"k").collect()
    sent = {r["sub_id"]: r["payload"] for r in tables.read_deliveries(spark, d).collect()}
    assert rows and all(
        [payloads.token_of(n, b"k") for n in numbers(payloads.parse(sent[r["sub_id"]]))]
        == list(numbers(json.loads(r["payload"]))) for r in rows)
