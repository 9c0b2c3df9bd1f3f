"""Payload validation and number text against Python's strict JSON, on made-up odd payloads."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from mydex.functions.columns import number_or_null
from mydex.operators.envelopes import is_valid_payload, may_hold, parse_submissions, payload_groups, valid_envelopes
from mydex.operators.payloads import deidentify, payload_field_profile
from mydex.operators.profiles import with_profile
from mydex.plans.convert import convert_medical_records

PAYLOADS = [
    '{"data":[[{"a":1.50,"b":1e5}],[],[null,2]]}', '{"data":["[1,2]"]}', '{"data":[ "[1,2]", [1], {"a":["[1]"]}, 5, null]}',
    '{"data":[["[x] a","[1]"],"[","[1"],"note":"[무료배송] ,\\"[1]\\""}', "{'a':1}", "{} ] [ {}", "{}", '{"data":null}', '{"data":5}',
    '{"data":{"a":[1]}}', "[1]", "5", "null", "", " ", '{"a":1} x', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1},',
    '{"data":[[{"a":1}]', '{"a":"tab\there"}', '{"data":[[{"a":NaN}]]}', '{"data":[[{"a":01}]]}', '{"data":[[1-2]]}',
    ' {"data":[["a",1,{"z": 1.0}]]} \n', '{"_end":true}', '{"a":1}//', '{"a":1,"a":[2],"data":[[1],"x"]}', '{"data":[[-0.0, 1E-7]]}',
]


def groups_of(payload):
    """data's elements, None where the payload is not one JSON object."""
    def refuse(name):
        raise ValueError(name)
    try:
        value = json.loads(payload, parse_constant=refuse)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    return value["data"] if isinstance(value.get("data"), list) else []


@pytest.fixture(scope="module")
def deliveries(spark):
    rows = [(i, "p/f.json", "u", None, None, payload) for i, payload in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "sub_id long, file_name string, user_ref string, create_at string, "
                                       "received_at timestamp, payload string")


def test_groups_equal_strict_json(deliveries):
    got = {r.sub_id: (r.valid, r.n_groups, r.n_records, r.bad_groups) for r in parse_submissions(deliveries).collect()}
    for i, payload in enumerate(PAYLOADS):
        data = groups_of(payload)
        lists = [g for g in data or [] if isinstance(g, list)]
        want = (False, None, None, None) if data is None else (
            True, len(lists), sum(map(len, lists)), len(data) - len(lists))
        assert got[i] == want, payload


@pytest.mark.parametrize("number_text", [False, True])
def test_valid_envelopes_are_those_of_one_object(deliveries, number_text):
    want = {i for i, payload in enumerate(PAYLOADS) if groups_of(payload) is not None}
    assert {r.sub_id for r in valid_envelopes(deliveries, number_text).collect()} == want
    assert {r.sub_id for r in deliveries.filter(is_valid_payload(F.col("payload"))).collect()} == want


def test_numbers_keep_their_text(deliveries):
    groups = {r.sub_id: r.groups for r in valid_envelopes(deliveries, number_text=True).collect()}
    assert json.loads(groups[0][0][0]) == {"a": "1.50", "b": "1e5"}
    assert groups[PAYLOADS.index('{"data":[[-0.0, 1E-7]]}')] == [["-0.0", "1E-7"]]


def test_odd_payloads_do_not_stop_whole_payload_jobs(deliveries):
    payload_field_profile(deliveries).collect()
    deidentify(deliveries, b"key").collect()


def test_only_decimal_text_is_a_number(spark):
    texts = {"10": 10.0, " -1.5 ": -1.5, "+.5": 0.5, "2.": 2.0, "1e3": 1000.0, "10d": None, "1f": None, "NaN": None,
             "Infinity": None, "": None, "0x10": None, "1,000": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", number_or_null("t").alias("n"))
    assert {r.t: r.n for r in df.collect()} == texts


def test_each_payload_is_read_once(deliveries):
    """Quoting numbers and finding the profile stand once in the plan, however many columns use them."""
    found = with_profile(valid_envelopes(deliveries, number_text=True)).select("profile.*")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
    assert plan.count("StructField(installedAppList") == 1


def test_lists_are_read_in_one_go(spark):
    """A payload of lists is not looked at element by element, and one with other elements gives the same lists."""
    rows = [('{"data":[["a"],null,["b",{"c":1}]]}',), ('{"data":[["a"],5,["b",{"c":1}]]}',)]
    groups = spark.createDataFrame(rows, "payload string").select(payload_groups(F.col("payload")).alias("groups"))
    assert [r.groups for r in groups.collect()] == [[["a"], None, ["b", '{"c":1}']]] * 2
    assert "ArrayType(ArrayType(StringType" in groups._jdf.queryExecution().optimizedPlan().toString()


def test_a_table_reads_only_payloads_that_may_hold_its_records(spark, tmp_path):
    # Made-up payloads: a visit, the same with an escaped letter in its scheme, and a purchase.
    visit = '{"data":[[{"identifier":{"scheme":"MedicalRecord"},"hospital":"h","visitDays":1.50}]]}'
    rows = [visit, visit.replace("Med", "\\u004ded"), visit.replace("MedicalRecord", "OpenMarket")]
    submissions = spark.createDataFrame([(i, "p/f.json", "u", None, None, text) for i, text in enumerate(rows)],
                                        "sub_id long, file_name string, user_ref string, create_at string, "
                                        "received_at timestamp, payload string")
    assert [r.sub_id for r in submissions.filter(may_hold(F.col("payload"), ["MedicalRecord"])).collect()] == [0, 1]
    submissions.write.parquet(f"{tmp_path}/submissions.parquet")
    table = convert_medical_records(spark, str(tmp_path))
    assert [(r.hospital_name, r.visit_days) for r in table.collect()] == [("h", "1.50")] * 2
    assert "Contains(payload#" in table._jdf.queryExecution().optimizedPlan().toString()
