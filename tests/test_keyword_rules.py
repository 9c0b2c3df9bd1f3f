"""Keyword rules looked up through their index give what a scan of all rules gives."""

import random

import pytest

from mydex import labels
from mydex.operators import shopping

RULE = "rule_pos int, keyword string, category1 string, category2 string, category3 string, category4 string"
LINE = "sub_id long, name string, category1 string, category2 string, category3 string, category4 string"


def first_rule(name, rules):
    return next((r for r in sorted(rules, key=lambda r: r[0]) if name is not None and r[1] is not None and r[1] in name),
                None)


@pytest.mark.parametrize("scanned", [1000, 0])
@pytest.mark.parametrize("catch_all", [False, True])
def test_first_matching_rule(spark, monkeypatch, scanned, catch_all):
    monkeypatch.setattr(shopping, "SCANNED_RULES", scanned)
    rng, u = random.Random(3), labels.UNCLASSIFIED
    keywords = {"".join(rng.choices("가나다%_a", k=rng.randint(1, 6))) for _ in range(60)}
    rules = [(i, k, f"c{i}", None, "x", "y") for i, k in enumerate([*sorted(keywords), "가", None])]
    rules += [(40, "", "all", "all", "all", "all")] * catch_all
    rules = [(2 * i if k else 81, k, *rest) for i, k, *rest in rules]
    names = ["".join(rng.choices("가나다%_ab ", k=rng.randint(0, 12))) for _ in range(150)] + [None, "", "bbb", "bbb"]
    lines = [(i, name, u if i % 5 else "known", u, u, u) for i, name in enumerate(names)]
    expected = set()
    for i, name, *levels in lines:
        rule = first_rule(name, rules) if levels[0] == u else None
        expected.add((i, name, *(rule[2:] if rule else levels), rule[0] if rule else None))
    got = shopping.classify_with_rule(spark.createDataFrame(lines, LINE), spark.createDataFrame(rules, RULE))
    assert {tuple(r) for r in got.collect()} == expected


def test_many_rules(spark):
    rules = spark.range(100_000).selectExpr("cast(id as int) as rule_pos", "concat('item ', id, '.') as keyword",
                                            *[f"cast(id as string) as category{n}" for n in range(1, 5)])
    lines = spark.range(500).selectExpr("id as sub_id", "concat('an item ', id * 150, '. of many') as name",
                                        *[f"'{labels.UNCLASSIFIED}' as category{n}" for n in range(1, 5)])
    got = shopping.classify_with_rule(lines, rules).select("sub_id", "_rule_pos", "category4").collect()
    assert {tuple(r) for r in got} == {(i, i * 150, str(i * 150)) for i in range(500)}
