"""Keyword classification against a plain search through the ordered rules."""

from __future__ import annotations

import pytest

from mydex import labels
from mydex.operators.shopping import classify_with_rule
from mydex.plans.shopping import stages_of
from mydex.sources import tables

from support import tables_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_first_matching_rule_classifies(spark, scale):
    d = tables_dir(scale)
    rules = tables.read_keyword_rules(spark, d)
    ordered = sorted(rules.collect(), key=lambda r: r["rule_pos"])
    before = stages_of(spark, d)["normalize_market"].filter(f"category1 = '{labels.UNCLASSIFIED}'")
    rows = classify_with_rule(before, rules).select("name", "category1", "category4", "_rule_pos").distinct().collect()
    assert rows
    for r in rows:
        hit = next((x for x in ordered if r["name"] is not None and x["keyword"] in r["name"]), None)
        want = (hit["category1"], hit["category4"], hit["rule_pos"]) if hit else (labels.UNCLASSIFIED,) * 2 + (None,)
        assert tuple(r)[1:] == want
