"""The bitmap filter keeps every row that has a partner."""

from mydex.llm.bitmaps import likely_in


def test_keeps_all_wanted_and_few_others(spark):
    rows = spark.range(-5000, 5000).withColumnRenamed("id", "key")
    wanted = rows.filter("key % 7 = 0")
    kept = {r.key for r in likely_in(rows, "key", wanted).collect()}
    assert kept >= {r.key for r in wanted.collect()} and len(kept) < 1600
    assert likely_in(rows, "key", wanted.limit(0)).count() == 0
