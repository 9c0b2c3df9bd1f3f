"""The corpus pipeline end to end."""

from __future__ import annotations

import os

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_drop_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = documents
    for _, stage in STAGES[:-1]:
        after = stage(spark, kept, folder)
        assert after.schema == documents.schema
        assert 0 < after.count() <= kept.count()
        kept = after
    packed = {r.doc_id for r in run(spark, folder).collect()}
    assert packed == {r.doc_id for r in kept.collect()}
