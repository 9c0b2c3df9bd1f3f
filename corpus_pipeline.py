"""From crawled documents to packed training sequences.

Each stage takes all that the one before it kept and decides on its own what
stays; the last one turns the remaining documents into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mydex.llm.contamination import drop_contaminated
from mydex.llm.languages import drop_unknown_languages
from mydex.llm.near_duplicates import drop_near_duplicates
from mydex.llm.packing import pack_documents
from mydex.llm.tokenize import default_tokenizer
from mydex.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the labelled languages."""
    return drop_unknown_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of what is left into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; each result is stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
