"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as a stored table, and all but the last return the columns of
``documents``.  NULL texts are rejected by the first stage; the others would keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm import decontamination, language_id, near_duplicates, packing, secret_scan
from txnlake.llm.common import prepare, read_table, save_table

# Below this mean probability no language stands out from the others.
LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the languages that the labelled documents teach."""
    prepare(spark)
    found = language_id.identify(docs, language_id.learn(docs))
    kept = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return kept.select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    prepare(spark)
    return near_duplicates.keep_first(docs, shingle=3, distance=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat too much of the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blot out credentials inside the texts."""
    prepare(spark)
    return secret_scan.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their place in the training sequences."""
    prepare(spark)
    return packing.pack(save_table(packing.tokenize(docs, packing.tokenizer_path()), "pipeline-pieces"))


STAGES = [
    ("language_id", known_language),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written once and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
