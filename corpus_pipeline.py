"""Prepare a training corpus: drop toxic texts, exact copies, near copies and benchmark passages, then mix
the sources to their target weights.

``STAGES`` can be run one by one; each takes (spark, documents so far, folder of the tables) and returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moraflow.llm import tables
from moraflow.llm.decontamination import without_contaminated
from moraflow.llm.exact_dedup import without_duplicates
from moraflow.llm.mixing import mixture
from moraflow.llm.near_duplicates import without_near_duplicates
from moraflow.llm.toxicity import without_toxic

#: shorter shingles would also drop documents that differ in several of a hundred words
NEAR_COPY_SHINGLE_WORDS = 5


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic(docs, tables.read(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs, NEAR_COPY_SHINGLE_WORDS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_contaminated(docs, tables.read(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixture(docs)


STAGES = [("toxicity", toxicity), ("exact dedup", exact_dedup), ("near dedup", near_dedup),
          ("decontamination", decontamination), ("mixing", mixing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result is stored before the next one reads it."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
