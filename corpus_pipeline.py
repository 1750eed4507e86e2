"""A training corpus from raw documents: rate, deduplicate, decontaminate, mix, shard.

Each stage reads what the one before has written and returns documents; the last
one adds a column `shard`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodian.llm import decontamination, mixing, near_duplicates, quality_model, sharding
from custodian.llm.tables import corpus_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents and those of low quality."""
    ratings = quality_model.graded(corpus_table(spark, sf_dir, "labels"))
    model = quality_model.train(docs, ratings, quality_model.GRADES)
    return quality_model.select_documents(docs, model, quality_model.GRADES - 1, quality_model.KEEP_CHANCE)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.one_of_each_component(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.without_benchmark_passages(docs, corpus_table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Flatten the sources' shares by repeating smaller ones, up to 1.25 times; every source is read in full."""
    return mixing.mix_documents(docs, budget=None, max_repeats=1.25).drop("mix")


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the corpus to 40 shards of equal row counts."""
    return sharding.with_shard(docs, 40)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("mixing sources to target weights", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
