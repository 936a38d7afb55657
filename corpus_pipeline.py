"""Turn raw documents into training shards, stage by stage.

Each stage reads the documents that the one before it kept, and its result is
stored before the next one starts. All stages but the last return the columns
of the documents; the last adds each document's shard and slot, in place of
columns of these names. All other columns keep their values, whatever they are
called. Documents without text or letters have no language and go first; an
empty table gives empty shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dealscope.llm import decontaminate, language_id, mixing, near_duplicates, sharding
from dealscope.llm.batches import set_aside
from dealscope.session import shared_dir

SHARDS = 40


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised; the models learn from all but the held-out fifth."""
    return language_id.keep_identified(docs, language_id.train(docs.where(~language_id.held_out())))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up to a twentieth or more."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target weights: small ones start again before large ones have ended."""
    plain, restored = set_aside(docs, "doc_id", "source")
    return restored(mixing.mix(plain))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and slot."""
    plain, restored = set_aside(docs, "doc_id", "source")
    return restored(sharding.interleave(plain, SHARDS), "shard", "slot")


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stored as Parquet in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
