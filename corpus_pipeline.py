"""The corpus pipeline: from raw documents to training shards.

Each stage works on all documents that the one before it kept.  Results are written to the shared
checkpoint folder between stages, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundflow.llm.decontaminate import drop_contaminated
from fundflow.llm.mixing import mix_documents
from fundflow.llm.near_dedup import drop_near_duplicates
from fundflow.llm.quality import fit_quality, keep_good
from fundflow.llm.sharding import shard_documents
from fundflow.llm.tables import read
from fundflow.session import run_folder

SHARDS = 8


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality network does not reject."""
    return keep_good(docs, fit_quality(docs, read(spark, root, "labels")))


def no_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the training shard that each goes to."""
    return shard_documents(docs, [1.0] * SHARDS)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", no_near_duplicates),
    ("decontamination", no_benchmark_items),
    ("source_mix", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``."""
    docs, folder = read(spark, root, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
