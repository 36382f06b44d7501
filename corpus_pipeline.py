"""Prepare a training corpus: five stages from raw documents to shuffled shards.

Each stage takes the documents that the one before kept, and is written as Parquet
before the next reads it.  All return the columns of ``documents``; the last adds the
place of every document copy in the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliachem.llm.decontaminate import find_contamination
from reliachem.llm.jaccard_join import near_duplicate_groups
from reliachem.llm.mixing import mix_sources, repeat_documents, repeating_weights
from reliachem.llm.quality_vote import quality_voters, score_documents
from reliachem.llm.shard_order import deal_into_shards
from reliachem.session import new_work_dir
from reliachem.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = score_documents(docs, quality_voters(spark, sf_dir), score_col="__quality")
    return scored.where("__quality >= 0.3").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, keep the document with the smallest id."""
    first = near_duplicate_groups(docs).select(F.col("component_id").alias("first_id")).distinct()
    kept = docs.join(first, docs.doc_id.eqNullSafe(first.first_id), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"), result_col="__benchmark")
    return found.where(F.size("__benchmark.hit_spans") == 0).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources take their shares of half as many words again."""
    return repeat_documents(docs, mix_sources(docs, repeating_weights([3, 1, 2]), 1.5))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the document copies into 16 shards."""
    return deal_into_shards(docs, 16)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_to_weights),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
