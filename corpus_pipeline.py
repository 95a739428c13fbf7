"""Corpus pipeline: clean, deduplicate, decontaminate, mix and shard the documents table.

Each stage takes (spark, docs, data folder) and returns a DataFrame. It is written as Parquet and
read back before the next stage, so a lost executor never costs more than one stage.

All stages take null values in any column, and an empty table stays empty. Fully equal rows are one document
to the near-duplicate stage; the others treat each as it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopflow.llm import decontamination
from hoopflow.llm.mixing import mix_sources
from hoopflow.llm.quality_rules import keep_good_documents
from hoopflow.llm.sharding import assign_shards
from hoopflow.llm.simhash import drop_near_copies
from hoopflow.llm.tables import read_table, written


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id, null ids last."""
    return drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text shares no passage with the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of each source left out or repeated to reach its target."""
    return mix_sources(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every document of the mixture."""
    return assign_shards(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
