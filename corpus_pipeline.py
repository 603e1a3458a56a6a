"""From raw documents to shuffled training shards, stage by stage.

Low-quality documents go first, then near-duplicates; benchmark passages are cut
from what is left; sources are mixed to their target weights; and the mix is
shuffled into shards. Each stage is a function of the session, the documents its
predecessor kept and the folder of input tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from campuslake.llm.decontaminate import without_passages
from campuslake.llm.mix import mixed
from campuslake.llm.quality import of_good_quality
from campuslake.llm.shards import shuffled
from campuslake.llm.simhash import without_near_duplicates
from campuslake.plans.warehouse import warehouse_root
from campuslake.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    return of_good_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts; a document with nothing left goes."""
    return without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its target weight, some of them twice."""
    return mixed(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into shards in shuffled order, with their ``shard`` and ``slot``."""
    return shuffled(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", cut_benchmark_passages),
    ("mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored in the shared folder and read again."""
    folder = f"{warehouse_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
