"""From raw documents to sharded training text, one stage after another.

Each stage takes (spark, docs, tables_dir) and returns what it keeps, which is
written as Parquet and read again as the next stage's documents.  No stage fails
on an empty table, on nulls in any column or on columns of other names, which pass
through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.llm.decontamination import without_benchmark_items
from cartwise.llm.frames import written
from cartwise.llm.language_id import train_language_network, with_known_language
from cartwise.llm.mixing import mix_sources
from cartwise.llm.near_duplicates import without_near_duplicates
from cartwise.llm.sharding import assign_shards
from cartwise.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language.

    Null texts and those without a letter go.  Repeated rows stay or go together.  Of languages that
    are equally likely the first in alphabetical order counts.
    """
    return with_known_language(docs, train_language_network(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Of repeated rows one stays.  Null and blank texts are copies of nothing and all stay.
    """
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, with or without an id.

    Repeated rows stay or go together, and null and empty texts stay.
    """
    return without_benchmark_items(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and drop documents so that small sources weigh more.

    A null source is a source of its own.  Equal rows get equal numbers of copies, null texts included.
    """
    return mix_sources(docs).drop("copy")


def cut_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign every document to a shard of bounded size.

    Repeated rows spread like others, null and empty texts count as no bytes, and a text above the
    bound has a shard to itself.
    """
    return assign_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the last stage's rows."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
