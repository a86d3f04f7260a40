"""Prepare a corpus for training: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm.decontaminate import drop_contaminated
from quire.llm.exact_dedup import drop_copies
from quire.llm.language import keep_known_languages
from quire.llm.mixing import draw_mix
from quire.llm.near_dups import drop_near_duplicates
from quire.llm.staging import stage
from quire.sources.tables import table_path


def language_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a known language."""
    return keep_known_languages(docs)


def exact_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def near_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mixing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that sources reach their target weights; ``copies`` says how often."""
    return draw_mix(docs)


STAGES = [
    ("language", language_stage),
    ("exact duplicates", exact_stage),
    ("near-duplicates", near_stage),
    ("benchmark", benchmark_stage),
    ("mixing", mixing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
