"""The operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (
    decontaminate,
    exact_dedup,
    language,
    lexical_search,
    licenses,
    mixing,
    near_dups,
    quality,
    repeats,
    secrets,
    simhash,
    url_filter,
)
from quire.llm.sampling import crc_fold
from quire.sources.tables import table_path

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words in each document, and a digest of the items they come from."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = decontaminate.find_benchmark_words(documents(spark, tables_dir), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that a 150% mix of all sources takes from each document."""
    mix = mixing.mix_sources(documents(spark, tables_dir))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for each text, whitespace aside."""
    return exact_dedup.exact_copies(documents(spark, tables_dir)).select(
        F.col("doc.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256"
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts and places of known formats and random strings."""
    found = secrets.scan_secrets(documents(spark, tables_dir))

    def count(rank: int):
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("bigint")

    known = F.filter("spans", lambda s: s["rank"] < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.span_text(known), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"),
    )


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    trees = language.train_languages(docs.where(crc_fold(F.col("doc_id"), 4) != 2))
    found = language.identify_language(docs.select("doc_id", "text"), trees)
    return found.select("doc_id", (crc_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and the one that stays."""
    return near_dups.near_duplicates(documents(spark, tables_dir)).drop("node")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two of three folds of the labels."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = quality.train_quality(docs, labels.where(crc_fold(F.col("doc_id"), 3) != 1))
    return quality.score_quality(docs, model).select(
        "doc_id",
        (crc_fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its address and its aliases."""
    return url_filter.filter_urls(spark.read.parquet(table_path(tables_dir, "pages")), URL_RULES)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document states."""
    return licenses.scan_licenses(documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages that occur elsewhere."""
    return repeats.remove_repeats(documents(spark, tables_dir), with_text=False)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their words."""
    return lexical_search.rank_documents(
        documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark"))
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the component that close fingerprints join it to."""
    found = simhash.simhash_components(documents(spark, tables_dir))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
