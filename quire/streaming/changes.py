"""Streaming jobs over the file change feed.

Changes arrive in ``received_at`` order, some of them late (an older ``changed_at``
than changes already applied) and some twice. Redelivered rows repeat the whole row and
are recognised by the change_ids stored with earlier batches; lateness is harmless because the
merge always keeps the version with the latest ``changed_at``, whatever order the
changes came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import base_name, is_hidden_name
from quire.operators import counting
from quire.operators.saved_queries import satisfied_queries, saved_terms
from quire.plans.changes import CLEAN_SCHEMA, refresh_stored_index
from quire.plans.corpus import corpus_listing
from quire.plans.index import build_index
from quire.operators.store import load_index
from quire.session import fresh_dir, path_exists
from quire.sources import changes as chg
from quire.sources import listing as listing_src
from quire.sources.tables import read_table
from quire.streaming.common import read_batches, run_until_caught_up, stream_table, write_batch

VALID_COLUMNS = ["change_id", "path", "op", "changed_at", "received_at", "content"]


def change_texts(batch: DataFrame) -> DataFrame:
    """The valid upserts of a classified batch as files, each a document named by its change_id."""
    upserts = batch.where(F.col("reason").isNull() & (F.col("op") == "upsert"))
    return upserts.select(
        F.col("change_id").alias("file_id"), F.lit(None).cast("bigint").alias("collection_id"), "path",
        F.col("change_id").cast("string").alias("doc_id"), "content",
    )


def term_counts(stream: DataFrame, out_dir: str) -> DataFrame:
    """Running term counts over the contents of valid upserts: (term, n_changes, total_cnt)."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("reason").isNotNull()), out_dir, "quarantine", batch_id)
        counts = counting.doc_word_count(counting.tokenize(listing_src.corpus_lines(change_texts(batch))))
        partial = counts.groupBy("term").agg(
            F.count(F.lit(1)).alias("n_changes"), F.sum("cnt").cast("bigint").alias("total_cnt")
        )
        write_batch(partial, out_dir, "partials", batch_id)

    run_until_caught_up(chg.normalize_changes(stream), "change_id", handle, out_dir, f"term-counts-{abs(hash(out_dir))}")
    partials = read_batches(spark, out_dir, "partials", "term STRING, n_changes BIGINT, total_cnt BIGINT")
    return partials.groupBy("term").agg(
        F.sum("n_changes").cast("bigint").alias("n_changes"), F.sum("total_cnt").cast("bigint").alias("total_cnt")
    )


def streaming_term_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Term counts of changed file contents, kept as the change feed streams in."""
    out = out_dir or fresh_dir(spark, "change-terms")
    return term_counts(stream_table(spark, tables_dir, "doc_changes"), out)


def search_alerts(stream: DataFrame, queries: DataFrame, out_dir: str) -> DataFrame:
    """One alert for each change whose new content holds all terms of a saved query.

    ``queries`` holds the saved ``query_text`` values. The batch that brings a change
    writes its alerts to ``<out_dir>/alerts``, once. Changes to hidden files raise none.
    Returns (change_id, query_text, path, changed_at).
    """
    spark = stream.sparkSession
    saved = saved_terms(queries).checkpoint()
    schema = "change_id BIGINT, query_text STRING, path STRING, changed_at TIMESTAMP_NTZ"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("reason").isNotNull()), out_dir, "quarantine", batch_id)
        visible = change_texts(batch).where(~is_hidden_name(base_name(F.col("path"))))
        lines = listing_src.file_lines(visible).select("file_id", F.explode(counting.line_terms_col()).alias("term"))
        held = lines.join(saved.select("term").distinct(), "term", "left_semi").select(F.col("file_id").alias("change_id"), "term")
        alerts = satisfied_queries(held.distinct().checkpoint(), saved, "change_id")
        changes = batch.select("change_id", "path", "changed_at")
        write_batch(alerts.join(changes, "change_id").select("change_id", "query_text", "path", "changed_at"), out_dir, "alerts", batch_id)

    run_until_caught_up(chg.normalize_changes(stream), "change_id", handle, out_dir, f"search-alerts-{abs(hash(out_dir))}")
    return read_batches(spark, out_dir, "alerts", schema).drop("batch_id")


def saved_search_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Watch the change feed for files that answer one of the judged queries."""
    out = out_dir or fresh_dir(spark, "search-alerts")
    queries = read_table(spark, tables_dir, "relevance_judgments").select("query_text")
    return search_alerts(stream_table(spark, tables_dir, "doc_changes"), queries, out)


def index_update(stream: DataFrame, listing: DataFrame, out_dir: str) -> DataFrame:
    """Keep the index under ``<out_dir>/index`` current with a change stream.

    Each batch stores its valid changes, then refreshes the index for the documents it
    touched, merging them against every valid change stored so far. Returns the
    postings of the newest index.
    """
    spark = stream.sparkSession
    root = f"{out_dir}/index"
    schema = CLEAN_SCHEMA

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("reason").isNotNull()), out_dir, "quarantine", batch_id)
        valid = batch.where(F.col("reason").isNull()).select(*VALID_COLUMNS)
        write_batch(valid, out_dir, "changes", batch_id)
        stored = read_batches(spark, out_dir, "changes", schema).where(F.col("batch_id") <= batch_id)
        touched = stored.where(F.col("batch_id") == batch_id).drop("batch_id")
        refresh_stored_index(spark, listing, stored.drop("batch_id").dropDuplicates(["change_id"]), root, touched)

    run_until_caught_up(chg.normalize_changes(stream), "change_id", handle, out_dir, f"index-update-{abs(hash(out_dir))}")
    return load_index(spark, root).postings


def streaming_index_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Start from the listing's index and apply the change stream to it."""
    out = out_dir or fresh_dir(spark, "index-stream")
    if not path_exists(spark, f"{out}/index/commits"):
        build_index(spark, tables_dir, f"{out}/index")
    return index_update(stream_table(spark, tables_dir, "doc_changes"), corpus_listing(spark, tables_dir), out)
