"""Jobs over the search request log: ingest, traffic reports and query habits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import query_term_array
from quire.functions.time import floor_hour, micros_between
from quire.operators import counting, sessions
from quire.operators.ordering import first_per_group
from quire.operators.snapshots import load_snapshot_table, save_snapshot
from quire.plans.corpus import corpus_files, counts_of
from quire.session import fresh_dir
from quire.sources import requests as req
from quire.sources.tables import SCHEMAS, read_table


def requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw request log, read with its declared schema."""
    return read_table(spark, tables_dir, "search_requests")


def unique_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request_id."""
    return req.distinct_requests(requests_table(spark, tables_dir))


def request_log_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and deduplicate the log; write ``clean`` and ``quarantine`` tables.

    Both tables are committed together as one snapshot under ``out_dir``, so a rerun
    replaces them instead of adding rows. Returns the clean table as written.
    """
    root = out_dir or fresh_dir(spark, "request-log")
    classified = req.classify_requests(
        requests_table(spark, tables_dir), read_table(spark, tables_dir, "collections")
    )
    save_snapshot(
        root,
        {"clean": req.clean_requests(classified), "quarantine": req.quarantined_requests(classified)},
        {"clean": [F.col("received_at")], "quarantine": [F.col("received_at")]},
    )
    schema = SCHEMAS["search_requests"] + ", n_terms BIGINT"
    return load_snapshot_table(spark, root, "clean", schema)


def popular_queries(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most requested query strings of each day: (req_date, pos, query_text, n_requests)."""
    rows = req.with_term_count(unique_requests(spark, tables_dir)).where(F.col("n_terms") > 0)
    per_day = rows.groupBy(F.to_date("received_at").alias("req_date"), "query_text").agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    order = [F.col("n_requests").desc(), F.col("query_text").asc()]
    return first_per_group(per_day, ["req_date"], order, k).select("req_date", "pos", "query_text", "n_requests")


def client_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per client and hour, and how many were empty: (client_id, hour_start, n_requests, n_empty)."""
    rows = req.with_term_count(unique_requests(spark, tables_dir))
    return rows.groupBy("client_id", floor_hour(F.col("received_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("n_terms") == 0).alias("n_empty")
    )


def late_requests(spark: SparkSession, tables_dir: str, limit_seconds: int = 600) -> DataFrame:
    """Requests received more than ``limit_seconds`` after they were sent, with the lag."""
    lag_us = micros_between(F.col("requested_at"), F.col("received_at"))
    rows = unique_requests(spark, tables_dir).withColumn("_lag_us", lag_us)
    return rows.where(F.col("_lag_us") > limit_seconds * 1_000_000).select(
        "request_id", "client_id", "requested_at", "received_at", (F.col("_lag_us") / 1e6).alias("lag_seconds")
    )


def query_term_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every searched term: requests asking for it and its document frequency."""
    rows = unique_requests(spark, tables_dir)
    asked = rows.select("request_id", F.explode(F.array_distinct(query_term_array(F.col("query_text")))).alias("term"))
    per_term = asked.groupBy("term").agg(F.count(F.lit(1)).alias("n_requests"))
    frequencies = counting.document_frequency(counts_of(corpus_files(spark, tables_dir)))
    return per_term.join(frequencies, "term", "left").select(
        "term", "n_requests", F.coalesce("df", F.lit(0)).cast("bigint").alias("df")
    )


def session_queries(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each request's session number and position: (request_id, client_id, session_no, pos)."""
    rows = unique_requests(spark, tables_dir).select("request_id", "client_id", "requested_at", "query_text")
    linked = sessions.link_previous(rows, gap_minutes * 60)
    return sessions.number_sessions(linked).select("request_id", "client_id", "session_no", "pos")


def query_reformulations(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """How often one query is followed by a different one in the same session."""
    rows = unique_requests(spark, tables_dir).select("request_id", "client_id", "requested_at", "query_text")
    linked = sessions.link_previous(rows, gap_minutes * 60)
    pairs = linked.where(
        ~F.col("is_start")
        & F.col("prev_query").isNotNull()
        & F.col("query_text").isNotNull()
        & (F.col("prev_query") != F.col("query_text"))
    )
    return pairs.groupBy(F.col("prev_query").alias("from_query"), F.col("query_text").alias("to_query")).agg(
        F.count(F.lit(1)).alias("n_pairs")
    )


def approx_query_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clients per query string (HyperLogLog++, 1% standard error)."""
    rows = req.with_term_count(requests_table(spark, tables_dir)).where(F.col("n_terms") > 0)
    return rows.groupBy("query_text").agg(
        F.approx_count_distinct("client_id", 0.01).cast("double").alias("est_clients")
    )
