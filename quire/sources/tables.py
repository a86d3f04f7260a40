"""Declared schemas of the search service's tables and a reader for a folder of them.

Every table is read with its schema declared up front, so a file with a drifted or
missing column fails at read time instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "collections": (
        "collection_id BIGINT, name STRING, root_path STRING, lang STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "corpus_files": (
        "file_id BIGINT, collection_id BIGINT, path STRING, is_dir BOOLEAN, length BIGINT, "
        "modified_at TIMESTAMP_NTZ, content BINARY"
    ),
    "doc_changes": (
        "change_id BIGINT, path STRING, op STRING, changed_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ, content BINARY"
    ),
    "search_requests": (
        "request_id BIGINT, client_id BIGINT, session_id BIGINT, requested_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ, query_text STRING, collection_id BIGINT"
    ),
    "relevance_judgments": (
        "judgment_id BIGINT, query_text STRING, path STRING, grade INT, judge_id BIGINT, "
        "judged_at TIMESTAMP_NTZ"
    ),
    "doc_topics": (
        "label_id BIGINT, path STRING, topic STRING, labeler_id BIGINT, labeled_at TIMESTAMP_NTZ"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a folder of tables (one Parquet file or folder each)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
