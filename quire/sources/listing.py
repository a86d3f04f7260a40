"""From a recursive file listing to documents and their text lines.

A listing row is one entry found under the collection roots, with the raw bytes of
files. A *document* is one distinct base name among the visible files: entries that are
not directories and whose base name does not start with '_' or '.'. Files that share a
base name, in whatever directory or collection, feed the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import base_name, decode_utf8, is_hidden_name, split_lines


def entry_status(listing: DataFrame) -> Column:
    """'directory', 'hidden' or 'read' for every listing entry."""
    name = base_name(F.col("path"))
    return (
        F.when(F.col("is_dir"), F.lit("directory"))
        .when(is_hidden_name(name), F.lit("hidden"))
        .otherwise(F.lit("read"))
    )


def audit_listing(listing: DataFrame) -> DataFrame:
    """Classify every entry as read, hidden or directory, and flag empty files.

    Returns (file_id, base_name, status, is_empty); is_empty is NULL for directories.
    """
    return listing.select(
        "file_id",
        base_name(F.col("path")).alias("base_name"),
        entry_status(listing).alias("status"),
        F.when(F.col("is_dir"), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce(F.octet_length("content"), F.lit(0)) == 0)
        .alias("is_empty"),
    )


def visible_files(listing: DataFrame) -> DataFrame:
    """The entries a corpus reads, tagged with ``doc_id``, their base name.

    Keeps every listing column. Directory and hidden entries are dropped with a filter
    on ``is_dir`` and ``path`` only, so the Parquet scan can skip their content pages.
    """
    name = base_name(F.col("path"))
    return listing.where(~F.col("is_dir") & ~is_hidden_name(name)).withColumn("doc_id", name)


def spread(files: DataFrame) -> DataFrame:
    """Spread file rows over all cores when the scan yields fewer partitions than that.

    A listing stored as one large row group is read by a single task; decoding and
    tokenizing would then run on one core. Hashing on ``file_id`` (not on the base
    name, which one file in ten may share) balances the work. Large listings, read as
    many partitions, are left alone so their content is never shuffled.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores, "file_id")
    return files


def file_texts(files: DataFrame, joined: bool = False) -> DataFrame:
    """Decoded text of every visible file: (file_id, collection_id, path, doc_id, text).

    ``joined`` files come out of a join or a grouping, which has spread them already.
    Counting their partitions would run that work once more.
    """
    return (files if joined else spread(files)).select(
        "file_id", "collection_id", "path", "doc_id", decode_utf8(F.col("content")).alias("text")
    )


def file_lines(files: DataFrame, joined: bool = False) -> DataFrame:
    """One row per line occurrence: (file_id, collection_id, path, doc_id, line_no, line).

    ``line_no`` counts from 0 within the file. Zero-byte and NULL files give no rows.
    """
    texts = file_texts(files, joined)
    return texts.select(
        "file_id",
        "collection_id",
        "path",
        "doc_id",
        F.posexplode(split_lines(F.col("text"))).alias("line_no", "line"),
    )


def corpus_lines(files: DataFrame, joined: bool = False) -> DataFrame:
    """The corpus as a bag of (doc_id, line) rows, one per line occurrence."""
    return file_lines(files, joined).select("doc_id", "line")


def corpus_size(files: DataFrame) -> DataFrame:
    """One row, ``n_docs``: distinct visible base names, empty files included.

    Taken from the file set itself, never from the terms, so documents without any
    term still count.
    """
    return files.agg(F.count_distinct("doc_id").cast("bigint").alias("n_docs"))
