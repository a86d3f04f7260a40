"""Reports about the corpus listing and the index: what is read, skipped, merged or skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import split_lines
from quire.operators import counting
from quire.operators.ordering import first_per_group
from quire.operators.utf8 import utf8_faults
from quire.plans.corpus import corpus_files, corpus_index, corpus_listing, counts_of
from quire.sources import listing as listing_src
from quire.sources.tables import read_table


def corpus_listing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing entry as read, hidden or directory: (file_id, base_name, status, is_empty)."""
    return listing_src.audit_listing(corpus_listing(spark, tables_dir))


def base_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base names shared by several visible files: (doc_id, n_files, n_collections, paths).

    The path list of one name is as long as the number of files sharing it, which is
    the point of the report.
    """
    files = corpus_files(spark, tables_dir)
    return (
        files.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_distinct("collection_id").cast("bigint").alias("n_collections"),
            F.sort_array(F.collect_list("path")).alias("paths"),
        )
        .where(F.col("n_files") >= 2)
    )


def undecodable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible files whose bytes are not valid UTF-8: (file_id, path, n_bad, first_bad_offset)."""
    files = corpus_files(spark, tables_dir).where(F.col("content").isNotNull())
    invalid = files.where(~F.is_valid_utf8(F.col("content").cast("string")))
    faults = invalid.select("file_id", "path", utf8_faults(F.col("content")).alias("f"))
    return faults.select("file_id", "path", "f.n_bad", "f.first_bad_offset")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible non-empty files whose bytes equal another's: (file_id, path, group_path, group_size).

    Files are grouped by the SHA-256 digest and the length of their bytes. The group
    statistics are a partial aggregate, so a group holding a large share of all files
    never lands in one task; the join back to the files is split by adaptive execution
    when one group is large.
    """
    files = corpus_files(spark, tables_dir).where(F.octet_length("content") > 0)
    keyed = files.select(
        "file_id", "path", F.sha2(F.col("content"), 256).alias("digest"), F.octet_length("content").alias("n")
    )
    groups = (
        keyed.groupBy("digest", "n")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("path").alias("group_path"))
        .where(F.col("group_size") >= 2)
    )
    return keyed.join(groups, ["digest", "n"]).select("file_id", "path", "group_path", "group_size")


def top_terms_per_doc(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each document's ``k`` heaviest terms by tf-idf: (doc_id, pos, term, tfidf)."""
    index = corpus_index(spark, tables_dir)
    order = [F.round("tfidf", 9).desc(), F.col("term").asc()]
    return first_per_group(index, ["doc_id"], order, k).select("doc_id", "pos", "term", "tfidf")


def term_skew_report(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` terms with the longest posting lists: (term, df, total_cnt, doc_share)."""
    files = corpus_files(spark, tables_dir)
    vocab = counting.vocabulary(counts_of(files))
    n_docs = listing_src.corpus_size(files).scalar()
    top = vocab.orderBy(F.col("df").desc(), F.col("total_cnt").desc(), F.col("term").asc()).limit(k)
    return top.select("term", "df", "total_cnt", (F.col("df") / n_docs.cast("double")).alias("doc_share"))


def posting_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms by posting list length on a doubling scale: (bucket, n_terms, n_postings).

    ``bucket`` is floor(log2(df)), taken exactly as the bit length of ``df`` minus one.
    """
    frequencies = counting.document_frequency(counts_of(corpus_files(spark, tables_dir)))
    bucket = (F.length(F.bin(F.col("df"))) - 1).cast("bigint")
    return frequencies.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_terms"), F.sum("df").cast("bigint").alias("n_postings")
    )


def collection_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered collection: files read, hidden, directories, bytes, documents, latest change."""
    listing = corpus_listing(spark, tables_dir)
    status = listing_src.entry_status(listing)
    read = status == "read"
    per = listing.where(F.col("collection_id").isNotNull()).groupBy("collection_id").agg(
        F.count_if(read).alias("n_read"),
        F.count_if(status == "hidden").alias("n_hidden"),
        F.count_if(status == "directory").alias("n_dirs"),
        F.coalesce(F.sum(F.when(read, F.col("length"))), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.count_distinct(F.when(read, F.substring_index("path", "/", -1))).cast("bigint").alias("n_docs"),
        F.max("modified_at").alias("last_modified"),
    )
    collections = read_table(spark, tables_dir, "collections").select("collection_id", "name")
    zero = F.lit(0).cast("bigint")
    return collections.join(per, "collection_id", "left").select(
        "collection_id",
        "name",
        F.coalesce("n_read", zero).alias("n_read"),
        F.coalesce("n_hidden", zero).alias("n_hidden"),
        F.coalesce("n_dirs", zero).alias("n_dirs"),
        F.coalesce("n_bytes", zero).alias("n_bytes"),
        F.coalesce("n_docs", zero).alias("n_docs"),
        "last_modified",
    )


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: n_docs, n_files, n_tokens, n_terms, n_postings, n_empty_docs."""
    files = corpus_files(spark, tables_dir)
    counts = counts_of(files)
    totals = counts.agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.sum("cnt").cast("bigint").alias("n_tokens"),
        F.count_distinct("doc_id").cast("bigint").alias("n_docs_with_terms"),
    )
    n_terms = counts.select("term").distinct().agg(F.count(F.lit(1))).scalar()
    docs = files.agg(
        F.count_distinct("doc_id").cast("bigint").alias("n_docs"),
        F.count(F.lit(1)).alias("n_files"),
    )
    return docs.select(
        "n_docs",
        "n_files",
        F.coalesce(totals.select("n_tokens").scalar(), F.lit(0)).cast("bigint").alias("n_tokens"),
        n_terms.cast("bigint").alias("n_terms"),
        totals.select("n_postings").scalar().cast("bigint").alias("n_postings"),
        (F.col("n_docs") - totals.select("n_docs_with_terms").scalar()).cast("bigint").alias("n_empty_docs"),
    )


def doc_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document: (doc_id, n_files, n_bytes, n_lines, n_tokens, n_terms)."""
    files = corpus_files(spark, tables_dir)
    per_file = listing_src.file_texts(files).select(
        "doc_id", F.coalesce(F.size(split_lines(F.col("text"))), F.lit(0)).alias("lines")
    )
    sizes = files.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum(F.octet_length("content")), F.lit(0)).cast("bigint").alias("n_bytes"),
    )
    lines = per_file.groupBy("doc_id").agg(F.sum("lines").cast("bigint").alias("n_lines"))
    terms = counts_of(files).groupBy("doc_id").agg(
        F.sum("cnt").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_terms")
    )
    zero = F.lit(0).cast("bigint")
    return (
        sizes.join(lines, "doc_id", "left")
        .join(terms, "doc_id", "left")
        .select(
            "doc_id",
            "n_files",
            "n_bytes",
            F.coalesce("n_lines", zero).alias("n_lines"),
            F.coalesce("n_tokens", zero).alias("n_tokens"),
            F.coalesce("n_terms", zero).alias("n_terms"),
        )
    )
