"""Term counting and tf-idf weighting.

The weights are

    tf(t, d)  = 1 + log10(cnt(t, d))
    idf(t)    = log10(1 + N / df(t))
    tfidf     = tf * idf

where ``cnt`` counts occurrences of term ``t`` in document ``d``, ``df`` counts the
documents holding ``t`` and ``N`` counts every document, empty ones included. The index
is sparse: a pair that does not occur has no row, so ``tf >= 1``.

Plan shape: tokens are counted with a partial (map-side) and a final hash aggregate on
(term, doc_id). Document frequencies are a second aggregate on ``term`` over those
counts, and the counts meet their ``df`` in a join on ``term`` that reuses the same
exchange. A term found in nearly every document makes one join partition as large as the
number of documents; adaptive execution's skew-join handling splits that partition at
run time. The vocabulary is never broadcast, because its size grows with the corpus.
``N`` enters as a scalar subquery, computed once and inlined as a constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import line_terms


def line_terms_col() -> Column:
    """Terms of the ``line`` column, as an array."""
    return line_terms(F.col("line"))


def tokenize(lines: DataFrame) -> DataFrame:
    """Split every line into terms: one (doc_id, term) row per term occurrence."""
    return lines.select("doc_id", F.explode(line_terms(F.col("line"))).alias("term"))


def doc_word_count(tokens: DataFrame) -> DataFrame:
    """Occurrences of each term in each document: (term, doc_id, cnt), cnt >= 1."""
    return tokens.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("cnt"))


def tf_of(cnt: Column) -> Column:
    """Log-scaled term frequency of a count."""
    return F.lit(1.0) + F.log10(cnt.cast("double"))


def idf_of(n_docs: Column, df: Column) -> Column:
    """Smoothed inverse document frequency, with a floating-point division."""
    return F.log10(F.lit(1.0) + n_docs.cast("double") / df.cast("double"))


def term_frequency(counts: DataFrame) -> DataFrame:
    """(term, doc_id, tf) for every counted pair."""
    return counts.select("term", "doc_id", tf_of(F.col("cnt")).alias("tf"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """(term, df): the number of documents holding each term.

    Counting rows with ``cnt >= 1`` (all of them) rather than bare rows keeps ``cnt`` in
    use, so the counts aggregate below stays identical to the one the index joins
    against; Spark then computes it once and reuses its exchange instead of tokenizing
    the corpus a second time.
    """
    return counts.groupBy("term").agg(F.count_if(F.col("cnt") >= 1).alias("df"))


def inverse_document_frequency(frequencies: DataFrame, n_docs: Column) -> DataFrame:
    """(term, df, idf) from document frequencies and the corpus size."""
    return frequencies.select("term", "df", idf_of(n_docs, F.col("df")).alias("idf"))


def weigh(counts: DataFrame, n_docs: Column) -> DataFrame:
    """The weighted index: (term, doc_id, cnt, tf, df, tfidf), one row per counted pair."""
    return counts.join(document_frequency(counts), "term").select(
        "term",
        "doc_id",
        "cnt",
        tf_of(F.col("cnt")).alias("tf"),
        "df",
        (tf_of(F.col("cnt")) * idf_of(n_docs, F.col("df"))).alias("tfidf"),
    )


def vocabulary(counts: DataFrame) -> DataFrame:
    """(term, total_cnt, df): every distinct term with its total count and document count."""
    return counts.groupBy("term").agg(
        F.sum("cnt").cast("bigint").alias("total_cnt"), F.count_if(F.col("cnt") >= 1).alias("df")
    )


def inverted_index(tf: DataFrame) -> DataFrame:
    """One posting list per term: (term, postings ARRAY<STRUCT<doc_id, tf>>).

    Postings are sorted by doc_id in binary order. One row holds all of a term's
    postings, so the row of a term found in most documents grows with the corpus;
    ``blocked_postings`` keeps rows bounded for very large corpora.
    """
    return tf.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings")
    )


def blocked_postings(index: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Posting lists cut into blocks of about ``block_size`` documents each.

    Returns (term, block, df, postings). A term with ``df`` postings is split into
    ceil(df / block_size) blocks by a hash of doc_id, so no row and no task holds more
    than a bounded share of a frequent term. Needs the ``df`` column of ``weigh``.
    """
    n_blocks = F.ceil(F.col("df") / F.lit(block_size))
    return (
        index.withColumn("block", F.pmod(F.xxhash64("doc_id"), n_blocks))
        .groupBy("term", "block", "df")
        .agg(F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings"))
    )
