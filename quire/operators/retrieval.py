"""Keyword retrieval over a weighted index: match, score, rank.

A query is one line of text split on the space character only; a term repeated in
the query counts once per repeat (``qtf``). Terms are ORed: a document's score is the
sum of ``tfidf * qtf`` over its matching terms, and documents without a match have no
row. Matching is exact and case-sensitive.

For a single query the terms are literals, so the ``term IN (...)`` filter reaches the
Parquet scan of a stored index (row groups of other terms are skipped) or, on a plan
built from the corpus, sits right above tokenization so only the query's terms are
counted. Many queries at once are matched with a join on ``term``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import parse_query, query_term_array
from quire.operators.ordering import first_in_order, number_in_order, score_order


def query_term_filter(q: str | None):
    """Predicate keeping the rows whose ``term`` is a term of ``q``."""
    terms = list(parse_query(q))
    return F.col("term").isin(terms) if terms else F.lit(False)


def query_match(index: DataFrame, q: str | None) -> DataFrame:
    """Index rows whose term is a term of ``q``: (term, doc_id, tfidf, qtf)."""
    qtf = parse_query(q)
    if qtf:
        counts = F.create_map(*[F.lit(x) for item in qtf.items() for x in item])
        repeat = F.try_element_at(counts, F.col("term"))
    else:
        repeat = F.lit(None)
    return index.where(query_term_filter(q)).select(
        "term", "doc_id", "tfidf", repeat.cast("bigint").alias("qtf")
    )


SUM_SCALE = 2.0**44


def exact_sum(weight: str = "w"):
    """Sum of ``weight`` whose bits never depend on how the rows were partitioned.

    Each weight is rounded to a multiple of 2^-44 (an error below 3e-14) and the
    multiples are added as 64-bit integers, which is exact and associative, then scaled
    back. Floating-point sums instead change in their last bits with the order of
    addition, which would make the same query score differently from the corpus and
    from a stored index, or in batch and in a stream.
    """
    return (F.sum(F.rint(F.col(weight) * F.lit(SUM_SCALE)).cast("bigint")) / F.lit(SUM_SCALE)).cast("double")


def search(matches: DataFrame) -> DataFrame:
    """Score every matching document: (doc_id, score = sum of tfidf * qtf)."""
    weighted = matches.withColumn("w", F.col("tfidf") * F.col("qtf"))
    return weighted.groupBy("doc_id").agg(exact_sum().alias("score"))


def rank(scores: DataFrame) -> DataFrame:
    """All search results numbered by score, highest first, ties by doc_id: (pos, doc_id, score)."""
    return number_in_order(scores, score_order()).select("pos", "doc_id", "score")


def top_k(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best search results: (pos, doc_id, score)."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    return first_in_order(scores, score_order(), k).select("pos", "doc_id", "score")


def query_terms(queries: DataFrame, key: str, text: str = "query_text") -> DataFrame:
    """Terms of many queries with their repeat counts: (key, term, qtf)."""
    return (
        queries.select(key, F.explode(query_term_array(F.col(text))).alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).alias("qtf"))
    )
