"""Reverse search: which saved queries does a text satisfy?

A text satisfies a query when it holds all of its terms. Each query waits under the one
of its terms that the fewest texts hold, so a text only meets queries whose rarest term
it holds; their other terms are then looked up. A query with a term that no text holds
is ruled out without a comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import query_term_array


def saved_terms(queries: DataFrame) -> DataFrame:
    """Distinct queries with at least one term, by term: (query_text, n_terms, term)."""
    terms = F.array_distinct(query_term_array(F.col("query_text")))
    queries = queries.select("query_text").distinct().withColumn("terms", terms)
    return queries.select("query_text", F.size("terms").alias("n_terms"), F.explode("terms").alias("term"))


def satisfied_queries(held: DataFrame, saved: DataFrame, text_id: str) -> DataFrame:
    """Pairs (``text_id``, query_text) of texts that hold all terms of a query.

    ``held`` holds distinct (``text_id``, term) and is read several times; ``saved`` comes
    from ``saved_terms``.
    """
    counts = held.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    waiting = (
        saved.join(counts, "term", "left")
        .groupBy("query_text", "n_terms")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term")).alias("rarest"))
        .where("rarest.n > 0")
        .select("query_text", "n_terms", F.col("rarest.term").alias("term"))
    )
    met = waiting.join(held, "term")
    others = met.where("n_terms > 1").select("query_text", F.col("term").alias("rarest"), text_id)
    others = others.join(saved, "query_text").where("term <> rarest").join(held, [text_id, "term"])
    complete = others.groupBy(text_id, "query_text", "n_terms").agg(F.count(F.lit(1)).alias("n")).where("n = n_terms - 1")
    return met.where("n_terms = 1").select(text_id, "query_text").unionAll(complete.select(text_id, "query_text"))
