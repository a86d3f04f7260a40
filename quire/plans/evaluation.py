"""Relevance judgments: consolidation, coverage, and evaluation of the ranking.

Judges grade how well a file answers a query (0 to 3). A judge may grade the same pair
several times; only their latest grade counts. The ranking is evaluated per judged
query with nDCG and precision over its first ten results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import base_name
from quire.operators.ordering import first_per_group, score_order
from quire.plans.batch import score_queries
from quire.operators import counting
from quire.operators.pruning import query_terms
from quire.operators.retrieval import exact_sum
from quire.plans.corpus import corpus_files, corpus_index, corpus_listing, counts_of
from quire.sources import listing as listing_src
from quire.sources.tables import read_table


def judgments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "relevance_judgments")


def consolidate(raw: DataFrame) -> DataFrame:
    """One summary grade per (query_text, path) from each judge's latest non-NULL grade."""
    latest = (
        raw.where(F.col("grade").isNotNull())
        .groupBy("query_text", "path", "judge_id")
        .agg(F.max_by("grade", F.struct("judged_at", "judgment_id")).alias("grade"))
    )
    return latest.groupBy("query_text", "path").agg(
        F.count(F.lit(1)).alias("n_judges"),
        F.avg("grade").alias("mean_grade"),
        F.min("grade").alias("min_grade"),
        F.max("grade").alias("max_grade"),
    )


def judgment_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(query_text, path, n_judges, mean_grade, min_grade, max_grade)."""
    return consolidate(judgments(spark, tables_dir))


def judged_files_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every judged file is searchable: (path, n_judgments, status, doc_id)."""
    per_path = judgments(spark, tables_dir).groupBy("path").agg(F.count(F.lit(1)).alias("n_judgments"))
    listing = corpus_listing(spark, tables_dir)
    statuses = listing.select("path", listing_src.entry_status(listing).alias("_status"))
    joined = per_path.join(statuses, "path", "left")
    status = F.coalesce(F.col("_status"), F.lit("missing"))
    return joined.select(
        "path",
        "n_judgments",
        status.alias("status"),
        F.when(status == "read", base_name(F.col("path"))).alias("doc_id"),
    )


def graded_documents(summary: DataFrame) -> DataFrame:
    """(query_text, doc_id, rel): the largest mean grade among a query's judged paths of that name."""
    return summary.groupBy("query_text", base_name(F.col("path")).alias("doc_id")).agg(F.max("mean_grade").alias("rel"))


def discounted_gain() -> Column:
    """What a result adds to the gain of its query, by ``rel`` (NULL: unjudged) and ``pos``."""
    return (F.pow(F.lit(2.0), F.coalesce(F.col("rel"), F.lit(0.0))) - 1) / F.log2(F.col("pos") + 1)


def ideal_gains(rel: DataFrame, k: int) -> DataFrame:
    """(query_text, idcg): the gain of each query's ``k`` best grades in the best order."""
    ideal = first_per_group(rel, ["query_text"], [F.col("rel").desc(), F.col("doc_id").asc()], k)
    return ideal.groupBy("query_text").agg(F.sum(discounted_gain()).alias("idcg"))


def ranking_evaluation(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """nDCG and precision at ``k`` of the tf-idf ranking for every judged query.

    rel(d) is the largest mean grade among the query's judged paths named d (0 when
    unjudged); gains are 2^rel - 1 discounted by log2(position + 1). Returns
    (query_text, ndcg_at_10, precision_at_10, n_results).
    """
    summary = consolidate(judgments(spark, tables_dir))
    rel = graded_documents(summary)
    queries = summary.select(F.lit(None).cast("bigint").alias("scope"), "query_text").distinct()
    index = corpus_index(spark, tables_dir).select(F.lit(None).cast("bigint").alias("scope"), "term", "doc_id", "tfidf")
    scores = score_queries(index, queries)
    n_results = scores.groupBy("query_text").agg(F.count(F.lit(1)).alias("n_results"))
    top = first_per_group(scores, ["query_text"], score_order(), k).join(rel, ["query_text", "doc_id"], "left")
    dcg = top.groupBy("query_text").agg(
        F.sum(discounted_gain()).alias("dcg"), F.count_if(F.col("rel") >= 2).alias("n_relevant")
    )
    per_query = queries.select("query_text").join(ideal_gains(rel, k), "query_text", "left").join(dcg, "query_text", "left")
    per_query = per_query.join(n_results, "query_text", "left")
    return per_query.select(
        "query_text",
        F.when(F.col("idcg") > 0, F.coalesce(F.col("dcg"), F.lit(0.0)) / F.col("idcg")).alias("ndcg_at_10"),
        (F.coalesce(F.col("n_relevant"), F.lit(0)) / F.lit(float(k))).alias("precision_at_10"),
        F.coalesce(F.col("n_results"), F.lit(0)).cast("bigint").alias("n_results"),
    )


BM25_K1 = (0.6, 1.2, 1.8, 2.4)
BM25_B = (0.0, 0.25, 0.5, 0.75, 1.0)


def bm25_tuning(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Mean nDCG of BM25 rankings for every pair of ``BM25_K1`` and ``BM25_B``, next to that of tf-idf.

    The corpus is tokenized once. All rankings are scored side by side over one table of
    matches, a column each. Returns (k1, b, n_queries, mean_ndcg, tfidf_ndcg).
    """
    summary = consolidate(judgments(spark, tables_dir)).checkpoint()
    rel, queries = graded_documents(summary), summary.select("query_text").distinct()
    files = corpus_files(spark, tables_dir)
    n_docs = files.agg(F.count_distinct("doc_id")).first()[0]
    counts = counts_of(files).checkpoint()
    lengths = counts.groupBy("doc_id").agg(F.sum("cnt").alias("len"))
    mean_length = (counts.agg(F.sum("cnt")).first()[0] or 0) / max(n_docs, 1)

    terms = query_terms(queries)
    asked = counting.weigh(counts, F.lit(n_docs)).join(terms.select("term").distinct(), "term", "left_semi")
    matches = asked.join(lengths, "doc_id").join(terms, "term")
    idf = counting.idf_of(F.lit(n_docs), F.col("df"))
    pairs = [(k1, b) for k1 in BM25_K1 for b in BM25_B]
    weight = lambda k1, b: F.col("qtf") * idf * F.col("cnt") * (k1 + 1) / (F.col("cnt") + k1 * (1 - b + b * F.col("len") / mean_length))
    weights = [weight(k1, b).alias(f"w{i}") for i, (k1, b) in enumerate(pairs)]
    weights.append((F.col("qtf") * F.col("tfidf")).alias(f"w{len(pairs)}"))
    names = [f"w{i}" for i in range(len(weights))]
    scores = matches.select("query_text", "doc_id", *weights).groupBy("query_text", "doc_id").agg(*[exact_sum(n).alias(n) for n in names])

    each = scores.select("query_text", "doc_id", F.posexplode(F.array(*names)).alias("ranking", "score"))
    top = first_per_group(each, ["query_text", "ranking"], score_order(), k).join(rel, ["query_text", "doc_id"], "left")
    gains = top.groupBy("query_text", "ranking").agg(F.sum(discounted_gain()).alias("dcg"))
    # Queries whose results hold nothing relevant, or that have none, count with 0.
    judged = ideal_gains(rel, k).where("idcg > 0").withColumn("ranking", F.explode(F.sequence(F.lit(0), F.lit(len(pairs)))))
    ndcg = judged.join(gains, ["query_text", "ranking"], "left").withColumn("ndcg", F.coalesce(F.col("dcg") / F.col("idcg"), F.lit(0.0)))
    means = ndcg.groupBy("ranking").agg(F.count(F.lit(1)).alias("n_queries"), F.avg("ndcg").alias("mean_ndcg")).checkpoint()
    tfidf = means.where(F.col("ranking") == len(pairs)).agg(F.max("mean_ndcg")).scalar()
    named = spark.createDataFrame([(i, k1, b) for i, (k1, b) in enumerate(pairs)], "ranking INT, k1 DOUBLE, b DOUBLE")
    return named.join(means, "ranking", "left").select(
        "k1", "b", F.coalesce("n_queries", F.lit(0)).alias("n_queries"), "mean_ndcg", tfidf.alias("tfidf_ndcg")
    )
