"""Jobs that learn from the corpus: document clusters, a topic classifier and a re-ranker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import base_name
from quire.operators import classify, clustering, counting, pruning, ranker, retrieval, similarity
from quire.operators.ordering import first_per_group, number_per_group, score_order
from quire.operators.snapshots import save_snapshot
from quire.plans.corpus import corpus_files, corpus_index, counts_of
from quire.plans.evaluation import consolidate, judgments
from quire.session import fresh_dir
from quire.sources import listing as listing_src
from quire.sources.tables import read_table


def document_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Eight clusters of documents with similar vocabulary: (doc_id, cluster)."""
    vectors = similarity.document_vectors(corpus_index(spark, tables_dir))
    rows = vectors.select("doc_id", F.explode("vector").alias("v")).select(
        "doc_id", F.col("v.term").alias("term"), F.col("v.weight").alias("weight")
    ).checkpoint(eager=True)
    return clustering.kmeans(rows, k)


def topic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of each labelled path: its most frequent topic, ties by topic name."""
    topics = read_table(spark, tables_dir, "doc_topics").where(F.col("topic").isNotNull())
    votes = topics.groupBy("path", "topic").agg(F.count(F.lit(1)).alias("_n"))
    best = votes.groupBy("path").agg(F.max_by("topic", F.struct("_n", F.lit(0) - F.ascii("topic"))).alias("_x"), F.max("_n").alias("_m"))
    ties = votes.join(best.select("path", "_m"), "path").where(F.col("_n") == F.col("_m"))
    return ties.groupBy("path").agg(F.min("topic").alias("topic"))


def file_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, term, cnt) per visible file (files are not merged by name here)."""
    lines = listing_src.file_lines(corpus_files(spark, tables_dir))
    tokens = lines.select("path", F.explode(counting.line_terms_col()).alias("term"))
    return tokens.groupBy("path", "term").agg(F.count(F.lit(1)).alias("cnt"))


def topic_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn topics from labelled files and predict one for every visible file: (path, topic).

    Features are term presence per file. A fifth of the labelled files, chosen by a hash
    of the path, is held out of training; the held-out accuracy is printed and stored
    with the model.
    """
    # Presence, not frequency: each term counts once per file, so long files with many
    # repeats of common words do not drown the topical terms.
    terms = file_term_counts(spark, tables_dir).withColumn("cnt", F.lit(1)).checkpoint(eager=True)
    labels = topic_labels(spark, tables_dir)
    held_out = F.pmod(F.xxhash64("path"), F.lit(5)) == 0
    weights, constants = classify.train(terms, labels.where(~held_out))
    predicted = classify.predict(terms, weights, constants).checkpoint(eager=True)
    test = labels.where(held_out).join(predicted.withColumnRenamed("topic", "_p"), "path")
    accuracy = test.agg(F.avg((F.col("topic") == F.col("_p")).cast("double")).alias("held_out_accuracy"))
    root = out_dir or fresh_dir(spark, "topic-model")
    save_snapshot(root, {"weights": weights, "constants": constants, "evaluation": accuracy})
    print(f"topic_classifier held-out accuracy: {accuracy.first().held_out_accuracy}")
    return predicted


def document_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, topic): the topic that most labelled files of a document have, ties by name."""
    votes = topic_labels(spark, tables_dir).groupBy(base_name(F.col("path")).alias("doc_id"), "topic").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return first_per_group(votes, ["doc_id"], [F.col("_n").desc(), F.col("topic").asc()], 1).select("doc_id", "topic")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(query_text, doc_id, rel): the largest consolidated mean grade of a document's judged files."""
    summary = consolidate(judgments(spark, tables_dir))
    return summary.groupBy("query_text", base_name(F.col("path")).alias("doc_id")).agg(F.max("mean_grade").alias("rel"))


def judged_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tf-idf result of every judged query with ranking features and grades.

    Returns query_text, doc_id, score, top_score, matched, n_query_terms, n_tokens,
    topic_share (how much of the query's score over labelled documents falls on
    documents of this one's topic, 0 without a label) and rel (NULL when unjudged).
    """
    counts = counts_of(corpus_files(spark, tables_dir))
    index = corpus_index(spark, tables_dir)
    terms = pruning.query_terms(judgments(spark, tables_dir).select("query_text").distinct())
    n_terms = terms.groupBy("query_text").agg(F.count(F.lit(1)).alias("n_query_terms"))
    matches = terms.join(index.select("term", "doc_id", "tfidf"), "term").withColumn("w", F.col("tfidf") * F.col("qtf"))
    scores = (
        matches.groupBy("query_text", "doc_id")
        .agg(retrieval.exact_sum().alias("score"), F.count(F.lit(1)).alias("matched"))
        .join(document_topics(spark, tables_dir), "doc_id", "left")
        .checkpoint(eager=True)
    )
    per_query = scores.groupBy("query_text").agg(
        F.max("score").alias("top_score"), F.sum(F.when(F.col("topic").isNotNull(), F.col("score"))).alias("_labelled")
    )
    per_topic = scores.where("topic IS NOT NULL").groupBy("query_text", "topic").agg(F.sum("score").alias("_of_topic"))
    lengths = counts.groupBy("doc_id").agg(F.sum("cnt").alias("n_tokens"))
    return (
        scores.join(per_query, "query_text")
        .join(n_terms, "query_text")
        .join(per_topic, ["query_text", "topic"], "left")
        .withColumn("topic_share", F.coalesce(F.col("_of_topic") / F.col("_labelled"), F.lit(0.0)))
        .join(lengths, "doc_id")
        .join(judged_documents(spark, tables_dir), ["query_text", "doc_id"], "left")
        .drop("_labelled", "_of_topic", "topic")
    )


def mean_ndcg(ranked: DataFrame, order: list[Column], judged: DataFrame, k: int = 10) -> float | None:
    """Mean nDCG at ``k`` of ``ranked`` in ``order``; the ideal order is over all ``judged`` documents."""
    gain = (F.pow(F.lit(2.0), F.coalesce("rel", F.lit(0.0))) - 1) / F.log2(F.col("pos") + 1)
    dcg = first_per_group(ranked, ["query_text"], order, k).groupBy("query_text").agg(F.sum(gain).alias("dcg"))
    best = first_per_group(judged, ["query_text"], [F.col("rel").desc(), F.col("doc_id").asc()], k)
    ideal = best.groupBy("query_text").agg(F.sum(gain).alias("idcg")).where(F.col("idcg") > 0)
    share = F.coalesce(F.col("dcg"), F.lit(0.0)) / F.col("idcg")
    return ideal.join(dcg, "query_text", "left").agg(F.avg(share)).first()[0]


def learned_ranker(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-rank all tf-idf results of each judged query with a model fitted to the grades.

    A fifth of the judged queries, chosen by a hash of the text, is held out of the
    fit; nDCG@10 of the tf-idf order and of the learned order on those queries is
    stored with the model weights. Returns (query_text, pos, doc_id, learned_score,
    tfidf_score, held_out).
    """
    rows = judged_candidates(spark, tables_dir).select("*", *ranker.feature_columns()).checkpoint(eager=True)
    held_out = F.pmod(F.xxhash64("query_text"), F.lit(5)) == 0
    # Unjudged results count as not relevant, as they do in the evaluation.
    weights = ranker.fit(rows.where(~held_out).withColumn("_grade", F.coalesce("rel", F.lit(0.0))), "_grade")
    scored = rows.withColumn("learned_score", ranker.predict(rows, weights))
    order = [F.round("learned_score", 9).desc(), F.col("score").desc(), F.col("doc_id").asc()]
    test, judged = scored.where(held_out), judged_documents(spark, tables_dir).where(held_out)
    before, after = mean_ndcg(test, score_order(), judged), mean_ndcg(test, order, judged)
    model = spark.createDataFrame(list(zip(ranker.FEATURES, weights)), "feature STRING, weight DOUBLE")
    report = spark.createDataFrame([(before, after)], "tfidf_ndcg_at_10 DOUBLE, learned_ndcg_at_10 DOUBLE")
    save_snapshot(out_dir or fresh_dir(spark, "ranker"), {"model": model, "evaluation": report})
    return number_per_group(scored, "query_text", order).select(
        "query_text", "pos", "doc_id", "learned_score", F.col("score").alias("tfidf_score"), held_out.alias("held_out")
    )
