"""Multinomial naive Bayes over per-file term counts, as joins and aggregations.

Training counts terms per topic over the training files; a term's weight for a topic
is log((count + alpha) / (topic tokens + alpha * vocabulary)). A file's score for a
topic is the topic's log prior plus, for each of its terms, count times the weight
(terms never seen in training get the topic's smoothing weight). Scoring joins file
terms with the model on ``term``: at most one row per posting and topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def train(file_terms: DataFrame, labels: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Model from (path, term, cnt) and (path, topic): (term, topic, weight) and per-topic constants.

    The constants are (topic, prior, unseen): the log prior and the smoothing weight.
    """
    labelled = file_terms.join(labels, "path")
    per_topic_term = labelled.groupBy("topic", "term").agg(F.sum("cnt").alias("_c"))
    vocab = file_terms.join(labels, "path", "left_semi").select("term").distinct()
    n_vocab = vocab.agg(F.count(F.lit(1))).scalar()
    tokens = labelled.groupBy("topic").agg(F.sum("cnt").alias("_tokens"))
    files = labels.groupBy("topic").agg(F.count(F.lit(1)).alias("_files"))
    n_files = labels.agg(F.count(F.lit(1))).scalar()
    constants = files.join(tokens, "topic", "left").select(
        "topic",
        F.log(F.col("_files") / n_files).alias("prior"),
        F.log(F.lit(alpha) / (F.coalesce("_tokens", F.lit(0)) + alpha * n_vocab)).alias("unseen"),
        (F.coalesce("_tokens", F.lit(0)) + alpha * n_vocab).alias("_denominator"),
    )
    weights = per_topic_term.join(constants, "topic").select(
        "term", "topic", (F.log((F.col("_c") + alpha) / F.col("_denominator")) - F.col("unseen")).alias("weight")
    )
    return weights, constants.drop("_denominator")


def predict(file_terms: DataFrame, weights: DataFrame, constants: DataFrame) -> DataFrame:
    """Most likely topic of every file with terms: (path, topic), ties by topic name."""
    totals = file_terms.groupBy("path").agg(F.sum("cnt").alias("_tokens"))
    # Every file is scored for every topic; all topics travel as one array in one row.
    topics = constants.agg(F.array_sort(F.collect_list(F.struct("topic", "prior", "unseen")))).scalar()
    base = totals.select("path", "_tokens", F.explode(topics).alias("b")).select(
        "path", F.col("b.topic").alias("topic"), (F.col("b.prior") + F.col("_tokens") * F.col("b.unseen")).alias("_base")
    )
    seen = file_terms.join(weights, "term").groupBy("path", "topic").agg(F.sum(F.col("cnt") * F.col("weight")).alias("_seen"))
    scores = base.join(seen, ["path", "topic"], "left").select(
        "path", "topic", (F.col("_base") + F.coalesce("_seen", F.lit(0.0))).alias("score")
    )
    best = scores.groupBy("path").agg(F.max_by("topic", F.struct("score", F.lit(0) - F.ascii("topic"))).alias("_t"), F.max("score").alias("_m"))
    ties = scores.join(best.select("path", "_m"), "path").where(F.col("score") >= F.col("_m") - 1e-12)
    return ties.groupBy("path").agg(F.min("topic").alias("topic"))
