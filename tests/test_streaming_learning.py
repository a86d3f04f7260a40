"""Streams resumed after a stop give the batch answer; learned models meet their guarantees."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quire.operators.snapshots import load_snapshot_table
from quire.plans import learning
from tests.conftest import tables


def write_parts(table, folder, cuts):
    """Write slices of an Arrow table as separate Parquet files, one per future micro-batch."""
    names = []
    for i, (lo, hi) in enumerate(cuts):
        name = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), name)
        names.append(name)
    return names


def request_table(scale):
    t = pq.read_table(f"{tables(scale)}/search_requests.parquet")
    return t.sort_by("received_at")


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_change_files_rewrite_the_index_once(spark, scratch):
    from quire.streaming.changes import streaming_index_update

    for name in ("corpus_files", "doc_changes"):
        spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").repartition(4).write.parquet(f"{scratch}/{name}.parquet")
    streaming_index_update(spark, scratch, f"{scratch}/out")
    # One for the listing's index, one for all changes.
    assert spark.read.parquet(f"{scratch}/out/index/commits").count() == 2


def test_clusters_are_worked_out_once_for_each_round(spark, monkeypatch):
    from quire.operators import clustering

    plans, refill = [], clustering.refill_empty
    monkeypatch.setattr(clustering, "refill_empty", lambda v, a, k: plans.append(physical_plan(a)) or refill(v, a, k))
    vectors = spark.range(6).selectExpr("concat('d', id) AS doc_id", "concat('t', id % 2) AS term", "1.0D AS weight")
    clusters = {r.doc_id: r.cluster for r in clustering.kmeans(vectors, 2).collect()}
    assert len(clusters) == 6 and set(clusters.values()) == {0, 1}
    # Empty clusters are looked for in stored rows, not by joining all vectors again.
    assert len(plans) > 1 and not any("Exchange" in p for p in plans)


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_topic_classifier_meets_accuracy_floor(spark, scale, scratch):
    predicted = learning.topic_classifier(spark, tables(scale), scratch)
    labels = learning.topic_labels(spark, tables(scale))
    held = labels.where(F.pmod(F.xxhash64("path"), F.lit(5)) == 0)
    acc = held.join(predicted.withColumnRenamed("topic", "p"), "path").agg(F.avg((F.col("topic") == F.col("p")).cast("double"))).first()[0]
    assert acc >= 0.8


def test_learned_ranker_orders_every_result_and_reports_the_evaluation_measure(spark, scratch):
    from quire.plans.evaluation import ranking_evaluation

    d = tables("sf0.01")
    ranked = learning.learned_ranker(spark, d, scratch).collect()
    evaluation = {r.query_text: r for r in ranking_evaluation(spark, d).collect()}
    by_query = defaultdict(list)
    for r in ranked:
        by_query[r.query_text].append(r)
    for text, e in evaluation.items():
        rows = sorted(by_query[text], key=lambda r: r.pos)
        assert [r.pos for r in rows] == list(range(1, e.n_results + 1))
        assert all(round(a.learned_score, 9) >= round(b.learned_score, 9) for a, b in zip(rows, rows[1:]))
    held = {r.query_text for r in ranked if r.held_out}
    plain = [evaluation[q].ndcg_at_10 for q in held if q in evaluation and evaluation[q].ndcg_at_10 is not None]
    report = load_snapshot_table(spark, scratch, "evaluation").first()
    assert report.tfidf_ndcg_at_10 == pytest.approx(sum(plain) / len(plain))
