"""Spherical k-means over unit tf-idf vectors, as joins and aggregations.

Documents are (doc_id, term, weight) rows of unit vectors. A centroid is the mean of
its members' vectors, kept sparse as (cluster, term, value) rows. One iteration:

    assign:  cosine(d, k) = sum_t w(t, d) c(t, k) / |c_k|  -- join on term, sum by (doc, k)
    update:  c(t, k) = sum of members' w(t, d) / n_k        -- aggregate by (k, term)

The join sends each posting to at most k centroids, so an iteration costs k times the
number of postings. The driver loop only counts how many documents moved; the
assignment is checkpointed every iteration, which cuts the plan's lineage and lets a
lost executor recompute one iteration instead of all of them. Iteration stops when no
document moves; every document is then at least as close to its own centroid as to any
other, which is the stable point asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIE = 1e-12


def centroids_of(vectors: DataFrame, assignment: DataFrame) -> DataFrame:
    """(cluster, term, value, norm): mean vectors of the clusters and their lengths."""
    sizes = assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("_n"))
    sums = vectors.join(assignment, "doc_id").groupBy("cluster", "term").agg(F.sum("weight").alias("_s"))
    values = sums.join(sizes, "cluster").select("cluster", "term", (F.col("_s") / F.col("_n")).alias("value"))
    norms = values.groupBy("cluster").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    return values.join(norms, "cluster")


def cosines(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """(doc_id, cluster, cosine) for every document and every centroid it shares a term with."""
    dots = vectors.join(centroids, "term").groupBy("doc_id", "cluster", "norm").agg(
        F.sum(F.col("weight") * F.col("value")).alias("_dot")
    )
    return dots.select("doc_id", "cluster", (F.col("_dot") / F.col("norm")).alias("cosine"))


def reassign(vectors: DataFrame, assignment: DataFrame) -> DataFrame:
    """Move every document to its closest centroid; a document keeps its cluster on ties."""
    scored = cosines(vectors, centroids_of(vectors, assignment)).join(
        assignment.withColumnRenamed("cluster", "_current"), "doc_id"
    )
    best = Window.partitionBy("doc_id")
    top = scored.withColumn("_best", F.max("cosine").over(best))
    near = top.where(F.col("cosine") >= F.col("_best") - TIE)
    choice = near.groupBy("doc_id", "_current").agg(
        F.max(F.when(F.col("cluster") == F.col("_current"), F.col("cluster"))).alias("_stay"),
        F.min("cluster").alias("_first"),
    )
    moved = choice.select("doc_id", F.coalesce("_stay", "_first").alias("cluster"))
    # Documents sharing no term with any centroid keep their cluster.
    return assignment.join(moved.withColumnRenamed("cluster", "_new"), "doc_id", "left").select(
        "doc_id", F.coalesce("_new", "cluster").cast("int").alias("cluster")
    )


def seed(vectors: DataFrame, k: int) -> DataFrame:
    """Initial assignment: documents spread over k clusters by a hash of their name."""
    docs = vectors.select("doc_id").distinct()
    return docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(k)).cast("int").alias("cluster"))


def refill_empty(vectors: DataFrame, assignment: DataFrame, k: int) -> DataFrame:
    """Give every empty cluster one document, the one farthest from its current centroid."""
    present = {r.cluster for r in assignment.select("cluster").distinct().collect()}
    missing = [c for c in range(k) if c not in present]
    if not missing:
        return assignment
    own = cosines(vectors, centroids_of(vectors, assignment)).join(assignment, ["doc_id", "cluster"], "right")
    far = own.select("doc_id", F.coalesce("cosine", F.lit(-1.0)).alias("cosine")).orderBy("cosine", "doc_id")
    pick = far.limit(len(missing)).collect()
    moves = assignment.sparkSession.createDataFrame(
        [(row.doc_id, c) for row, c in zip(pick, missing)], "doc_id string, _moved int"
    )
    return assignment.join(moves, "doc_id", "left").select(
        "doc_id", F.coalesce("_moved", "cluster").cast("int").alias("cluster")
    )


def kmeans(vectors: DataFrame, k: int = 8, max_iterations: int = 200) -> DataFrame:
    """(doc_id, cluster) at a stable point of spherical k-means (cluster in 0..k-1)."""
    assignment = refill_empty(vectors, seed(vectors, k).checkpoint(eager=True), k).checkpoint(eager=True)
    for _ in range(max_iterations):
        # Written before the empty clusters are looked for, so that it is worked out once.
        new = refill_empty(vectors, reassign(vectors, assignment).checkpoint(eager=True), k).checkpoint(eager=True)
        moved = new.join(assignment.withColumnRenamed("cluster", "_old"), "doc_id").where(
            F.col("cluster") != F.col("_old")
        ).count()
        assignment = new
        if moved == 0:
            return assignment
    raise RuntimeError(f"clusters still change after {max_iterations} iterations")
