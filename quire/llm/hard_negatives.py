"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products of integer vectors. High ones are found without scoring every
row: rows are held in buckets of similar length, each with the sorted values of every
coordinate. A score that must be reached gives an anchor a least cosine with a bucket's
rows, and so a range for each coordinate of such a row. Rows within the ranges of the
anchor's largest coordinates are scored exactly, and the rest of the bucket is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.staging import stage
from quire.operators.ordering import first_per_group

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these shares of its positive's score, of 100.
LEAST, MOST = 50, 95
#: Anchors that are compared with all rows in one pass.
ANCHORS = 20_000
#: Rows of one bucket, and coordinates that an anchor looks at in it.
BUCKET, FOCUS = 2048, 4
#: Products and sums of whole numbers below this are exact in floating point.
EXACT = 2.0**53


def usable_rows(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the rows with a label and only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return rows.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", "label", "embedding")


def whole_vectors(embeddings: pd.Series, width: int) -> np.ndarray:
    """``floor(SCALE * x)`` of all components, each row filled up with zeros to ``width``."""
    out = np.zeros((len(embeddings), width))
    for i, vector in enumerate(embeddings):
        out[i, : len(vector)] = vector
    return np.floor(out * SCALE)


def products(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, as integers."""
    if np.abs(vectors).max(initial=0) * np.abs(anchor).sum() < EXACT:
        return (vectors @ anchor).astype(np.int64)
    return vectors.astype(np.int64) @ anchor.astype(np.int64)


class Bucket:
    """Rows of similar length, with the order of their direction's values in each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max(initial=0)
        directions = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.values = np.take_along_axis(directions, self.order, axis=0)

    def candidates(self, direction: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray | None:
        """Places of all rows that can have this ``cosine`` with a ``direction``; None means every row.

        Two directions at an angle of at most w have angles with any axis that differ by
        w at most. That bounds a row's value in each coordinate of ``focus``.
        """
        reach = np.arccos(min(cosine, 1.0)) + 1e-6
        angles = np.arccos(np.clip(direction[focus], -1, 1))
        low = np.cos(np.minimum(angles + reach, np.pi)) - 1e-9
        high = np.cos(np.maximum(angles - reach, 0)) + 1e-9
        held = None
        for at, a, b in zip(focus, low, high):
            first, last = np.searchsorted(self.values[:, at], (a, b))
            if last - first < len(self.ids):
                inside = np.zeros(len(self.ids), dtype=bool)
                inside[self.order[first:last, at]] = True
                held = inside if held is None else held & inside
        return None if held is None else np.flatnonzero(held)


def buckets(batches: Iterator[pd.DataFrame], width: int, size: int) -> Iterator[Bucket]:
    """The rows of each batch by falling length, ``size`` at a time."""
    for batch in batches:
        vectors = whole_vectors(batch["embedding"], width)
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        for first in range(0, len(order), size):
            own = order[first : first + size]
            yield Bucket(batch["vec_id"].to_numpy()[own], batch["label"].to_numpy()[own], vectors[own], lengths[own])


class Anchors:
    """Vectors to compare with all rows, with their directions and most telling coordinates."""

    def __init__(self, rows: pd.DataFrame, width: int):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = whole_vectors(rows["embedding"], width)
        self.lengths = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.directions = self.vectors / np.maximum(self.lengths, 1)[:, None]
        self.focus = np.argsort(-np.abs(self.directions), axis=1)[:, :FOCUS]

    def scored(self, i: int, bucket: Bucket, least: float, same_label: bool) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the bucket's rows that reach ``least`` for anchor ``i``, of its label or of others."""
        none = np.empty(0, dtype=np.int64)
        places = None
        if least > 0:
            cosine = least / max(self.lengths[i] * bucket.longest, 1)
            if cosine > 1 + 1e-9:
                return none, none
            places = bucket.candidates(self.directions[i], self.focus[i], cosine)
        right = (bucket.labels if places is None else bucket.labels[places]) == self.labels[i]
        kept = np.flatnonzero(right == same_label)
        places = kept if places is None else places[kept]
        scores = products(bucket.vectors[places], self.vectors[i])
        high = scores >= least
        return places[high], scores[high]


def _merge(top: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` by falling score, then by rising id."""
    scores, ids = np.concatenate((top[0], scores)), np.concatenate((top[1], ids))
    first = np.lexsort((ids, -scores))[:k]
    return scores[first], ids[first]


_NONE = (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))


def _find_positives(anchors: Anchors, width: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = [_NONE] * len(anchors.ids)
        for bucket in buckets(batches, width, BUCKET):
            for i, own in enumerate(anchors.ids):
                least = top[i][0][-1] if top[i][0].size == POSITIVES else -np.inf
                places, scores = anchors.scored(i, bucket, least, same_label=True)
                other = bucket.ids[places] != own
                top[i] = _merge(top[i], scores[other], bucket.ids[places[other]], POSITIVES)
        for own, (scores, ids) in zip(anchors.ids, top):
            yield pd.DataFrame({"anchor_id": own, "positive_id": ids, "positive_score": scores})

    return find


def _find_negatives(anchors: Anchors, positives: pd.DataFrame, width: int):
    """Each task's best negatives for every pair of ``positives``."""
    at = {own: i for i, own in enumerate(anchors.ids)}
    pairs = [[] for _ in anchors.ids]
    for row in positives.itertuples():
        if row.positive_score >= 0:  # below 0, no score lies between the limits
            pairs[at[row.anchor_id]].append((row.positive_id, row.positive_score))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = [[_NONE] * len(own) for own in pairs]
        # The least score that still counts: for a pair with all its negatives, that of the last one.
        limit = lambda best, score: best[0][-1] if best[0].size == NEGATIVES else -(-LEAST * score // 100)
        for bucket in buckets(batches, width, BUCKET):
            for i, own in enumerate(pairs):
                if not own:
                    continue
                limits = [limit(best, score) for best, (_, score) in zip(top[i], own)]
                places, scores = anchors.scored(i, bucket, min(limits), same_label=False)
                for j, (_, score) in enumerate(own):
                    fit = (scores >= limits[j]) & (100 * scores <= MOST * score)
                    top[i][j] = _merge(top[i][j], scores[fit], bucket.ids[places[fit]], NEGATIVES)
        for i, own in enumerate(pairs):
            for (positive, score), (scores, ids) in zip(own, top[i]):
                yield pd.DataFrame(
                    {"anchor_id": anchors.ids[i], "positive_id": positive, "positive_score": score, "negative_id": ids, "negative_score": scores}
                )

    return find


def hard_negatives(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """The hardest negatives of each of ``anchors`` for each of its positives, from all ``rows``.

    Both hold ``vec_id``, ``label`` and ``embedding``. Components count as
    ``floor(SCALE * x)``; shorter vectors are filled up with zeros. An anchor's positives
    are the ``POSITIVES`` rows of its label with the highest scores, apart from itself. The
    negatives of a positive are the ``NEGATIVES`` highest-scoring rows of other labels
    within ``LEAST`` and ``MOST`` percent of its score. Equal scores go by ascending
    ``vec_id``. Rows with a null id, label, vector or component, or one that is not finite,
    take no part; empty tables give no rows. Repeated rows each take a place among the
    positives and negatives, but a pair of anchor and positive comes once. Scores beyond 64
    bits are not defined.

    Anchors are taken ``ANCHORS`` at a time, with two passes over the rows each, so that
    what a task knows of them is bounded. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = rows.sparkSession
    rows, anchors = (usable_rows(x).where("vec_id IS NOT NULL") for x in (rows, anchors))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(width, anchors.agg(F.max(F.size("embedding"))).first()[0] or 0)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    pair = "anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT"
    answers = []
    for block in batched(anchors.dropDuplicates(["vec_id"]).toLocalIterator(), ANCHORS):
        asked = Anchors(pd.DataFrame(list(block), columns=anchors.columns), width)
        order = [F.col("positive_score").desc(), F.col("positive_id").asc()]
        found = first_per_group(rows.mapInPandas(_find_positives(asked, width), pair), ["anchor_id"], order, POSITIVES)
        positives = found.select("anchor_id", "positive_id", "positive_score").toPandas()  # a few for each anchor of the block
        positives = positives.sort_values("positive_score", ascending=False).drop_duplicates(["anchor_id", "positive_id"])
        order = [F.col("negative_score").desc(), F.col("negative_id").asc()]
        found = rows.mapInPandas(_find_negatives(asked, positives, width), f"{pair}, negative_id BIGINT, negative_score BIGINT")
        found = first_per_group(found, ["anchor_id", "positive_id"], order, NEGATIVES, "rank")
        answers.append(stage(found.withColumn("rank", F.col("rank").cast("int")).select(columns), "negatives"))
    if not answers:
        return spark.createDataFrame([], f"{pair}, rank INT, negative_id BIGINT, negative_score BIGINT").select(columns)
    return reduce(DataFrame.unionAll, answers)
