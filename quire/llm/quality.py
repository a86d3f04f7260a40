"""Text quality by a naive Bayes support vector machine.

A text is the set of its byte n-grams, which hold letters, case, punctuation and layout
alike, and of its runs of one repeated word. Each of these counts with the log ratio of its frequency in good and in bad texts,
and a linear hinge-loss model over these is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.sampling import sample_labelled

GRAMS = (2, 3, 4)
HASHED = 1 << 18
#: Runs of 2, 3, ... equal words are features of their own, up to this many.
RUNS = 64
FEATURES = HASHED + RUNS
#: Labelled documents of each class that the model is fitted on.
TRAINING_DOCS = 1500


def features(text: str | None) -> np.ndarray:
    """Distinct hashed n-grams and word runs of a whole text, in order."""
    codes = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    found = np.zeros(FEATURES, dtype=bool)
    for n in GRAMS:
        grams = np.full(max(len(codes) - n + 1, 0), n, dtype=np.uint32)
        for i in range(n):
            grams = grams * np.uint32(0x01000193) ^ codes[i : i + len(grams)]
        found[(grams * np.uint32(0x9E3779B1)) >> np.uint32(14)] = True
    words, run = (text or "").split(), 0
    for before, word in zip(words, words[1:]):
        run = run + 1 if word == before else 0
        if run:
            found[HASHED + min(run, RUNS) - 1] = True
    return np.flatnonzero(found)


def packed(found: np.ndarray) -> bytes:
    """Features as numbers, or as one bit each if there are many: ``FEATURES`` / 8 bytes at most."""
    if found.size < FEATURES // 32:
        return found.astype(np.int32).tobytes()
    bits = np.zeros(FEATURES, dtype=bool)
    bits[found] = True
    return np.packbits(bits).tobytes()


def unpacked(row: bytes) -> np.ndarray:
    """The features that ``packed`` made ``row`` from."""
    if len(row) < FEATURES // 8:
        return np.frombuffer(row, dtype=np.int32)
    return np.flatnonzero(np.unpackbits(np.frombuffer(row, dtype=np.uint8)))


@dataclass
class QualityModel:
    """Weight of each hashed n-gram, and the calibration of margins to probabilities."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / max(len(found), 1) ** 0.5 + self.bias)

    def score(self, text: str | None) -> float:
        """Probability that a text is good."""
        z = self.slope * self.margin(features(text)) + self.offset
        return float(1.0 / (1.0 + np.exp(-np.clip(z, -500, 500))))


def fit_quality(rows: list[bytes], labels: np.ndarray, cost: float = 1.0, epochs: int = 30) -> QualityModel:
    """Fit on the packed features of labelled texts; one in five is kept for the calibration.

    With a single class or no rows, the model returns the share of good labels.
    """
    rng = np.random.default_rng(17)
    order = rng.permutation(len(rows))
    fit, rest = order[len(rows) // 5 :], order[: len(rows) // 5]
    signs = np.where(labels > 0, 1.0, -1.0)
    if len(set(signs[fit])) < 2:
        share = float((labels > 0).mean()) if len(rows) else 0.5
        share = min(max(share, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, FEATURES))
    for i in fit:
        counts[int(signs[i] > 0), unpacked(rows[i])] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    inputs = lambda found: ratio[found] / max(len(found), 1) ** 0.5
    squares = {i: float(x @ x) + 1.0 for i in fit for x in [inputs(unpacked(rows[i]))]}
    weights, bias, duals = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    for _ in range(epochs):
        for i in rng.permutation(fit):
            found = unpacked(rows[i])
            own = inputs(found)
            slack = signs[i] * (own @ weights[found] + bias) - 1.0
            new = min(max(duals[i] - slack / squares[i], 0.0), cost)
            step, duals[i] = (new - duals[i]) * signs[i], new
            if step:
                weights[found] += step * own
                bias += step
    model = QualityModel(weights * ratio, bias, 1.0, 0.0)
    margins = np.array([model.margin(unpacked(rows[i])) for i in rest])
    model.slope, model.offset = calibrate(margins, labels[rest] > 0)
    return model


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from margins to probabilities, by Newton steps."""
    slope, offset = 1.0, 0.0
    wanted = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        w, d = p * (1 - p) + 1e-9, p - wanted
        hessian = np.array([[(w * margins**2).sum() + 1e-3, (w * margins).sum()], [(w * margins).sum(), w.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [(d * margins).sum() + 1e-3 * (slope - 1), d.sum()])
        slope, offset = slope - step[0], offset - step[1]
    return float(max(slope, 1e-3)), float(offset)


def _feature_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "found": [packed(features(t)) for t in batch["text"]]})


def train_quality(docs: DataFrame, labels: DataFrame, docs_per_class: int = TRAINING_DOCS) -> QualityModel:
    """A model from the ``quality`` (0 or 1) that ``labels`` gives to some of ``docs``.

    Fitted on about ``docs_per_class`` documents of each class, which bounds what every
    executor and the driver get, however long texts are; rows without a label don't count.
    """
    chosen = sample_labelled(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "quality", docs_per_class)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
    sample = rows.mapInPandas(_feature_rows, "doc_id BIGINT, quality INT, found BINARY").toPandas()
    sample = sample.sort_values("doc_id", kind="stable")
    return fit_quality([bytes(x) for x in sample["found"]], sample["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text of ``docs``.

    Null and empty texts are scored by the model's bias; repeated rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return docs.select("doc_id", score("text").alias("score"))
