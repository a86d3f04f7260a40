"""A linear re-ranker of tf-idf results, fitted to graded relevance judgments.

Features of a (query, document) candidate are computed with DataFrame expressions;
the fit is ridge regression of the grade on the features. Spark aggregates the normal
equations (X^T X and X^T y, a features-by-features matrix), so only that small matrix
reaches the driver, where it is solved; the rows never leave the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["f_bias", "f_score", "f_score_share", "f_coverage", "f_log_length", "f_topic"]


def feature_columns() -> list[Column]:
    """Expressions for the model's features over a candidate row."""
    return [
        F.lit(1.0).alias("f_bias"),
        F.col("score").alias("f_score"),
        (F.col("score") / F.col("top_score")).alias("f_score_share"),
        (F.col("matched") / F.col("n_query_terms")).alias("f_coverage"),
        F.log1p(F.col("n_tokens").cast("double")).alias("f_log_length"),
        F.col("topic_share").alias("f_topic"),
    ]


def fit(rows: DataFrame, label: str, ridge: float = 1e-3) -> list[float]:
    """Ridge-regression weights of ``label`` on the ``FEATURES`` columns of ``rows``."""
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(FEATURES) for j, b in enumerate(FEATURES)]
    sums += [F.sum(F.col(a) * F.col(label)).alias(f"xy_{i}") for i, a in enumerate(FEATURES)]
    row = rows.agg(*sums).first()
    n = len(FEATURES)
    if row is None or row["xx_0_0"] is None:
        return [0.0] * n
    xtx = np.array([[row[f"xx_{i}_{j}"] for j in range(n)] for i in range(n)], dtype=float)
    xty = np.array([row[f"xy_{i}"] for i in range(n)], dtype=float)
    weights = np.linalg.solve(xtx + ridge * np.eye(n), xty)
    return [float(w) for w in weights]


def predict(rows: DataFrame, weights: list[float]) -> Column:
    """The model's score of a row that has the ``FEATURES`` columns."""
    total = F.lit(0.0)
    for name, w in zip(FEATURES, weights):
        total = total + F.col(name) * F.lit(w)
    return total
