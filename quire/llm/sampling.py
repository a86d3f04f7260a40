"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds`` (a null id: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def sample_labelled(rows: DataFrame, label: str, per_label: int, seed: int = 17) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of ``doc_id``.

    The shares come from exact counts, so all rows are taken where there are fewer.
    """
    counts = rows.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_n"))
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(counts, rows[label] == counts["_label"]).where(place * F.col("_n") < per_label).select(rows["*"])
