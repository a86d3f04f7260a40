"""Corrections of unknown words: the known words that are at most one edit away.

Words are compared by form: Unicode NFC, then lower case. Two forms one edit apart share
a form with one character left out, or one of them is such a shortened form of the other.
So every form is filed under itself and under its shortened forms, and forms that may
belong together meet in a plain equi-join; the exact distance decides. No form meets more
others than differ from it in two characters, however large the vocabulary is.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Forms shorter than this only match identical ones.
EDITABLE = 4


@F.pandas_udf(StringType())
def composed(terms: pd.Series) -> pd.Series:
    """Unicode NFC; Spark has no built-in function for it."""
    return terms.map(lambda t: t if t is None or t.isascii() else unicodedata.normalize("NFC", t))


def word_form(term: Column) -> Column:
    """What two spellings of the same word have in common: NFC, lower case."""
    return F.lower(composed(term))


def _filed(forms: DataFrame) -> DataFrame:
    """``form`` under hashes of itself and, if it may be edited, of all forms one character shorter."""
    form = F.col("form")
    length = F.char_length(form)
    shorter = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.xxhash64(F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, length))),
    )
    keys = F.when(length >= EDITABLE, F.array_distinct(F.concat(F.array(F.xxhash64(form)), shorter)))
    return forms.select("form", F.explode(F.coalesce(keys, F.array(F.xxhash64(form)))).alias("key"))


def correct_terms(unknown: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The best known word for each ``term`` of ``unknown``: (term, suggestion, distance, df).

    ``vocabulary`` holds (term, df). A known word qualifies if its form is the same
    (distance 0) or, with at least ``EDITABLE`` characters on both sides, one insertion,
    deletion or replacement away (distance 1). The smallest distance wins, then the
    highest ``df``, then the first word in binary order. All three columns are NULL if no
    word qualifies.
    """
    asked = unknown.select("term", word_form(F.col("term")).alias("form"))
    forms = asked.select("form").distinct()
    known = vocabulary.select(word_form(F.col("term")).alias("form"), F.struct((-F.col("df")).alias("rarity"), "term").alias("word"))
    # A long run of punctuation has many shortened forms: leave out lengths that nobody asked for.
    lengths = forms.select(F.explode(F.array(*[F.char_length("form") + d for d in (-1, 0, 1)])).alias("length")).distinct()
    known = known.groupBy("form").agg(F.min("word").alias("word"))
    known = known.join(lengths, F.char_length("form") == F.col("length"), "left_semi")
    met = _filed(forms).join(_filed(known).withColumnRenamed("form", "known"), "key").select("form", "known").distinct()
    distance = F.levenshtein("form", "known", 1)
    near = met.select("form", "known", distance.cast("bigint").alias("distance")).where(
        (F.col("distance") == 0) | (F.col("distance") == 1) & (F.least(F.char_length("form"), F.char_length("known")) >= EDITABLE)
    )
    named = near.join(known.withColumnRenamed("form", "known"), "known")
    best = named.groupBy("form").agg(F.min(F.struct("distance", "word")).alias("best"))
    return asked.join(best, "form", "left").select(
        "term",
        F.col("best.word.term").alias("suggestion"),
        F.col("best.distance").alias("distance"),
        (-F.col("best.word.rarity")).alias("df"),
    )
