"""Corrections, phrases, word associations and saved searches equal plain Python versions."""

import math
import unicodedata

import pyarrow.parquet as pq
import pytest
import regex

from quire.operators.corrections import correct_terms
from tests.conftest import tables


def rows(scale, name):
    return pq.read_table(f"{tables(scale)}/{name}.parquet").to_pylist()


def pieces(query):
    return [p for p in (query or "").split(" ") if p]


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_correction(term, vocabulary):
    form = lambda t: unicodedata.normalize("NFC", t).lower()
    asked, found = form(term), []
    for word, df in vocabulary.items():
        known = form(word)
        if known == asked:
            found.append((0, -df, word.encode(), word))
        elif min(len(known), len(asked)) >= 4 and abs(len(known) - len(asked)) < 2 and one_edit(known, asked):
            found.append((1, -df, word.encode(), word))
    if not found:
        return (None, None, None)
    distance, df, _, word = min(found)
    return (word, distance, -df)


def test_corrections_by_edit(spark):
    vocabulary = {"harbor": 5, "Harbor": 5, "harbour": 2, "cat": 9, "cart": 3, "abcd": 1, "abdc": 1, "cafés": 1, "a\U0001f600bc": 4, ", \"": 7}
    asked = ["HARBOR", "harbo", "harbr", "xarbor", "cut", "CAT", "ca", "crt", "bacd", "cafés", "cafes", "a\U0001f601bc", "abc", "aabcd", "zzzz"]
    unknown = spark.createDataFrame([(t,) for t in asked], "term STRING")
    known = spark.createDataFrame(list(vocabulary.items()), "term STRING, df BIGINT")
    got = {r.term: (r.suggestion, r.distance, r.df) for r in correct_terms(unknown, known).collect()}
    assert got == {t: plain_correction(t, vocabulary) for t in asked}
    assert got["harbr"] == ("Harbor", 1, 5) and got["cut"] == (None, None, None)


def listing(spark, texts):
    made = [(i, 1, f"/x/{name}", False, None, None, text.encode()) for i, (name, text) in enumerate(texts)]
    schema = "file_id BIGINT, collection_id BIGINT, path STRING, is_dir BOOLEAN, length BIGINT, modified_at TIMESTAMP_NTZ, content BINARY"
    from quire.sources.listing import visible_files

    return visible_files(spark.createDataFrame(made, schema))
