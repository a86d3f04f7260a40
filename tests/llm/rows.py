"""Small made-up documents, with the odd cases that every operator must take."""

import random
import re

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, row BIGINT, size STRING, node STRING, key INT"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 8))) for _ in range(n))


def odd_documents(spark, texts=()):
    """Nulls, empty and blank texts, repeated ids and rows, a long text, and clashing column names."""
    texts = [None, "", " \n\t", "one", "ONE", "é中\U0001f600 x", prose(1, 6000), *texts]
    rows = [(i, t, None if i % 5 == 0 else "xx", None if i % 3 == 0 else f"s{i % 3}", i, "a", "b", 1) for i, t in enumerate(texts)]
    rows += [rows[3], rows[6], rows[-1], (None, "one", None, None, 0, "a", "b", 1), (3, "another text", "xx", "s1", 0, "a", "b", 1)]
    return spark.createDataFrame(rows, SCHEMA), [(r[0], r[1]) for r in rows]


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
