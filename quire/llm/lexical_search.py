"""Ranked lexical search, one query term after the other, with few accumulators.

Documents are scored in blocks. A block's postings of the asked terms are visited query
by query, the rarest term first. A visited document gets an accumulator for its partial
score. As soon as the terms that are left cannot lift a new document to the k-th best
score known so far, no more accumulators are made; those that exist are updated to the
end, so every score that can matter is exact.

Statistics come from all documents. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.staging import stage
from quire.llm.wordhash import chunks, pieces, word_hashes
from quire.operators.ordering import first_per_group

#: Queries that are answered in one pass over the documents.
QUERIES = 10_000
#: Postings that a task holds before it scores them.
POSTINGS = 1 << 21
#: Length normalisation: the share of a document's length in its score, of 100.
LENGTH_SHARE = 75
SCALE = 1_000_000_000

CANDIDATES = "query BIGINT, doc_id BIGINT, score BIGINT"


@dataclass
class Terms:
    """The distinct terms of a set of queries: their hashes, ascending, and their weights."""

    hashes: np.ndarray
    weights: np.ndarray
    n_docs: int = 0
    n_terms: int = 0


def _occurrences(texts: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Term, text and number of occurrences of the known terms, and each text's length in terms."""
    keys, counts, lengths = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)], np.zeros(len(texts), dtype=np.int64)
    for owners, parts in pieces(texts):
        words, begins = word_hashes(parts)
        owner = np.repeat(owners, np.diff(begins))
        lengths += np.bincount(owner, minlength=len(texts))
        place = np.minimum(np.searchsorted(hashes, words), hashes.size - 1)
        known = hashes[place] == words
        found = np.unique(owner[known] << 32 | place[known], return_counts=True)
        keys.append(found[0])
        counts.append(found[1])
    # A text cut into several pieces has a count from each.
    pairs, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(pairs.size, dtype=np.int64)
    np.add.at(total, at, np.concatenate(counts))
    return pairs & 0xFFFFFFFF, pairs >> 32, total, lengths


def _statistics(hashes: np.ndarray):
    """Documents that hold each term, by its place in ``hashes``; -1 and -2 count all documents and terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n_docs, n_terms = np.zeros(hashes.size, dtype=np.int64), 0, 0
        for batch in batches:
            for _, texts in chunks(batch["text"]):
                terms, _, _, lengths = _occurrences(texts, hashes)
                found += np.bincount(terms, minlength=hashes.size)
                n_docs += np.count_nonzero(lengths)
                n_terms += int(lengths.sum())
        held = np.flatnonzero(found)
        yield pd.DataFrame({"term": [-1, -2, *held], "n": [n_docs, n_terms, *found[held]]})

    return count


def weigh_terms(docs: DataFrame, hashes: np.ndarray) -> Terms:
    """Weights of the terms in ``hashes`` by how many of all ``docs`` hold them."""
    counted = docs.select("text").mapInPandas(_statistics(hashes), "term BIGINT, n BIGINT").groupBy("term").agg(F.sum("n"))
    held = dict(map(tuple, counted.collect()))  # one row for each asked term
    n_docs, n_terms = held.get(-1, 0), held.get(-2, 0)
    weight = lambda df: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    return Terms(hashes, np.array([weight(held.get(i, 0)) for i in range(hashes.size)], dtype=np.int64), n_docs, n_terms)


def best(scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; equal ones by ascending id, rows without an id last."""
    if scores.size > 4 * k:
        likely = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return likely[np.lexsort((ids[likely], unnamed[likely], -scores[likely]))[:k]]
    return np.lexsort((ids, unnamed, -scores))[:k]


class Postings:
    """The postings of the asked terms in a block of documents, by term."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int, n_terms: int):
        order = np.argsort(terms, kind="stable")
        self.docs, self.impacts, self.n_docs = docs[order], impacts[order], n_docs
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        held = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(n_terms, dtype=np.int64)
        if held.size:
            self.most[held] = np.maximum.reduceat(self.impacts, self.starts[held])

    def score(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores for one query, whose terms come by falling weight.

        All documents that reach both ``least`` and the block's k-th best score are there.
        """
        bounds = weights * self.most[terms]
        rest = np.cumsum(bounds[::-1])[::-1]
        scores, made = np.zeros(self.n_docs, dtype=np.int64), None
        for term, weight, open_bound in zip(terms, weights, rest):
            if not open_bound:
                break
            docs = self.docs[self.starts[term] : self.starts[term + 1]]
            gains = weight * self.impacts[self.starts[term] : self.starts[term + 1]]
            if made is None and open_bound < max(least, self._kth(scores, k, open_bound)):
                made = np.flatnonzero(scores)
            if made is None:
                scores[docs] += gains
            elif made.size * 8 < docs.size:
                at = np.minimum(np.searchsorted(docs, made), docs.size - 1)
                same = docs[at] == made
                scores[made[same]] += gains[at[same]]
            else:
                old = scores[docs] > 0
                scores[docs[old]] += gains[old]
        found = np.flatnonzero(scores)
        return found, scores[found]

    @staticmethod
    def _kth(scores: np.ndarray, k: int, wanted: int) -> int:
        """The k-th best partial score if it is over ``wanted``, else 0."""
        high = scores[scores > wanted]
        return int(np.partition(high, -k)[-k]) if high.size >= k else 0


def _search(terms: Terms, queries: list[tuple[np.ndarray, np.ndarray]], k: int):
    """The ``k`` best documents of a task for each query."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.empty(0, dtype=np.int64)
        top = [(none, none, none.astype(bool))] * len(queries)
        parts, ids, n_docs, n_held = [], [], 0, 0

        def settle() -> None:
            nonlocal parts, ids, n_docs, n_held
            block = Postings(*(np.concatenate(x) for x in zip(*parts)), n_docs, terms.hashes.size)
            names = pd.concat(ids, ignore_index=True).astype("Int64")
            unnamed, numbers = names.isna().to_numpy(), names.fillna(0).to_numpy(dtype=np.int64)
            for q, (asked, weights) in enumerate(queries):
                scores, own, odd = top[q]
                docs, found = block.score(asked, weights, k, int(scores[-1]) if scores.size == k else 0)
                if docs.size:
                    both = [np.concatenate(x) for x in ((scores, found), (own, numbers[docs]), (odd, unnamed[docs]))]
                    first = best(*both, k)
                    top[q] = tuple(x[first] for x in both)
            parts, ids, n_docs, n_held = [], [], 0, 0

        for batch in batches:
            for start, texts in chunks(batch["text"]):
                term, doc, tf, lengths = _occurrences(texts, terms.hashes)
                slope = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * terms.n_docs // max(terms.n_terms, 1)
                parts.append((term, doc + n_docs, SCALE * tf // (1000 * tf + 8 * slope[doc])))
                ids.append(batch["doc_id"].iloc[start : start + len(texts)])
                n_docs, n_held = n_docs + len(texts), n_held + term.size
                if n_held >= POSTINGS:
                    settle()
        if parts:
            settle()
        for q, (scores, own, odd) in enumerate(top):
            if scores.size:
                yield pd.DataFrame({"query": q, "doc_id": pd.Series(own, dtype="Int64").mask(odd), "score": scores})

    return search


def _answer(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """(query, rank, doc_id, score) for one set of query texts, numbered from 0."""
    hashed, begins = word_hashes([(t or "").encode("utf-8", "replace") for t in texts])
    terms = weigh_terms(docs, np.unique(hashed)) if hashed.size else Terms(hashed, hashed)
    queries = []
    for a, b in zip(begins, begins[1:]):
        counts = Counter(np.searchsorted(terms.hashes, hashed[a:b]).tolist())
        asked = np.array(sorted(counts, key=lambda t: (-terms.weights[t], t)), dtype=np.int64)
        queries.append((asked, np.array([counts[t] * terms.weights[t] for t in asked.tolist()], dtype=np.int64)))
    source = docs.select("doc_id", "text") if hashed.size else docs.select("doc_id", "text").limit(0)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    found = source.mapInPandas(_search(terms, queries, k), CANDIDATES)
    return first_per_group(found, ["query"], order, k, "rank")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of all ``docs`` (whole-number ``doc_id``, ``text``) for each of ``queries`` (``item_id``, ``text``).

    Terms are runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters. A
    term that a query repeats counts as often. A null text has no terms; a query without
    terms, or whose terms no document holds, has no results, and only documents with a
    score above 0 are results. Equal scores go by ascending ``doc_id``, null last. Repeated
    document rows are ranked each, repeated query rows are answered once. Texts of any
    length are read whole; other columns are ignored.

    Queries are taken ``QUERIES`` at a time, with two passes over the documents each, so
    that what a task knows of them is bounded. Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``.
    """
    spark, answers = docs.sparkSession, []
    items = queries.select("item_id", "text").distinct()
    kind = queries.schema["item_id"].dataType.simpleString()
    for block in batched(items.toLocalIterator(), QUERIES):
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"query BIGINT, item_id {kind}")
        found = _answer(docs, [row.text for row in block], k).join(names, "query")
        answers.append(stage(found.select("item_id", F.col("rank").cast("int"), "doc_id", "score"), "answers"))
    if not answers:
        return spark.createDataFrame([], f"item_id {kind}, rank INT, doc_id BIGINT, score BIGINT")
    return reduce(DataFrame.unionAll, answers)
