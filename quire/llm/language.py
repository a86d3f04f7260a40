"""Language identification by prediction by partial matching (PPM).

Each language has a byte context tree: how often each byte followed the one, two or
three before it. A byte that a context has not seen costs an escape to the next shorter
context. After training the statistics stay fixed, and the language that encodes a text
in the fewest bits is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.sampling import sample_labelled

ORDER = 3
#: Training documents per language, and the most contexts of full order that are kept.
TRAINING_DOCS = 400
MAX_CONTEXTS = 50_000
UNKNOWN = "und"
#: Bits per byte from which a text is noise rather than any of the known languages.
NOISE_BITS = 5.5

#: ASCII characters other than letters say little about the language: they count as spaces.
_FOLD = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)
_DIGITS = np.array([48 <= b <= 57 for b in range(256)])


def letters(text: str) -> np.ndarray:
    """Lower-cased UTF-8 bytes with each run of non-letters as one space.

    Strings of letters with digits among them, such as keys, are no words of a language.
    """
    raw = np.frombuffer(b"   " + text.lower().encode("utf-8", "replace") + b" ", dtype=np.uint8)
    codes, digits = _FOLD[raw], _DIGITS[raw]
    if digits.any():
        string = np.cumsum((codes == 32) & ~digits)
        mixed = np.zeros(int(string[-1]) + 1, dtype=bool)
        mixed[string[digits]] = True
        codes[mixed[string]] = 32
    keep = np.ones(len(codes), dtype=bool)
    keep[ORDER:] = (codes[ORDER:] != 32) | (codes[ORDER - 1 : -1] != 32)
    return codes[keep]


def _count_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each byte follows each context of ``ORDER`` bytes, by language."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for text in texts:
                codes = letters(text).astype(np.int64)
                grams = codes[ORDER:].copy()
                for back in range(1, ORDER + 1):
                    grams |= codes[ORDER - back : -back] << 8 * back
                grams, n = np.unique(grams, return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})


@dataclass
class ContextTrees:
    """The languages' context trees, merged: costs in bits by node, byte and language."""

    languages: list[str]
    symbols: np.ndarray  # symbol of each byte; bytes never seen share symbol 0
    nodes: np.ndarray  # for each possible context, the node of its longest known part
    bits: np.ndarray  # one row for each node and symbol

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        codes, size = self.symbols[letters(text)], int(self.symbols.max()) + 1
        context = (codes[:-3] * size + codes[1:-2]) * size + codes[2:-1]
        return self.bits[self.nodes[context] * size + codes[3:]].sum(axis=0, dtype=np.float64)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The language, its share of the probability, and its bits per byte."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        share = 1.0 / np.exp2(np.maximum(bits[best] - bits, -1000.0)).sum()
        return self.languages[best], float(share), float(bits[best] / len(letters(text)))


def grow_trees(grams: pd.DataFrame) -> ContextTrees:
    """Context trees from counts (``lang``, ``gram``, ``n``) of contexts with their next byte.

    An escape costs what PPM's method C says: with n bytes seen after a context, q of
    them distinct, a seen byte has count / (n + q) and all others share q / (n + q).
    """
    languages = sorted(grams["lang"].unique())
    if not languages:
        return ContextTrees([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    codes = grams["gram"].to_numpy(np.int64)
    seen = np.unique(np.concatenate([codes >> 8 * back & 255 for back in range(ORDER + 1)]))
    symbols = np.zeros(256, dtype=np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    size, lang = len(seen) + 1, np.searchsorted(languages, grams["lang"])
    past = [symbols[codes >> 8 * back & 255] for back in range(ORDER + 1)]
    shares, nodes = np.full((1, size, len(languages)), 1.0 / size), np.zeros(1, dtype=np.int64)
    for order in range(ORDER + 1):
        context = sum(past[back] * size ** (back - 1) for back in range(1, order + 1)) + np.zeros_like(codes)
        known, place, uses = np.unique(context, return_inverse=True, return_counts=True)
        if len(known) > MAX_CONTEXTS:
            often = np.sort(np.argsort(-uses, kind="stable")[:MAX_CONTEXTS])
            kept, known = np.isin(place, often), known[often]
        else:
            kept = np.ones(len(codes), dtype=bool)
        counts = np.zeros((len(known), size, len(languages)))
        np.add.at(counts, (np.searchsorted(known, context[kept]), past[0][kept], lang[kept]), grams["n"].to_numpy()[kept])
        shorter = nodes[known % max(size ** (order - 1), 1)]
        total, distinct = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
        found = np.where(counts > 0, counts / np.maximum(total + distinct, 1), escape * shares[shorter])
        first = len(shares)
        shares = np.concatenate([shares, found])
        nodes = np.tile(nodes, size if order else 1)
        nodes[known] = np.arange(first, first + len(known))
    return ContextTrees(languages, symbols, nodes.astype(np.int32), -np.log2(shares).astype(np.float32).reshape(-1, len(languages)))


def train_languages(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> ContextTrees:
    """Context trees of the languages of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Fitted on about ``docs_per_language`` documents of each; rows without text or
    language don't count. The counts that reach the driver are bounded by that sample.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sample = sample_labelled(rows, "lang", docs_per_language).select("lang", "text")
    counts = sample.mapInPandas(_count_contexts, "lang STRING, gram BIGINT, n BIGINT")
    return grow_trees(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).orderBy("lang", "gram").toPandas())


def identify_language(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``bits_per_byte`` in place of such columns.

    Whole texts are scored. Null, empty and letterless texts get ``und`` and score 0.
    ``score`` is the probability of the language among all known ones.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang STRING, score DOUBLE, bits DOUBLE")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.value.predict(t) for t in texts], columns=["lang", "score", "bits"])

    kept = [docs[c] for c in docs.columns if c not in ("lang_pred", "score", "bits_per_byte")]
    kept = F.struct(*kept).alias("doc")
    return docs.select(kept, predict(docs["text"]).alias("_found")).select(
        "doc.*",
        F.col("_found.lang").alias("lang_pred"),
        F.col("_found.score").alias("score"),
        F.col("_found.bits").alias("bits_per_byte"),
    )


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` in one of the languages that its own labels name, with ``lang`` as predicted.

    Texts without letters go, and noise that no language's statistics shorten. All other
    columns stay as they are, whatever their names.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["text"].alias("text"))
    found = identify_language(rows, train_languages(docs))
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("bits_per_byte") < NOISE_BITS))
    return known.select(*[F.col("lang_pred").alias("lang") if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])
