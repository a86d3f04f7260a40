"""Plain-Python versions of the corpus jobs, written for clarity, used as test oracles.

The tokenizer applies the definition literally: split each line wherever
``whitespace* word-boundary whitespace*`` matches, with the word and whitespace classes
spelled out, using the ``regex`` module (which evaluates look-behind per code point).
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex

W = r"\p{L}\p{Nd}\p{Mn}_"
S = r" \t\n\x0B\f\r"
SPLIT = regex.compile(rf"[{S}]*(?:(?<=[{W}])(?![{W}])|(?<![{W}])(?=[{W}]))[{S}]*")


def terms_of_line(line: str) -> list[str]:
    return [piece for piece in SPLIT.split(line) if piece]


def lines_of(data: bytes | None) -> list[str]:
    text = (data or b"").decode("utf-8", errors="replace")
    if not text:
        return []
    lines = regex.split(r"\r\n|\r|\n", text)
    if lines[-1] == "":
        lines.pop()
    return lines


def visible(rows):
    for row in rows:
        name = row["path"].rsplit("/", 1)[-1]
        if row["is_dir"] or name.startswith("_") or name.startswith("."):
            continue
        yield name, row


def read_listing(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def corpus(listing_rows):
    """doc_id -> list of lines (a bag, over all files of that base name)."""
    docs: dict[str, list[str]] = defaultdict(list)
    for name, row in visible(listing_rows):
        docs[name].extend(lines_of(row["content"]))
    return docs


def counts(docs) -> dict[tuple[str, str], int]:
    out: Counter = Counter()
    for doc, lines in docs.items():
        for line in lines:
            for term in terms_of_line(line):
                out[(term, doc)] += 1
    return dict(out)


def tfidf(docs) -> dict[tuple[str, str], float]:
    cnt = counts(docs)
    n_docs = len(docs)
    df: Counter = Counter(term for term, _ in cnt)
    return {
        (t, d): (1 + math.log10(c)) * math.log10(1 + n_docs / df[t]) for (t, d), c in cnt.items()
    }


def search(weights, q: str) -> dict[str, float]:
    qtf = Counter(p for p in q.split(" ") if p)
    scores: dict[str, float] = defaultdict(float)
    for (t, d), w in weights.items():
        if t in qtf:
            scores[d] += w * qtf[t]
    return dict(scores)


def ranked(scores: dict[str, float]) -> list[tuple[str, float]]:
    return sorted(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0].encode("utf-8")))


def skey(s: str) -> bytes:
    return s.encode("utf-8")


def corpus_of(rows, keep=lambda row: True):
    docs: dict[str, list[str]] = defaultdict(list)
    for name, row in visible(rows):
        if keep(row):
            docs[name].extend(lines_of(row["content"]))
    return docs


def weights_of(docs):
    return tfidf(docs)


def top_k_search(weights, q: str, k: int):
    return ranked(search(weights, q))[:k]


def utf8_faults(data: bytes):
    starts = []
    i = 0
    while True:
        try:
            data[i:].decode("utf-8")
            break
        except UnicodeDecodeError as err:
            starts.append(i + err.start)
            i = i + err.end
    return starts


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def shingles(lines) -> set:
    terms = [t for line in lines for t in terms_of_line(line)]
    return {tuple(terms[i : i + 5]) for i in range(len(terms) - 4)}


def cosine_top(weights, doc, k=10):
    vec = defaultdict(dict)
    for (t, d), w in weights.items():
        vec[d][t] = w
    norm = {d: math.sqrt(sum(w * w for w in v.values())) for d, v in vec.items()}
    if doc not in vec:
        return []
    out = {}
    for d, v in vec.items():
        if d == doc:
            continue
        dot = sum(w * vec[doc].get(t, 0.0) for t, w in v.items())
        if dot > 0:
            out[d] = dot / (norm[d] * norm[doc])
    return sorted(out.items(), key=lambda kv: (-round(kv[1], 9), skey(kv[0])))[:k]
