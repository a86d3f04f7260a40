"""Searches and fingerprints equal versions that compare everything with everything."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from quire.llm import hard_negatives, lexical_search, simhash
from tests.llm.rows import empty_documents, odd_documents, prose


# --- SimHash ---------------------------------------------------------------------------


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=4):
    """Smallest document id that links reach, by comparing all fingerprints."""
    group = list(range(len(prints)))
    find = lambda x: x if group[x] == x else find(group[x])
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= radius:
                group[find(i)] = find(j)
    roots = [find(i) for i in range(len(prints))]
    ids = {r: min((d for (d, _), q in zip(prints, roots) if q == r and d is not None), default=None) for r in roots}
    return Counter((d, p, ids[r]) for (d, p), r in zip(prints, roots))


def close_texts():
    """Long texts with a few changed words, whose fingerprints differ in few bits."""
    rng, texts = random.Random(3), []
    for seed in range(6):
        words = prose(seed, 400).split()
        texts.append(" ".join(words))
        for _ in range(8):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return texts


def test_components_equal_comparing_all_fingerprints(spark):
    docs, rows = odd_documents(spark, [*close_texts(), "a b c", "A  b\tc", "\xa0", "a\x00b c d e"])
    expected = plain_components([(i, plain_fingerprint(t)) for i, t in rows])
    assert Counter((r[0], r[1] % 2**64, r[2]) for r in simhash.simhash_components(docs).collect()) == expected


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 32)
    rng = random.Random(8)
    prints = {base ^ sum(1 << b for b in rng.sample(range(24), n)) for base in (0, 5 << 40, 7 << 50) for n in (1, 2, 5, 6) for _ in range(40)}
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "fingerprint BIGINT")).collect()
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    group = {p: p for p in prints}
    find = lambda x: x if group[x] == x else find(group[x])
    for a, b in links:
        group[find(a)] = find(b)
    expected = plain_components([(p, p) for p in prints])
    smallest = {}
    for p in sorted(prints, reverse=True):
        smallest[find(p)] = p
    assert Counter((p, p, smallest[find(p)]) for p in prints) == expected


def test_no_documents_have_no_components(spark):
    assert simhash.simhash_components(empty_documents(spark)).count() == 0


def test_a_text_read_in_pieces_has_the_same_fingerprint(monkeypatch):
    text = prose(5, 3000)
    expected = plain_fingerprint(text)
    for piece in (1, 7, 1000):
        monkeypatch.setattr(simhash, "PIECE", piece)
        assert simhash.fingerprint(text) == expected
        assert simhash.fingerprint("one two three") == plain_fingerprint("one two three")


def test_masks_cover_every_difference_of_four_bits():
    rng = random.Random(1)
    masks = [int(m) for m in simhash.finer_masks(0)]
    assert len(set(masks)) == 31 and min(m.bit_count() for m in masks) >= 31
    for first in (masks[0], 0):
        for finer in [simhash.finer_masks(first)]:
            free = [b for b in range(64) if not first >> b & 1]
            for _ in range(3000):
                changed = sum(1 << b for b in rng.sample(free, 4))
                assert any(not int(m) & changed and int(m) & first == first for m in finer)


# --- Lexical search --------------------------------------------------------------------


def plain_search(docs, item, k=10):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_all = sum(c.total() for _, c in counts)
    found = []
    for d, c in counts:
        score = 0
        for t in terms(item):
            if t in c:
                df = sum(1 for _, other in counts if t in other)
                slope = 25 + 75 * c.total() * n_docs // n_all
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * slope))
        if score:
            found.append((-score, d is None, d or 0, d))
    return [(rank, d, -s) for rank, (s, _, _, d) in enumerate(sorted(found, key=lambda f: f[:3])[:k], 1)]


@pytest.mark.parametrize("postings", [1 << 21, 40])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "POSTINGS", postings)
    rng = random.Random(7)
    common = prose(11, 60).split()
    texts = [" ".join(rng.choices(common, weights=range(1, 61), k=rng.randint(1, 80))) for _ in range(150)]
    docs, rows = odd_documents(spark, [*texts, texts[0], texts[0].upper()])
    queries = [" ".join(rng.choices(common, k=n)) for n in (1, 2, 8, 30)] + ["ONE one", "é中\U0001f600", "", None, "absent", prose(1, 20)]
    items = spark.createDataFrame([(f"q{i}", q, 1) for i, q in enumerate(queries)] + [("q0", queries[0], 1)], "item_id STRING, text STRING, rank INT")
    got = {}
    for r in lexical_search.rank_documents(docs, items).collect():
        got.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    for i, q in enumerate(queries):
        assert sorted(got.get(f"q{i}", [])) == plain_search(rows, q)


def test_search_without_documents_or_queries_is_empty(spark, monkeypatch):
    items = spark.createDataFrame([(1, "one"), (2, "two")], "item_id BIGINT, text STRING")
    docs, rows = odd_documents(spark)
    assert lexical_search.rank_documents(empty_documents(spark), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    # Queries in several sets give the same ranking.
    monkeypatch.setattr(lexical_search, "QUERIES", 1)
    got = [(r.rank, r.doc_id, r.score) for r in lexical_search.rank_documents(docs, items).collect()]
    assert sorted(got) == plain_search(rows, "one")


def test_a_long_text_cut_into_pieces_counts_the_same(monkeypatch):
    from quire.llm import wordhash

    texts = [prose(2, 500).encode(), b"", b"one two one"]
    hashes = np.unique(wordhash.word_hashes(texts)[0])
    whole = lexical_search._occurrences(texts, hashes)
    monkeypatch.setattr(wordhash, "CHUNK_BYTES", 64)
    assert all((a == b).all() for a, b in zip(whole, lexical_search._occurrences(texts, hashes)))


# --- Hard negatives --------------------------------------------------------------------


def plain_negatives(rows, anchors):
    usable = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    whole = {id(r): [math.floor(256 * x) for x in r[2]] for r in usable}
    dot = lambda a, b: sum(x * y for x, y in zip(whole[id(a)], whole[id(b)]))
    out = set()
    for a in usable:
        if a[0] not in anchors:
            continue
        scored = sorted(((-dot(a, r), r[0], r[1]) for r in usable if r[0] != a[0]))
        for ps, pid, _ in [s for s in scored if s[2] == a[1]][:5]:
            fit = [s for s in scored if s[2] != a[1] and 50 * -ps <= 100 * -s[0] <= 95 * -ps][:3]
            out |= {(a[0], pid, rank, nid, -ps, -ns) for rank, (ns, nid, _) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("bucket, spread", [(2048, 0.3), (16, 0.3), (16, 0.05)])
def test_hard_negatives_equal_scoring_all_rows(spark, monkeypatch, bucket, spread):
    monkeypatch.setattr(hard_negatives, "BUCKET", bucket)
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(4, 8))
    rows = []
    for i in range(300):
        vector = centers[i % 4] * rng.uniform(0.2, 1.5) + spread * rng.normal(size=8)
        rows.append((i, int(rng.integers(0, 3)), [float(x) for x in vector.astype("f4")]))
    rows += [(300, 1, rows[0][2]), (301, 2, rows[0][2]), (302, 0, [0.0] * 8), (303, None, rows[1][2]), (304, 1, None), (305, 1, [])]
    rows += [(306, 1, [None] + [1.0] * 7), (307, 1, [float("nan")] * 8), (308, 1, [float("inf")] * 8), (309, 1, [0.5] * 3)]
    table = spark.createDataFrame(rows, "vec_id BIGINT, label INT, embedding ARRAY<FLOAT>")
    anchors = {0, 7, 50, 100, 150, 302, 303, 305, 307}
    found = hard_negatives.hard_negatives(table.selectExpr("*", "1 AS rank").repartition(5), table.where(table.vec_id.isin(list(anchors))))
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, anchors)
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives.hard_negatives(table, table.limit(0)).count() == 0


def test_ranges_leave_out_rows_but_none_that_reach_the_score():
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * rng.normal(size=(500, 4)))
    lengths = np.linalg.norm(vectors, axis=1)
    bucket = hard_negatives.Bucket(np.arange(500), np.zeros(500), vectors, lengths)
    for anchor in vectors[:50]:
        direction = anchor / np.linalg.norm(anchor)
        places = bucket.candidates(direction, np.argsort(-np.abs(direction))[:2], 0.95)
        cosines = vectors @ direction / lengths
        assert places.size < 250 and set(np.flatnonzero(cosines >= 0.95)) <= set(places)
