"""Exact copies, near-duplicates and repeated passages against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from quire.llm import near_dups, repeats
from quire.llm.components import connected_components
from quire.llm.exact_dedup import PatriciaTrie, drop_copies, exact_copies
from quire.llm.near_dups import drop_near_duplicates, near_duplicates
from quire.llm.repeats import PASSAGE, remove_repeats, repeated_parts
from tests.llm.rows import empty_documents, odd_documents, prose, words


def test_trie_keeps_smallest_owner_and_spills_in_order():
    rng = random.Random(3)
    keys = sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 7))) for _ in range(400))
    wanted = {k: (min(i for i, x in enumerate(keys) if x == k), keys.count(k)) for k in keys}
    trie, found = PatriciaTrie(), []
    for i, key in enumerate(keys):
        trie.insert(key, (i,))
        if i % 50 == 49:
            found += trie.spill(key)
    found += trie.spill()
    assert {k: (o[0], n) for k, o, n in found} == wanted and len(found) == len(wanted)
    assert [k for k, _, _ in trie.spill()] == []


def test_exact_copies(spark):
    docs, rows = odd_documents(spark, ["a b c", "abc", "a  bc\n", prose(2, 50)])
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i))
    found = exact_copies(docs).select("doc.doc_id", "doc.text", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    for r in found:
        norm = re.sub(r"[\x20\x09-\x0D]", "", r.text or "")
        assert (r.keep_id, r.group_size) == (min(groups[norm])[2], len(groups[norm]))
        assert r.text_sha256 == hashlib.sha256(norm.encode()).hexdigest()
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert drop_copies(empty_documents(spark)).count() == 0


def test_signatures_estimate_weighted_jaccard():
    a, b = prose(1, 80), prose(2, 40)
    pairs = [(a, a + " " + b), (a + " " + a, a), ("v w x y z " * 9, "v w x y z " * 30), (a, b)]
    for x, y in pairs:
        texts = [x.encode(), y.encode()]
        first, second = near_dups.signatures(*near_dups.bags(texts), 2, 4096)
        exact = near_dups.similarities(texts[:1], texts[1:])[0]
        bags = [Counter(zip(*[words(t)[i:] for i in range(5)])) for t in (x, y)]
        assert abs(exact - sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())) < 1e-12
        assert abs((first == second).mean() - exact) < 0.04


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for i in range(25):
        base = prose(100 + i, 120).split()
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs, rows = odd_documents(spark, texts)

    def bag(text):
        w = words(text)
        return Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter({text or "": 1})

    bags = [bag(t) for _, t in rows]
    owner = list(range(len(rows)))

    def root(i):
        while owner[i] != i:
            i = owner[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values()):
                owner[root(i)] = root(j)
    wanted = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        wanted[root(i)].append(doc_id)
    expected = Counter(
        (d, min((x for x in ids if x is not None), default=None), len(ids)) for ids in wanted.values() for d in ids
    )
    assert Counter((r.doc_id, r.class_id, r.class_size) for r in near_duplicates(docs).collect()) == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.distinct().count() == len(wanted)
    assert near_duplicates(empty_documents(spark)).count() == 0


def test_connected_components(spark):
    rng = random.Random(8)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)] + [(None, 1)]
    near = defaultdict(set)
    for a, b in links:
        if a is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    wanted = {}
    for node in sorted(near):
        stack = [node] if node not in wanted else []
        while stack:
            x = stack.pop()
            if x not in wanted:
                wanted[x] = node
                stack += near[x]
    found = connected_components(spark.createDataFrame(links, "a INT, b INT")).collect()
    assert len(found) == len(wanted) and {r.node: r.component for r in found} == wanted


def repeated_bytes(texts):
    """Brute force: for each text, which bytes lie in a passage that starts twice."""
    starts, marks = defaultdict(list), [np.zeros(len(t), bool) for t in texts]
    for i, t in enumerate(texts):
        for p in range(len(t) - PASSAGE + 1):
            starts[t[p : p + PASSAGE]].append((i, p))
    for places in starts.values():
        for i, p in places if len(places) > 1 else []:
            marks[i][p : p + PASSAGE] = True
    return marks


def test_suffix_array_finds_whole_repeats():
    a, b = prose(1, 90).encode(), prose(2, 90).encode()
    c = prose(3, 200).encode()
    texts = [a, b"x" + a[20:], b + a[:450], b"ab" * 400, b"ba" * 350, b"1" + c[:740] + b"5", b"2" + c[:530] + b"0", b"3" + c[:740] + b"9"]
    found = repeated_parts(texts)
    for parts, mark in zip(found, repeated_bytes(texts)):
        own = np.zeros(len(mark), bool)
        for start, end in parts:
            own[start:end] = True
        assert (own == mark).all()


def test_periodic_text_is_filed_in_few_places():
    text = np.frombuffer((prose(1, 100) + "over and " * 2000 + prose(2, 100)).encode(), np.uint8)
    single = repeats.fragments(text)
    hashes, first, last, times = repeats.runs(*single)
    assert len(single[0]) > 1900 and len(hashes) < 50 and times.sum() == len(single[0])
    assert (first[1:] == last[:-1] + 1).all() and (first[0], last[-1]) == (0, len(text) - PASSAGE)
    assert (last - first).max() < repeats.RUN + PASSAGE


def test_remove_repeats(spark):
    shared, other = prose(11, 80), prose(12, 200)
    texts = [
        prose(20, 50) + shared + prose(21, 90), prose(22, 30) + shared + prose(23, 10) + "é" + shared,
        other, other, other[:700] + "!" + other[700:], "la " * 500, prose(24, 5) + "la " * 200, "z" * (PASSAGE + 1), "y" * PASSAGE,
        prose(25, 30) + "once more, " * 400 + prose(26, 20), prose(27, 60) + "\n".join([prose(28, 25)] * 30),
    ]
    docs, rows = odd_documents(spark, texts)
    raw = [(t or "").encode() for _, t in rows]
    wanted = Counter()
    for (doc_id, _), text, mark in zip(rows, raw, repeated_bytes(raw)):
        kept = np.frombuffer(text, np.uint8)[~mark].tobytes()
        spans = int((np.diff(np.concatenate([[False], mark]).astype(int)) == 1).sum())
        wanted[doc_id, len(text), int(mark.sum()), spans, hashlib.sha256(kept).hexdigest(), kept] += 1
    found = remove_repeats(docs).collect()
    assert Counter((*r[:5], bytes(r.kept)) for r in found) == wanted
    assert remove_repeats(empty_documents(spark)).count() == 0


def test_common_text_is_spread_over_groups(spark, monkeypatch):
    line, passage = prose(40, 15), prose(41, 70)[: PASSAGE - 10]
    copied = [prose(i, 60) + line + prose(i + 1, 70) for i in (50, 60)]
    texts = [prose(i, 70) + line + prose(i + 100, 70) for i in range(100, 130)]
    texts += [prose(i, 20) + passage + "abc"[i % 3] * 12 + prose(i + 100, 20) for i in range(300, 330)]
    texts += [copied[0] + "x", "y" + copied[0], copied[1], copied[1] + copied[1]]
    search = repeats._find_repeats

    def search_small_groups(batches):
        batches = list(batches)
        assert max(Counter(f for b in batches for f in b["fragment"]).values(), default=0) <= 5
        return search(iter(batches))

    monkeypatch.setattr(repeats, "GROUP", 5, raising=False)
    monkeypatch.setattr(repeats, "_find_repeats", search_small_groups)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    marks = repeated_bytes([t.encode() for t in texts])
    found = {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()}
    assert found == {i: int(m.sum()) for i, m in enumerate(marks)} and sum(found.values()) > 0
