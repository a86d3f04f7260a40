"""Removal of long passages that repeat anywhere in the corpus, found in suffix arrays.

Two equal passages also agree in the smallest hashed fragment inside them. Each place
where a passage could start is therefore filed under such a fragment, together with the
bytes around it; only fragments that occur twice are looked at. Their surroundings go
into an enhanced suffix array, and a scan over its interval tree of common prefixes
gives every maximal repeat with all its occurrences.

Text that repeats a short string over and over holds the same fragment at every period.
Its places are filed together, so that such text costs no more than any other.

A fragment of very common text has too many surroundings for one array. Its passages are
filed again under most of their own bytes, and what is still too common by whole passages,
once for all places with the same surroundings.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.staging import stage
from quire.llm.wordhash import mix, powers

#: Bytes from which a repeated string is removed, and length of the fragments it is filed under.
PASSAGE = 400
FRAGMENT = 48
#: Bytes that one suffix array covers; a larger fragment group still goes into one.
ARRAY_BYTES = 1 << 20
#: Places in one fragment group; those of a larger one are filed again.
GROUP = 4000
#: Starts of periodic text that are filed as one place.
RUN = 2 * PASSAGE
#: Steps from a common fragment at which the longer strings begin that replace it.
STEP = 44

_DIVERSE = -1


def window_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive bytes."""
    up, down = powers(len(text))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up, dtype=np.uint64)])
    return mix((sums[size:] - sums[:-size]) * down[: len(text) - size + 1])


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - size + 1
    return np.minimum(behind[:n], ahead[size - 1 : size - 1 + n])


def fragments(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragment hash, first and last start of each stretch of passages that share a fragment.

    The fragment of a passage is the leftmost one with the smallest hash, so it depends
    on the passage alone.
    """
    if len(text) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = window_hashes(text, FRAGMENT)
    ranked = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (sliding_minimum(ranked, PASSAGE - FRAGMENT + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    last = np.concatenate([first[1:], [len(chosen)]]) - 1
    return hashes[chosen[first]].view(np.int64), first, last


def runs(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches with neighbours of the same fragment joined, and how many each is made of.

    A joined stretch begins at most ``RUN`` starts after the one before it in the same run.
    """
    if not len(hashes):
        return hashes, first, last, np.zeros(0, np.int64)
    changed = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    part = (first - first[changed][np.cumsum(changed) - 1]) // RUN
    begin = np.flatnonzero(changed | np.concatenate([[True], part[1:] != part[:-1]]))
    after = np.concatenate([begin[1:], [len(hashes)]])
    return hashes[begin], first[begin], last[after - 1], after - begin


def suffix_array(text: np.ndarray, starts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of their suffixes, and the common prefix of each with the one before.

    Ranks by the first 8, 16, 32 ... bytes come from pairs of shorter ranks; the same
    ranks then give the common prefixes. Both are exact up to ``longest`` bytes.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i : n + i]
    ranks, length = [], 8
    while True:
        rank = np.unique(key, return_inverse=True)[1].astype(np.uint64) + np.uint64(1)
        ranks.append((length, np.concatenate([rank, np.zeros(1, np.uint64)])))
        if length >= longest or int(rank.max()) == n:
            break
        ahead = np.zeros(n, np.uint64)
        ahead[: max(n - length, 0)] = rank[length:]
        key, length = rank << np.uint64(32) | ahead, length * 2
    order = starts[np.argsort(ranks[-1][1][starts], kind="stable")]
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), np.int64)
    for length, rank in reversed(ranks):
        common += length * (rank[np.minimum(a + common, n)] == rank[np.minimum(b + common, n)])
    going = np.ones(len(a), bool)
    for _ in range(7):
        at_a, at_b = a + common, b + common
        going &= (np.maximum(at_a, at_b) < n) & (padded[np.minimum(at_a, n)] == padded[np.minimum(at_b, n)])
        common += going
    return order, np.concatenate([[0], common])


def maximal_repeats(common: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Length and first and last place in the suffix array of each maximal repeat.

    A stack holds the open intervals of the common-prefix tree. An interval can't be
    extended to the right; it is a maximal repeat if what stands before its occurrences
    differs too (``before`` is ``_DIVERSE`` where a text begins).
    """
    edges = np.diff(np.concatenate([[0], common >= least, [0]]).astype(np.int8))
    for start, end in zip(np.flatnonzero(edges == 1) - 1, np.flatnonzero(edges == -1)):
        shared, lefts, stack = common[start + 1 : end].tolist() + [0], before[start:end].tolist(), []
        for i, (length, left) in enumerate(zip(shared, lefts)):
            first = i
            while stack and stack[-1][0] > length:
                size, first, seen = stack.pop()
                left = left if left == seen else _DIVERSE
                if left == _DIVERSE:
                    yield size, int(start) + first, int(start) + i
            if stack and stack[-1][0] == length:
                stack[-1][2] = left if left == stack[-1][2] else _DIVERSE
            elif length:
                stack.append([length, first, left])


def repeated_parts(contexts: list[bytes]) -> list[list[tuple[int, int]]]:
    """For each of some distinct strings, the parts that lie in passages occurring twice among them."""
    lengths = np.array([len(c) for c in contexts])
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    text = np.frombuffer(b"\x00".join(contexts) + b"\x00", dtype=np.uint8)
    owner = np.repeat(np.arange(len(contexts)), lengths + 1)
    starts = np.flatnonzero(begins[owner] + lengths[owner] - np.arange(len(text)) >= PASSAGE)
    order, common = suffix_array(text, starts, int(lengths.max()))
    before = np.where(order == begins[owner[order]], _DIVERSE, text[order - 1].astype(np.int64))
    change = np.zeros(len(text) + 1, np.int64)
    for size, first, last in maximal_repeats(common, before, PASSAGE):
        at = order[first : last + 1]
        np.add.at(change, at, 1)
        np.subtract.at(change, np.minimum(at + size, begins[owner[at]] + lengths[owner[at]]), 1)
    inside = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    parts: list[list[tuple[int, int]]] = [[] for _ in contexts]
    for a, b in zip(edges[0::2], edges[1::2]):
        i = int(owner[a])
        parts[i].append((int(a - begins[i]), int(b - begins[i])))
    return parts


def _file_fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys, rows = [], []
        for key, text in zip(batch["key"], batch["text"]):
            rows.append(runs(*fragments(np.frombuffer(text, dtype=np.uint8))))
            keys += [key] * len(rows[-1][0])
        found = [np.concatenate(x) for x in zip(*rows)] if rows else [[], [], [], []]
        yield pd.DataFrame({"key": keys, "fragment": found[0], "first": found[1], "last": found[2], "times": found[3]})


def _file_again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Places under common fragments, filed under all but ``STEP - 1`` bytes of their passages.

    The longer string begins a whole number of steps before the fragment, as early as the
    passage allows, so it depends on the passage alone.
    """
    for batch in batches:
        rows = []
        for key, text, wanted in zip(batch["key"], batch["text"], batch["wanted"]):
            raw = np.frombuffer(text, dtype=np.uint8)
            short, long = window_hashes(raw, FRAGMENT).view(np.int64), window_hashes(raw, PASSAGE - STEP + 1).view(np.int64)
            places = [(w["first"], fragments(raw[w["first"] : w["last"] + PASSAGE])) for w in wanted]
            for first, last, fragment in [(at + f, at + l, h) for at, found in places for h, f, l in zip(*map(np.ndarray.tolist, found))]:
                at = last + int(np.argmax(short[last : first + PASSAGE - FRAGMENT + 1] == fragment))
                for steps in range((at - last) // STEP, (at - first) // STEP + 1):
                    begin = at - steps * STEP
                    rows.append((key, int(long[begin]), max(first, begin - STEP + 1), min(last, begin), 1))
        yield pd.DataFrame(rows, columns=["key", "fragment", "first", "last", "times"])


def _digest_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The wanted places with a digest of all bytes that their passages cover."""
    for batch in batches:
        rows = []
        for key, text, wanted in zip(batch["key"], batch["text"], batch["wanted"]):
            for w in wanted:
                context = hashlib.md5(text[w["first"] : w["last"] + PASSAGE]).digest()
                rows.append((context, key, w["fragment"], w["first"], w["last"]))
        yield pd.DataFrame(rows, columns=["context", "key", "fragment", "first", "last"])


def _file_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest and start of every single passage at the wanted places."""
    for batch in batches:
        for key, text, wanted in zip(batch["key"], batch["text"], batch["wanted"]):
            starts = sorted({s for w in wanted for s in range(w["first"], w["last"] + 1)})
            digests = [hashlib.md5(text[s : s + PASSAGE]).digest() for s in starts]
            yield pd.DataFrame({"key": [key] * len(starts), "passage": digests, "start": starts})


def _cut_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes around each wanted fragment; equal ones of a text are sent once."""
    for batch in batches:
        rows = []
        for key, text, wanted in zip(batch["key"], batch["text"], batch["wanted"]):
            places = defaultdict(list)
            for w in wanted:
                places[w["fragment"], text[w["first"] : w["last"] + PASSAGE]].append(w["first"])
            rows += [(key, fragment, context, starts) for (fragment, context), starts in places.items()]
        yield pd.DataFrame(rows, columns=["key", "fragment", "context", "starts"])


def _find_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated spans of the texts; rows arrive ordered by fragment."""

    def spans(groups: list[dict[bytes, list]]) -> pd.DataFrame:
        found, apart = [], []
        for group in groups:
            for context, places in group.items():
                if len(places) > 1:
                    found += [(key, at, at + len(context)) for key, at in places]
            if any(len(places) == 1 for places in group.values()):  # only strings with a passage that seems to occur twice
                hashes = [window_hashes(np.frombuffer(c, dtype=np.uint8), PASSAGE) for c in group]
                values, n = np.unique(np.concatenate(hashes), return_counts=True)
                apart += [item for item, own in zip(group.items(), hashes) if np.isin(own, values[n > 1]).any()]
        if apart:
            for (_, places), parts in zip(apart, repeated_parts([c for c, _ in apart])):
                if len(places) == 1:
                    key, at = places[0]
                    found += [(key, at + a, at + b) for a, b in parts]
        return pd.DataFrame(found, columns=["key", "start", "end"])

    groups, size, current = [], 0, None
    for batch in batches:
        for key, fragment, context, starts in zip(batch["key"], batch["fragment"], batch["context"], batch["starts"]):
            if fragment != current:
                if size > ARRAY_BYTES:
                    yield spans(groups)
                    groups, size = [], 0
                groups.append({})
                current = fragment
            size += 0 if context in groups[-1] else len(context)
            groups[-1].setdefault(context, []).extend((key, int(s)) for s in starts)
    yield spans(groups)


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text, spans in zip(batch["key"], batch["text"], batch["spans"]):
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, [s["start"] for s in spans], 1)
            np.subtract.at(change, [s["end"] for s in spans], 1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.diff(np.concatenate([[False], gone]).astype(np.int8))
            kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
            rows.append((key, int(gone.sum()), int((edges == 1).sum()), kept, hashlib.sha256(kept).hexdigest()))
        yield pd.DataFrame(rows, columns=["key", "n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without passages of ``PASSAGE`` bytes that occur twice.

    Every byte in a string of that length that also starts elsewhere goes, in the same
    document or another; strings are compared in the input, as UTF-8. Null counts as
    empty; shorter texts stay whole. A text that occurs several times goes entirely and
    stands in the search once; repeated rows are such texts.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed),
    ``kept_sha256`` of the remaining bytes and, unless ``with_text`` is false, these as
    ``kept`` (binary, since a cut may fall inside a character).
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.unhex(F.md5(text)).alias("key"), text.alias("text"))
    long = texts.where(F.length("text") >= PASSAGE).select("key", "text")
    place = "key BINARY, fragment BIGINT, first INT, last INT, times INT"
    filed = stage(long.mapInPandas(_file_fragments, place).dropDuplicates(["key", "fragment", "first"]), "fragments")
    unique = long.groupBy("key").agg(F.first("text").alias("text"))

    def groups(places: DataFrame, size: str) -> DataFrame:
        common = places.groupBy("fragment").agg(F.count("*").alias("n"), F.sum("times").alias("times")).where(size).select("fragment")
        return places.join(common, "fragment").select("key", "fragment", "first", "last")

    def texts_at(places: DataFrame) -> DataFrame:
        return unique.join(places.groupBy("key").agg(F.collect_list(F.struct("fragment", "first", "last")).alias("wanted")), "key")

    few, many = f"times > 1 AND n <= {GROUP}", f"n > {GROUP}"
    small, large, whole = groups(filed, few), groups(filed, many), None
    if not large.isEmpty():
        again = stage(texts_at(large).mapInPandas(_file_again, place), "common-passages")
        small = small.unionByName(groups(again, few))
        slim = "context BINARY, key BINARY, fragment BIGINT, first INT, last INT"
        places = stage(texts_at(groups(again, many)).mapInPandas(_digest_contexts, slim), "common-contexts")
        contexts = places.groupBy("context").agg(F.count("*").alias("n"), F.min(F.struct("key", "fragment", "first", "last")).alias("one"))
        equal = places.join(contexts.where("n > 1").select("context"), "context")
        passages = texts_at(contexts.select("one.*")).mapInPandas(_file_passages, "key BINARY, passage BINARY, start INT")
        twice = passages.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
        whole = passages.join(twice, "passage").select("key", "start", (F.col("start") + PASSAGE).alias("end"))
        whole = whole.unionByName(equal.select("key", F.col("first").alias("start"), (F.col("last") + PASSAGE).alias("end")))
    found = (
        texts_at(small)
        .mapInPandas(_cut_contexts, "key BINARY, fragment BIGINT, context BINARY, starts ARRAY<INT>")
        .repartition("fragment")
        .sortWithinPartitions("fragment")
        .mapInPandas(_find_repeats, "key BINARY, start INT, end INT")
    )
    found = found if whole is None else found.unionByName(whole)
    spans = found.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = "key BINARY, n_removed BIGINT, n_spans BIGINT, kept BINARY, kept_sha256 STRING"
    cuts = unique.join(spans, "key").mapInPandas(_cut_out, cut)
    copies = long.groupBy("key").agg(F.count("*").alias("copies"))
    rows = texts.select("doc_id", "key", F.length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("sha"), "text")
    rows = rows.join(copies.where("copies > 1"), "key", "left").join(cuts, "key", "left")
    copied = F.col("copies").isNotNull()
    columns = [
        "doc_id",
        "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copied, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("bigint").alias("n_spans"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
    ]
    kept = F.when(copied, F.lit("").cast("binary")).otherwise(F.coalesce("kept", "text")).alias("kept")
    return rows.select(*columns, *([kept] if with_text else []))
