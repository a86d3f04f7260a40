"""Near-duplicate components by SimHash fingerprints and covering bit masks.

A fingerprint has a bit set if over half the hashes of a text's word shingles have it
set. Texts are linked when their fingerprints differ in at most ``RADIUS`` bits.

Candidates come from structured masks. Every bit place gets one of the 31 non-zero
vectors of five bits, and every such vector ``v`` makes a table, whose mask holds the
places with an odd overlap with ``v``. The vectors of any four places leave some ``v``
without an odd overlap, so two fingerprints that differ only there are equal under the
mask of ``v``: every pair within the radius meets in a table, whatever the data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.staging import stage

SHINGLE_WORDS = 4
HASH_SEED = 42
BITS, RADIUS = 64, 4
#: Fingerprints that are compared in one place (at least 32). Larger buckets are split by finer masks.
BUCKET = 4096
#: Bytes of a text that are cut into words at a time.
PIECE = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about ``PIECE`` bytes at a time."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        yield text[start:end].split()
        start = end


def shingle_hashes(text: str | None) -> Iterator[np.ndarray]:
    """XXH64 of every word shingle, in parts. A text of fewer words is one shingle."""
    held: list[bytes] = []
    full = False
    for words in _pieces((text or "").encode("utf-8", "replace").lower()):
        words = held + words
        if len(words) >= SHINGLE_WORDS:
            joined, full = b" ".join(words), True
            starts = [0, *accumulate(len(w) + 1 for w in words)]
            spans = zip(starts, starts[SHINGLE_WORDS:])
            yield np.array([xxhash.xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in spans], dtype=np.uint64)
            words = words[1 - SHINGLE_WORDS :]
        held = words
    if held and not full:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(held), HASH_SEED)], dtype=np.uint64)


def fingerprint(text: str | None) -> int:
    """The SimHash of a text as an unsigned integer; 0 if it has no words."""
    n, ones = 0, np.zeros(BITS, dtype=np.int64)
    for hashes in shingle_hashes(text):
        n += hashes.size
        for part in np.array_split(hashes, hashes.size // 65536 + 1):
            ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > n))


def _print_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = np.array([fingerprint(t) for t in batch["text"]], dtype=np.uint64).view(np.int64)
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": prints})


@cache
def finer_masks(mask: int) -> np.ndarray:
    """Masks that hold the bits of ``mask`` and cover the radius on the bits that it leaves free."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    # Single bits come first: with them, each mask holds more than the one before.
    vectors = sorted(range(1, 2 << RADIUS), key=int.bit_count)
    own = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free)}
    odd = lambda v: sum(1 << bit for bit in free if (own[bit] & v).bit_count() % 2)
    return np.array([mask | odd(v) for v in vectors], dtype=np.uint64)


def _table_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each ``fingerprint`` with every mask finer than its ``mask``."""
    for batch in batches:
        for mask, rows in batch.groupby("mask"):
            for finer in finer_masks(int(mask) % (1 << BITS)).view(np.int64):
                yield pd.DataFrame({"fingerprint": rows["fingerprint"], "mask": finer})


def spanning_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever chains of close fingerprints connect, one for each that joins."""
    links, left = [], np.unique(prints)
    while left.size:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= RADIUS
            if near.any():
                found, left = left[near], left[~near]
                links.extend((at, x) for x in found)
                reached.extend(found)
    return links


def _link_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for prints in batch["members"]:
            if links := spanning_links(np.asarray(prints)):
                yield pd.DataFrame(links, columns=["a", "b"])


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within the radius of each other.

    Not every close pair is listed: within a bucket, links only connect what belongs
    together. A bucket over ``BUCKET`` is split by masks that also hold half of its free
    bits; few levels leave so few free bits that no bucket can be larger.
    """
    links, rows = [], prints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    while True:
        tables = stage(rows.mapInPandas(_table_rows, "fingerprint BIGINT, mask BIGINT"), "tables")
        keyed = tables.withColumn("bits", F.expr("fingerprint & mask"))
        sizes = keyed.groupBy("mask", "bits").agg(
            F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
        )
        shared = stage(sizes.where("n > 1"), "shared")
        # The ends of a bucket of two are its members.
        links.append(shared.where(f"n = 2 AND bit_count(a ^ b) <= {RADIUS}").select("a", "b"))
        several = keyed.join(shared.where(f"n BETWEEN 3 AND {BUCKET}").select("mask", "bits"), ["mask", "bits"])
        members = several.groupBy("mask", "bits").agg(F.collect_list("fingerprint").alias("members"))
        links.append(members.select("members").mapInPandas(_link_rows, "a BIGINT, b BIGINT"))
        large = shared.where(f"n > {BUCKET}").select("mask", "bits")
        if large.isEmpty():
            break
        rows = keyed.join(large, ["mask", "bits"]).select("fingerprint", "mask").distinct()
    found = links[0]
    for more in links[1:]:
        found = found.unionAll(more)
    return found.distinct()


def simhash_components(docs: DataFrame) -> DataFrame:
    """The component of each document in ``docs`` (whole-number ``doc_id``, ``text``).

    Words are what stands between ASCII white space, A-Z lower-cased. Texts of fewer than
    four words are one shingle. Null, empty and blank texts have the fingerprint 0, which
    is linked like any other. Texts of any length are read whole, a piece at a time.
    Repeated rows each get a row; other columns are ignored.

    Returns ``doc_id``, ``fingerprint`` (its 64 bits as a BIGINT) and ``component_id``, the
    smallest ``doc_id`` that links reach (null if all of them are null).
    """
    prints = stage(docs.select("doc_id", "text").mapInPandas(_print_rows, "doc_id BIGINT, fingerprint BIGINT"), "prints")
    nodes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-prints")
    joined = connected_components(close_links(nodes)).withColumnRenamed("node", "fingerprint")
    named = nodes.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
