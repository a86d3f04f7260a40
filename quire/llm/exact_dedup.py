"""Exact deduplication: every distinct text has one owner, found with Patricia tries.

Whole texts are compared, not only their hashes. Tasks first merge the copies they see
themselves, so a text that fills a third of the corpus crosses the network once per
task; the remaining strings are dealt by length and content hash and merged again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.staging import stage

#: Characters that do not count when texts are compared.
WHITESPACE = " \t\n\x0b\x0c\r"
#: Bytes of labels that a task's trie may hold before it spills subtrees.
TRIE_BYTES = 16 << 20

OWNERS = "norm BINARY, n_bytes BIGINT, sha STRING, points BIGINT, doc_id BIGINT, row BIGINT, copies BIGINT"


class Node:
    """A trie edge with its label, and the owner of the string that ends there."""

    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes, owner: tuple | None = None, copies: int = 0):
        self.label, self.children, self.owner, self.copies = label, {}, owner, copies


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by bisection over slice comparisons."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class PatriciaTrie:
    """Byte strings in a compressed radix trie; equal strings keep the smallest owner."""

    def __init__(self):
        self.root, self.held = Node(b""), 0

    def insert(self, key: bytes, owner: tuple, copies: int = 1) -> None:
        node, rest = self.root, key
        while rest:
            child = node.children.get(rest[0])
            if child is None:
                node.children[rest[0]] = Node(rest, owner, copies)
                self.held += len(rest) + 200
                return
            shared = common_prefix(child.label, rest)
            if shared < len(child.label):
                upper = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                node.children[rest[0]] = child = upper
                self.held += 200
            node, rest = child, rest[shared:]
        node.owner = owner if node.owner is None else min(node.owner, owner)
        node.copies += copies

    def spill(self, until: bytes | None = None) -> Iterator[tuple[bytes, tuple, int]]:
        """Remove and return strings with their owners, one subtree after the other.

        With ``until``, only the subtrees sorted before that string go: when strings
        arrive in order, nothing can be added to those any more.
        """
        done, node, path = [], self.root, b""
        while until is not None:
            rest = until[len(path):]
            done += [(path, node.children.pop(k)) for k in sorted(node.children) if rest and k < rest[0]]
            child = node.children.get(rest[0]) if rest else None
            if child is None or not rest.startswith(child.label):
                break
            node, path = child, path + child.label
        if until is None:
            done, self.root = [(b"", self.root)], Node(b"")
        stack = done[::-1]
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            self.held -= len(node.label) + 200
            if node.owner is not None:
                yield key, node.owner, node.copies
            stack += [(key, node.children[k]) for k in sorted(node.children, reverse=True)]
        if until is None:
            self.held = 0


def merge_copies(ordered: bool):
    """A task function that merges equal strings; ``ordered`` if they arrive sorted."""

    def table(rows: list) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["norm", "n_bytes", "sha", "points", "doc_id", "row", "copies"])
        return out.astype({"doc_id": "Int64"})

    def frames(found) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for key, (points, _, doc_id, row, sha), copies in found:
            rows.append((b"" if ordered else key, len(key), sha, -points, doc_id, row, copies))
            size += len(key) + 200
            if size > 2 << 20:
                yield table(rows)
                rows, size = [], 0
        if rows:
            yield table(rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = PatriciaTrie()
        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for key, sha, points, doc_id, row, copies in zip(
                batch["norm"], batch["sha"], batch["points"], ids, batch["row"], batch["copies"]
            ):
                trie.insert(key, (-points, doc_id is None, doc_id, row, sha), copies)
                if trie.held > TRIE_BYTES:
                    yield from frames(trie.spill(key if ordered else None))
        yield from frames(trie.spill())

    return run


def exact_copies(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` with the owner of its text; whitespace does not count.

    ``docs`` needs ``doc_id`` and ``text``; other columns may have any names. Among
    equal texts the row with the most code points in its original text owns the others,
    then the one with the smallest ``doc_id`` (null last). Null texts count as empty,
    empty texts equal each other, and of fully repeated rows exactly one is kept.

    Returns ``doc`` (the input row as a struct), ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` of the text without whitespace.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
            F.sha2(F.translate(text, WHITESPACE, ""), 256).alias("sha"),
        ),
        "exact-rows",
    )
    text = F.coalesce("doc.text", F.lit(""))
    norm = F.translate(text, WHITESPACE, "").cast("binary")
    strings = rows.select(
        norm.alias("norm"),
        F.lit(0).cast("bigint").alias("n_bytes"),
        "sha",
        F.length(text).cast("bigint").alias("points"),
        F.col("doc.doc_id").cast("bigint").alias("doc_id"),
        "row",
        F.lit(1).cast("bigint").alias("copies"),
    )
    owners = (
        strings.mapInPandas(merge_copies(ordered=False), OWNERS)
        .repartition("n_bytes", "sha")
        .sortWithinPartitions("norm")
        .mapInPandas(merge_copies(ordered=True), OWNERS)
        .select("sha", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("copies").alias("group_size"))
    )
    return rows.join(owners, "sha").select(
        "doc", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.col("sha").alias("text_sha256")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, as ``exact_copies`` chooses it."""
    return exact_copies(docs).where("kept").select("doc.*")
