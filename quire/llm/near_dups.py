"""Near-duplicate classes of documents by BagMinHash signatures of their word shingles.

A text is a bag of five-word shingles: repeats count. Each shingle starts Poisson
processes, one for each doubling of its count, whose points fall on random places of
the signature; every place keeps its earliest point. Two bags agree in a place with a
probability equal to their weighted Jaccard similarity. Texts that agree in a whole band
of places are compared exactly, and similar ones are joined into classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.staging import stage
from quire.llm.wordhash import chunks, mix, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 40 bands of 8 places: a pair at the limit of 0.8 shares one with probability 0.9994,
#: one of similarity 0.5 with 0.14.
BANDS, ROWS = 40, 8
#: Bits of every place that a text's sketch keeps. Sketches estimate similarity with a
#: standard deviation of 0.027 at the limit of 0.8.
SKETCH_BITS = 2
#: Estimates below this rule a pair out: 3.2 deviations, or 0.07% of pairs right at the limit.
LEAST_ESTIMATE = 0.715

_LEVEL, _POINT, _PLACE = np.uint64(0xD1B54A32D192ED03), np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0xABC98388FB8FAC03)
_HALF = np.uint64(32)


def bags(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles with their counts; the high 16 bits of a shingle number its text."""
    shingles, owner = shingle_hashes(*word_hashes(texts), SHINGLE_WORDS)
    return np.unique(owner.astype(np.uint64) << np.uint64(48) | shingles >> np.uint64(16), return_counts=True)


def signatures(keys: np.ndarray, counts: np.ndarray, n_texts: int, places: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signature of each text: the time of the earliest point in every place."""
    earliest = np.full(n_texts * places, np.inf)
    # Weights are cut into [0, 1), [1, 2), [2, 4), [4, 8) ...; a process covers one such stretch.
    parts, low, level = [], 0, 0
    while (held := np.flatnonzero(counts > low)).size:
        width = max(low, 1)
        parts.append((held, np.full(held.size, low), np.full(held.size, width), np.full(held.size, level)))
        low, level = low + width, level + 1
    if not parts:
        return earliest.reshape(n_texts, places)
    index, low, width, level = (np.concatenate(x) for x in zip(*parts))
    text = (keys[index] >> np.uint64(48)).astype(np.int64)
    seed = mix((keys[index] & np.uint64((1 << 48) - 1)) + (level.astype(np.uint64) + np.uint64(1)) * _LEVEL)
    weight, rate, time, done = counts[index], places * width, np.zeros(index.size), 0
    while index.size:
        n = max(1, min(64, 8192 // index.size))
        points = mix(seed[:, None] + (np.arange(done, done + n, dtype=np.uint64) + np.uint64(1)) * _POINT)
        waits = -np.log1p((points >> np.uint64(11)) * -(2.0**-53)) / rate[:, None]
        waits[:, 0] += time
        times = np.cumsum(waits, axis=1)
        drawn = mix(points + _PLACE)
        place = ((drawn >> _HALF) * np.uint64(places) >> _HALF).astype(np.int64)
        height = low[:, None] + ((drawn & np.uint64(0xFFFFFFFF)) * width[:, None].astype(np.uint64) >> _HALF).astype(np.int64)
        inside = height < weight[:, None]
        np.minimum.at(earliest, (text[:, None] * places + place)[inside], times[inside])
        # A process can stop once it is later than the latest place of its text.
        time, done = times[:, -1], done + n
        going = time <= earliest.reshape(n_texts, places).max(axis=1)[text]
        index, text, seed, weight, rate, time, low, width = (
            x[going] for x in (index, text, seed, weight, rate, time, low, width)
        )
    return earliest.reshape(n_texts, places)


def sketches(times: np.ndarray) -> np.ndarray:
    """The lowest ``SKETCH_BITS`` of every hashed place, one bit plane after the other, as integers."""
    hashed = mix(times.view(np.uint64))
    planes = [np.packbits((hashed >> np.uint64(k) & np.uint64(1)).astype(np.uint8), axis=1) for k in range(SKETCH_BITS)]
    return np.concatenate(planes, axis=1).view(np.int64)


def estimate(a: str, b: str) -> Column:
    """Similarity of two texts by the sketches in columns ``a`` and ``b``."""
    longs, chance = BANDS * ROWS // 64, 0.5**SKETCH_BITS
    differs = lambda i: F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
    places = [reduce(Column.bitwiseOR, [differs(i + longs * k) for k in range(SKETCH_BITS)]) for i in range(longs)]
    return 1 - reduce(Column.__add__, map(F.bit_count, places)) / (BANDS * ROWS * (1 - chance))


def _band_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start, texts in chunks(batch["text"]):
            for first in range(0, len(texts), 1 << 16):
                part = texts[first : first + (1 << 16)]
                keys, counts = bags(part)
                earliest = signatures(keys, counts, len(part))
                times = earliest.view(np.uint64).reshape(len(part), BANDS, ROWS)
                bands = np.arange(1, BANDS + 1, dtype=np.uint64) * _LEVEL + np.zeros((len(part), 1), dtype=np.uint64)
                for r in range(ROWS):
                    bands = mix(bands ^ times[:, :, r])
                filled = np.zeros(len(part), dtype=bool)
                filled[(keys >> np.uint64(48)).astype(np.int64)] = True
                rows = batch.iloc[start + first : start + first + len(part)]
                own = [b if f else [] for b, f in zip(bands.view(np.int64), filled)]
                ids = rows["doc_id"].astype("Int64")
                yield pd.DataFrame({"doc_id": ids, "node": rows["node"], "bands": own, "sketch": list(sketches(earliest))})


def similarities(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle bags of texts ``a[i]`` and ``b[i]``."""
    (keys_a, n_a), (keys_b, n_b) = bags(a), bags(b)
    _, in_a, in_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
    size = lambda keys, n: np.bincount((keys >> np.uint64(48)).astype(np.int64), n, minlength=len(a))
    shared = size(keys_a[in_a], np.minimum(n_a[in_a], n_b[in_b]))
    return shared / np.maximum(size(keys_a, n_a) + size(keys_b, n_b) - shared, 1)


def _keep_similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start, texts in chunks(batch["text_a"]):
            for first in range(0, len(texts), 1 << 12):
                rows = batch.iloc[start + first : start + min(first + (1 << 12), len(texts))]
                others = [t.encode("utf-8", "replace") for t in rows["text_b"]]
                yield rows.loc[similarities(texts[first : first + (1 << 12)], others) >= SIMILARITY, ["a", "b"]]


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough."""
    of = lambda end: texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").mapInPandas(_keep_similar, pairs.select("a", "b").schema)


def bucket_centers(buckets: DataFrame) -> DataFrame:
    """Each text of each bucket with the bucket's center: (band, a, met, b).

    That is the text which meets most others in all its buckets (``met``). The least
    changed copy of a group is such a text, and most of the group is similar to it.
    """
    met = buckets.groupBy("node").agg(F.sum("n").alias("met"))
    members = buckets.join(met, "node")
    centers = members.groupBy("band").agg(F.max(F.struct("met", "node")).alias("center"))
    return members.join(centers, "band").select("band", F.col("node").alias("a"), F.col("center.met").alias("met"), F.col("center.node").alias("b"))


def central_links(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Links of texts with the centers of their buckets, as many as it takes to connect them.

    Each text is first compared with the center that meets most others, which connects
    most of a group at one comparison for each member. Only centers that this leaves in
    another class are compared then.
    """
    centered = stage(bucket_centers(buckets), "centers")
    first = centered.groupBy("a").agg(F.max(F.struct("met", "b")).alias("center")).select("a", F.col("center.b").alias("b"))
    links = stage(similar_pairs(first.where("a <> b"), texts), "similar")
    classes = connected_components(links)
    of = lambda end: classes.select(F.col("node").alias(end), F.col("component").alias(f"class_{end}"))
    left = centered.where("a <> b").select("a", "b").distinct().join(of("a"), "a", "left").join(of("b"), "b", "left")
    apart = left.where("coalesce(class_a, a) <> coalesce(class_b, b)").select("a", "b")
    tried = first.join(apart, ["a", "b"], "left_semi")
    return links.unionAll(stage(similar_pairs(apart.join(tried, ["a", "b"], "left_anti"), texts), "similar"))


def across_classes(buckets: DataFrame, classes: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs of texts outside the largest class of a bucket with all of other classes there.

    The join itself leaves out pairs whose sketches differ too much, and takes the others
    in the first band that they share, so that each comes once.
    """
    named = buckets.join(classes, "node")
    largest = (
        named.groupBy("band", "component").agg(F.count("*").alias("n"))
        .groupBy("band").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("classes"))
        .where("classes > 1").select("band", F.col("top.component").alias("largest"))
    )
    mixed = named.join(largest, "band").join(signed.select("node", "bands", "sketch"), "node")
    end = lambda x: [F.col(c).alias(f"{c}_{x}") for c in ("component", "bands", "sketch")]
    apart = mixed.where("component <> largest").select("band", F.col("node").alias("a"), *end("a"))
    others = mixed.select("band", F.col("node").alias("b"), *end("b"), "largest")
    # Of two texts outside the largest class, the smaller one asks.
    return (
        apart.join(others, "band")
        .where("component_a <> component_b AND (component_b = largest OR a < b)")
        .where(estimate("sketch_a", "sketch_b") >= LEAST_ESTIMATE)
        .where(F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("band"))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of near-duplicates of each document in ``docs`` (``doc_id``, ``text``).

    Texts are linked when the weighted Jaccard similarity of their shingle bags is at
    least ``SIMILARITY``; classes are what links connect. A text of fewer than five
    words is one shingle. Null counts as empty; texts without words only match
    identical ones. Repeated rows each get a row.

    In a band's bucket, texts are first compared with one of them, its center. What that
    links needs no more pairs. Then texts outside the largest class of their bucket are compared with
    all of other classes there, unless sketches of the signatures show that they are not
    similar. So no shared band is left unexamined, and a large group of copies costs a few
    comparisons per member.

    Returns ``doc_id``, ``node`` (digest of the text), ``class_id`` (smallest ``doc_id``
    of the class), ``class_size`` and ``kept`` (true for the document with that id;
    rows that repeat both id and text count as one document).
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.unhex(F.md5(text)).alias("node"), text.alias("text"))
    columns = "doc_id BIGINT, node BINARY, bands ARRAY<BIGINT>, sketch ARRAY<BIGINT>"
    signed = stage(texts.mapInPandas(_band_rows, columns), "signatures")
    distinct = signed.dropDuplicates(["node"])
    bands = distinct.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stage(bands.join(shared, "band"), "buckets")
    involved = buckets.select("node").distinct()
    unique = stage(
        texts.groupBy("node").agg(F.first("text").alias("text")).join(involved, "node").select("node", "text"), "bucket-texts"
    )

    links = central_links(buckets, unique)
    classes = involved.join(connected_components(links), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    rest = stage(similar_pairs(across_classes(buckets, classes, distinct), unique), "similar")
    if not rest.isEmpty():
        classes = connected_components(links.unionAll(rest))

    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")
    nodes = (
        signed.groupBy("node").agg(F.min(order).alias("first"), F.count("*").alias("n"))
        .join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    keepers = nodes.groupBy("component").agg(F.min("first").alias("keeper"), F.sum("n").alias("class_size"))
    found = nodes.select("node", "component").join(keepers, "component").drop("component")
    return signed.select("doc_id", "node").join(found, "node").select(
        "doc_id", "node", F.col("keeper.doc_id").alias("class_id"), "class_size", (order == F.col("keeper")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one ``near_duplicates`` keeps."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), "node").distinct()
    same = docs["doc_id"].eqNullSafe(kept["_id"]) & (F.unhex(F.md5(F.coalesce(docs["text"], F.lit("")))) == kept["node"])
    return docs.join(kept, same, "left_semi")
