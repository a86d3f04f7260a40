"""Benchmark decontamination: a prefix-filtered set join of documents with item windows.

A document is contaminated where it repeats a window of consecutive benchmark words. A
window can only occur where all its word shingles occur, so one of them is enough to
find it: the rarest. Documents are joined with these shingles alone, in the pass that
reads them, and each match is then compared word by word at the place it implies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.staging import stage

#: Everything but ASCII letters and digits and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: Windows sent to every executor at once; a larger benchmark takes several passes.
BLOCK_WINDOWS = 200_000


def words(text: Column) -> Column:
    """Lower-cased words of a text; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS, -1), "")


def shingles(words: Column, n: Column, size: int) -> Column:
    """Hash of the ``size`` words from each position on; the last ones run out of words."""
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(positions, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(size)]))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows with their items, and the rarest shingle of each and its place."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words"))
    n = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(n - WINDOW_WORDS + 1, F.lit(1)))
    windows = (
        items.where(n > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW_WORDS))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("length", F.size("window"))
        .withColumn("width", F.least("length", F.lit(SHINGLE_WORDS)))
    )
    hashes = reduce(
        lambda rest, k: F.when(F.col("width") == k, shingles(F.col("window"), F.col("length"), k)).otherwise(rest),
        range(1, SHINGLE_WORDS + 1),
        F.array().cast("array<bigint>"),
    )
    each = windows.withColumn("hashes", hashes).select(
        "window", "items", "length", "width", F.posexplode(F.slice("hashes", 1, F.col("length") - F.col("width") + 1)).alias("place", "shingle")
    )
    seen = each.groupBy("shingle").agg(F.count("*").alias("seen"))
    return (
        each.join(seen, "shingle")
        .groupBy("window")
        .agg(
            F.first("items").alias("items"),
            F.first("length").alias("length"),
            F.first("width").alias("width"),
            F.min(F.struct("seen", "shingle", "place")).alias("rarest"),
        )
        .select("window", "items", "length", "width", "rarest.shingle", "rarest.place")
    )


def covered(spans: Column) -> Column:
    """Number of positions covered by an array of (start, length) spans."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(done: Column, span: Column) -> Column:
        end = F.greatest(done["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (done["total"] + end - F.greatest(done["end"], span["start"])).alias("total"))

    return F.aggregate(F.array_sort(spans), zero, add, lambda done: done["total"])


def window_matches(texts: DataFrame, benchmark: DataFrame, how: str) -> DataFrame:
    """Where windows of ``benchmark`` occur in ``texts`` (``row``, ``words``, ``n_words`` and more).

    Returns the columns of ``texts`` but ``words`` with the ``items`` and ``span`` of each
    match. With ``how`` "left", every text also has a row without a match.
    """
    windows = item_windows(benchmark)
    widths = windows.groupBy("width").agg(F.count("*").alias("n")).collect()  # at most SHINGLE_WORDS rows
    blocks = -(-sum(r.n for r in widths) // BLOCK_WINDOWS) or 1
    own = [c for c in texts.columns if c != "words"]
    # The leading null keeps a row for documents without any match.
    hashes = F.concat(
        F.array(F.lit(None).cast("bigint")),
        *[shingles(F.col("words"), F.col("n_words"), r.width) for r in sorted(widths, key=lambda r: r.width)],
    )
    places = texts.withColumn("hashes", hashes).select(*own, "words", F.posexplode("hashes").alias("at", "shingle_here"))
    start = F.pmod(F.col("at") - 1, F.greatest("n_words", F.lit(1))) - F.col("place")
    same = (
        (F.col("shingle_here") == F.col("shingle"))
        & (start >= 0)
        & (start + F.col("length") <= F.col("n_words"))
        & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")) == F.col("window"))
    )
    passes = [
        places.join(F.broadcast(windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == b)), same, how)
        .where((F.col("at") == 0) | F.col("length").isNotNull())
        .select(
            *own, "items",
            F.when(F.col("length").isNotNull(), F.struct(start.alias("start"), "length")).alias("span"),
        )
        for b in range(blocks)
    ]
    return reduce(DataFrame.unionAll, passes)


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    A window is ``WINDOW_WORDS`` consecutive words, or a whole shorter item; items and
    documents without words match nothing. Null texts have no words; an item without id
    marks words but is not listed. Repeated documents each get a row.

    Returns ``row`` (a number per input row), ``doc_id``, ``n_words``, ``n_hit`` and the
    sorted ``items`` whose windows occur.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), words(F.col("text")).alias("words")
    ).withColumn("n_words", F.size("words"))
    return (
        window_matches(texts, benchmark, "left")
        .groupBy("row", "doc_id", "n_words")
        .agg(F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
        .select(
            "row",
            "doc_id",
            F.col("n_words").cast("bigint").alias("n_words"),
            covered(F.col("spans")).cast("bigint").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that repeat a window of a benchmark item.

    Only the numbers of contaminated rows are gathered, and then leave out these rows.
    """
    rows = stage(
        docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[c] for c in docs.columns]).alias("doc")),
        "decontaminate",
    )
    # explode() keeps Spark from working the words out again for each shingle.
    texts = rows.select("row", F.explode(F.array(words(F.col("doc.text")))).alias("words")).withColumn("n_words", F.size("words"))
    hit = stage(window_matches(texts, benchmark, "inner").select("row").distinct(), "contaminated")
    return rows.join(hit, "row", "left_anti").select("doc.*")
