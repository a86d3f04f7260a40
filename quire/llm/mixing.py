"""Mixing sources to target weights by fitting each source's token budget exactly.

Documents are counted by source and exact token length. A source's budget is met by
whole passes over it, an even share of every length, and for the small remainder a
bounded knapsack over the lengths that are left. Seeded hashes then choose which
documents of a length are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.staging import stage

TOKEN = r"[^\x20\x09-\x0D]+"
#: Groups of one source and length are ranked in this many parts, so none meets in one task.
PARTS = 256
#: Remaining tokens at which the knapsack takes over from filling length by length.
KNAPSACK_TOKENS = 1 << 15


def knapsack(lengths: Sequence[int], counts: Sequence[int], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that their sum comes closest to ``budget``.

    Reachable sums are bits of an integer; counts are split into powers of two.
    """
    full, reached, steps = (1 << (2 * budget + 1)) - 1, 1, []
    for length, count in zip(lengths, counts):
        part = 1
        while count > 0 and length * min(part, count) <= 2 * budget and not reached >> budget & 1:
            part = min(part, count)
            steps.append((reached, length, part))
            reached |= reached << length * part & full
            count, part = count - part, part * 2
    above, below = reached >> budget, reached & ((1 << (budget + 1)) - 1)
    total, taken = below.bit_length() - 1, {}
    if above and (above & -above).bit_length() - 1 < budget - total:
        total = budget + (above & -above).bit_length() - 1
    for before, length, part in reversed(steps):
        if not before >> total & 1:
            total -= length * part
            taken[length] = taken.get(length, 0) + part
    return taken


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 17) -> np.ndarray:
    """Documents to take of each length, at most ``counts``, for a sum next to ``budget``.

    Every length first gives its even share; what rounding leaves is filled in a seeded
    order of the lengths, so long and short documents are taken alike.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros_like(counts)
    taken = np.array([int(c) * budget // total for c in counts], dtype=np.int64)
    left = budget - int((lengths * taken).sum())
    order = [int(i) for i in np.random.default_rng(seed).permutation(len(lengths)) if lengths[i] > 0]
    for i in order:
        if left <= KNAPSACK_TOKENS:
            break
        more = min(int(counts[i] - taken[i]), left // int(lengths[i]), (left - KNAPSACK_TOKENS) // int(lengths[i]) + 1)
        taken[i] += more
        left -= more * int(lengths[i])
    extra = knapsack([int(lengths[i]) for i in order], [int(counts[i] - taken[i]) for i in order], left)
    return taken + np.array([extra.get(int(n), 0) for n in lengths], dtype=np.int64)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, ceiling: float) -> DataFrame:
    """Token target of each source: weights cycle over the sources in code point order.

    The budget is ``share`` times all tokens. A source gets at most ``ceiling`` times its
    own tokens; what it can't take goes to the others by weight. Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("level", F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("most", ceiling * F.col("source_size"))
        .withColumn("level", F.col("most") / F.col("weight"))
        .withColumn("budget", share * F.sum("source_size").over(everything))
    )
    # Sources in the order in which they reach their ceiling as the level per weight rises.
    before = F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = sources.withColumn("full", F.col("level") * weight_left <= F.col("budget") - before)
    level = (F.col("budget") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)) / F.sum(
        F.when(~F.col("full"), F.col("weight"))
    ).over(everything)
    return full.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * level)).select(
        "source", "source_size", "target"
    )


def _plan_source(rows: pd.DataFrame) -> pd.DataFrame:
    """Passes over one source, and documents of each length that are taken once more."""
    rows = rows.sort_values("size")
    lengths, counts = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    passes = int(target // total) if total else 0
    extra = fill_budget(lengths, counts, round(target - passes * total))
    return rows.assign(passes=passes, extra=extra)[["source", "size", "source_size", "target", "passes", "extra"]]


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, ceiling: float = 2.0, seed: int = 17
) -> DataFrame:
    """How often each document enters a mix whose sources have target weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; null sources form one source, the
    last in order. Null and blank texts have size 0 and add nothing. Repeated rows are
    separate documents. The choice depends only on ``seed``, ``doc_id`` and the counts.

    Returns one row per document: ``doc_id``, ``source``, ``size`` in tokens,
    ``source_size`` and ``target`` of its source, ``copies`` and ``taken`` = size * copies.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    sizes = stage(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(TOKEN)), F.lit(0)).cast("bigint").alias("size")
        ),
        "mix-sizes",
    ).withColumn("order", order).withColumn("part", F.pmod("order", F.lit(PARTS)))
    parts = sizes.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    lengths = parts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = source_targets(sizes, weights, share, ceiling)
    plan = (
        lengths.join(targets, lengths["source"].eqNullSafe(targets["source"]))
        .select(lengths["source"], "size", "n", "source_size", "target")
        .groupBy("source")
        .applyInPandas(_plan_source, "source STRING, size BIGINT, source_size BIGINT, target DOUBLE, passes INT, extra BIGINT")
    )
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    same_length = parts["source"].eqNullSafe(plan["source"]) & (parts["size"] == plan["size"])
    quotas = parts.join(plan, same_length).select(
        parts["source"].alias("of_source"), parts["size"].alias("of_size"), parts["part"].alias("of_part"),
        "source_size", "target", "passes", (F.col("extra") - F.col("before")).alias("quota"),
    )
    ranked = sizes.withColumn(
        "place", F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("order", "doc_id"))
    )
    chosen = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size")) & (F.col("part") == F.col("of_part"))
    copies = F.col("passes") + (F.col("place") <= F.col("quota")).cast("int")
    return ranked.join(quotas, chosen).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )


def draw_mix(docs: DataFrame) -> DataFrame:
    """The documents that ``mix_sources`` takes, with ``copies`` and its other columns.

    ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` take the place of input
    columns with these names; all others stay as they are. Documents that share id, source and size are taken equally often.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    mix = mix_sources(docs).where("copies > 0").groupBy("doc_id", "source", "size")
    mix = mix.agg(*[F.max(c).alias(c) for c in added[1:]]).withColumnsRenamed({"doc_id": "_id", "source": "_source"})
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(TOKEN)), F.lit(0))
    same = docs["doc_id"].eqNullSafe(mix["_id"]) & docs["source"].eqNullSafe(mix["_source"]) & (size == mix["size"])
    kept = [docs[c] for c in docs.columns if c not in added]
    return docs.join(mix, same).select(*kept, *[mix[c] for c in added])
