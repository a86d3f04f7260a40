"""Numbering rows in a global order and keeping the first rows per group.

``row_number()`` over a window without ``partitionBy`` moves every row into one task.
``number_in_order`` instead range-partitions the rows, sorts each partition, and adds
each partition's offset, so numbering a large result stays parallel. Per-group top-k
uses ``row_number() <= k``, which Spark plans with a partial group limit before the
shuffle, so no task receives more than k rows per group from each input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def score_order(score: str = "score", tie: str = "doc_id") -> list[Column]:
    """Order by score rounded to 9 decimals, highest first, then ``tie`` ascending.

    Rounding only orders: sums of the same weights in another order differ in the last
    bits, and those differences must not reorder tied documents.
    """
    return [F.round(F.col(score), 9).desc(), F.col(tie).asc()]


def number_in_order(df: DataFrame, order: list[Column], pos: str = "pos") -> DataFrame:
    """Add ``pos`` = 1, 2, ... following ``order``, which must be a total order.

    The ordered rows are written once to the session's checkpoint folder, so that the
    partition sizes and the numbered rows come from the same materialised partitions,
    also when a task is retried on another executor.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_rid"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a size bounded by the partition count, safe to broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_rid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(pos, (F.col("_off") + local + 1).cast("bigint"))
        .drop("_part", "_rid", "_off")
    )


def first_in_order(df: DataFrame, order: list[Column], k: int, pos: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), numbered 1..k.

    Planned as a bounded top-k (each task keeps k rows), so only k rows ever meet.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def first_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, pos: str = "pos"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w).cast("bigint")).where(F.col(pos) <= k)


def number_per_group(df: DataFrame, group: str, order: list[Column], pos: str = "pos") -> DataFrame:
    """Number all rows of every ``group`` in ``order``, however many a group has.

    Rows are numbered over all groups first, so a large group is spread over many tasks.
    """
    numbered = number_in_order(df, [F.col(group).asc(), *order], "_at")
    first = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("_at").alias("_first"))
    joined = numbered.join(first, F.col(group).eqNullSafe(F.col("_group")))
    return joined.withColumn(pos, F.col("_at") - F.col("_first") + 1).drop("_at", "_group", "_first")


def with_next(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the next larger ``value`` of the same ``group``, NULL for the last one.

    Each (group, value) comes once in ``df``. Rows are numbered over all groups and each
    meets its successor in a join on that number, so a group may be of any size.
    """
    numbered = number_in_order(df, [F.col(group).asc(), F.col(value).asc()], "_at")
    following = numbered.select(
        (F.col("_at") - 1).alias("_at"), F.col(group).alias("_group"), F.col(value).alias("_value")
    )
    same = F.col(group).eqNullSafe(F.col("_group"))
    joined = numbered.join(following, "_at", "left")
    return joined.withColumn(name, F.when(same, F.col("_value"))).drop("_at", "_group", "_value")


def quantile_per_group(rows: DataFrame, group: str, value: str, percent: int, name: str, coarse: int = 1_000_000) -> DataFrame:
    """(group, name): the smallest whole-number ``value`` that ``percent`` of a group's rows don't exceed.

    Exact for groups of any size: rows are counted by value, the counts of each stretch of
    ``coarse`` values give the stretch that holds the quantile, and only the counts within
    that one are summed up. No group's rows meet in one place.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("stretch", F.floor(F.col(value) / coarse)).checkpoint()
    wanted = counts.groupBy(group).agg(F.ceil(F.sum("n") * percent / F.lit(100)).alias("wanted"))

    def reached(parts: DataFrame, by: str) -> DataFrame:
        """The first ``by`` of each group at which the running sum reaches ``wanted``, and the sum before it."""
        summed = parts.withColumn("sum", F.sum("n").over(Window.partitionBy(group).orderBy(by)))
        return summed.withColumn("before", F.col("sum") - F.col("n")).where("before < wanted AND sum >= wanted")

    stretches = counts.groupBy(group, "stretch").agg(F.sum("n").alias("n")).join(wanted, group)
    inside = reached(stretches, "stretch").select(group, "stretch", (F.col("wanted") - F.col("before")).alias("wanted"))
    return reached(counts.join(inside, [group, "stretch"]), value).select(group, F.col(value).alias(name))
