"""Sessions of a client's requests, without one task per client.

A request starts a new session when it is its client's first or comes more than a
gap after the previous one (in order of time, then id). Doing that with one window per
client would send all of a busy client's requests to one task; a monitoring client
can send a large share of all traffic. Instead every client's timeline is cut into
hour buckets: row-level windows run per (client, bucket), and the links between
buckets (the previous bucket's last request, the sessions and the open-session length
carried in) come from small per-bucket tables with one row per client and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.time import floor_hour, micros_between

def link_previous(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Add each request's predecessor of the same client and whether it starts a session.

    ``requests`` holds distinct requests with request_id, client_id, requested_at and
    query_text. Adds prev_query (query_text of the predecessor, NULL for the client's
    first request), is_start, bucket and rn (position within the client's bucket).
    """
    order = [F.col("requested_at"), F.col("request_id")]
    rows = requests.withColumn("bucket", floor_hour(F.col("requested_at")))
    in_bucket = Window.partitionBy("client_id", "bucket").orderBy(*order)
    rows = rows.select(
        "*",
        F.row_number().over(in_bucket).alias("rn"),
        F.lag("requested_at").over(in_bucket).alias("_prev_at"),
        F.lag("query_text").over(in_bucket).alias("_prev_q"),
    )
    # One row per (client, hour): the hour's last request, linked to the previous hour.
    buckets = requests.groupBy("client_id", floor_hour(F.col("requested_at")).alias("bucket")).agg(
        F.max_by(F.struct("requested_at", "query_text"), F.struct("requested_at", "request_id")).alias("_last")
    )
    across = Window.partitionBy("client_id").orderBy("bucket")
    links = buckets.select(
        "client_id",
        "bucket",
        F.lag(F.col("_last.requested_at")).over(across).alias("_before_at"),
        F.lag(F.col("_last.query_text")).over(across).alias("_before_q"),
    )
    linked = rows.join(links, ["client_id", "bucket"])
    first_in_bucket = F.col("rn") == 1
    prev_at = F.when(first_in_bucket, F.col("_before_at")).otherwise(F.col("_prev_at"))
    prev_q = F.when(first_in_bucket, F.col("_before_q")).otherwise(F.col("_prev_q"))
    gap = micros_between(prev_at, F.col("requested_at"))
    is_start = prev_at.isNull() | (gap > F.lit(gap_seconds * 1_000_000))
    return linked.select(
        *requests.columns,
        "bucket",
        "rn",
        F.when(prev_at.isNull(), F.lit(None).cast("string")).otherwise(prev_q).alias("prev_query"),
        is_start.alias("is_start"),
    )


def number_sessions(linked: DataFrame) -> DataFrame:
    """Add session_no (per client, from 1) and pos (within the session, from 1).

    Works on the output of ``link_previous``.
    """
    in_bucket = Window.partitionBy("client_id", "bucket").orderBy("rn").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = linked.select(
        "*",
        F.sum(F.col("is_start").cast("int")).over(in_bucket).alias("_starts_so_far"),
        F.max(F.when(F.col("is_start"), F.col("rn"))).over(in_bucket).alias("_last_start_rn"),
    )
    per_bucket = linked.groupBy("client_id", "bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("is_start").alias("_starts"),
        F.max(F.when(F.col("is_start"), F.col("rn"))).alias("_tail_from"),
    )
    upto = Window.partitionBy("client_id").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Rows of the session still open at the end of each bucket: the rows after the last
    # start in the latest bucket that has one, plus every row of the buckets since.
    b = per_bucket.select(
        "*",
        F.sum("_n").over(upto).alias("_cum_n"),
        F.sum("_starts").over(upto).alias("_cum_starts"),
        F.max(F.when(F.col("_starts") > 0, F.col("bucket"))).over(upto).alias("_anchor"),
    )
    anchors = b.select(
        "client_id",
        F.col("bucket").alias("_anchor"),
        (F.col("_n") - F.col("_tail_from") + 1 - F.col("_cum_n")).alias("_anchor_base"),
    )
    open_end = b.join(anchors, ["client_id", "_anchor"]).select(
        "client_id", "bucket", "_cum_starts", "_starts", (F.col("_anchor_base") + F.col("_cum_n")).alias("_open_end")
    )
    prior = Window.partitionBy("client_id").orderBy("bucket")
    carry = open_end.select(
        "client_id",
        "bucket",
        (F.col("_cum_starts") - F.col("_starts")).alias("_starts_before"),
        F.coalesce(F.lag("_open_end").over(prior), F.lit(0)).alias("_carry"),
    )
    out = rows.join(carry, ["client_id", "bucket"])
    session_no = F.col("_starts_before") + F.col("_starts_so_far")
    pos = F.when(
        F.col("_last_start_rn").isNotNull(), F.col("rn") - F.col("_last_start_rn") + 1
    ).otherwise(F.col("_carry") + F.col("rn"))
    return out.select(
        *linked.columns, session_no.cast("bigint").alias("session_no"), pos.cast("bigint").alias("pos")
    )
