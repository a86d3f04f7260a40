"""Near-duplicate files by MinHash locality-sensitive hashing of five-term shingles.

1. Each file's terms in order (all lines) give its shingles: runs of 5 consecutive
   terms, hashed to 64 bits; the file keeps the distinct shingle hashes.
2. Files with the same shingle set are collapsed to one representative first, so a
   large group of copies never produces candidate pairs.
3. Each representative gets 100 MinHash values (20 bands of 5); two representatives
   sharing a band become candidates. A pair with Jaccard 0.9 shares a band with
   probability 1 - (1 - 0.9^5)^20 > 0.999999.
4. Candidates are verified with the exact Jaccard of their shingle sets and kept at
   ``threshold`` (0.8) or above, so no pair below 0.7 is reported.
5. Representative pairs expand back to file pairs; files within one representative
   have Jaccard 1.
All hashing and set arithmetic are built-in array expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import line_terms, split_lines

SHINGLE = 5
BANDS = 20
ROWS = 5


def file_shingles(texts: DataFrame) -> DataFrame:
    """(file_id, path, shingles ARRAY<BIGINT>) for files with at least ``SHINGLE`` terms."""
    terms = F.flatten(F.transform(F.coalesce(split_lines(F.col("text")), F.array().cast("array<string>")), line_terms))
    with_terms = texts.select("file_id", "path", terms.alias("_terms")).where(F.size("_terms") >= SHINGLE)
    starts = F.sequence(F.lit(1), F.size("_terms") - (SHINGLE - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(F.col("_terms"), i, SHINGLE)))
    return with_terms.select("file_id", "path", F.array_sort(F.array_distinct(hashes)).alias("shingles"))


def _seeded_hash(seed: int):
    """One MinHash function: a one-argument lambda (a second argument would be the index)."""
    return lambda x: F.xxhash64(x, F.lit(seed))


def near_duplicate_pairs(shingled: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(path_a, path_b, est_jaccard) for file pairs whose shingle sets are nearly equal."""
    keyed = shingled.select("path", "shingles", F.xxhash64("shingles").alias("set_id"))
    sets = keyed.groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    signature = F.array(*[F.array_min(F.transform("shingles", _seeded_hash(seed))) for seed in range(BANDS * ROWS)])
    signed = sets.select("set_id", signature.alias("_sig"))
    bands = signed.select(
        "set_id",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(F.slice("_sig", b * ROWS + 1, ROWS)))
        ).alias("band", "bucket"),
    )
    a, b = bands.alias("a"), bands.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .where(F.col("a.set_id") < F.col("b.set_id"))
        .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b"))
        .distinct()
    )
    sa, sb = sets.alias("sa"), sets.alias("sb")
    scored = (
        candidates.join(sa, F.col("set_a") == F.col("sa.set_id"))
        .join(sb, F.col("set_b") == F.col("sb.set_id"))
        .select(
            "set_a",
            "set_b",
            (
                F.size(F.array_intersect("sa.shingles", "sb.shingles"))
                / F.size(F.array_union("sa.shingles", "sb.shingles"))
            ).alias("est_jaccard"),
        )
        .where(F.col("est_jaccard") >= threshold)
    )
    members = keyed.select("set_id", "path")
    ma, mb = members.alias("ma"), members.alias("mb")
    across = (
        scored.join(ma, F.col("set_a") == F.col("ma.set_id"))
        .join(mb, F.col("set_b") == F.col("mb.set_id"))
        .select(F.col("ma.path").alias("p1"), F.col("mb.path").alias("p2"), "est_jaccard")
    )
    within = (
        ma.join(mb, (F.col("ma.set_id") == F.col("mb.set_id")) & (F.col("ma.path") < F.col("mb.path")))
        .select(F.col("ma.path").alias("p1"), F.col("mb.path").alias("p2"), F.lit(1.0).alias("est_jaccard"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("p1", "p2").alias("path_a"), F.greatest("p1", "p2").alias("path_b"), "est_jaccard"
    )
