"""Committed snapshots: write a set of tables so readers see all of them or none.

Layout under a root folder:

    <root>/snapshot-<id>/<table>   one Parquet folder per table of the snapshot
    <root>/commits                 one row per finished snapshot

The commit row is appended only after every table of the snapshot is completely
written. A run that stops half way leaves an uncommitted snapshot that readers never
see; a rerun commits a new one. Readers always take the newest committed snapshot, so a
rerun never shows partial or doubled rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS_SCHEMA = "snapshot STRING, committed_at TIMESTAMP, tables STRING"


def save_snapshot(root: str, tables: dict[str, DataFrame], cluster: dict[str, list[Column]] | None = None) -> str:
    """Write ``tables`` as a new snapshot under ``root`` and commit it; returns its folder.

    ``cluster`` names, per table, the columns to range-partition and sort by, so a
    filter on them skips whole files and row groups when the table is read back.
    """
    if not tables:
        raise ValueError("a snapshot needs at least one table")
    root = root.rstrip("/")
    snapshot = f"snapshot-{uuid.uuid4().hex}"
    location = f"{root}/{snapshot}"
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        keys = (cluster or {}).get(name)
        out = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
        out.write.mode("errorifexists").parquet(f"{location}/{name}")
    commit = spark.createDataFrame([(snapshot, ",".join(tables))], "snapshot STRING, tables STRING")
    commit.select("snapshot", F.current_timestamp().alias("committed_at"), "tables").coalesce(1).write.mode(
        "append"
    ).parquet(f"{root}/commits")
    return location


def latest_snapshot(spark: SparkSession, root: str) -> str:
    """Folder of the newest committed snapshot under ``root``."""
    root = root.rstrip("/")
    commits = spark.read.schema(COMMITS_SCHEMA).parquet(f"{root}/commits")
    latest = commits.orderBy(F.col("committed_at").desc(), F.col("snapshot").desc()).first()
    if latest is None:
        raise FileNotFoundError(f"nothing committed under {root}")
    return f"{root}/{latest.snapshot}"


def load_snapshot_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """One table of the newest committed snapshot under ``root``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{latest_snapshot(spark, root)}/{name}")
