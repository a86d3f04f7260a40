"""Where jobs put the files they write when the caller names no folder.

On a cluster that is the shared folder named by ``spark.checkpoint.dir``; a job never
falls back to a machine-local temporary folder, because other executors could not
read it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    folder = conf_dir or ctx_dir
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if not ctx_dir:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (resolving it lists the folder; nothing is read)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("text").load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return False
        raise
    return True
