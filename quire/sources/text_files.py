"""Folders of text files as a corpus, without a listing table.

The files below the folders take the form of a listing, so documents, lines and terms are
those of any other corpus: files with equal base names form one document, and bytes decode
in the same way, byte-order marks included. A file is read by one task and may hold up to
2 GB.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import base_name, is_hidden_name


def _files(spark: SparkSession, folders: tuple[str, ...]) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(folders))


def folder_listing(spark: SparkSession, *folders: str) -> DataFrame:
    """The files below one or more ``folders`` that hold anything, in listing form.

    ``file_id`` is a hash of the path.
    """
    files = _files(spark, folders)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.lit(None).cast("bigint").alias("collection_id"),
        "path",
        F.lit(False).alias("is_dir"),
        "length",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def folder_documents(spark: SparkSession, *folders: str) -> DataFrame:
    """The visible files below the folders, empty ones included: (path, doc_id).

    Scans skip empty files, which are documents too. So they come from the list of files
    that Spark's driver makes for the scan.
    """
    paths = _files(spark, folders).inputFiles()
    files = spark.createDataFrame([(unquote(p),) for p in paths], "path STRING")
    return files.withColumn("doc_id", base_name(F.col("path"))).where(~is_hidden_name(F.col("doc_id")))
