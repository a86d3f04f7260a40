"""Load exported ``term#####doc<TAB>value`` and ``doc<TAB>score`` lines back into typed columns.

Each line is parsed from the right: the value is the text after the last TAB, and the
rest is cut at its last '#####' into term and doc_id. Exported document names never
start with '#' nor hold '#####', so a term may itself hold '#', '#####', TAB, '=' or
outer spaces and still come back intact. Doubles parse back bit for bit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCORE_LINE = r"(?s)\A(.*)\t([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\z"
VALUE_TYPES = {"cnt": "bigint", "tf": "double", "tfidf": "double"}


@dataclass
class Imported:
    """Parsed rows and the lines that did not parse."""

    rows: DataFrame
    rejected: DataFrame

    def rejected_count(self) -> int:
        return self.rejected.count()


def parse_pair_lines(lines: DataFrame, value: str = "tfidf") -> Imported:
    """Parse a ``line`` column into (term, doc_id, <value>); unparsable lines go to ``rejected``."""
    kind = VALUE_TYPES[value]
    text, number, doc_id = F.col("line"), F.substring_index("line", "\t", -1), F.substring_index("key", "#####", -1)
    key = F.when(text.contains("\t"), F.left(text, F.length(text) - F.length(number) - 1))
    keyed = lines.select("line", key.alias("key"), number.try_cast(kind).alias(value))
    parsed = keyed.select(
        "line",
        F.when(F.col("key").contains("#####"), F.left("key", F.length("key") - F.length(doc_id) - 5)).alias("term"),
        doc_id.alias("doc_id"),
        value,
    )
    ok = F.col("term").isNotNull() & F.col(value).isNotNull()
    return Imported(
        rows=parsed.where(ok).select("term", "doc_id", value),
        rejected=parsed.where(~F.coalesce(ok, F.lit(False))).select("line"),
    )


def parse_score_lines(lines: DataFrame) -> Imported:
    """Parse a ``line`` column into (doc_id, score); unparsable lines go to ``rejected``."""
    line = F.col("line")
    parsed = lines.select(
        "line",
        F.regexp_extract(line, SCORE_LINE, 1).alias("doc_id"),
        F.regexp_extract(line, SCORE_LINE, 2).try_cast("double").alias("score"),
    )
    ok = F.col("score").isNotNull()
    return Imported(rows=parsed.where(ok).select("doc_id", "score"), rejected=parsed.where(~ok).select("line"))


def import_text(spark: SparkSession, path: str, value: str = "tfidf") -> Imported:
    """Read an exported folder and parse it; ``value`` is 'cnt', 'tf', 'tfidf' or 'score'."""
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return parse_score_lines(lines) if value == "score" else parse_pair_lines(lines, value)
