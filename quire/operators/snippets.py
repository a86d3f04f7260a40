"""The line that shows best why a document was found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import line_terms
from quire.operators.pruning import query_terms
from quire.operators.retrieval import exact_sum
from quire.sources.listing import file_lines


def best_lines(files: DataFrame, results: DataFrame, idf: DataFrame) -> DataFrame:
    """Add ``best_line`` and ``n_terms`` to search ``results`` (query_text, pos, doc_id).

    A line weighs the sum of ``idf`` (term, idf) over the distinct query terms it holds.
    The heaviest line wins (to 9 decimals), then the one with the fewest characters, then
    the first in binary order. Only files of found documents are read. Lines are weighed
    by number; their text only joins those that are still tied in weight and length.
    """
    numbered = results.withColumn("result", F.monotonically_increasing_id()).checkpoint()
    found = files.join(numbered.select("doc_id").distinct(), "doc_id", "left_semi")
    lines = file_lines(found).select("doc_id", "file_id", "line_no", "line")
    terms = lines.select(
        "doc_id", "file_id", "line_no", F.char_length("line").alias("n_chars"),
        F.explode(F.array_distinct(line_terms(F.col("line")))).alias("term"),
    )
    asked = query_terms(results.select("query_text").distinct()).join(idf, "term").select("query_text", "term", "idf")
    wanted = numbered.join(asked, "query_text").select("result", "doc_id", "term", F.col("idf").alias("w"))
    weighed = terms.join(wanted, ["doc_id", "term"]).groupBy("result", "file_id", "line_no", "n_chars").agg(
        exact_sum().alias("weight"), F.count(F.lit(1)).alias("n_terms")
    )
    order = F.struct((-F.round("weight", 9)).alias("lightness"), "n_chars")
    ordered = weighed.select("result", "file_id", "line_no", "n_terms", order.alias("order")).checkpoint()
    tops = ordered.groupBy("result").agg(F.min("order").alias("order"))
    tied = ordered.join(tops, ["result", "order"]).join(lines.drop("doc_id"), ["file_id", "line_no"])
    best = tied.groupBy("result").agg(F.min(F.struct("line", "n_terms")).alias("best"))
    return numbered.join(best, "result").select(
        *results.columns, F.col("best.line").alias("best_line"), F.col("best.n_terms").alias("n_terms")
    )
