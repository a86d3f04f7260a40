"""The five text-in, text-out programs, end to end.

Each program reads the corpus listing, computes one more step than the previous one,
and writes its result as ordered ``key<TAB>value`` text lines:

    word_count_job      term#####doc<TAB>count
    term_frequency_job  term#####doc<TAB>tf
    tfidf_job           tf lines to an intermediate folder, term#####doc<TAB>tfidf lines
    search_job          tf and tf-idf intermediates, doc<TAB>score lines by document
    rank_job            tf, tf-idf and score intermediates, doc<TAB>score lines by rank

The weighted index is computed once per run and checkpointed to the shared folder, so
every export reads the same materialised rows, and a lost executor costs a re-read of
the checkpoint rather than a re-tokenisation of the corpus. Any failing stage raises,
so no job reports success after a failed stage. An existing output folder stops the
job before it writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import counting, retrieval
from quire.operators.ordering import score_order
from quire.plans.corpus import DEFAULT_QUERY, corpus_files, counts_of, index_of
from quire.session import fresh_dir
from quire.sinks import text as sink
from quire.sources.text_import import Imported, import_text


def _folders(spark: SparkSession, out_dir: str | None, label: str, names: list[str]) -> dict[str, str]:
    root = (out_dir or fresh_dir(spark, label)).rstrip("/")
    folders = {name: f"{root}/{name}" for name in names}
    sink.refuse_existing(spark, list(folders.values()))
    return folders


def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count each term per document and write term#####doc<TAB>count lines.

    Lines are ordered by the bytes of term#####doc. Returns (term, doc_id, cnt).
    """
    folders = _folders(spark, out_dir, "word-count", ["output"])
    counts = counts_of(corpus_files(spark, tables_dir)).checkpoint(eager=True)
    sink.export_pairs(counts, "cnt", folders["output"], by_packed_key=True, importable=False)
    return counts


def term_frequency_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write term#####doc<TAB>tf lines, ordered by the bytes of term#####doc.

    Returns (term, doc_id, tf).
    """
    folders = _folders(spark, out_dir, "term-frequency", ["output"])
    counts = counts_of(corpus_files(spark, tables_dir))
    tf = counting.term_frequency(counts).checkpoint(eager=True)
    sink.export_pairs(tf, "tf", folders["output"], by_packed_key=True, importable=False)
    return tf


def _index_stages(spark: SparkSession, tables_dir: str, folders: dict[str, str], importable: bool = False) -> DataFrame:
    """Build the index once, write the tf and tf-idf text stages, return the index."""
    index = index_of(corpus_files(spark, tables_dir)).checkpoint(eager=True)
    sink.export_pairs(index, "tf", folders["tf"], by_packed_key=True, importable=False)
    sink.export_pairs(index, "tfidf", folders["tfidf"], importable=importable)
    return index


def tfidf_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tf stage to ``tf/`` and the tf-idf index, in a form that can be imported, to ``tfidf/``.

    ``N`` counts every visible base name of the same listing that is tokenized, empty
    documents included. Returns (term, doc_id, tfidf).
    """
    folders = _folders(spark, out_dir, "tfidf", ["tf", "tfidf"])
    return _index_stages(spark, tables_dir, folders, importable=True).select("term", "doc_id", "tfidf")


def search_job(
    spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY, out_dir: str | None = None
) -> DataFrame:
    """Score the documents for query ``q`` and write doc<TAB>score lines by document.

    Also writes the tf and tf-idf stages. An empty query writes an empty result.
    Returns (doc_id, score).
    """
    folders = _folders(spark, out_dir, "search", ["tf", "tfidf", "output"])
    index = _index_stages(spark, tables_dir, folders)
    scores = retrieval.search(retrieval.query_match(index, q)).checkpoint(eager=True)
    sink.export_scores(scores, folders["output"])
    return scores


def rank_job(
    spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY, out_dir: str | None = None
) -> DataFrame:
    """Rank every matching document for ``q`` and write doc<TAB>score lines in rank order.

    Writes the tf, tf-idf and score stages too; the final lines are globally ordered
    across part files. Returns (pos, doc_id, score).
    """
    folders = _folders(spark, out_dir, "rank", ["tf", "tfidf", "scores", "output"])
    index = _index_stages(spark, tables_dir, folders)
    scores = retrieval.search(retrieval.query_match(index, q)).checkpoint(eager=True)
    sink.export_scores(scores, folders["scores"])
    ranked = retrieval.rank(scores)
    sink.export_scores(ranked, folders["output"], order=[F.col("pos")])
    return ranked


def rank_saved_scores(spark: SparkSession, path: str) -> Imported:
    """Rank the doc<TAB>score lines of an earlier search, read from the text files at ``path``.

    Every valid line is ranked, equal ones each: (pos, doc_id, score). Lines without a
    number after their last TAB are returned as ``rejected``.
    """
    saved = import_text(spark, path, "score")
    return Imported(rows=retrieval.rank(saved.rows), rejected=saved.rejected)
