"""Jobs that build the search index of a corpus and query it.

The corpus is the ``corpus_files`` listing: documents are the distinct base names of
visible files, read as UTF-8 text, cut into lines and terms, counted and weighted by
tf-idf. Each job is a lazy plan over the listing; Spark plans and runs it when the
result is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import counting, retrieval
from quire.sources import listing as listing_src
from quire.sources.tables import read_table
from quire.sources.text_files import folder_documents, folder_listing

# Query used when a job is run without one: a rare term, a common one and one in between.
DEFAULT_QUERY = "quesuldim Roum of irdak"


def corpus_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw file listing, read with its declared schema."""
    return read_table(spark, tables_dir, "corpus_files")


def corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible files of the listing, tagged with their document name ``doc_id``."""
    return listing_src.visible_files(corpus_listing(spark, tables_dir))


def counts_of(files: DataFrame, joined: bool = False) -> DataFrame:
    """(term, doc_id, cnt) of a set of visible files; ``joined`` as in ``file_texts``."""
    return counting.doc_word_count(counting.tokenize(listing_src.corpus_lines(files, joined)))


def index_of(files: DataFrame) -> DataFrame:
    """The weighted index (term, doc_id, cnt, tf, df, tfidf) of a set of visible files."""
    n_docs = listing_src.corpus_size(files).scalar()
    return counting.weigh(counts_of(files), n_docs)


def corpus_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted index of the whole corpus."""
    return index_of(corpus_files(spark, tables_dir))


def folder_index(spark: SparkSession, *folders: str) -> DataFrame:
    """The weighted index of the text files below one or more folders, as of one corpus.

    Hidden files are skipped, and documents are counted from the same set of files.
    """
    n_docs = listing_src.corpus_size(folder_documents(spark, *folders)).scalar()
    return counting.weigh(counts_of(listing_src.visible_files(folder_listing(spark, *folders))), n_docs)


def corpus_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and their text lines: one (doc_id, line) row per line occurrence."""
    return listing_src.corpus_lines(corpus_files(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term occurrence of the corpus: (doc_id, term)."""
    return counting.tokenize(corpus_scan(spark, tables_dir))


def doc_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each term in each document: (term, doc_id, cnt)."""
    return counts_of(corpus_files(spark, tables_dir))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-scaled term frequencies: (term, doc_id, tf)."""
    return counting.term_frequency(doc_word_count(spark, tables_dir))


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents, empty ones included: one row (n_docs)."""
    return listing_src.corpus_size(corpus_files(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents holding each term: (term, df)."""
    return counting.document_frequency(doc_word_count(spark, tables_dir))


def inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed idf of every term: (term, df, idf)."""
    files = corpus_files(spark, tables_dir)
    frequencies = counting.document_frequency(counts_of(files))
    return counting.inverse_document_frequency(frequencies, listing_src.corpus_size(files).scalar())


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search index: (term, doc_id, tfidf) for every term and document pair."""
    return corpus_index(spark, tables_dir).select("term", "doc_id", "tfidf")


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One posting list of (doc_id, tf) per term, sorted by doc_id."""
    return counting.inverted_index(term_frequency(spark, tables_dir))


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct term with its total count and document frequency."""
    return counting.vocabulary(doc_word_count(spark, tables_dir))


def query_match(spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """Index postings of the query's terms with the query repeat count."""
    return retrieval.query_match(corpus_index(spark, tables_dir), q)


def search(spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """Score of every document matching at least one query term: (doc_id, score)."""
    return retrieval.search(query_match(spark, tables_dir, q))


def rank(spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """All search results in rank order: (pos, doc_id, score)."""
    return retrieval.rank(search(spark, tables_dir, q))


def top_k_search(spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    """The k best documents for one query: (pos, doc_id, score)."""
    return retrieval.top_k(search(spark, tables_dir, q), k)
