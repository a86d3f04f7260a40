"""Keyword search and term statistics over large text collections, built on Spark DataFrames.

The package turns a listing of raw files into documents, lines and terms, weighs every
(term, document) pair by tf-idf, stores the weighted index for reuse, and answers keyword
queries with scored and ranked documents. Around that core it offers jobs over the
search-service logs (requests, judgments, file changes), streaming variants, and
similarity, duplicate and approximate-statistics jobs.

Layout:
    functions/  column expressions (UTF-8 repair, line and term splitting, number text)
    sources/    readers of listings, request logs, change feeds and exported text
    sinks/      text exporters
    operators/  DataFrame-to-DataFrame building blocks (counting, weighting, retrieval, ...)
    plans/      complete jobs over a folder of tables, one function per job
    streaming/  Structured Streaming jobs over the same tables
"""

__version__ = "0.1.0"
