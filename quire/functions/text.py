"""Column expressions that turn raw file bytes into lines, terms and query terms.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation on the executors; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that form words: Unicode letters, decimal digits, nonspacing marks and '_'.
WORD_CHARS = r"\p{L}\p{Nd}\p{Mn}_"
# The only whitespace: space, TAB, LF, VT, FF and CR (a non-breaking space is punctuation).
SPACE_CHARS = r" \t\n\x0B\f\r"


def _term_pattern() -> str:
    """Regex whose successive matches are the terms of one line.

    A line is cut wherever ``whitespace* word-boundary whitespace*`` matches, and empty
    pieces are dropped. Read forwards, that leaves five kinds of piece, tried in order:
    a run of word characters; a whole line without word characters; punctuation before
    the first word (keeps its leading whitespace); punctuation after the last word (keeps
    its trailing whitespace); punctuation between two words (loses its outer whitespace).
    The pattern uses no look-behind, which the JVM evaluates per UTF-16 unit and so gets
    wrong next to letters outside the Basic Multilingual Plane.
    """
    w, s = WORD_CHARS, SPACE_CHARS
    word = f"[{w}]+"
    whole_line = rf"\A[^{w}]+\z"
    leading = rf"\A[^{w}]*[^{w}{s}]"
    trailing = rf"[^{w}{s}][^{w}]*\z"
    between = rf"[^{w}{s}](?:[^{w}]*[^{w}{s}])?"
    return "|".join([word, whole_line, leading, trailing, between])


TERM_PATTERN = _term_pattern()


def base_name(path: Column) -> Column:
    """Text after the last '/' of a path (the whole path when it has none)."""
    return F.substring_index(path, "/", -1)


def is_hidden_name(name: Column) -> Column:
    """True for names starting with '_' or '.', which file readers skip."""
    return name.startswith("_") | name.startswith(".")


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8; each maximal invalid byte sequence becomes one U+FFFD.

    NULL bytes decode to the empty string. A byte-order mark is kept as U+FEFF.
    """
    return F.make_valid_utf8(F.coalesce(content, F.lit(b"")).cast("string"))


def split_lines(text: Column) -> Column:
    """Lines of a text as an array, cut at CRLF, CR or LF.

    A final line end does not open another line and blank lines in between are kept;
    the empty text has no lines (NULL, which ``explode`` turns into no rows). Line ends
    are made LF first: cutting at a single character takes no pattern matching.
    """
    unix = F.replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    pieces = F.split(unix, "\n", -1)
    # The piece after a final line end is empty and no line.
    lines = F.transform(F.array(pieces), lambda p: F.when(F.get(p, F.size(p) - 1) == "", F.slice(p, 1, F.size(p) - 1)).otherwise(p))
    return F.when(F.octet_length(text) > 0, F.get(lines, F.lit(0)))


def line_terms(line: Column) -> Column:
    """Terms of one line, in order, as an array of strings (case and form kept)."""
    return F.regexp_extract_all(line, F.lit(TERM_PATTERN), 0)


def query_term_array(query: Column) -> Column:
    """Terms of a query string: the non-empty pieces between single spaces.

    Only the space character separates; tabs and punctuation stay inside terms, and
    nothing is lowered or normalised. A NULL query has no terms.
    """
    return F.filter(F.split(F.coalesce(query, F.lit("")), " ", -1), lambda t: t != "")


def parse_query(q: str | None) -> dict[str, int]:
    """Terms of a query parameter with their repeat counts, split like ``query_term_array``."""
    counts: dict[str, int] = {}
    for piece in (q or "").split(" "):
        if piece:
            counts[piece] = counts.get(piece, 0) + 1
    return counts
