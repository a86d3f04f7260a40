"""Secret scan: known credential formats, and strings too random to be words.

Long unbroken strings are scanned with a sliding window. Its Shannon entropy is kept up
to date from the counts of the character that enters and the one that leaves; hex
digits and the wider base64 alphabet have their own limits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_VALUE = 6

CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
ALPHABET = "0123456789abcdefABCDEFGHIJKLMNOPQRSTUVWXYZghijklmnopqrstuvwxyz+/_-"
WINDOW = 20
#: Places in ``ALPHABET``, from 1, up to which characters are hex digits. Dashes, at its
#: end, go with either class.
HEX_DIGITS = 22
#: Bits per character from which a window counts as random, by the class of its characters.
HEX_BITS, BASE64_BITS = 3.0, 3.7
#: Words, paths and identifiers without digits but for a number at the end. Every part
#: has one case or is CamelCase, which random letters hardly ever are. What holds for a
#: string also holds for each stretch of it.
WORDS = (
    r"^(?:[A-Z]+|[A-Z]?[a-z]*)(?:[A-Z][a-z]{2,}|(?:A[mnst]|B[ey]|Do|Go|He|I[dfnost]|M[ey]|No|O[fnr]|So|To|U[ps]|We)(?![a-z])|[+/_-](?:[A-Z]+(?![a-z])|[A-Z]?[a-z]+)?)*"
    r"(?:[A-Z][a-z]?)?[0-9+/_-]*$"
)
#: Random stretches that are not secrets: words, plain numbers, and placeholder keys,
#: which hold EXAMPLE in the key itself and not in a folder before it.
ALLOWED = (WORDS, r"(?i)[a-z0-9]{6}example(?![a-z]*[+/_-])|placeholder(?![a-z]*[+/_-])|x{4}|0{6}")

KINDS = ("assign", "access", "hex", "entropy")


def match_spans(text: Column, pattern: str, rank: int, keep_value: int = 0) -> Column:
    """Spans (start, rank, end) of a pattern's matches, in code points.

    Places follow from the lengths of the matches and of the pieces between them.
    With ``keep_value``, only matches whose second group has that many characters stay.
    """
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, 0)
    values = F.regexp_extract_all(text, regex, 2) if keep_value else found
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.coalesce(F.length(step["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        keep = F.coalesce(F.length(step["value"]) >= keep_value, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.regexp_like(text, regex), spans).otherwise(none)


def random_spans(value: Column) -> Column:
    """Stretches (start, end) of a string whose windows are all too random for their class."""
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    none = F.array().cast("array<struct<start:int,end:int>>")
    first = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("wide"), none.alias("spans")
    )

    def moved(state: Column, code: Column, by: int) -> Column:
        """Counts, sum of c * log2(c) and number beyond hex after one character enters or leaves."""
        old = F.get(state["counts"], code)
        counts = F.transform(state["counts"], lambda c, k: F.when(k == code, c + by).otherwise(c))
        return F.struct(
            counts.alias("counts"),
            (state["sum"] + F.get(weight, old + by) - F.get(weight, old)).alias("sum"),
            (state["wide"] + F.when((code > HEX_DIGITS) & (code < len(ALPHABET)), by).otherwise(0)).alias("wide"),
            state["spans"].alias("spans"),
        )

    def code_at(i: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substr(value, i, F.lit(1)))

    def leave(state: Column, i: Column) -> Column:
        return F.when(i > WINDOW, moved(state, code_at(i - WINDOW), -1)).otherwise(state)

    def note(state: Column, i: Column) -> Column:
        """Add the window that ends at ``i`` if it is random, joined to the last one it touches."""
        bits = math.log2(WINDOW) - state["sum"] / WINDOW
        limit = F.when(state["wide"] == 0, HEX_BITS).otherwise(BASE64_BITS)
        last = F.element_at(state["spans"], -1)
        joined = (F.size(state["spans"]) > 0) & (F.coalesce(last["end"], F.lit(-1)) >= i - WINDOW)
        span = F.struct(F.when(joined, last["start"]).otherwise(i - WINDOW).alias("start"), i.alias("end"))
        before = F.when(joined, F.slice(state["spans"], 1, F.size(state["spans"]) - 1)).otherwise(state["spans"])
        spans = F.when((i >= WINDOW) & (bits >= limit), F.concat(before, F.array(span))).otherwise(state["spans"])
        return F.struct(state["counts"].alias("counts"), state["sum"].alias("sum"), state["wide"].alias("wide"), spans.alias("spans"))

    # Each character takes three steps, so that no step's state is written out twice.
    steps = F.sequence(F.lit(0), 3 * F.length(value) - 1)

    def step(state: Column, s: Column) -> Column:
        i = F.floor(s / 3).cast("int") + 1
        return (
            F.when(s % 3 == 0, leave(state, i)).when(s % 3 == 1, moved(state, code_at(i), 1)).otherwise(note(state, i))
        )

    return F.aggregate(steps, first, step, lambda state: state["spans"])


def scan_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Spans of likely secrets in each text of ``docs`` (``doc_id``, ``text``).

    Kinds: ``assign`` (a credential name with a value), ``access`` (an access key id),
    ``hex`` (a long hex string), and ``entropy`` (a stretch too random for its character
    class, unless the stretch matches a pattern of ``allowed``). Spans of different kinds
    may overlap. Null texts count as empty and have no spans; repeated rows each get one.

    Returns ``doc_id`` and ``spans``: an array of (start, rank, end), ordered by start
    and kind, in code points with the end excluded; ``rank`` is the place in ``KINDS``.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    candidates = match_spans(F.col("text"), CANDIDATE, 3)
    found = texts.select(
        "doc_id",
        "text",
        F.concat(
            match_spans(F.col("text"), ASSIGN, 0, MIN_VALUE),
            match_spans(F.col("text"), ACCESS, 1),
            match_spans(F.col("text"), HEX, 2),
        ).alias("known"),
        F.transform(
            candidates,
            lambda c: F.struct(c["start"].alias("start"), F.substr(F.col("text"), c["start"] + 1, c["end"] - c["start"]).alias("value")),
        ).alias("candidates"),
    )

    def harmless(value: Column) -> Column:
        return reduce(Column.__or__, [F.regexp_like(value, F.lit(p)) for p in allowed], F.lit(False))

    def stretches(c: Column) -> Column:
        kept = F.filter(random_spans(c["value"]), lambda s: ~harmless(F.substr(c["value"], s["start"] + 1, s["end"] - s["start"])))
        return F.transform(
            kept,
            lambda s: F.struct((c["start"] + s["start"]).alias("start"), F.lit(3).alias("rank"), (c["start"] + s["end"]).alias("end")),
        )

    # Strings of words need no entropy: none of their stretches would stay.
    suspicious = F.filter("candidates", lambda c: ~F.regexp_like(c["value"], F.lit(WORDS))) if WORDS in allowed else F.col("candidates")
    random = F.flatten(F.transform(suspicious, stretches))
    return found.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
