import pytest
from pyspark.sql import functions as F
from quire.functions.text import decode_utf8, line_terms, parse_query, query_term_array, split_lines

TOKEN_CASES = [
    ("Hello, world!", ["Hello", ",", "world", "!"]),
    ("Data data DATA", ["Data", "data", "DATA"]),
    ("don't re-run", ["don", "'", "t", "re", "-", "run"]),
    ("3.14 foo_bar", ["3", ".", "14", "foo_bar"]),
    ('a, "b"', ["a", ', "', "b", '"']),
    ("  lead", ["lead"]),
    ('  "quoted', ['  "', "quoted"]),
    ("end  ", ["end"]),
    ("end.  ", ["end", ".  "]),
    ("   ", ["   "]),
    ("", []),
    ("---", ["---"]),
    ("a\tb", ["a", "b"]),
    ("a,\t;b", ["a", ",\t;", "b"]),
    ("x.#y #z", ["x", ".#", "y", "#", "z"]),
    ("k=v", ["k", "=", "v"]),
    ("café Straße", ["café", "Straße"]),
    ("éa", ["éa"]),
    ("中文 文本", ["中文", "文本"]),
    ("a b", ["a", " ", "b"]),
    ("\U0001F600x\U00010400y", ["\U0001F600", "x\U00010400y"]),
    (" . x . ", [" .", "x", ". "]),
    ("﻿Hello", ["﻿", "Hello"]),
]


def test_line_terms_follow_word_boundaries(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(TOKEN_CASES)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", line_terms(F.col("line")).alias("t")).collect()}
    for i, (line, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, line


def test_brute_tokenizer_agrees_on_cases():
    from tests.brute import terms_of_line

    for line, expected in TOKEN_CASES:
        assert terms_of_line(line) == expected, line


LINE_CASES = [
    (b"", None),
    (b"\n", [""]),
    (b"a\nb\n", ["a", "b"]),
    (b"a\n\nb", ["a", "", "b"]),
    (b"a\r\nb\rc\nd", ["a", "b", "c", "d"]),
    (b"a\r\r\n", ["a", ""]),
    (b"one", ["one"]),
]


def test_split_lines(spark):
    df = spark.createDataFrame([(i, bytearray(b)) for i, (b, _) in enumerate(LINE_CASES)], "i int, b binary")
    got = {r.i: r.l for r in df.select("i", split_lines(decode_utf8(F.col("b"))).alias("l")).collect()}
    for i, (_, expected) in enumerate(LINE_CASES):
        assert got[i] == expected


def test_lines_are_cut_without_patterns(spark):
    plan = spark.range(1).select(split_lines(F.lit("a").cast("string"))).select("*")._jdf.queryExecution().analyzed().toString()
    assert "regexp" not in plan and "\\r\\n|" not in plan and "\r\n|" not in plan


def test_decode_replaces_each_maximal_invalid_sequence(spark):
    cases = [b"caf\xe9 ok", b"\xf0\x9f\x98", b"\xe2\x82x", b"\xed\xa0\x80", b"\xef\xbb\xbfabc", None]
    df = spark.createDataFrame([(i, bytearray(b) if b is not None else None) for i, b in enumerate(cases)], "i int, b binary")
    got = {r.i: r.t for r in df.select("i", decode_utf8(F.col("b")).alias("t")).collect()}
    for i, b in enumerate(cases):
        assert got[i] == (b or b"").decode("utf-8", errors="replace")


def test_query_terms_split_on_spaces_only(spark):
    assert parse_query("a  b a\t ,") == {"a": 1, "b": 1, "a\t": 1, ",": 1}
    assert parse_query("") == {} and parse_query(None) == {}
    got = spark.createDataFrame([("a  b a\t ,",), (None,)], "q string").select(query_term_array(F.col("q")).alias("t")).collect()
    assert got[0].t == ["a", "b", "a\t", ","] and got[1].t == []
