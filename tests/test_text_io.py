"""Text exports: line format and order, refusals, and import undoing export."""

from pathlib import Path

import pytest
from quire.sources.listing import visible_files
from quire.sources.tables import SCHEMAS
from quire.plans import corpus, jobs
from quire.sources.text_import import import_text, parse_pair_lines
from tests.conftest import tables


def part_lines(spark, path):
    files = sorted(r.path for r in spark.read.format("binaryFile").load(path).select("path").collect())
    lines = []
    for f in files:
        lines += [r.value for r in spark.read.text(f).collect()]
    return lines


def test_import_handles_awkward_terms_and_rejects_bad_lines(spark):
    # Terms and names made up for the test: separators inside terms, a bad value, no key.
    lines = ["#####x#####d1\t1.5", "a\tb#####d2\t0.25", " sp #####d3\t2.0", "k=v#####d4\tnot-a-number", "no key\t1.0"]
    parsed = parse_pair_lines(spark.createDataFrame([(x,) for x in lines], "line string"), "tfidf")
    rows = sorted(tuple(r) for r in parsed.rows.collect())
    assert rows == [(" sp ", "d3", 2.0), ("#####x", "d1", 1.5), ("a\tb", "d2", 0.25)]
    assert parsed.rejected_count() == 2


def test_import_reads_lines_without_pattern_matching(spark):
    parsed = parse_pair_lines(spark.createDataFrame([("a#####d\t1.0",)], "line string"), "tfidf")
    plan = parsed.rows._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "rlike" not in plan and "regexp" not in plan


def test_rank_job_writes_lines_in_rank_order(spark, scratch):
    d = tables("sf0.001")
    ranked = jobs.rank_job(spark, d, corpus.DEFAULT_QUERY, scratch).orderBy("pos").collect()
    lines = part_lines(spark, f"{scratch}/output")
    assert [ln.split("\t")[0] for ln in lines] == [r.doc_id for r in ranked]
    assert [float(ln.split("\t")[1]) for ln in lines] == [r.score for r in ranked]
    assert part_lines(spark, f"{scratch}/scores") == sorted(part_lines(spark, f"{scratch}/scores"), key=str.encode)
    imported = import_text(spark, f"{scratch}/output", "score")
    assert imported.rejected_count() == 0
    assert {tuple(r) for r in imported.rows.collect()} == {(r.doc_id, r.score) for r in ranked}


def test_folder_of_files_is_indexed_like_its_listing(spark, scratch):
    # Names and contents made up for the test; one file holds an invalid byte.
    files = {
        "a b+c%20=d.txt": b"pilot boat\r\nharbor\rpilot", "sub/plain.txt": b"pilot \xff boat\n\n", "plain.txt": b"more boat",
        "empty.txt": b"", "_hidden.txt": b"pilot", "_k=v.txt": b"pilot", ".dot": b"pilot", "x=1/\u00e9.txt": "p\u00e9ril boat".encode(),
    }
    for name, content in files.items():
        path = Path(scratch, "files", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    rows = [(i, None, f"/data/{n}", False, len(c), None, c) for i, (n, c) in enumerate(files.items())]
    listing = spark.createDataFrame(rows, SCHEMAS["corpus_files"])
    wanted = {tuple(r) for r in corpus.index_of(visible_files(listing)).collect()}
    found = [tuple(r) for r in corpus.folder_index(spark, f"{scratch}/files").collect()]
    assert set(found) == wanted and len(found) == len(wanted)
    assert {r[1] for r in found} == {"a b+c%20=d.txt", "plain.txt", "\u00e9.txt"}
