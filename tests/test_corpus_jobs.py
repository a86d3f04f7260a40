"""Corpus-derived jobs against plain-Python versions on the small and the dirty tables."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from quire.plans import  corpus, evaluation, reports, requests
from tests import brute
from tests.brute import skey
from tests.conftest import tables

SCALES = ["sf0.001", "odd"]


def listing(scale):
    return brute.read_listing(f"{tables(scale)}/corpus_files.parquet")


def table(scale, name):
    return pq.read_table(f"{tables(scale)}/{name}.parquet").to_pylist()


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_term_reports(spark, scale):
    d = tables(scale)
    docs = brute.corpus(listing(scale))
    counts = brute.counts(docs)
    weights = brute.tfidf(docs)
    df, total = Counter(), Counter()
    for (t, _), c in counts.items():
        df[t] += 1
        total[t] += c
    got = {r.term: (r.total_cnt, r.df) for r in corpus.vocabulary(spark, d).collect()}
    assert got == {t: (total[t], df[t]) for t in df}
    idf = {r.term: r.idf for r in corpus.inverse_document_frequency(spark, d).collect()}
    assert all(close(idf[t], math.log10(1 + len(docs) / df[t])) for t in df)
    skew = [tuple(r)[:3] for r in reports.term_skew_report(spark, d).collect()]
    expected = sorted(df, key=lambda t: (-df[t], -total[t], skey(t)))[:100]
    assert sorted(skew) == sorted((t, df[t], total[t]) for t in expected)
    hist = {r.bucket: (r.n_terms, r.n_postings) for r in reports.posting_length_histogram(spark, d).collect()}
    want = defaultdict(lambda: [0, 0])
    for t, n in df.items():
        want[n.bit_length() - 1][0] += 1
        want[n.bit_length() - 1][1] += n
    assert hist == {b: tuple(v) for b, v in want.items()}
    per_doc = defaultdict(list)
    for (t, doc), w in weights.items():
        per_doc[doc].append((t, w))
    top = defaultdict(list)
    for r in reports.top_terms_per_doc(spark, d).collect():
        top[r.doc_id].append((r.pos, r.term))
    for doc, items in per_doc.items():
        best = sorted(items, key=lambda tw: (-round(tw[1], 9), skey(tw[0])))[:10]
        assert sorted(top[doc]) == [(i + 1, t) for i, (t, _) in enumerate(best)]


@pytest.mark.parametrize("scale", SCALES)
def test_corpus_stats_and_lengths(spark, scale):
    d = tables(scale)
    rows = listing(scale)
    docs = brute.corpus(rows)
    counts = brute.counts(docs)
    files = list(brute.visible(rows))
    stats = corpus.corpus_size(spark, d).first().n_docs, reports.corpus_stats(spark, d).first()
    with_terms = {doc for _, doc in counts}
    assert tuple(stats[1]) == (
        len(docs), len(files), sum(counts.values()), len({t for t, _ in counts}), len(counts), len(docs) - len(with_terms)
    )
    lengths = {r.doc_id: tuple(r)[1:] for r in reports.doc_length(spark, d).collect()}
    for doc, lines in docs.items():
        own = [row for name, row in files if name == doc]
        terms = [t for line in lines for t in brute.terms_of_line(line)]
        assert lengths[doc] == (len(own), sum(len(r["content"] or b"") for r in own), len(lines), len(terms), len(set(terms)))


@pytest.mark.parametrize("scale", SCALES)
def test_undecodable_files(spark, scale):
    want = {}
    for _, row in brute.visible(listing(scale)):
        if row["content"] is not None:
            faults = brute.utf8_faults(row["content"])
            if faults:
                want[row["file_id"]] = (row["path"], len(faults), faults[0])
    got = {r.file_id: (r.path, r.n_bad, r.first_bad_offset) for r in reports.undecodable_files(spark, tables(scale)).collect()}
    assert got == want


def scoped_weights(scale):
    rows = listing(scale)
    known = {r["collection_id"] for r in table(scale, "collections")}
    scopes = {None: brute.tfidf(brute.corpus(rows))}
    for c in known:
        scopes[c] = brute.tfidf(brute.corpus_of(rows, lambda row, c=c: row["collection_id"] == c))
    return scopes


@pytest.mark.parametrize("scale", SCALES)
def test_ranking_evaluation(spark, scale):
    weights = scoped_weights(scale)[None]
    latest = {}
    for r in table(scale, "relevance_judgments"):
        if r["grade"] is None:
            continue
        key = (r["query_text"], r["path"], r["judge_id"])
        if key not in latest or (r["judged_at"], r["judgment_id"]) > latest[key][0]:
            latest[key] = ((r["judged_at"], r["judgment_id"]), r["grade"])
    grades = defaultdict(list)
    for (q, p, _), (_, g) in latest.items():
        grades[(q, p)].append(g)
    rel = defaultdict(dict)
    for (q, p), gs in grades.items():
        name = p.rsplit("/", 1)[-1]
        rel[q][name] = max(rel[q].get(name, 0.0), sum(gs) / len(gs))
    got = {r.query_text: tuple(r)[1:] for r in evaluation.ranking_evaluation(spark, tables(scale)).collect()}
    assert set(got) == set(rel)
    for q, rels in rel.items():
        scores = brute.search(weights, q)
        top = brute.ranked(scores)[:10]
        dcg = sum((2 ** rels.get(doc, 0.0) - 1) / math.log2(i + 2) for i, (doc, _) in enumerate(top))
        ideal = sorted(rels.values(), reverse=True)[:10]
        idcg = sum((2 ** g - 1) / math.log2(i + 2) for i, g in enumerate(ideal))
        ndcg = dcg / idcg if idcg > 0 else None
        prec = sum(1 for doc, _ in top if rels.get(doc, 0.0) >= 2) / 10
        g_ndcg, g_prec, g_n = got[q]
        assert (g_ndcg is None) == (ndcg is None) and (ndcg is None or close(g_ndcg, ndcg))
        assert close(g_prec, prec) and g_n == len(scores)


@pytest.mark.parametrize("scale", SCALES)
def test_query_term_coverage(spark, scale):
    docs = brute.corpus(listing(scale))
    df = Counter(t for t, _ in brute.counts(docs))
    asked = Counter()
    for rid, r in {r["request_id"]: r for r in table(scale, "search_requests")}.items():
        for t in {p for p in (r["query_text"] or "").split(" ") if p}:
            asked[t] += 1
    got = {r.term: (r.n_requests, r.df) for r in requests.query_term_coverage(spark, tables(scale)).collect()}
    assert got == {t: (n, df.get(t, 0)) for t, n in asked.items()}
