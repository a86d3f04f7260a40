"""The service report, ranking parameters and saved scores equal plain Python versions."""

import math
import os
from collections import Counter, defaultdict

import pytest

from quire.plans import evaluation, jobs
from tests import brute
from tests.conftest import tables
from tests.test_words import pieces, rows


def test_bm25_tuning(spark):
    d = "sf0.001"
    docs = brute.corpus(rows(d, "corpus_files"))
    counts = brute.counts(docs)
    length, df = Counter(), Counter(t for t, _ in counts)
    for (_, doc), n in counts.items():
        length[doc] += n
    mean = length.total() / len(docs)
    by_term = defaultdict(list)
    for (t, doc), n in counts.items():
        by_term[t].append((doc, n))
    grades = defaultdict(dict)
    for r in evaluation.judgment_consolidation(spark, tables(d)).collect():
        name = r.path.rsplit("/", 1)[-1]
        grades[r.query_text][name] = max(grades[r.query_text].get(name, 0), r.mean_grade)
    gain = lambda rels: sum((2**rel - 1) / math.log2(i + 2) for i, rel in enumerate(rels[:10]))
    got = {(r.k1, r.b): (r.n_queries, r.mean_ndcg, r.tfidf_ndcg) for r in evaluation.bm25_tuning(spark, tables(d)).collect()}
    known = [r.ndcg_at_10 for r in evaluation.ranking_evaluation(spark, tables(d)).collect() if r.ndcg_at_10 is not None]
    assert len(got) == 20
    for (k1, b), (n, ndcg, tfidf) in got.items():
        values = []
        for q, own in grades.items():
            if not (ideal := gain(sorted(own.values(), reverse=True))):
                continue
            scores = defaultdict(float)
            for t in pieces(q):
                for doc, cnt in by_term.get(t, ()):
                    idf = math.log10(1 + len(docs) / df[t])
                    scores[doc] += idf * cnt * (k1 + 1) / (cnt + k1 * (1 - b + b * length[doc] / mean))
            values.append(gain([own.get(doc, 0) for doc, _ in brute.ranked(scores)]) / ideal)
        assert n == len(values) == len(known) and ndcg == pytest.approx(sum(values) / n, abs=1e-9)
        assert tfidf == pytest.approx(sum(known) / n, abs=1e-9)


def test_saved_scores_are_ranked_again(spark, scratch):
    lines = ["b c\t1.5", "a\t1.5", "a\t1.5", "x\ty\t2", "#=é\t1e-3", "no tab", "a\t", "a\tNaN", "a\t1d", "\t7"]
    os.makedirs(f"{scratch}/saved")
    for i in (0, 1):
        with open(f"{scratch}/saved/part-{i}", "w") as out:
            out.write("\n".join(lines[i::2]) + "\n")
    ranked = jobs.rank_saved_scores(spark, f"{scratch}/saved")
    wanted = [(1, "", 7.0), (2, "x\ty", 2.0), (3, "a", 1.5), (4, "a", 1.5), (5, "b c", 1.5), (6, "#=é", 1e-3)]
    assert sorted(map(tuple, ranked.rows.collect())) == wanted and ranked.rejected_count() == 4
