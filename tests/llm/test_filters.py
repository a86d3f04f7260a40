"""Benchmark words, secrets, URL rules, source mixing and the pipeline."""

import re
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from quire.llm.decontaminate import drop_contaminated, find_benchmark_words
from quire.llm.mixing import draw_mix, fill_budget, knapsack, mix_sources
from quire.llm.secrets import KINDS, scan_secrets
from quire.llm.url_filter import filter_urls
from tests.llm.rows import empty_documents, odd_documents, prose, words


def test_benchmark_words(spark):
    long, short = prose(31, 40), "Two Words"
    items = [(1, long), (2, short), (10, prose(32, 9)), (3, None), (4, " ?! "), (5, long), (None, "null id item")]
    within = prose(33, 20) + " " + " ".join(long.upper().split()[5:18]) + ", " + prose(34, 3)
    docs, rows = odd_documents(spark, [long, within, "so two, words!", " ".join(long.split()[:9]), "a null ID item", "two words " * 30])
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])] |= {str(item)} if item is not None else set()
    wanted = Counter()
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        wanted[doc_id, len(w), len(hit), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    got = find_benchmark_words(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == wanted
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(n for k, n in wanted.items() if not k[2])
    assert find_benchmark_words(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert find_benchmark_words(empty_documents(spark), benchmark).count() == 0


def test_secrets(spark):
    # Made-up credentials for the test.
    key = "qZ7vK2mX9pL4tR8wN3bY6cF1"
    texts = [
        f'password = "hunter22" é token:abc secret=token:abcdef {key}', "AKIA" + "Q7" * 9 + " AKIA12 " + "0123456789abcdef" * 2,
        "API_KEY: 'zz.zz/zz' passwd=short", f"\U0001f600 {key}{key} internationalizationandlocalization",
        "see https://host.example/a/very/long/path/without/digits", "aaaaaaaaaaaaaaaaaaaaaaaa1b", f"{key}EXAMPLE",
    ]
    docs, rows = odd_documents(spark, texts)
    assign = r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    wanted = Counter()
    for doc_id, text in rows:
        spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        wanted[doc_id, tuple(sorted(spans))] += 1
    found = scan_secrets(docs).collect()
    assert Counter((r.doc_id, tuple(tuple(s) for s in r.spans if s.rank < 3)) for r in found) == wanted
    random = {r.doc_id: [tuple(s) for s in r.spans if KINDS[s.rank] == "entropy"] for r in found if r.doc_id and r.doc_id > 6}
    assert random[7][0][2] == texts[0].index(key) + len(key) and len(random[7]) == 1
    assert random[10] == [(2, 3, 2 + 2 * len(key))]
    assert not random[9] and not random[11] and not random[12] and not random[13]
    assert scan_secrets(empty_documents(spark)).count() == 0


def random_stretches(spark, texts):
    found = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")).collect()
    return {r.doc_id: [r_text[s.start : s.end] for s in r.spans if KINDS[s.rank] == "entropy"] for r in found for r_text in [texts[r.doc_id]]}


def test_hex_keys_with_a_prefix_or_dashes(spark):
    # Made-up keys for the test.
    digits = "7C1E9A04D2B85F3607CE4A91BD28F563"
    parts = [digits[:8], digits[8:12], digits[12:16], digits[16:20], digits[20:]]
    found = random_stretches(spark, [digits, f"KEY-{digits}", "-".join(parts), "build-20240102-103045-998"])
    assert found[0] == [digits] and found[1][0].endswith(digits) and found[2] == ["-".join(parts)] and not found[3]


def test_keys_without_digits_or_in_an_example_folder(spark):
    # Made-up keys for the test.
    letters, key = "qZvKmXpLtRwNbYcFgHjD", "qZ7vK2mX9pL4tR8wN3bY6cF1"
    texts = [letters, f"{letters}42", f"examples/{key}", "AbstractSingletonProxyFactoryBean2", "docs/ReadMe/numberOfItemsInStock", f"{key}EXAMPLEKEY"]
    found = random_stretches(spark, texts)
    assert found[0] == [letters] and found[1][0].startswith(letters) and found[2][0].endswith(key)
    assert not found[3] and not found[4] and not found[5]


def test_url_rules_and_aliases(spark):
    rules = [("block", "bad.com", "/"), ("allow", "bad.com", "/ok/"), ("block", "com", "/x")]
    canonical = '<head><link rel="canonical" href="{}"></head>'
    pages = [
        (1, "http://A.Bad.com/1?q#f", None), (2, "http://bad.com/ok/1", ""), (3, "https://mirror.net/1", canonical.format("http://bad.com/1")),
        (4, "https://copy.net/1", "<meta http-equiv=refresh content='0; url=https://mirror.net/1/'>"), (5, "http://c.com/xyz", ""),
        (6, None, None), (7, "no address", ""), (8, "http://notbad.com", ""), (9, "http://good.net/a", canonical.format("http://bad.com/ok/2")),
        (10, "http://good.net/b", canonical.format("/a")), (10, "http://good.net/b", canonical.format("/a")),
    ]
    found = filter_urls(spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING"), rules).collect()
    assert len(found) == len(pages)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert got == {
        1: ("a.bad.com", "/1", "bad.com/", "block"), 2: ("bad.com", "/ok/1", "bad.com/ok/", "allow"),
        3: ("mirror.net", "/1", None, "block"), 4: ("copy.net", "/1", None, "block"), 5: ("c.com", "/xyz", "com/x", "block"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("notbad.com", "", None, "allow"),
        9: ("good.net", "/a", None, "allow"), 10: ("good.net", "/b", None, "allow"),
    }


def test_aliases_by_relative_links_and_queries(spark):
    rules = [("block", "bad.com", "/")]
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://shop.net/item?id=1", link.format("//bad.com/1")), (2, "http://shop.net/item?id=2", ""),
        (3, "http://shop.net/list/a/b.html", link.format("../../item?id=1&amp;x=")), (4, "http://shop.net/item?id=1&x=", link.format("?id=1")),
        (5, "http://shop.net/list/page1.html", link.format("page2.html")), (6, "https://www.shop.net/list/page2.html#top", link.format("http://bad.com/2")),
        (7, "http://shop.net/mail", link.format("mailto:a@bad.com")), (8, "http://shop.net", link.format("x")), (9, "http://shop.net/x/", link.format("//bad.com")),
        (10, None, link.format("/x")), (11, "no address", link.format("x")), (12, "http://shop.net/item?", ""), (13, "http://shop.net/..", link.format("./list/./page2.html")),
    ]
    found = filter_urls(spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING"), rules).collect()
    assert sorted(r.page_id for r in found if r.verdict == "block") == [1, 3, 4, 5, 6, 8, 9, 13]
    assert len(found) == len(pages)


def test_knapsack_comes_closest_to_its_budget():
    lengths, counts = [7, 12, 31], [2, 3, 1]
    sums = {7 * a + 12 * b + 31 * c for a in range(3) for b in range(4) for c in range(2)}
    for budget in range(sum(x * n for x, n in zip(lengths, counts)) + 1):
        taken = knapsack(lengths, counts, budget)
        assert all(taken.get(x, 0) <= n for x, n in zip(lengths, counts))
        assert abs(sum(x * n for x, n in taken.items()) - budget) == min(abs(s - budget) for s in sums)


def test_budget_is_met_from_all_lengths():
    rng = np.random.default_rng(1)
    lengths, counts = np.arange(3000), rng.integers(1, 4, 3000)
    total = int((lengths * counts).sum())
    for budget in (0, 5, 54_321, total // 3, total - 100_000, total):
        taken = fill_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all() and int((lengths * taken).sum()) == budget
    third = fill_budget(lengths, counts, total // 3)
    assert abs((third[:1500] > 0).mean() - (third[1500:] > 0).mean()) < 0.1


def test_mixing(spark):
    docs, rows = odd_documents(spark, [prose(i, i % 17) for i in range(300)])
    mix = mix_sources(docs).collect()
    assert len(mix) == len(rows) and sorted(map(str, mix)) == sorted(map(str, mix_sources(docs).collect()))
    total, sources = sum(r.size for r in mix), defaultdict(list)
    for r in mix:
        sources[r.source].append(r)
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 2
    names = sorted(s for s in sources if s is not None) + [None]
    sizes = {s: sum(r.size for r in sources[s]) for s in names}
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, budget = {}, set(names), 1.5 * total
    while open_:
        level = budget / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in full} or {s: weights[s] * level for s in open_}
        open_, budget = (open_ - full if full else set()), budget - sum(2 * sizes[s] for s in full)
    for s in names:
        assert abs(sources[s][0].target - target[s]) < 1e-6 and sources[s][0].source_size == sizes[s]
        # Two copies of a text of 6000 tokens are most of the source without a name.
        assert abs(sum(r.taken for r in sources[s]) - target[s]) <= (1 if s else 3000)
    assert mix_sources(empty_documents(spark)).count() == 0 and "copies" in draw_mix(docs).columns


def test_pipeline_stages(spark, tmp_path):
    shared = prose(61, 40)
    texts = [prose(i, 60) for i in range(40)] + [prose(3, 60), prose(4, 60) + " more", prose(70, 30) + " " + shared]
    docs, _ = odd_documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, shared)], "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    current, counts = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, apply in corpus_pipeline.STAGES[:-1]:
        current = apply(spark, current, str(tmp_path))
        assert current.columns == docs.columns
        counts.append(current.count())
    assert counts == sorted(counts, reverse=True)
    left = {r.text for r in current.collect()}
    assert {prose(i, 60) for i in range(5, 40)} <= left and not any(shared in t for t in left)
    assert (prose(4, 60) in left) != (prose(4, 60) + " more" in left)
    assert corpus_pipeline.run(spark, str(tmp_path)).where("copies > 0").count() > 0
