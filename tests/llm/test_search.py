"""Ranked search against a brute-force version, over small rows made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from newsloom.llm.search import search_documents, share_sums
from tests.conftest import spark

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, queries, limit):
    """Every query against every document, one by one."""
    counts = [(d, Counter(terms(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item in sorted({i for i, _ in queries}):
        wanted = {t for i, text in queries if i == item for t in terms(text)}
        scores = []
        for doc, c in counts:
            m = 100 - 50 + 50 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in wanted if t in c)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:limit], 1)]
    return out


def rows():
    random = np.random.default_rng(5)
    text = lambda n: " ".join(f"w{int(x)}" for x in random.zipf(1.4, n) % 90)
    docs = [(i, text(int(random.integers(1, 80)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "  ... !"), (303, "W1, w2;É"), (304, docs[0][1]), (305, docs[0][1]),
             (306, text(30_000)), (307, "w1 " * 500)]
    queries = [(i, text(12)) for i in range(12)] + [(12, None), (13, ""), (14, "É é w3"), (15, "absent"), (1, "w5 w6")]
    return docs, queries


@pytest.mark.parametrize("block", [1 << 18, 60])
def test_ranks_equal_brute_force(spark, block):
    docs, queries = rows()
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                             spark.createDataFrame(queries, "item_id long, text string"), 10, block)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(docs, queries, 10)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "one two", 7), (2, "one", 8), (2, "one", 8)], "doc_id long, text string, score int")
    queries = spark.createDataFrame([("a", "one", 1), (None, "two", 2)], "item_id string, text string, rank int")
    found = {(r.item_id, r.doc_id) for r in search_documents(docs, queries).collect()}
    assert found == {("a", 2), ("a", None), (None, None)}
    assert search_documents(docs.limit(0), queries).count() == 0
    assert search_documents(docs, queries.limit(0)).count() == 0


def test_shared_sums_keep_every_query():
    random = np.random.default_rng(2)
    sets = [set(random.choice(40, 15, replace=False).tolist()) for _ in range(30)]
    query = np.repeat(np.arange(30), 15)
    sums, owner, node = share_sums(query, np.array([t for s in sets for t in s]), 40)

    def leaves(n):
        return [n] if n < 40 else [x for part in sums[n - 40] for x in leaves(part)]

    for i, wanted in enumerate(sets):
        assert sorted(x for n in node[owner == i] for x in leaves(n)) == sorted(wanted)
    assert len(sums) + len(node) < 30 * 15 * 0.8
