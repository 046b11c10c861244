"""Phrase mining against a brute-force version, over small rows made up for the test."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from newsloom.llm import phrases
from newsloom.llm.phrases import Trie, mine_phrases
from tests.conftest import spark


def mined(rows, support, longest, limit):
    """All phrases counted one by one."""
    total, f = Counter(), defaultdict(Counter)
    for _, lang, text in rows:
        lang = lang if lang is not None else "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= counts[p[i:j]]}
        best = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(best)[:limit], 1)]
    return sorted(out)


def rows():
    random = np.random.default_rng(3)
    fixed = ["New york city", "a b c d e f", "é ü", "of the"]
    out = []
    for i in range(250):
        words = [fixed[int(random.integers(4))] if random.random() < 0.3 else f"w{int(random.zipf(1.5)) % 40}" for _ in range(40)]
        marks = random.choice([" ", "  ", "\t", ". ", "\n", ",", "!? "], len(words), p=[.7, .05, .05, .05, .05, .05, .05])
        out.append((i, ["en", "de", None, "und", ""][i % 5], "".join(w + m for w, m in zip(words, marks))))
    return out + [(300, "en", None), (301, "xx", ""), (302, "en", "  ."), (303, "fr", "one word"), out[0] + (), out[0] + (),
                  (304, "en", "the same " * 3000)]


@pytest.mark.parametrize("vocabulary,bound", [(10**6, 10**6), (0, 60)])
def test_phrases_equal_brute_force(spark, vocabulary, bound):
    docs = spark.createDataFrame(rows(), "doc_id long, lang string, text string").repartition(4)
    found = mine_phrases(docs, 12, 5, 100, vocabulary, bound)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == mined(rows(), 12, 5, 100)


def test_nothing_frequent(spark):
    docs = spark.createDataFrame([("a b", "en", 1, 2)], "text string, lang string, code int, n int")
    assert mine_phrases(docs).count() == 0
    assert mine_phrases(docs.limit(0)).count() == 0


def test_trie_finds_its_phrases_and_no_others():
    random = np.random.default_rng(1)
    trie = Trie(np.arange(1, 501))
    pairs = np.unique(np.minimum(random.zipf(1.2, (20_000, 2)), 500), axis=0)
    pairs = pairs[random.random(len(pairs)) < 0.7]
    states = trie.grow(pairs[:, 0], pairs[:, 1])
    assert len(np.unique(states)) == len(pairs)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(1, 501), np.arange(1, 501)))
    reached = trie.step(trie.step(np.zeros(len(a), np.int64), a), b)
    assert set(zip(a[reached >= 0], b[reached >= 0])) == set(map(tuple, pairs))


def test_tasks_hand_on_exact_counts_in_few_rows():
    random, trie, everything = np.random.default_rng(2), Trie(np.arange(1, 201)), np.full(8, 255, np.uint8)
    texts = [np.append(random.integers(1, 201, 50_000), 0).astype(np.int32) for _ in range(3)]
    tasks = [list(phrases._tally(iter([phrases._row(text)]), trie, 1, True, everything, 8)) for text in texts]
    assert all(sum(batch.num_rows for batch in task) == 8 for task in tasks)  # for tens of thousands of pairs
    shares, found = pa.Table.from_batches([batch for task in tasks for batch in task]), {}
    for part in range(8):
        frequent = phrases._add_up(shares.filter(pc.equal(shares["part"], part)), 6).to_pydict()
        found |= dict(zip(zip(frequent["state"], frequent["code"]), frequent["n"]))
    pairs = Counter(pair for text in texts for pair in zip(text[:-2].tolist(), text[1:-1].tolist()))
    assert found == {pair: n for pair, n in pairs.items() if n >= 6}
