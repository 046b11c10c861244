"""The byte classifier: slopes, held-out accuracy and odd rows, over texts made up for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from newsloom.llm.classifier import CHUNK, _chunks, classify_quality, fit_quality, gradient, combine, pool, train
from newsloom.llm.spans import Texts
from tests.conftest import spark


def made(random, good):
    words = ["".join(random.choice(list("aeinrst"), int(random.integers(2, 8)))) for _ in range(int(random.integers(5, 200)))]
    return " ".join(w if good else w + random.choice(["##", "%%", "&&"]) for w in words)


def test_chunks_cover_whole_texts():
    sizes = [0, 1, CHUNK, CHUNK + 1, 5000]
    texts = Texts(pa.array(["x" * n for n in sizes]))
    place, owner = _chunks(texts)
    assert list(np.unique(place[place >= 0])) == list(range(sum(sizes)))
    assert set(owner) == set(range(5))
    spread, owner = _chunks(texts, 3)
    assert np.bincount(owner).tolist() == [1, 1, 1, 2, 3]
    assert spread.max() == sum(sizes) - 1


def test_gradient_equals_differences():
    random = np.random.default_rng(0)
    chunks, owner = random.integers(0, 256, (6, CHUNK)).astype(np.uint8), np.array([0, 0, 1, 2, 2, 2])
    label = np.array([0.0, 1.0, 1.0])
    p = {k: (v + random.normal(0, 0.1, v.shape)).astype(float) for k, v in train(chunks, owner, label, 1).items()}

    def loss():
        chance = combine(p, pool(p, chunks)[0], owner, 3)["chance"]
        return -np.mean(label * np.log(chance) + (1 - label) * np.log(1 - chance))

    slopes = gradient(p, chunks, owner, label)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        keep, step = p[name][at], 1e-6
        p[name][at] = keep + step
        up = loss()
        p[name][at] = keep - step
        down = loss()
        p[name][at] = keep
        assert np.isclose((up - down) / (2 * step), slope[at], rtol=1e-3, atol=1e-8), name


def test_held_out_accuracy(spark):
    random = np.random.default_rng(1)
    rows = [(i, made(random, i % 3 > 0), i % 3 > 0) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows if i % 5], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in classify_quality(docs, fit_quality(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == good for i, _, good in rows if i % 5 == 0]) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 3.0, "a"), (2, "", 3.0, "b"), (None, "text", 3.0, None), (4, "word " * 40_000, 3.0, "d"), (4, "text", 1.0, "e")],
        "doc_id long, text string, score double, row string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, label int")
    none = fit_quality(docs, labels)
    scored = classify_quality(docs, none)
    assert sorted(scored.columns) == sorted(docs.columns)
    assert [r.score for r in scored.collect()] == [0.5] * 5
    labels = spark.createDataFrame([(1, 0), (2, 0), (4, 1), (4, 1)], "doc_id long, label int")
    found = {r.row: r.score for r in classify_quality(docs, fit_quality(docs, labels)).collect()}
    assert found["a"] == found["b"] and found[None] == found["e"]
    assert all(0 <= s <= 1 for s in found.values())
    assert classify_quality(docs.limit(0), none).count() == 0
