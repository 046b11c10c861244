"""Features and models: SQL oracles, a brute-force TF-IDF and model laws."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorIndexer
from pyspark.sql import functions as F

from newsloom.operators import features
from newsloom.plans import model_jobs as mj
from tests.conftest import assert_same_rows, data_dir, duck
from tests.hash_oracle import bucket

WS = re.compile(r"[\t\n\x0b\x0c\r ]+")

CASES = [
    (mj.label_index, mj.LABEL_INDEX_SQL),
    (mj.train_test_split, mj.TRAIN_TEST_SPLIT_SQL),
    (mj.word_counts_by_label, mj.WORD_COUNTS_BY_LABEL_SQL),
    (mj.remove_stopwords, mj.REMOVE_STOPWORDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def _tokens(title):
    return [t for t in WS.split((title or "").lower()) if t]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tfidf_brute_force(spark, scale):
    d = data_dir(scale)
    docs = duck(d).execute("SELECT doc_id, title FROM title_corpus").fetchall()
    tf = {doc: Counter(bucket(t, 20) for t in _tokens(title)) for doc, title in docs}
    n = len(docs)
    dfreq = Counter(b for c in tf.values() for b in c)
    idf = {b: math.log((n + 1) / (dfreq.get(b, 0) + 1)) for b in range(20)}
    want = {(doc, b): (float(c), c * idf[b]) for doc, cnt in tf.items() for b, c in cnt.items()}
    got = {(r.doc_id, r.bucket): (r.tf, r.tfidf) for r in mj.tfidf_features(spark, d).collect()}
    assert set(got) == set(want)
    for k, (t, w) in want.items():
        assert got[k][0] == t and abs(got[k][1] - w) < 1e-9
    weights = {r.bucket: (r.doc_freq, r.idf) for r in mj.idf_weights(spark, d).collect()}
    assert set(weights) == set(range(20))
    for b in range(20):
        assert weights[b][0] == dfreq.get(b, 0) and abs(weights[b][1] - idf[b]) < 1e-12


def test_fixture_buckets():
    assert [bucket(t, 20) for t in ["手机", "冠军", "篮球", "云计算", "足球", "电脑"]] == [1, 2, 4, 11, 18, 18]


def test_feature_categories_match_indexer(spark):
    d = data_dir("odd")
    corpus = spark.read.parquet(f"{d}/title_corpus.parquet")
    feats = features.fit_tfidf(corpus, 20).transform(corpus)
    maps = VectorIndexer(inputCol="tfidf", outputCol="ix", maxCategories=4).fit(feats).categoryMaps
    want = {(b, float(v), c) for b, m in maps.items() for v, c in m.items()}
    got = {(r.bucket, r.value, r.category) for r in mj.feature_categories(spark, d).collect()}
    assert got == want


def test_split_share_and_determinism(spark):
    d = data_dir("sf0.1")
    rows = mj.train_test_split(spark, d).collect()
    share = sum(r.split == "train" for r in rows) / len(rows)
    assert abs(share - 0.7) <= 3 / math.sqrt(len(rows))
    again = {r.doc_id: r.split for r in mj.train_test_split(spark, d).repartition(7).collect()}
    assert again == {r.doc_id: r.split for r in rows}


def test_category_classifier_laws(spark, scratch_dir):
    d = data_dir("sf0.01")
    model_dir = scratch_dir + "/model"
    summary = mj.category_classifier(spark, d, model_dir).first()
    labelled = duck(d).execute("SELECT count(*) FROM title_corpus WHERE label IS NOT NULL").fetchall()[0][0]
    assert summary.n_train + summary.n_test == labelled
    assert 0 <= summary.accuracy <= 1 and abs(summary.test_error - (1 - summary.accuracy)) < 1e-12
    assert summary.depth <= 5 and summary.num_nodes % 2 == 1 and summary.num_nodes <= 63
    preds = mj.classifier_predictions(spark, d, model_dir)
    rows = preds.collect()
    assert len(rows) == summary.n_test
    assert abs(sum(r.correct for r in rows) / len(rows) - summary.accuracy) < 1e-12
    labels = {r.label for r in mj.label_index(spark, d).collect()}
    assert {r.predicted_label for r in rows} <= labels
    # A reloaded model scores the same rows identically.
    reloaded = PipelineModel.load(model_dir)
    test = spark.read.parquet(f"{d}/title_corpus.parquet").where("label IS NOT NULL").where(
        features.split_column(F.col("doc_id")) == "test")
    again = {r.doc_id: r.predicted_label for r in reloaded.transform(test).collect()}
    assert again == {r.doc_id: r.predicted_label for r in rows}
    # The tree report agrees with the fitted model: sizes, split count and importances.
    report = mj.tree_summary(spark, d, model_dir).collect()
    tree = next(s for s in reloaded.stages if hasattr(s, "featureImportances"))
    assert {(r.depth, r.num_nodes) for r in report} <= {(summary.depth, summary.num_nodes)}
    assert sum(r.splits for r in report) == (summary.num_nodes - 1) // 2
    assert [r.rank for r in report] == list(range(1, len(report) + 1))
    importances = tree.featureImportances.toArray()
    for r in report:
        assert abs(r.importance - importances[r.bucket]) < 1e-9
    assert {r.bucket for r in report} >= {i for i, v in enumerate(importances) if v > 0}


def test_separable_data_is_learnt(spark):
    from newsloom.operators import classify
    # Made-up corpus: two categories with disjoint vocabularies.
    rows = [(i, "a" if i % 2 else "b", ("alpha beta" if i % 2 else "gamma delta")) for i in range(200)]
    corpus = spark.createDataFrame(rows, "doc_id long, label string, title string")
    model, labelled = classify.fit_text_classifier(corpus, 1024)
    assert classify.evaluate(model, labelled).accuracy == 1.0


def test_prediction_jobs(spark, scratch_dir):
    d = data_dir("odd")
    model_dir = scratch_dir + "/model"
    mj.category_classifier(spark, d, model_dir)
    labels = {r.label for r in mj.label_index(spark, d).collect()}
    req = mj.predict_request_labels(spark, d, model_dir).collect()
    assert len(req) == duck(d).execute("SELECT count(*) FROM predict_requests").fetchall()[0][0]
    by_title = {}
    for r in req:
        if r.title is None or not r.title.strip(" \t\n\r\x0b\x0c"):
            assert r.predicted_label is None
        else:
            assert r.predicted_label in labels
            by_title.setdefault(r.title, set()).add(r.predicted_label)
    assert all(len(v) == 1 for v in by_title.values())
    heads = mj.headline_label_predictions(spark, d, model_dir).collect()
    con = duck(d)
    assert len(heads) == con.execute("SELECT count(DISTINCT title) FROM headlines").fetchall()[0][0]
    assert sum(r.n_rows for r in heads) == con.execute(
        "SELECT count(*) FROM headlines WHERE title IS NOT NULL").fetchall()[0][0]
    assert all(0 <= r.agree <= r.n_rows and r.predicted_label in labels for r in heads)


def test_vector_classifier_laws(spark):
    d = data_dir("sf0.01")
    s = mj.vector_classifier(spark, d).first()
    samples = spark.read.parquet(f"{d}/vector_samples.parquet").where(
        "trim(line) <> '' AND NOT startswith(trim(line), '#')").count()
    assert s.n_train + s.n_test == samples
    assert s.depth <= 5 and s.num_nodes % 2 == 1 and s.num_nodes <= 63 and 0 <= s.accuracy <= 1


def test_kmeans_partition_is_converged(spark):
    d = data_dir("sf0.01")
    assign = {r.doc_id: r.cluster_id for r in mj.cluster_titles(spark, d).collect()}
    corpus = spark.read.parquet(f"{d}/title_corpus.parquet")
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Normalizer
    vecs = Pipeline(stages=features.text_stages(1024) + [Normalizer(inputCol="tfidf", outputCol="u")]).fit(
        corpus).transform(corpus).select("doc_id", "u").collect()
    ids = [r.doc_id for r in vecs]
    x = np.array([r.u.toArray() for r in vecs])
    lab = np.array([assign[i] for i in ids])
    assert set(lab) <= set(range(10))
    cents = {c: x[lab == c].mean(axis=0) for c in set(lab)}
    keys = sorted(cents)
    cm = np.array([cents[c] for c in keys])
    dist = np.sqrt(((x[:, None, :] - cm[None, :, :]) ** 2).sum(axis=2))
    own = dist[np.arange(len(ids)), [keys.index(c) for c in lab]]
    assert np.all(own <= dist.min(axis=1) + 1e-9)


def test_damaged_model_raises_and_stays(spark, scratch_dir):
    folder = os.path.join(str(scratch_dir), "damaged")
    os.makedirs(folder)
    with open(os.path.join(folder, "notes"), "w") as out:
        out.write("kept")
    with pytest.raises(Exception):
        mj.saved_category_model(spark, data_dir("sf0.01"), folder)
    assert os.listdir(folder) == ["notes"]
