"""Refreshing the store, the keyword index, joined unknown words and the choice of a classifier."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from newsloom.operators import browse, keyword_index, selection, unknown_words
from newsloom.plans import model_jobs
from newsloom.sources.releases import Releases
from tests.conftest import data_dir, spark_rows


def test_a_broken_release_is_not_seen(spark, scratch_dir):
    releases = Releases(spark, scratch_dir)
    rows = spark.createDataFrame([(1,)], "n long")
    with pytest.raises(Exception):
        releases.append({"a": rows, "b": rows.select(F.raise_error(F.lit("made to fail")).alias("n"))})
    assert os.path.exists(f"{scratch_dir}/a") and releases.read("a", "n long").count() == 0
    releases.append({"a": rows, "b": rows})
    assert releases.read("a", "n long").count() == releases.read("b", "n long").count() == 1


def test_keyword_searches_equal_a_scan(spark, scratch_dir):
    headlines = spark.read.parquet(f"{data_dir('sf0.001')}/headlines.parquet")
    keyword_index.save_index(headlines, f"{scratch_dir}/index")
    title = headlines.where(F.length("title") > 8).orderBy("title").first().title
    for keyword in ["", "国", title, title[2:5], title[1:3], "，", " none", "国国国", "a", " "]:
        found = keyword_index.search_index(spark, f"{scratch_dir}/index", keyword)
        want = browse.search_keyword(headlines, keyword).select("label", "title", "url", "time")
        assert spark_rows(found) == spark_rows(want), keyword
    entries = keyword_index.read_entries(spark, f"{scratch_dir}/index")
    assert entries.count() == entries.distinct().count()


def tag_cuts(run):
    """All ways to cut a run, as words."""
    for marks in itertools.product([0, 1], repeat=len(run) - 1):
        ends = [i + 1 for i, m in enumerate(marks) if m] + [len(run)]
        yield [run[a:b] for a, b in zip([0, *ends], ends)]


def test_unknown_runs_are_cut_as_by_trying_all_cuts(spark):
    corpus = ["天气 很 好", "天气 好 x", "abc", "", None, "公园里 人 多", "天气  好", "气 天", "多 多 人"]
    tagger = unknown_words.Tagger(spark.createDataFrame([(t,) for t in corpus], "title string"))
    tags = lambda words: "".join("S" if len(w) == 1 else "B" + "M" * (len(w) - 2) + "E" for w in words)
    rows = [[w for w in t.split(" ") if re.fullmatch(r"[一-鿿]+", w)] for t in corpus if t]
    rows = [(("".join(ws)), tags(ws)) for ws in rows if ws]
    starts, moves = Counter(t[0] for _, t in rows), Counter(p for _, t in rows for p in zip(t, t[1:]))
    chars, tagged = Counter(p for s, t in rows for p in zip(s, t)), Counter(c for _, t in rows for c in t)
    distinct = len({c for s, _ in rows for c in s})
    weight = lambda a, b: round(1e6 * math.log(a / b))

    def total(words):
        t, s = tags(words), "".join(words)
        return (weight(starts[t[0]] + 1, len(rows) + 2)
                + sum(weight(moves[a, b] + 1, sum(n for (x, _), n in moves.items() if x == a) + 2) for a, b in zip(t, t[1:]))
                + sum(weight(chars[c, g] + 1, tagged[g] + distinct + 1) for c, g in zip(s, t)))

    for run in ["天气", "气天气", "人多好天", "风雨", "风雨雷电", "公园里人", "好好好好好", "多人天气里"]:
        assert tagger.cut(run) == max(tag_cuts(run), key=lambda ws: (total(ws), [len(w) for w in ws])), run


def test_the_chosen_classifier_beats_the_commonest_label(spark, scratch_dir):
    d = data_dir("sf0.01")
    rows = {r.candidate: r for r in model_jobs.classifier_selection(spark, d, f"{scratch_dir}/model").collect()}
    best = [r for r in rows.values() if r.chosen]
    assert len(best) == 1 and len(rows) >= 3
    assert best[0].cv_accuracy == max(r.cv_accuracy for r in rows.values())
    assert all((r.test_accuracy is None) != r.chosen for r in rows.values())
    test = spark.read.parquet(f"{d}/title_corpus.parquet").where("label is not null").where(
        model_jobs.features.split_column(F.col("doc_id")) == "test")
    common = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert best[0].test_accuracy >= 2 * common
    model = PipelineModel.load(f"{scratch_dir}/model")
    assert selection.accuracy(model, test) == pytest.approx(best[0].test_accuracy)


def test_titles_are_prepared_once_for_all_folds(spark):
    classifier = selection.text_candidates()["naive_bayes"]
    prepared = []

    class Counting:
        def transform(self, rows):
            prepared.append(rows)
            return classifier.prepare.transform(rows)

    rows = spark.range(60).selectExpr("id AS doc_id", "if(id % 2 = 0, 'a', 'b') AS label", "if(id % 2 = 0, 'x y', 'z') AS title")
    assert selection.mean_accuracy(replace(classifier, prepare=Counting()), rows) == 1
    assert len(prepared) == 1
