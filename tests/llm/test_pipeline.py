"""Stages of the corpus pipeline, over small rows made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import spark


def test_documents_without_a_word_left_go(spark):
    rows = [(1, "one line here"), (2, "one line here\n\t\n"), (3, None), (4, " \n"), (5, "one line here\nmore")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.lines(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, "one line here"), (5, "more")]
    counted = corpus_pipeline.lines(spark, docs.selectExpr("*", "length(text) n_chars"), "")
    assert sorted((r.doc_id, r.n_chars) for r in counted.collect()) == [(1, 13), (5, 4)]
