"""Quoted fields and CSV files keep every character; rows are made up for the test."""

from __future__ import annotations

import os

from newsloom.sources.news_lines import split_quoted
from newsloom.sources.sinks import append_news_csv, read_news_csv
from tests.conftest import scratch_dir, spark


def test_quoted_fields(spark):
    long = "x" * 30_000
    rows = [("f", 1, f'a,"{long}",u,t'), ("f", 2, 'a,"t"",u,t'), ("f", 3, 'a,"say ""hi"", now",u,t')]
    got = split_quoted(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()
    assert {r.line_no: r.title for r in got} == {1: long, 3: 'say "hi", now'}


def test_csv_keeps_line_ends(spark, scratch_dir):
    titles = ["a\rb", "a\nb", "a\r\nb", "plain"]
    folder = os.path.join(scratch_dir, "news")
    append_news_csv(spark.createDataFrame([("l", t, "u", "t") for t in titles],
                                          "label string, title string, url string, time string"), folder)
    assert sorted(r.title for r in read_news_csv(spark, folder).collect()) == sorted(titles)
