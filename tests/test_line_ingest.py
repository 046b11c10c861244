"""Landed-line parsing against SQL oracles, Python's csv reader and hand cases."""

from __future__ import annotations

import csv

import pytest

from newsloom.plans import line_ingest as li
from newsloom.sources import libsvm, news_lines
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (li.news_scan, li.NEWS_SCAN_SQL),
    (li.news_scan_positional, li.NEWS_SCAN_POSITIONAL_SQL),
    (li.news_line_rejects, li.NEWS_LINE_REJECTS_SQL),
    (li.libsvm_scan, li.LIBSVM_SCAN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def _lines(spark, rows):
    return spark.createDataFrame([("f", i + 1, r, None) for i, r in enumerate(rows)], news_lines.LINE_SCHEMA)


T = "2016-01-31 09:00"
HAND_LINES = [
    f"科技,新机发布,u1,{T}",
    f"体育,主队获胜,晋级决赛,u2,{T}",
    f"科技,,u3,{T}",
    "科技,残行",
    "",
    f"﻿国内,标题,u4,{T}\r",
    f"国内,尾部\r\r,u5,{T}",
]


def test_repair_and_positional_by_hand(spark):
    df = _lines(spark, HAND_LINES)
    rep = {r.line_no: (r.label, r.title, r.url, r.time) for r in news_lines.split_news(df, "repair").collect()}
    pos = {r.line_no: (r.label, r.title, r.url, r.time) for r in news_lines.split_news(df, "positional").collect()}
    assert rep[1] == pos[1] == ("科技", "新机发布", "u1", T)
    assert rep[2] == ("体育", "主队获胜,晋级决赛", "u2", T)
    assert pos[2] == ("体育", "主队获胜", "晋级决赛", "u2")
    assert rep[3] == ("科技", "", "u3", T)
    assert 4 not in rep and 5 not in rep
    assert rep[6] == ("国内", "标题", "u4", T)
    assert rep[7] == ("国内", "尾部\r\r", "u5", T)
    rej = {r.line_no: r.reason for r in news_lines.rejected_lines(df).collect()}
    assert rej == {4: "short", 5: "empty"}


def test_scan_and_rejects_partition_every_line(spark):
    d = data_dir("odd")
    n = duck(d).execute("SELECT count(*) FROM news_lines").fetchall()[0][0]
    assert li.news_scan(spark, d).count() + li.news_line_rejects(spark, d).count() == n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quoted_matches_python_csv(spark, scale):
    d = data_dir(scale)
    rows = duck(d).execute("SELECT file_name, line_no, line FROM news_lines").fetchall()
    want = {}
    for f, n, line in rows:
        text = line[1:] if line.startswith("﻿") else line
        text = text[:-1] if text.endswith("\r") else text
        if text == "":
            continue
        try:
            rec = next(csv.reader([text]))
        except csv.Error:
            continue
        if len(rec) >= 4:
            want[(f, n)] = tuple(rec[:4])
    got = {(r.file_name, r.line_no): (r.label, r.title, r.url, r.time)
           for r in li.quoted_line_scan(spark, d).collect()}
    assert got == want


def test_quoted_by_hand(spark):
    df = _lines(spark, ['a,"t,""x""",u,t', ',b,c,d', 'a,"open,u,t', 'a,b,c', 'a,"q"tail,u,t,extra'])
    got = {r.line_no: (r.label, r.title, r.url, r.time) for r in news_lines.split_quoted(df).collect()}
    assert got == {1: ("a", 't,"x"', "u", "t"), 2: ("", "b", "c", "d"), 5: ("a", "qtail", "u", "t")}


def test_libsvm_dense_round_trip(spark):
    df = spark.createDataFrame([(1, "3 2:0.5 5:1.5  "), (2, "# comment"), (3, "  "), (4, "1.0 1:2")],
                               "sample_id long, line string")
    parsed = libsvm.parse_libsvm(df)
    rows = {r.sample_id: r for r in parsed.collect()}
    assert set(rows) == {1, 4}
    assert rows[1].label == 3.0 and rows[1].indices == [1, 4] and rows[1].vals == [0.5, 1.5]
    dense = {r.sample_id: r.features.toArray().tolist()
             for r in libsvm.to_dense_features(parsed, 6).collect()}
    assert dense[1] == [0.0, 0.5, 0.0, 0.0, 1.5, 0.0]
    assert dense[4] == [2.0, 0, 0, 0, 0, 0]


def test_quoted_line_with_many_fields(spark):
    rows = [f'a,"b,c",u,{T}' + ",x" * 50_000, '"open' + ",x" * 50_000]
    found = news_lines.split_quoted(_lines(spark, rows)).collect()
    assert [(r.label, r.title, r.url, r.time) for r in found] == [("a", "b,c", "u", T)]
