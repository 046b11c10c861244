"""Monitoring jobs against SQL oracles; storage jobs by exact round trips."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from newsloom.operators import monitor
from newsloom.sources import sinks
from tests.conftest import  duck


def test_term_hits_by_hand(spark):
    # Made-up titles and watch terms for the test.
    texts = spark.createDataFrame([("abcab",), ("xyz",), ("",), ("ｖｒ眼镜",)], "text string")
    terms = monitor.normalize_terms(spark.createDataFrame([(" AB ",), ("ab",), ("b",), ("",), ("ＶＲ",), ("vr",)],
                                                          "term string"))
    got = {(r.text, r.term) for r in monitor.term_hits(texts, terms).collect()}
    assert got == {("abcab", "ab"), ("abcab", "b"), ("ｖｒ眼镜", "ｖｒ")}


def test_forecast_by_hand(spark):
    days = [dt.date(2016, 1, d) for d in range(1, 10)]
    ns = [1, 2, 3, 4, 5, 6, 7, 8, 0]
    daily = spark.createDataFrame([("t", d, n) for d, n in zip(days, ns)], "label string, day date, n long")
    got = {r.day: r.forecast for r in monitor.daily_forecast(daily).collect()}
    assert got[days[0]] == 1.0          # one-point window gives n
    assert abs(got[days[1]] - 3.0) < 1e-12
    assert abs(got[days[6]] - 8.0) < 1e-12
    assert got[days[8]] >= 0.0


def _headline_fields(d):
    rows = duck(d).execute("SELECT label, title, url, time FROM headlines").fetchall()
    return Counter(tuple("" if v is None else v for v in r) for r in rows)


def test_csv_hand_fields(spark, scratch_dir):
    rows = [("a,b", ' "q" ', "line\nbreak", None), ("", "  ", "\\", "x")]
    df = spark.createDataFrame(rows, "label string, title string, url string, time string")
    sinks.append_news_csv(df, scratch_dir + "/h")
    back = Counter(tuple(r) for r in sinks.read_news_csv(spark, scratch_dir + "/h").collect())
    assert back == Counter([("a,b", ' "q" ', "line\nbreak", ""), ("", "  ", "\\", "x")])
