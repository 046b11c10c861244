"""Similar headlines and suggested watch terms against brute-force versions over the same cut titles."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from newsloom.functions.text import clean_title
from newsloom.operators.suggest import suggest_terms


def cosines(words, titles):
    """Score of every title for one list of words."""
    df = Counter(w for ws in titles.values() for w in set(ws))
    rarity = {w: math.log((len(titles) + 1) / (df[w] + 1)) for w in {*df, *words}}

    def vector(ws):
        v = {w: c * rarity[w] for w, c in Counter(ws).items()}
        return v, math.sqrt(sum(x * x for x in v.values()))

    ask, size = vector(words)
    out = {}
    for title, ws in titles.items():
        if set(ws) & set(words):
            have, other = vector(ws)
            dot = sum(x * have.get(w, 0) for w, x in ask.items())
            if dot > 0:
                out[title] = dot / size / other
    return out


def agree(got, scores, n):
    """``got`` lists ``(title, score)`` by rank; equal scores may trade places."""
    best = sorted(scores.values(), reverse=True)[:n]
    assert [s for _, s in got] == pytest.approx(best, abs=1e-9)
    assert all(scores[t] == pytest.approx(s, abs=1e-9) for t, s in got)
    assert len({t for t, _ in got}) == len(got)


def test_suggested_terms_join_no_titles_by_shuffle(spark, monkeypatch):
    titles = spark.createDataFrame([("ab cd", ["ab", "cd", "cd"]), ("AB cd gh", ["AB", "cd", "gh"]), ("ef", ["ef"]), ("", [])],
                                   "title string, words array<string>")
    terms = spark.createDataFrame([("ab ", "x"), ("AB", "x"), ("b c", "x"), (" ", "y")], "term string, topic string")
    plans, checkpoint = [], type(titles).checkpoint

    def planned(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args)

    monkeypatch.setattr(type(titles), "checkpoint", planned)
    got = suggest_terms(titles, terms, spark.createDataFrame([], "word string")).collect()
    assert [(r.topic, r.word, r.in_topic, r.elsewhere) for r in got] == [("x", "cd", 2, 0), ("x", "gh", 1, 0)]
    assert plans and not any("SortMergeJoin" in plan for plan in plans)
