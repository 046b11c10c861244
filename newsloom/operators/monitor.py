"""Sensitive-term screening and topic volume forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .small import size_checked_broadcast

TERM_BROADCAST_ROWS = 1_000_000
TRIM_WS = r"^\s+|\s+$"


def normalize_terms(terms: DataFrame, col: str = "term") -> DataFrame:
    """Distinct watch terms: white space trimmed, lower-cased, '' dropped."""
    t = terms.select(F.lower(F.regexp_replace(F.col(col), TRIM_WS, "")).alias("term"))
    return t.where(F.col("term") != "").distinct()


def term_places(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``terms``, once for every place where ``text`` has ``term`` as a literal substring.

    Each text position is joined to the terms that start with that
    character (the terms are broadcast after a size check), then the
    candidate is confirmed with one substring comparison.  Work grows with
    text length, not with the number of text-term pairs.
    """
    n = F.length("text")
    positions = rows.where(n > 0).select("*", F.explode_outer(F.sequence(F.lit(1), n)).alias("pos"))
    positions = positions.withColumn("head", F.substring("text", F.col("pos"), 1))
    keyed = terms.select("*", F.substring("term", 1, 1).alias("head"), F.length("term").alias("tlen"))
    cand = positions.join(size_checked_broadcast(keyed, TERM_BROADCAST_ROWS), "head")
    hits = cand.where(F.substring(F.col("text"), F.col("pos"), F.col("tlen")) == F.col("term"))
    return hits.drop("pos", "head", "tlen")


def term_hits(texts: DataFrame, terms: DataFrame, text_col: str = "text") -> DataFrame:
    """``(text, term)`` for every distinct text containing a term as a literal substring."""
    t = texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()
    return term_places(t, terms.select("term")).distinct()


def matched_term_lists(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``(text, matched_terms)`` with the distinct matched terms sorted by code point."""
    hits = term_hits(texts, terms)
    return hits.groupBy("text").agg(F.array_sort(F.collect_set("term")).alias("matched_terms"))


def daily_forecast(daily: DataFrame, topic_col: str = "label", window_days: int = 7,
                   origin=None) -> DataFrame:
    """Next-day volume from a least-squares line over the last ``window_days`` days.

    ``daily`` holds ``(topic, day, n)`` on a dense calendar.  Sums are kept as
    integers and the fitted value at the next day is one division:
    ``(Sy*Sxx + Sxy*(k*x_next - Sx)) / (k*Sxx)`` with ``Sxx = k*Sxx' - Sx^2``
    and ``Sxy = k*Sxy' - Sx*Sy``; a one-point window gives ``n``.  The result
    is floored at zero.  ``origin``, a date Column, is day number 0 (any
    fixed date gives the same forecast); a caller that already knows the
    first day passes it and saves a pass over ``daily``.
    """
    first = origin if origin is not None else daily.agg(F.min("day")).scalar()
    x = F.datediff(F.col("day"), first).cast("long")
    w = Window.partitionBy(topic_col).orderBy("day").rowsBetween(-(window_days - 1), 0)
    d = daily.withColumn("_x", x)
    k = F.count(F.lit(1)).over(w)
    sx = F.sum("_x").over(w)
    sy = F.sum("n").over(w)
    sxx = F.sum(F.col("_x") * F.col("_x")).over(w)
    sxy = F.sum(F.col("_x") * F.col("n")).over(w)
    d = d.select(topic_col, "day", "n", "_x", k.alias("k"), sx.alias("sx"), sy.alias("sy"),
                 sxx.alias("sxx"), sxy.alias("sxy"))
    den_x = F.col("k") * F.col("sxx") - F.col("sx") * F.col("sx")
    num_xy = F.col("k") * F.col("sxy") - F.col("sx") * F.col("sy")
    x_next = F.col("_x") + 1
    fitted = (F.col("sy") * den_x + num_xy * (F.col("k") * x_next - F.col("sx"))).cast("double") / (
        F.col("k") * den_x).cast("double")
    forecast = F.when(den_x == 0, F.col("n").cast("double")).otherwise(fitted)
    return d.select(topic_col, "day", "n", F.greatest(forecast, F.lit(0.0)).alias("forecast"))
