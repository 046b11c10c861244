"""Words that a dictionary lacks, found by how often, how tightly and how freely character runs occur."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .small import size_checked_broadcast

WORD_BROADCAST_ROWS = 1_000_000
HAN = r"^\p{IsHan}+$"


def _runs(texts: DataFrame, longest: int) -> DataFrame:
    """Every run of up to ``longest`` Han characters at every place of every text, with its neighbours ('' at an edge)."""
    n = F.length("text")
    places = texts.select("text", F.explode(F.sequence(F.lit(1), n)).alias("at"))
    spans = places.select("text", "at", F.explode(F.sequence(
        F.lit(1), F.least(F.lit(longest), n - F.col("at") + 1))).alias("len"))
    runs = spans.select(
        F.substring(F.col("text"), F.col("at"), F.col("len")).alias("word"),
        F.when(F.col("at") > 1, F.substring(F.col("text"), F.col("at") - 1, F.lit(1))).otherwise("").alias("before"),
        F.substring(F.col("text"), F.col("at") + F.col("len"), F.lit(1)).alias("after"))
    return runs.where(F.col("word").rlike(HAN))


def _entropy(runs: DataFrame, side: str) -> DataFrame:
    """``word`` with the entropy of its neighbours on one side, from counts per neighbour."""
    each = runs.groupBy("word", side).agg(F.sum("n").alias("c"))
    return each.groupBy("word").agg(
        (F.log(F.sum("c")) - F.sum(F.col("c") * F.log("c")) / F.sum("c")).alias(side))


def new_words(texts: DataFrame, known: DataFrame, longest: int = 4, least: int = 10, cohesion: float = 30.0,
              freedom: float = 1.0) -> DataFrame:
    """Runs of 2 to ``longest`` Han characters of the distinct ``text`` values that look like words but are not ``known``.

    ``n`` counts occurrences, overlaps included.  ``cohesion`` is how many times more often the word occurs than its two
    parts would meet by chance, for the cut where that is least.  ``freedom`` is the entropy of the neighbouring
    characters on the side where it is less.  Runs are counted on their own first; neighbours are looked at in a second
    pass, only for runs that are frequent, unknown and tight, so that the many others are never stored with theirs.
    """
    texts = texts.select("text").persist()
    runs = _runs(texts, longest)
    counts = runs.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).persist()
    try:
        han = F.length(F.regexp_replace("text", r"[^\p{IsHan}]", ""))
        total = texts.agg(F.coalesce(F.sum(han), F.lit(0))).first()[0]
        unknown = counts.where(F.length("word") > 1).join(known.select("word"), "word", "left_anti")
        cuts = unknown.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("cut"))
        parts = cuts.select("word", "n", F.substring(F.col("word"), F.lit(1), F.col("cut")).alias("first"),
                            F.substring(F.col("word"), F.col("cut") + 1, F.length("word")).alias("last"))
        # A part occurs at least as often as its word, so both are among the frequent runs.
        tight = (parts.join(counts.select(F.col("word").alias("first"), F.col("n").alias("n_first")), "first")
                 .join(counts.select(F.col("word").alias("last"), F.col("n").alias("n_last")), "last")
                 .groupBy("word", "n").agg(F.min(F.col("n") * F.lit(float(total)) / (F.col("n_first") * F.col("n_last")))
                                           .alias("cohesion")).where(F.col("cohesion") >= cohesion)).checkpoint()
        near = (runs.join(size_checked_broadcast(tight.select("word"), WORD_BROADCAST_ROWS), "word", "left_semi")
                .groupBy("word", "before", "after").agg(F.count(F.lit(1)).alias("n")).checkpoint())
        free = _entropy(near, "before").join(_entropy(near, "after"), "word").select(
            "word", F.least("before", "after").alias("freedom"))
        found = tight.join(free.where(F.col("freedom") >= freedom), "word").select("word", "n", "cohesion", "freedom")
        return found.checkpoint()
    finally:
        texts.unpersist()
        counts.unpersist()
