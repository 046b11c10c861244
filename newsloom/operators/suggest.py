"""Further words to monitor: those that titles on a topic use far more often than others do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .browse import top_n_per_group
from .monitor import TRIM_WS, normalize_terms, term_hits, term_places
from .small import size_checked_broadcast

WORD_BROADCAST_ROWS = 1_000_000


def _share(count, expected):
    """One cell's part of the log-likelihood ratio; an empty cell has none."""
    return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)


def suggest_terms(titles: DataFrame, terms: DataFrame, stop: DataFrame, n: int = 20) -> DataFrame:
    """``(topic, rank, word, in_topic, elsewhere, score)``: the ``n`` words most typical of each topic's titles.

    ``titles`` holds ``(title, words)``, one row per title, ``terms`` ``(term, topic)`` and ``stop`` lower-cased words in
    ``word``.  A title is on every topic of the terms it contains.  Words of one character, stop words, and words that
    contain a term or are part of one are no candidates.  ``score`` is the log-likelihood ratio of word and topic;
    only words more frequent in the topic than outside count.  ``in_topic`` and ``elsewhere`` count titles.

    Titles are matched where they lie, with their words beside them: only those on a topic move, and then counts.
    ``titles`` is read three times, so it should be a stored table.
    """
    known = normalize_terms(terms)
    topics = terms.select(F.lower(F.regexp_replace("term", TRIM_WS, "")).alias("term"), "topic").where(
        "term != ''").distinct()
    on_topic = term_places(titles.withColumn("text", F.lower("title")), topics).select("title", "topic", "words").distinct()
    total = titles.count()

    words = titles.select("title", F.explode(F.array_distinct("words")).alias("word")).where(F.length("word") > 1)
    overall = words.groupBy("word").agg(F.count("*").alias("everywhere")).withColumn("text", F.lower("word")).checkpoint()
    forms = overall.select("text").distinct()
    holding = term_hits(forms, known).select("text")
    part = term_hits(known.select(F.col("term").alias("text")), forms.select(F.col("text").alias("term"))).select(
        F.col("term").alias("text"))
    barred = holding.union(part).union(stop.select(F.col("word").alias("text"))).distinct()
    candidates = overall.join(size_checked_broadcast(barred, WORD_BROADCAST_ROWS), "text", "left_anti").drop("text")

    # Every sum below is over counts, so a hot topic or word is one row per map task before it moves.  Each title also
    # has the empty word once, whose count is the size of the topic.
    counts = (on_topic.select("topic", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), "words"))).alias("word"))
              .groupBy("topic", "word").agg(F.count("*").alias("a")).checkpoint())
    sizes = counts.where("word = ''").select("topic", F.col("a").alias("size"))
    table = counts.join(candidates, "word").join(size_checked_broadcast(sizes, WORD_BROADCAST_ROWS), "topic").select(
        "topic", "word", "a", (F.col("size") - F.col("a")).alias("b"), (F.col("everywhere") - F.col("a")).alias("c"),
        (total - F.col("size") - F.col("everywhere") + F.col("a")).alias("d"))
    a, b, c, d = (F.col(x) for x in "abcd")
    score = 2 * (_share(a, (a + b) * (a + c) / total) + _share(b, (a + b) * (b + d) / total)
                 + _share(c, (c + d) * (a + c) / total) + _share(d, (c + d) * (b + d) / total))
    typical = table.where(a * d > b * c).withColumn("score", score)
    top = top_n_per_group(typical, ["topic"], [F.desc("score"), F.asc("word")], n)
    return top.select("topic", F.col("rank").cast("int").alias("rank"), "word", a.alias("in_topic"),
                      c.alias("elsewhere"), "score")
