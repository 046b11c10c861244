"""Words that a dictionary lacks, joined from leftover single characters by a tagging model of a segmented corpus.

Every character of a cut has a tag: S alone, else B first, E last or M between.  The model knows how sequences start, which
tag follows which, and how often each character has each tag; the best tags of a run of single characters give its cut.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAGS = "SBME"
NEXT = {"S": "BS", "B": "ME", "M": "ME", "E": "BS"}  # the tag that makes the longer word first
HAN = r"^\p{IsHan}+$"


def _weight(times: float, of: float) -> int:
    return math.floor(1e6 * math.log(times / of) + 0.5) if times < of else 0


class Tagger:
    """Weights counted over the ``title`` column of a segmented corpus.

    What reaches the caller is one row per character and tag, so it is bounded by the characters of the script.
    """

    def __init__(self, corpus: DataFrame):
        words = F.filter(F.split("title", " "), lambda w: w.rlike(HAN))
        inner = lambda w: F.when(F.length(w) == 1, F.lit("S")).otherwise(
            F.concat(F.lit("B"), F.repeat(F.lit("M"), F.length(w) - 2), F.lit("E")))
        lines = corpus.select(words.alias("words")).where(F.size("words") > 0).select(
            F.array_join("words", "").alias("text"), F.array_join(F.transform("words", inner), "").alias("tags"))
        each = lines.select("text", "tags", F.explode(F.sequence(F.lit(1), F.length("text"))).alias("at")).select(
            F.substring(F.col("text"), F.col("at"), F.lit(1)).alias("char"),
            F.when(F.col("at") > 1, F.substring(F.col("tags"), F.col("at") - 1, F.lit(1))).otherwise("").alias("before"),
            F.substring(F.col("tags"), F.col("at"), F.lit(1)).alias("tag"))
        rows = each.groupBy("char", "before", "tag").agg(F.count(F.lit(1)).alias("n")).toPandas()
        moves = rows.groupby(["before", "tag"])["n"].sum().to_dict()
        left = {b: sum(n for (before, _), n in moves.items() if before == b) for b in ["", *TAGS]}
        self.moves = {(b, t): _weight(moves.get((b, t), 0) + 1, left[b] + 2) for b in ["", *TAGS] for t in TAGS}
        tagged, distinct = rows.groupby("tag")["n"].sum().to_dict(), rows["char"].nunique()
        size = {t: tagged.get(t, 0) + distinct + 1 for t in TAGS}
        self.unseen = {t: _weight(1, size[t]) for t in TAGS}
        self.chars = {(c, t): _weight(n + 1, size[t]) for (c, t), n in rows.groupby(["char", "tag"])["n"].sum().items()}

    def cut(self, run: str) -> list[str]:
        """The words of a run: greatest total weight, then the longest first word, and so on."""
        best: dict[str, int] = {}
        choices: list[dict[str, str]] = []
        for i in range(len(run) - 1, -1, -1):
            now, choice = {}, {}
            for tag in TAGS:
                own = self.chars.get((run[i], tag), self.unseen[tag])
                if i == len(run) - 1:
                    if tag in "SE":
                        now[tag] = own
                    continue
                options = [(self.moves[tag, t] + best[t], -k, t) for k, t in enumerate(NEXT[tag]) if t in best]
                if options:
                    total, _, choice[tag] = max(options)
                    now[tag] = own + total
            best, choices = now, [choice, *choices]
        tag = max((self.moves["", t] + best[t], -k, t) for k, t in enumerate("BS") if t in best)[2]
        words = [run[0]]
        for i in range(1, len(run)):
            tag = choices[i - 1][tag]
            if tag in "ME":
                words[-1] += run[i]
            else:
                words.append(run[i])
        return words


def join_unknown(words: Column, tagger: Tagger, han: Column) -> Column:
    """``words`` with its runs of single Han characters cut anew, and the longer words that gave (``words``, ``joined``).

    ``han`` tells for each word whether it is a single Han character.
    """
    @F.pandas_udf("struct<words: array<string>, joined: array<string>>")
    def joined(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for words, single in parts:
            out = []
            for row, flags in zip(words, single):
                cut, new, run = [], [], ""
                for word, alone in [*zip(row, flags), ("", False)]:
                    if alone:
                        run += word
                        continue
                    if run:
                        cut += (found := tagger.cut(run) if len(run) > 1 else [run])
                        new += [w for w in found if len(w) > 1]
                        run = ""
                    cut.append(word)
                out.append((cut[:-1], new))
            yield pd.DataFrame(out, columns=["words", "joined"])

    return joined(words, han)
