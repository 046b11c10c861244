"""Counts and heavy hitters over headline columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *cols: str) -> DataFrame:
    """Rows per distinct value of ``cols`` (NULL is its own group) as ``n``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def _as_items(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One ``(col_name, item)`` row per input row and column, values as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(c).cast("string").alias("item"))
                      for c in cols])
    return df.select(F.inline(pairs))


def frequent_item_candidates(df: DataFrame, cols: Sequence[str], support: float = 0.01) -> DataFrame:
    """One pass of Spark's frequent-items sketch: ``(col_name, items)`` per column.

    Every value above ``support`` of the rows is among the candidates; values
    below it may appear too.  Each array holds at most ``1 / support`` values.
    """
    sketch = df.select(*cols).stat.freqItems(list(cols), support)
    rows = F.array(*[F.struct(F.lit(c).alias("col_name"),
                              F.filter(F.col(f"{c}_freqItems").cast("array<string>"),
                                       lambda v: v.isNotNull()).alias("items"))
                     for c in cols])
    return sketch.select(F.inline(rows))


def frequent_items_exact(df: DataFrame, cols: Sequence[str], support: float = 0.01) -> DataFrame:
    """Values occurring in more than ``support * N`` rows, with exact counts.

    The sketch yields at most ``1 / support`` candidates per column (a proven
    bound, so they are broadcast); a second scan counts only those values.
    Nothing proportional to the number of distinct values is shuffled.
    """
    candidates = frequent_item_candidates(df, cols, support).select(
        "col_name", F.explode("items").alias("item"))
    total = df.agg(F.count(F.lit(1)).alias("n"))
    counted = (
        _as_items(df, cols)
        .join(F.broadcast(candidates), ["col_name", "item"], "left_semi")
        .groupBy("col_name", "item")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.where(F.col("n") > F.lit(support) * total.scalar())
