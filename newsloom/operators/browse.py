"""Listing, ordering and searching headlines.

Times are compared as text by code points (the stored time is a string),
NULL times last in both directions, ties broken by url, title and label so
every ordering is total up to rows that look identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def time_order(ascending: bool = True, tie_cols: Sequence[str] = ("url", "title", "label")) -> list[Column]:
    """Sort keys: time (as text, NULL last) then ascending ties, NULL last."""
    first = F.col("time").asc_nulls_last() if ascending else F.col("time").desc_nulls_last()
    return [first] + [F.col(c).asc_nulls_last() for c in tie_cols]


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows in ``order`` with ranks 1..n.

    Sort-then-limit plans as a per-partition top-k (TakeOrderedAndProject),
    so only ``n`` rows per partition ever move.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows of every group.

    A filter on ``row_number`` lets Spark insert a partial WindowGroupLimit
    before the shuffle, so a hot group ships at most ``n`` rows per input
    partition instead of all of its rows.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def with_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Global 1-based positions in ``order`` without a single-partition window.

    The table is range-sorted, written once as a reliable checkpoint (so the
    partitioning and in-partition order are fixed even if executors are lost),
    and each row's position is its partition's offset plus its index inside
    the partition.  Only one row per partition is aggregated for the offsets.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Rows that look alike are told apart by what else they hold, so that a frequent one is split over partitions.
    rest = [F.col(name) for name in ("crawl_id", "page_no", "item_no") if name in df.columns]
    sorted_rows = df.orderBy(*order, *rest).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = sorted_rows.withColumn("_rid", mid)
    tagged = tagged.withColumn("_part", F.shiftright("_rid", _PART_SHIFT))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the prefix sum runs over a table bounded by the partition count.
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), "_part")
    local = F.col("_rid") - F.shiftleft(F.col("_part"), _PART_SHIFT)
    return joined.withColumn(pos_col, (F.col("_offset") + local + 1).cast("bigint")).drop(
        "_rid", "_part", "_offset")


def filter_by_label(df: DataFrame, label: str) -> DataFrame:
    """Rows whose label equals ``label`` exactly (no trimming or case folding)."""
    return df.where(F.col("label") == F.lit(label))


def search_exact(df: DataFrame, label: str | None = None, time: str | None = None,
                 title: str | None = None) -> DataFrame:
    """Rows equal to every given value; absent values set no condition."""
    cond = F.lit(True)
    for name, value in (("label", label), ("time", time), ("title", title)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def search_keyword(df: DataFrame, kw: str, label: str | None = None, time: str | None = None) -> DataFrame:
    """Rows whose title holds ``kw`` as a literal, case-sensitive substring."""
    hit = F.col("title").contains(kw) if kw else F.col("title").isNotNull()
    return search_exact(df, label=label, time=time).where(hit)
