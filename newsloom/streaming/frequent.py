"""Frequent categories and titles while news files land, from a summary of bounded size.

The summary holds at most ``1 / error`` values per column, with counts that are too low by at most ``error`` times the
lines so far (Misra and Gries, 1982; merging as in Agarwal et al., 2012).  A batch is counted exactly, added to the summary
of the batch before, and cut back to size: what the first value beyond the bound counts is taken off every count.  Each
batch writes its summary as a snapshot, so a replayed batch starts from the same one and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources import news_lines
from .common import batch_path, landed_lines, latest_snapshot, previous_snapshot, run_batches

COLUMNS = ("label", "title")
SUMMARY_SCHEMA = T.StructType([
    T.StructField("col_name", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("total", T.LongType()),
])


def merged(summary: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """``summary`` with ``counts`` (both as ``SUMMARY_SCHEMA``) added, at most ``size`` values per column.

    Rows with a null ``item`` carry the number of lines in ``total``; the others' ``total`` is 0.
    """
    added = summary.unionByName(counts).groupBy("col_name", "item").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    # Only the first size + 1 values of each column go on; the filter on the rank is applied before the shuffle too.
    ranked = added.where("item is not null").withColumn("rank", F.row_number().over(
        Window.partitionBy("col_name").orderBy(F.desc("n"), "item"))).where(F.col("rank") <= size + 1)
    beyond = F.max(F.when(F.col("rank") == size + 1, F.col("n")).otherwise(0)).over(Window.partitionBy("col_name"))
    kept = ranked.withColumn("n", F.col("n") - beyond).where("n > 0").drop("rank")
    return kept.unionByName(added.where("item is null")).select(*SUMMARY_SCHEMA.names)


def start(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, error: float = 0.001,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    lines = landed_lines(spark, landing_dir, max_files_per_trigger)
    parsed = news_lines.split_news(lines, "repair", keep=("file_name", "line_no")).select(*COLUMNS)
    size = round(1 / error)

    def write(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.select(F.explode(F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(c).alias("item"))
                                                 for c in COLUMNS])).alias("v")).select("v.*")
        counts = pairs.groupBy("col_name", "item").agg(F.count(F.lit(1)).alias("n")).withColumn("total", F.lit(0).cast("long"))
        lines_so_far = pairs.groupBy("col_name").agg(F.count(F.lit(1)).alias("total")).select(
            "col_name", F.lit(None).cast("string").alias("item"), F.lit(0).cast("long").alias("n"), "total")
        before = previous_snapshot(spark, out_dir, batch_id, SUMMARY_SCHEMA)
        merged(before, counts.unionByName(lines_so_far), size).coalesce(1).write.mode("overwrite").parquet(
            batch_path(out_dir, batch_id))

    return run_batches(parsed, write, checkpoint, available_now)


def read(spark: SparkSession, out_dir: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values on more than ``support`` of all lines so far, and none on fewer than ``support - error`` of them."""
    summary = latest_snapshot(spark, out_dir).drop("total")
    totals = latest_snapshot(spark, out_dir).where("item is null").select("col_name", "total")
    found = summary.where("item is not null").join(F.broadcast(totals), "col_name")  # one row per column
    return found.where(F.col("n") > (support - error) * F.col("total")).select("col_name", "item", "n", "total")
