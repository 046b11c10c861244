"""The live home-page list: the ten newest headlines, refreshed per micro-batch.

Each batch keeps only its own top ``n`` (a per-partition top-k) and merges it
with the previous batch's list, so the state that moves is ``n`` rows.
Snapshots are keyed by batch id; a replayed batch re-reads the snapshot
before it and writes the same list again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import browse
from ..sources import news_lines
from .common import batch_path, landed_lines, latest_snapshot, previous_snapshot, run_batches

LIST_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("time", T.StringType()),
])
NEWS = ["label", "title", "url", "time"]


def start(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, n: int = 10,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    lines = landed_lines(spark, landing_dir, max_files_per_trigger)
    parsed = news_lines.split_news(lines, "repair", keep=("file_name", "line_no")).select(*NEWS)
    order = browse.time_order(False)

    def write(batch: DataFrame, batch_id: int) -> None:
        previous = previous_snapshot(spark, out_dir, batch_id, LIST_SCHEMA).select(*NEWS)
        merged = batch.orderBy(*order).limit(n).unionByName(previous)
        top = browse.top_n(merged, order, n).select("rank", *NEWS)
        top.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))

    return run_batches(parsed, write, checkpoint, available_now)


def read(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_snapshot(spark, out_dir).select("rank", *NEWS)
