"""Running headline counts per category while news files land.

A stateful streaming aggregation (state: one count per label) in complete
mode; every micro-batch writes the full table as a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import news_lines
from .common import batch_path, landed_lines, latest_snapshot, run_batches


def start(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    lines = landed_lines(spark, landing_dir, max_files_per_trigger)
    parsed = news_lines.split_news(lines, "repair", keep=("file_name", "line_no"))
    counts = parsed.groupBy("label").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))

    return run_batches(counts, write, checkpoint, available_now, output_mode="complete")


def read(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts after the newest processed batch."""
    return latest_snapshot(spark, out_dir).select("label", "n")
