"""Incremental ingest of landed news into one table: each url stored once.

Two queries work one behind the other.  The first screens landed files:

1. Lines are parsed; rejected lines, times that are not a valid ``yyyy-MM-dd HH:mm`` and empty urls go to the
   quarantine folder.
2. Lateness is decided per drop (the files sharing one ``landed_at``): a drop's watermark is the greatest event time
   of all earlier drops minus the allowed delay.  Each batch leaves the times that the next one needs, two rows at
   most, so the table does not depend on how many files a trigger takes, and a trigger reads one small file of the past.
3. Rows on time are written to the ``accepted`` folder, each url once per batch.

The second keeps the first line of every url, by (``landed_at``, ``file_name``, ``line_no``), with the help of keyed state:
it never reads the stored table.

All outputs are ``batch_id=N`` folders written with overwrite, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions import times
from ..sources import news_lines
from .common import batch_path, first_rows, landed_lines, previous_snapshot, screen_then_store

NEWS_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_us", T.LongType()),
])
PROGRESS_SCHEMA = T.StructType([
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("max_event", T.TimestampType()),
])


def _paths(out_dir: str) -> tuple[str, str, str, str]:
    root = out_dir.rstrip("/")
    return f"{root}/news", f"{root}/quarantine", f"{root}/progress", f"{root}/accepted"


def start(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, delay: str = "1 day",
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start both queries and return the one that stores news.

    With ``available_now`` the landed files are screened before this returns.  Otherwise both queries go on until they
    are stopped (``spark.streams.active`` lists them).
    """
    news_dir, quarantine_dir, progress_dir, accepted_dir = _paths(out_dir)
    lines = landed_lines(spark, landing_dir, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _screen(spark, batch, batch_id, accepted_dir, quarantine_dir, progress_dir, delay)
        finally:
            batch.unpersist()

    return screen_then_store(spark, lines, write, accepted_dir, NEWS_SCHEMA, news_dir, checkpoint, available_now)


def _screen(spark: SparkSession, batch: DataFrame, batch_id: int, accepted_dir: str, quarantine_dir: str,
            progress_dir: str, delay: str) -> None:
    parsed = news_lines.split_news(batch, "repair", keep=("file_name", "line_no", "landed_at"))
    parsed = parsed.withColumn("event", times.parse_news_time(F.col("time")))
    valid = parsed.where(F.col("event").isNotNull() & (F.col("url") != ""))

    rejected = news_lines.rejected_lines(batch).select("file_name", "line_no", "line", "reason")
    bad_fields = parsed.where(F.col("event").isNull() | (F.col("url") == "")).select(
        "file_name", "line_no", F.concat_ws(",", "label", "title", "url", "time").alias("line"),
        F.when(F.col("url") == "", F.lit("empty url")).otherwise(F.lit("bad time")).alias("reason"))
    rejected.unionByName(bad_fields).write.mode("overwrite").parquet(batch_path(quarantine_dir, batch_id))

    # One row per drop of this batch (bounded by the files a trigger may take), and two at most from the batch before.
    # A drop whose files came in several batches is still one drop: its own times never count.
    known = previous_snapshot(spark, progress_dir, batch_id, PROGRESS_SCHEMA)
    drops = (valid.groupBy("landed_at").agg(F.max("event").alias("max_event")).unionByName(known)
             .groupBy("landed_at").agg(F.max("max_event").alias("max_event")))
    before = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = drops.select("landed_at", "max_event", F.max("max_event").over(before).alias("earlier")).persist()
    try:
        on_time = valid.join(F.broadcast(marks), "landed_at").where(
            F.col("earlier").isNull() | (F.col("event") >= F.col("earlier") - F.expr(f"INTERVAL {delay}")))
        first = on_time.withColumn("landed_us", F.unix_micros("landed_at")).groupBy("url").agg(
            F.min(F.struct("landed_us", "file_name", "line_no", "label", "title", "time")).alias("r"))
        first.select("url", "r.*").select(*NEWS_SCHEMA.names).write.mode("overwrite").parquet(
            batch_path(accepted_dir, batch_id))
        # The next batch may go on with the newest drop, whose own times don't count; all others are before it.
        newest = marks.orderBy(F.desc("landed_at")).limit(1)
        passed = newest.where("earlier is not null").select(
            (F.col("landed_at") - F.expr("INTERVAL 1 MICROSECOND")).alias("landed_at"), F.col("earlier").alias("max_event"))
        newest.select("landed_at", "max_event").unionByName(passed).coalesce(1).write.mode("overwrite").parquet(
            batch_path(progress_dir, batch_id))
    finally:
        marks.unpersist()


def read(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored news table: one row per url."""
    return first_rows(spark, _paths(out_dir)[0], NEWS_SCHEMA).select("url", "label", "title", "time", "file_name", "line_no")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(_paths(out_dir)[1])
