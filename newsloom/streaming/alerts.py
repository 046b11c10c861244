"""Sensitive-term alerts: one per article url, raised by its first matching line.

Per micro-batch: parse, match the watch terms and keep each url's first
matching line by (landed_at, file_name, line_no).  A second query behind it
raises the alerts: its keyed state holds the urls that have had one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import monitor
from ..sources import news_lines
from .common import batch_path, first_rows, landed_lines, screen_then_store

ALERT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("matched_terms", T.ArrayType(T.StringType())),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_us", T.LongType()),
])


def first_alerts(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Each url's first matching row of ``rows`` with its sorted matched terms."""
    matched = monitor.matched_term_lists(rows.select(F.lower("title").alias("text")), terms)
    # Both sides grow with the lines of a trigger, so neither is broadcast.
    hits = rows.withColumn("text", F.lower("title")).join(matched.hint("merge"), "text")
    first = hits.groupBy("url").agg(F.min(F.struct(
        F.unix_micros("landed_at").alias("landed_us"), "file_name", "line_no", "label", "title", "time",
        "matched_terms")).alias("r"))
    return first.select("url", "r.*").select(*ALERT_SCHEMA.names)


def _paths(out_dir: str) -> tuple[str, str]:
    return f"{out_dir.rstrip('/')}/matches", f"{out_dir.rstrip('/')}/alerts"


def start(spark: SparkSession, landing_dir: str, terms: DataFrame, out_dir: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """``terms``: watch terms as ``(term)``; normalised here and reused by every batch."""
    matches, raised = _paths(out_dir)
    norm_terms = monitor.normalize_terms(terms).persist()
    lines = landed_lines(spark, landing_dir, max_files_per_trigger)
    parsed = news_lines.split_news(lines, "repair", keep=("file_name", "line_no", "landed_at"))
    parsed = parsed.where(F.col("url") != "")

    def write(batch: DataFrame, batch_id: int) -> None:
        first_alerts(batch, norm_terms).write.mode("overwrite").parquet(batch_path(matches, batch_id))

    return screen_then_store(spark, parsed, write, matches, ALERT_SCHEMA, raised, checkpoint, available_now)


def read(spark: SparkSession, out_dir: str) -> DataFrame:
    return first_rows(spark, _paths(out_dir)[1], ALERT_SCHEMA).select(
        "url", "label", "title", "time", "matched_terms", "file_name", "line_no")
