"""Shared pieces of the landing-folder streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources import news_lines

# What decides which of several lines came first.
FIRST = ("landed_us", "file_name", "line_no")


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines; files are taken oldest first."""
    reader = spark.readStream.schema(news_lines.LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(landing_dir)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def run_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, output_mode: str = "append",
                processing_time: str | None = None) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` handler and a checkpoint.

    ``available_now`` processes everything landed so far (in as many
    micro-batches as the source options allow) and stops; otherwise the query
    keeps running on a processing-time trigger.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def previous_snapshot(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """What the batch before ``batch_id`` left in a snapshot-style sink; empty before the first.

    Only that folder is read, so a trigger costs the same however many came before.  A snapshot that cannot be read is
    an error: taking it for an empty one would start the list anew.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, batch_id - 1))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot written by the newest batch of a snapshot-style sink."""
    stored = spark.read.parquet(root)
    newest = stored.agg(F.max("batch_id")).scalar()
    return stored.where(F.col("batch_id") == newest).drop("batch_id")


def store_first(spark: SparkSession, accepted_dir: str, schema: T.StructType, out_dir: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Hand on the first row of every ``url`` among the rows that another query writes to ``accepted_dir``.

    First goes by (``landed_us``, ``file_name``, ``line_no``), columns that ``schema`` must have.  Each url's first row is
    kept in the state store, so a trigger costs what its own rows cost, whatever has been stored before.  A url that only
    has later rows in a trigger is not handed on again: its first row carries the time of the trigger that brought it.
    If a row turns up later that comes before the stored one (two files of one drop taken in separate triggers), it is
    handed on too; :func:`first_rows` then returns it in place of the other.
    """
    # A batch that is repeated after a failure replaces its files; what was in the old ones is in the new ones.
    accepted = (spark.readStream.schema(schema).option("ignoreMissingFiles", "true")
                .option("recursiveFileLookup", "true").parquet(accepted_dir))
    rest = [name for name in schema.names if name not in ("url", *FIRST)]
    # Within a trigger the current time is one constant.
    first = (accepted.withColumn("trigger", F.current_timestamp())
             .groupBy("url").agg(F.min(F.struct(*FIRST, "trigger", *rest)).alias("r"))
             .where(F.col("r.trigger") == F.current_timestamp()).select("url", "r.*").select(*schema.names))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))

    return run_batches(first, write, checkpoint, available_now, output_mode="update")


def screen_then_store(spark: SparkSession, lines: DataFrame, screen: Callable[[DataFrame, int], None], accepted_dir: str,
                      schema: T.StructType, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query that writes accepted rows with ``screen``, and one behind it that stores each url's first.

    Returns the second.  With ``available_now`` it starts when the first is through, or raises the first one's error.
    """
    for folder in (accepted_dir, out_dir):  # both can be read before anything has been accepted
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/start")
    screening = run_batches(lines, screen, f"{checkpoint}/screen", available_now)
    if available_now:
        screening.awaitTermination()
    return store_first(spark, accepted_dir, schema, out_dir, f"{checkpoint}/store", available_now)


def first_rows(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """One row per ``url`` of a table written by :func:`store_first`."""
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(out_dir)
    rest = [name for name in schema.names if name not in ("url", *FIRST)]
    first = rows.groupBy("url").agg(F.min(F.struct(*FIRST, *rest)).alias("r"))
    return first.select("url", *[F.col("r").getField(name).alias(name) for name in (*FIRST, *rest)])
