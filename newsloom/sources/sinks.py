"""Writing news tables: CSV folders, day-partitioned Parquet stores, JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import times

NEWS_FIELDS = ["label", "title", "url", "time"]
NEWS_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in NEWS_FIELDS])

# Standard CSV: fields in double quotes, a quote inside doubled, spaces kept.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def append_news_csv(df: DataFrame, folder: str) -> None:
    """Append the four news fields to a CSV folder as new files (no header).

    Every field is quoted, so commas, quotes, line breaks and edge spaces
    survive; existing files are never touched.
    """
    df.select(*NEWS_FIELDS).write.mode("append").options(**CSV_OPTIONS).csv(folder)


def read_news_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a news CSV folder back; NULL and '' both come back as ''."""
    raw = (spark.read.schema(NEWS_CSV_SCHEMA).options(**CSV_OPTIONS)
           .option("multiLine", "true").option("lineSep", "\n").option("mode", "FAILFAST").csv(folder))
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in NEWS_FIELDS])


def write_by_day(df: DataFrame, path: str, overwrite: bool = False, time_col: str = "time") -> None:
    """Store rows as Parquet partitioned by publication day.

    Rows without a valid time land in the NULL-day partition.  Rows are
    range-partitioned on (day, fetched_at) first, so every task writes few day
    folders and one busy day is spread over several files.  Without
    ``overwrite`` an existing store makes the write fail.
    """
    with_day = df.withColumn("day", times.news_day(F.col(time_col)))
    ordered = with_day.repartitionByRange(F.col("day"), F.col("fetched_at"))
    ordered.write.mode("overwrite" if overwrite else "errorifexists").partitionBy("day").parquet(path)


def read_by_day(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned store with a declared schema (``day`` as DATE)."""
    full = T.StructType([*schema.fields, T.StructField("day", T.DateType())])
    return spark.read.schema(full).parquet(path)


JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
                "ignoreNullFields": "true"}


def json_records(df: DataFrame, cols: list[str] | None = None) -> Column:
    """One JSON object per row; NULL fields omitted, times as ISO-8601 UTC."""
    names = cols or df.columns
    return F.to_json(F.struct(*names), JSON_OPTIONS)
