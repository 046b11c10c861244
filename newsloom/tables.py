"""Reading the stored tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NEWS_FIELDS = ("label", "title", "url", "time")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame (schema from the files)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
