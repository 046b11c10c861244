"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsloom.session import work_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back: cuts lineage, survives lost executors."""
    path = work_path(df.sparkSession, "llm", label, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
