"""Several tables that grow together: what one run adds appears in all of them at once, or in none."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Releases:
    """Tables under one folder.  Each run writes its rows to folders of its own and lists its name last.

    Readers take the listed folders only, so a run that ends between two writes leaves nothing to see.  The list has
    one row per run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def names(self) -> list[str]:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/releases")
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return []
        return sorted(r.name for r in self.spark.read.schema("name string").parquet(f"{self.root}/releases").collect())

    def read(self, table: str, schema: str) -> DataFrame:
        """All listed rows of a table; empty before the first run."""
        paths = [f"{self.root}/{table}/{name}" for name in self.names()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def append(self, tables: dict[str, DataFrame]) -> None:
        name = uuid.uuid4().hex
        for table, rows in tables.items():
            rows.write.parquet(f"{self.root}/{table}/{name}")
        self.spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").parquet(f"{self.root}/releases")
