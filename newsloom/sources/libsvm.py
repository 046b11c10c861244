"""Labelled sparse vectors written as LIBSVM text lines (``label idx:value ...``).

The lines sit in a table column rather than in files, so they are parsed
with string functions instead of Spark's file-based ``libsvm`` source; the
result is the same labelled vectors, with 1-based file indices made 0-based.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_libsvm(df: DataFrame, line_col: str = "line", key_col: str = "sample_id") -> DataFrame:
    """``(key, label, indices, vals)``; blank and ``#`` comment lines give no row."""
    trimmed = F.trim(F.col(line_col))
    rows = df.select(key_col, trimmed.alias("_t")).where((F.col("_t") != "") & ~F.col("_t").startswith("#"))
    rows = rows.select(key_col, F.split("_t", " +").alias("_tok"))
    pairs = F.transform(F.slice("_tok", 2, 1 << 30), lambda t: F.struct(
        (F.split(t, ":").getItem(0).cast("int") - 1).alias("i"),
        F.split(t, ":").getItem(1).cast("double").alias("v")))
    rows = rows.select(key_col, F.get("_tok", 0).cast("double").alias("label"),
                       F.array_sort(pairs).alias("_p"))
    return rows.select(key_col, "label", F.col("_p.i").alias("indices"), F.col("_p.v").alias("vals"))


def to_dense_features(parsed: DataFrame, num_features: int, out_col: str = "features") -> DataFrame:
    """Add an ML vector column of width ``num_features`` (absent slots are 0.0)."""
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(num_features - 1)),
        lambda i: F.aggregate(F.arrays_zip("indices", "vals"), F.lit(0.0),
                              lambda acc, p: acc + F.when(p["indices"] == i, p["vals"]).otherwise(0.0)))
    return parsed.withColumn(out_col, array_to_vector(dense))
