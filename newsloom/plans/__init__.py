"""Runnable jobs: each takes ``(spark, data_dir)`` plus parameters and
returns a lazy DataFrame.  Module-level ``*_SQL`` constants state the same
result in DuckDB SQL over the stored tables and are used as test oracles."""
