"""Jobs over landed news lines: typed scans, rejects and quote-aware parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import libsvm, news_lines
from ..tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_lines.read_lines(spark, f"{data_dir.rstrip('/')}/news_lines.parquet")


def news_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed news rows; titles with commas are rejoined, short lines quarantined."""
    return news_lines.split_news(_lines(spark, data_dir), "repair")


_CLEAN_LINE_SQL = """
WITH c AS (
  SELECT file_name, line_no, line,
    CASE WHEN ends_with(b, chr(13)) THEN b[1:length(b) - 1] ELSE b END AS cl
  FROM (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN line[2:] ELSE line END AS b FROM news_lines)),
p AS (SELECT *, string_split(cl, ',') AS f FROM c)
"""

NEWS_SCAN_SQL = _CLEAN_LINE_SQL + """
SELECT file_name, line_no, f[1] AS label, array_to_string(f[2:len(f) - 2], ',') AS title,
       f[len(f) - 1] AS url, f[len(f)] AS time
FROM p WHERE len(f) >= 4
"""


def news_scan_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields one to four by position, as the original scripts read them."""
    return news_lines.split_news(_lines(spark, data_dir), "positional")


NEWS_SCAN_POSITIONAL_SQL = _CLEAN_LINE_SQL + """
SELECT file_name, line_no, f[1] AS label, f[2] AS title, f[3] AS url, f[4] AS time
FROM p WHERE len(f) >= 4
"""


def news_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot become a news row, with the reason."""
    return news_lines.rejected_lines(_lines(spark, data_dir))


NEWS_LINE_REJECTS_SQL = _CLEAN_LINE_SQL + """
SELECT file_name, line_no, line, CASE WHEN cl = '' THEN 'empty' ELSE 'short' END AS reason
FROM p WHERE len(f) < 4
"""


def quoted_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read as quote-aware CSV records into the four news fields."""
    return news_lines.split_quoted(_lines(spark, data_dir))


def libsvm_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sparse vectors parsed from LIBSVM text lines."""
    return libsvm.parse_libsvm(read_table(spark, data_dir, "vector_samples"))


LIBSVM_SCAN_SQL = r"""
WITH t AS (SELECT sample_id, trim(line) AS l FROM vector_samples),
k AS (SELECT sample_id, regexp_split_to_array(l, ' +') AS tok FROM t WHERE l <> '' AND NOT starts_with(l, '#')),
p AS (SELECT sample_id, CAST(tok[1] AS DOUBLE) AS label,
        list_sort(list_transform(tok[2:], lambda x: {'i': CAST(split_part(x, ':', 1) AS INTEGER) - 1,
                                               'v': CAST(split_part(x, ':', 2) AS DOUBLE)})) AS pr
      FROM k)
SELECT sample_id, label, list_transform(pr, lambda x: x.i) AS indices, list_transform(pr, lambda x: x.v) AS vals FROM p
"""
