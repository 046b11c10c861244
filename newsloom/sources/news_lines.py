"""Landed news lines: ``label,title,url,time`` joined by commas, unquoted.

The crawler never quoted its fields, so a comma inside a title adds fields.
Three readings are offered:

* ``repair`` - label is the first field, url and time the last two, and the
  title is every middle field rejoined with commas;
* ``positional`` - fields one to four, further fields ignored (what the
  original scripts did);
* ``quoted`` - a quote-aware CSV record, for files written with quoting.

Lines too short to hold four fields are rejected, never silently dropped:
:func:`rejected_lines` lists them with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"  # UTF-8 byte-order mark opening some landed files
NEWS_FIELDS = ["label", "title", "url", "time"]

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored landed lines with the declared schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def clean_line(line: Column) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(line.startswith(BOM), F.substring(line, 2, 1 << 30)).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def _fields(cleaned: Column) -> Column:
    return F.split(cleaned, ",", -1)


def split_news(lines: DataFrame, mode: str = "repair", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Accepted lines as ``keep`` columns plus label, title, url, time.

    Empty fields stay ``''``.  Lines with fewer than four fields are left out.
    """
    parts = lines.select(*keep, _fields(clean_line(F.col("line"))).alias("_f"))
    parts = parts.where(F.size("_f") >= 4)
    n = F.size("_f")
    if mode == "repair":
        fields = [
            F.get("_f", 0).alias("label"),
            F.array_join(F.slice("_f", F.lit(2), n - 3), ",").alias("title"),
            F.get("_f", n - 2).alias("url"),
            F.get("_f", n - 1).alias("time"),
        ]
    elif mode == "positional":
        fields = [F.get("_f", i).alias(name) for i, name in enumerate(NEWS_FIELDS)]
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return parts.select(*keep, *fields)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become a news row, with reason ``empty`` or ``short``."""
    cleaned = clean_line(F.col("line"))
    return lines.where(F.size(_fields(cleaned)) < 4).select(
        "file_name", "line_no", "line",
        F.when(cleaned == "", F.lit("empty")).otherwise(F.lit("short")).alias("reason"))


# One CSV field: either a quoted part (doubled quotes inside) followed by any
# text up to the next comma, or unquoted text that does not start with a quote.
# Possessive, so that a long field needs no backtracking stack and an
# unterminated quote cannot match by giving characters back.
_QUOTED = '"(?:[^"]++|"")*+"[^,]*+'
_PLAIN = '(?!")[^,]*'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
CSV_RECORD = f"^{_FIELD}(?:,{_FIELD})*+$"
# Every field match consumes its leading comma (a comma is put in front of the
# record), so an empty first field cannot swallow the next one.
CSV_FIELD = f",({_FIELD})"


def _unquote(field: Column) -> Column:
    quoted = F.regexp_extract(field, '^"((?:[^"]++|"")*+)"', 1)
    rest = F.regexp_extract(field, '(?s)^"(?:[^"]++|"")*+"(.*)$', 1)
    return F.when(field.startswith('"'), F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def split_quoted(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Quote-aware reading of each line as one CSV record (fields one to four).

    Unterminated quotes, empty lines and records with fewer than four fields
    are rejected.
    """
    cleaned = clean_line(F.col("line"))
    parts = lines.select(*keep, cleaned.alias("_c")).where(
        (F.col("_c") != "") & F.col("_c").rlike(CSV_RECORD))
    parts = parts.select(*keep, F.regexp_extract_all(F.concat(F.lit(","), "_c"), F.lit(CSV_FIELD), 1).alias("_f"))
    parts = parts.where(F.size("_f") >= 4)
    return parts.select(*keep, *[_unquote(F.get("_f", i)).alias(name) for i, name in enumerate(NEWS_FIELDS)])
