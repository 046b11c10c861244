"""Monitoring jobs: sensitive headlines, daily term counts, topic heat forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import times
from ..operators import monitor
from ..tables import read_table

NEWS_COLS = ["label", "title", "url", "time"]


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.normalize_terms(read_table(spark, data_dir, "watch_terms"))


def sensitive_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct headlines whose lower-cased title contains a watch term."""
    h = read_table(spark, data_dir, "headlines")
    combos = h.groupBy(*NEWS_COLS).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("text", F.lower("title"))
    matched = monitor.matched_term_lists(combos.select("text"), _terms(spark, data_dir))
    return combos.join(matched, "text").select(
        *NEWS_COLS, "matched_terms", F.size("matched_terms").alias("hits"), "n_rows")


_TERMS_SQL = r"""
terms AS (SELECT DISTINCT lower(trim(term, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS term
          FROM watch_terms),
t AS (SELECT term FROM terms WHERE term <> '')
"""

SENSITIVE_NEWS_SQL = "WITH " + _TERMS_SQL + """,
c AS (SELECT label, title, url, time, count(*) AS n_rows FROM headlines GROUP BY ALL),
m AS (SELECT c.label, c.title, c.url, c.time, c.n_rows, t.term FROM c JOIN t ON contains(lower(c.title), t.term))
SELECT label, title, url, time, list_sort(list(DISTINCT term)) AS matched_terms,
       CAST(count(DISTINCT term) AS INTEGER) AS hits, any_value(n_rows) AS n_rows
FROM m GROUP BY label, title, url, time
"""


def sensitive_term_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watch term and publication day: matching rows and distinct urls."""
    h = read_table(spark, data_dir, "headlines")
    dated = h.select(F.lower("title").alias("text"), times.news_day(F.col("time")).alias("day"), "url").where(
        F.col("day").isNotNull())
    # Pre-aggregate to one row per (text, day, url) before joining the hits.
    grouped = dated.groupBy("text", "day", "url").agg(F.count(F.lit(1)).alias("c"))
    hits = monitor.term_hits(grouped.select("text"), _terms(spark, data_dir))
    per_url = grouped.join(hits, "text").groupBy("term", "day", "url").agg(F.sum("c").alias("c"))
    return per_url.groupBy("term", "day").agg(
        F.sum("c").cast("bigint").alias("n_rows"), F.count("url").alias("urls"))


SENSITIVE_TERM_DAILY_SQL = "WITH " + _TERMS_SQL + r""",
h AS (SELECT lower(title) AS lt, url,
             CASE WHEN regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
                   AND try_strptime(time, '%Y-%m-%d %H:%M') IS NOT NULL
                  THEN CAST(try_strptime(time, '%Y-%m-%d %H:%M') AS DATE) END AS day
      FROM headlines)
SELECT t.term, h.day, count(*) AS n_rows, count(DISTINCT h.url) AS urls
FROM h JOIN t ON contains(h.lt, t.term) WHERE h.day IS NOT NULL GROUP BY t.term, h.day
"""


def predict_heat(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Daily headline volume per topic on a dense calendar, with a next-day forecast."""
    h = read_table(spark, data_dir, "headlines")
    dated = h.select("label", times.news_day(F.col("time")).alias("day")).where(F.col("day").isNotNull())
    counts = dated.groupBy("label", "day").agg(F.count(F.lit(1)).alias("n"))
    span = dated.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    # One small job for both ends; the calendar and the day numbers use them as literals.
    lo, hi = (F.lit(v) for v in span.first())
    calendar = counts.select("label").distinct().select(
        "label", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("day"))
    daily = calendar.join(counts, ["label", "day"], "left").select(
        "label", "day", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    return monitor.daily_forecast(daily, "label", window_days, origin=lo)


PREDICT_HEAT_SQL = r"""
WITH d AS (
  SELECT label, CAST(try_strptime(time, '%Y-%m-%d %H:%M') AS DATE) AS day FROM headlines
  WHERE regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
    AND try_strptime(time, '%Y-%m-%d %H:%M') IS NOT NULL),
c AS (SELECT label, day, count(*) AS n FROM d GROUP BY ALL),
d2 AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
cal AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
        FROM d2),
grid AS (SELECT l.label, cal.day, coalesce(c.n, 0) AS n,
                CAST(cal.day - (SELECT lo FROM d2) AS BIGINT) AS x
         FROM (SELECT DISTINCT label FROM c) l CROSS JOIN cal LEFT JOIN c ON c.label = l.label AND c.day = cal.day),
w AS (SELECT label, day, n, x,
        count(*) OVER win AS k, sum(x) OVER win AS sx, sum(n) OVER win AS sy,
        sum(x * x) OVER win AS sxx, sum(x * n) OVER win AS sxy
      FROM grid WINDOW win AS (PARTITION BY label ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT label, day, n,
  greatest(CASE WHEN k * sxx - sx * sx = 0 THEN CAST(n AS DOUBLE)
           ELSE CAST(sy * (k * sxx - sx * sx) + (k * sxy - sx * sy) * (k * (x + 1) - sx) AS DOUBLE)
                / CAST(k * (k * sxx - sx * sx) AS DOUBLE) END, 0.0) AS forecast
FROM w
"""
