"""Browse, rank, search and count reports over crawled headlines.

Every report reads the whole ``headlines`` table; repeats are kept because
the crawler appends a row each time it sees an item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text, times, urls
from ..operators import aggregates, browse
from ..tables import read_table

NEWS_COLS = ["label", "title", "url", "time"]
#: Where the crawler saw a row: tells apart rows that repeat one headline.
SIGHTING = ("crawl_id", "page_no", "item_no")
DEFAULT_LABEL = "科技"  # technology, the category the original scripts browse


def _headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "headlines")


def count_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines per category, repeats included; '' and padded labels stay apart."""
    return aggregates.count_by(_headlines(spark, data_dir).select("label"), "label")


COUNT_BY_LABEL_SQL = "SELECT label, count(*) AS n FROM headlines GROUP BY label"


def news_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of headline rows."""
    return _headlines(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


NEWS_COUNT_SQL = "SELECT count(*) AS n FROM headlines"


def frequent_items_exact(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Labels and titles above ``support`` of all rows, with exact counts."""
    h = _headlines(spark, data_dir)
    return aggregates.frequent_items_exact(h, ["label", "title"], support).select(
        "col_name", "item", F.col("n").cast("bigint"))


FREQUENT_ITEMS_EXACT_SQL = """
WITH items AS (
  SELECT 'label' AS col_name, label AS item FROM headlines
  UNION ALL SELECT 'title', title FROM headlines)
SELECT col_name, item, count(*) AS n FROM items WHERE item IS NOT NULL
GROUP BY col_name, item
HAVING count(*) > 0.01 * (SELECT count(*) FROM headlines)
"""


def frequent_items_sketch(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """One-pass candidate heavy hitters per column (false positives allowed)."""
    return aggregates.frequent_item_candidates(_headlines(spark, data_dir), ["label", "title"], support)


def news_without_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every headline row without its title."""
    return _headlines(spark, data_dir).drop("title")


NEWS_WITHOUT_TITLE_SQL = "SELECT * EXCLUDE (title) FROM headlines"


def _with_host(df: DataFrame) -> DataFrame:
    return df.withColumn("host", urls.url_host(F.col("url")))


HOST_SQL = ("CASE WHEN regexp_matches(trim(url), '(?i)^https?://') "
            "THEN lower(regexp_extract(trim(url), '(?i)^https?://([^/?#:]*)', 1)) END")


def latest_per_source(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest ``n`` headlines of every source (url host); no-host rows left out."""
    h = _with_host(_headlines(spark, data_dir).select(*NEWS_COLS)).where(F.col("host").isNotNull())
    ranked = browse.top_n_per_group(h, ["host"], browse.time_order(False), n)
    return ranked.select("host", "rank", *NEWS_COLS)


LATEST_PER_SOURCE_SQL = f"""
SELECT host, CAST(rank AS INTEGER) AS rank, label, title, url, time FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY time DESC NULLS LAST,
         url ASC NULLS LAST, title ASC NULLS LAST, label ASC NULLS LAST) AS rank
  FROM (SELECT *, {HOST_SQL} AS host FROM headlines) WHERE host IS NOT NULL)
WHERE rank <= 10
"""


def count_by_source_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source host and category; rows without a host form a NULL host."""
    h = _with_host(_headlines(spark, data_dir).select("url", "label"))
    return aggregates.count_by(h, "host", "label")


COUNT_BY_SOURCE_LABEL_SQL = f"SELECT {HOST_SQL} AS host, label, count(*) AS n FROM headlines GROUP BY ALL"


def latest_per_label(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest ``n`` headlines of every category."""
    h = _headlines(spark, data_dir).select(*NEWS_COLS)
    ranked = browse.top_n_per_group(h, ["label"], browse.time_order(False, ("url", "title")), n)
    return ranked.select("label", "rank", "title", "url", "time")


LATEST_PER_LABEL_SQL = """
SELECT label, CAST(rank AS INTEGER) AS rank, title, url, time FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY time DESC NULLS LAST,
         url ASC NULLS LAST, title ASC NULLS LAST) AS rank FROM headlines)
WHERE rank <= 10
"""


def latest_news(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The home page: the ``n`` newest headlines by time text."""
    h = _headlines(spark, data_dir).select(*NEWS_COLS)
    return browse.top_n(h, browse.time_order(False), n).select("rank", *NEWS_COLS)


LATEST_NEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY time DESC NULLS LAST, url ASC NULLS LAST,
       title ASC NULLS LAST, label ASC NULLS LAST) AS INTEGER) AS rank, label, title, url, time
FROM headlines ORDER BY rank LIMIT 10
"""


def earliest_news(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` oldest headlines by time text."""
    h = _headlines(spark, data_dir).select(*NEWS_COLS)
    return browse.top_n(h, browse.time_order(True), n).select("rank", *NEWS_COLS)


EARLIEST_NEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY time ASC NULLS LAST, url ASC NULLS LAST,
       title ASC NULLS LAST, label ASC NULLS LAST) AS INTEGER) AS rank, label, title, url, time
FROM headlines ORDER BY rank LIMIT 10
"""


def news_sorted_by_time(spark: SparkSession, data_dir: str, ascending: bool = True) -> DataFrame:
    """All headlines with their position in time order (either direction)."""
    h = _headlines(spark, data_dir).select(*NEWS_COLS, *SIGHTING)
    return browse.with_positions(h, browse.time_order(ascending)).select("pos", *NEWS_COLS)


NEWS_SORTED_BY_TIME_SQL = """
SELECT row_number() OVER (ORDER BY time ASC NULLS LAST, url ASC NULLS LAST,
       title ASC NULLS LAST, label ASC NULLS LAST) AS pos, label, title, url, time
FROM headlines
"""


def news_by_label(spark: SparkSession, data_dir: str, label: str = DEFAULT_LABEL) -> DataFrame:
    """Every headline of one category, matched exactly."""
    return browse.filter_by_label(_headlines(spark, data_dir), label).select(*NEWS_COLS)


NEWS_BY_LABEL_SQL = "SELECT label, title, url, time FROM headlines WHERE label = '科技'"


def news_search_exact(spark: SparkSession, data_dir: str, label: str | None = DEFAULT_LABEL,
                      time: str | None = None, title: str | None = None) -> DataFrame:
    """Headlines equal to each given label, time text and whole title."""
    return browse.search_exact(_headlines(spark, data_dir), label, time, title).select(*NEWS_COLS)


NEWS_SEARCH_EXACT_SQL = "SELECT label, title, url, time FROM headlines WHERE label = '科技'"

DEFAULT_KEYWORD = "国"  # "country", a character common in headlines


def news_search_keyword(spark: SparkSession, data_dir: str, kw: str = DEFAULT_KEYWORD,
                        label: str | None = None, time: str | None = None) -> DataFrame:
    """Headlines whose title contains ``kw`` literally, optionally in one category and time."""
    return browse.search_keyword(_headlines(spark, data_dir), kw, label, time).select(*NEWS_COLS)


NEWS_SEARCH_KEYWORD_SQL = "SELECT label, title, url, time FROM headlines WHERE contains(title, '国')"


def category_timeline(spark: SparkSession, data_dir: str, label: str = DEFAULT_LABEL) -> DataFrame:
    """One category, oldest first, with positions."""
    h = browse.filter_by_label(_headlines(spark, data_dir).select(*NEWS_COLS, *SIGHTING), label)
    return browse.with_positions(h, browse.time_order(True, ("url", "title"))).select("pos", *NEWS_COLS)


CATEGORY_TIMELINE_SQL = """
SELECT row_number() OVER (ORDER BY time ASC NULLS LAST, url ASC NULLS LAST, title ASC NULLS LAST) AS pos,
       label, title, url, time
FROM headlines WHERE label = '科技'
"""


def labels_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's category in time order; the time itself is not returned."""
    h = _headlines(spark, data_dir).select(*NEWS_COLS, *SIGHTING)
    return browse.with_positions(h, browse.time_order(True)).select("pos", "label")


LABELS_BY_TIME_SQL = """
SELECT row_number() OVER (ORDER BY time ASC NULLS LAST, url ASC NULLS LAST,
       title ASC NULLS LAST, label ASC NULLS LAST) AS pos, label
FROM headlines
"""


def category_preview(spark: SparkSession, data_dir: str, label: str = DEFAULT_LABEL, n: int = 3) -> DataFrame:
    """A few headlines of one category, ordered by url, time and title."""
    h = browse.filter_by_label(_headlines(spark, data_dir).select(*NEWS_COLS), label)
    order = [F.col("url").asc_nulls_last(), F.col("time").asc_nulls_last(), F.col("title").asc_nulls_last()]
    return browse.top_n(h, order, n).select("rank", *NEWS_COLS)


CATEGORY_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY url ASC NULLS LAST, time ASC NULLS LAST, title ASC NULLS LAST)
       AS INTEGER) AS rank, label, title, url, time
FROM headlines WHERE label = '科技' ORDER BY rank LIMIT 3
"""

HEADLINE_COLS = ["crawl_id", "page_no", "item_no", "label", "title", "url", "time", "fetched_at"]


def news_head(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows in crawl order, all columns."""
    order = [F.col(c).asc_nulls_last() for c in ("fetched_at", "crawl_id", "page_no", "item_no")]
    return browse.top_n(_headlines(spark, data_dir), order, n).select("rank", *HEADLINE_COLS)


NEWS_HEAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fetched_at, crawl_id, page_no, item_no) AS INTEGER) AS rank, *
FROM headlines ORDER BY rank LIMIT 3
"""


def sites_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All crawled sites exactly as stored."""
    return read_table(spark, data_dir, "sites").select("title", "url")


SITES_LIST_SQL = "SELECT title, url FROM sites"



def site_news_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline rows, distinct urls and newest time per crawled site, matched by url host.

    Sites are de-duplicated on trimmed title and host; a site with no rows
    shows zeros, so a source that stopped yielding news stands out.
    Headlines are reduced per (host, url) and then per host before the join,
    so a host holding a third of all rows is collapsed map-side and the join
    sees one row per host; that side is already hash-partitioned by host, so
    only the small site list moves.
    """
    sites = read_table(spark, data_dir, "sites").select(
        F.trim("title").alias("site_title"), urls.url_host(F.col("url")).alias("host")).distinct()
    h = _with_host(_headlines(spark, data_dir).select("url", "time")).where(F.col("host").isNotNull())
    per_url = h.groupBy("host", "url").agg(F.count(F.lit(1)).alias("c"), F.max("time").alias("t"))
    per_host = per_url.groupBy("host").agg(
        F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_urls"), F.max("t").alias("latest_time"))
    joined = sites.join(per_host, "host", "left")
    return joined.select("site_title", "host",
                         F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                         F.coalesce("n_urls", F.lit(0)).cast("bigint").alias("n_urls"), "latest_time")


SITE_NEWS_COUNTS_SQL = f"""
WITH s AS (SELECT DISTINCT trim(title) AS site_title, {HOST_SQL} AS host FROM sites),
h AS (SELECT {HOST_SQL} AS host, count(*) AS n_rows, count(DISTINCT url) AS n_urls, max(time) AS latest_time
      FROM headlines GROUP BY 1)
SELECT s.site_title, s.host, coalesce(h.n_rows, 0) AS n_rows, coalesce(h.n_urls, 0) AS n_urls, h.latest_time
FROM s LEFT JOIN h ON s.host = h.host
"""


NEWS_VIEW = "news"
DEFAULT_NEWS_SQL = "SELECT label, count(*) AS n FROM news GROUP BY label"


def news_sql_view(spark: SparkSession, data_dir: str, statement: str = DEFAULT_NEWS_SQL,
                  view: str = NEWS_VIEW) -> DataFrame:
    """Expose the four news fields of every headline to SQL and run ``statement``.

    The headlines are registered as the temporary view ``view`` (``news`` by
    default) of this session, so analysts can query crawled news in plain
    SQL; the default statement counts headlines per category.  The view is
    a lazy plan over the Parquet table, so a statement's filters and columns
    still reach the scan.
    """
    _headlines(spark, data_dir).select(*NEWS_COLS).createOrReplaceTempView(view)
    return spark.sql(statement)


NEWS_SQL_VIEW_SQL = "SELECT label, count(*) AS n FROM headlines GROUP BY label"


def news_dedup_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per exact url: its first sighting by fetch time and crawl position.

    ``min`` over a struct led by the ordering keys picks the first row with a
    partial (map-side) aggregate, so a url on a tenth of all rows is reduced
    before it is shuffled.
    """
    h = _headlines(spark, data_dir).where(F.col("url").isNotNull())
    first = F.min(F.struct("fetched_at", "crawl_id", "page_no", "item_no", "label", "title", "time")).alias("r")
    return h.groupBy("url").agg(first).select(
        "url", "r.crawl_id", "r.page_no", "r.item_no", "r.label", "r.title", "r.time", "r.fetched_at")


NEWS_DEDUP_BY_URL_SQL = """
SELECT url, crawl_id, page_no, item_no, label, title, time, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, crawl_id, page_no, item_no) AS rn
  FROM headlines WHERE url IS NOT NULL) WHERE rn = 1
"""


def crawl_delay_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from an article's time to its first fetch, per source and publication day: stale feeds stand out."""
    articles = news_dedup_by_url(spark, data_dir).select(
        urls.url_host(F.col("url")).alias("host"), times.news_day(F.col("time")).alias("day"),
        ((F.unix_micros("fetched_at") - F.unix_micros(times.parse_news_time(F.col("time")))) / 1e6).alias("delay"))
    return articles.groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("articles"), F.min("delay").alias("min_delay"), F.median("delay").alias("median_delay"),
        F.max("delay").alias("max_delay"))


CRAWL_DELAY_BY_SITE_SQL = r"""
WITH a AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, crawl_id, page_no, item_no) AS rn
           FROM headlines WHERE url IS NOT NULL),
t AS (SELECT *, trim(url, ' ') AS u, CASE WHEN regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
             THEN try_strptime(time, '%Y-%m-%d %H:%M') END AS ev FROM a WHERE rn = 1),
d AS (SELECT CASE WHEN regexp_matches(u, '^https?://', 'i') THEN lower(regexp_extract(u, '^https?://([^/?#:]*)', 1, 'i')) END
             AS host, CAST(ev AS DATE) AS day, (epoch_us(fetched_at) - epoch_us(ev)) / 1e6 AS delay FROM t)
SELECT host, day, count(*) AS articles, min(delay) AS min_delay, median(delay) AS median_delay, max(delay) AS max_delay
FROM d GROUP BY host, day
"""


def repeated_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urls held by two or more rows, with distinct titles and first/last fetch."""
    h = _headlines(spark, data_dir).where(F.col("url").isNotNull())
    # Count per (url, title) first: the distinct-title count then needs no Expand.
    per_title = h.groupBy("url", "title").agg(
        F.count(F.lit(1)).alias("c"), F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi"))
    agg = per_title.groupBy("url").agg(
        F.sum("c").alias("n_rows"), F.count("title").alias("titles"),
        F.min("lo").alias("first_fetched"), F.max("hi").alias("last_fetched"))
    return agg.where(F.col("n_rows") >= 2).select(
        "url", F.col("n_rows").cast("bigint"), F.col("titles").cast("bigint"), "first_fetched", "last_fetched")


REPEATED_URLS_SQL = """
SELECT url, count(*) AS n_rows, count(DISTINCT title) AS titles,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM headlines WHERE url IS NOT NULL GROUP BY url HAVING count(*) >= 2
"""


def url_title_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urls that came back with an edited title: their titles in order of first sighting.

    Rows are reduced to one per (url, title) with its first fetch time before
    grouping per url, so the gathered list holds one entry per distinct title,
    never one per crawl row.
    """
    h = _headlines(spark, data_dir).where(F.col("url").isNotNull())
    per_title = h.groupBy("url", "title").agg(F.min("fetched_at").alias("first_seen"))
    per_url = per_title.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.array_sort(F.collect_list(F.struct("first_seen", "title"))).alias("seen"))
    return per_url.where(F.col("n_titles") >= 2).select(
        "url", F.col("n_titles").cast("bigint"), F.col("seen.title").alias("titles"))


URL_TITLE_EDITS_SQL = """
WITH t AS (SELECT url, title, min(fetched_at) AS f FROM headlines WHERE url IS NOT NULL GROUP BY url, title)
SELECT url, count(*) AS n_titles, list(title ORDER BY f, title) AS titles FROM t GROUP BY url HAVING count(*) >= 2
"""


def complete_time(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Re-date times with ``year`` and derive a UTC timestamp (NULL if invalid)."""
    h = _headlines(spark, data_dir)
    completed = times.complete_time(F.col("time"), year)
    return h.select("crawl_id", "page_no", "item_no", "time", completed.alias("completed")).withColumn(
        "ts", times.parse_news_time(F.col("completed")))


TIME_SHAPE_SQL = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$'"

COMPLETE_TIME_SQL = f"""
WITH c AS (
  SELECT crawl_id, page_no, item_no, time,
         '2016-' || CASE WHEN starts_with(time, '2016-') THEN substr(time, 6) ELSE time END AS completed
  FROM headlines)
SELECT *, CASE WHEN regexp_matches(completed, {TIME_SHAPE_SQL})
          THEN CAST(try_strptime(completed || ' +0000', '%Y-%m-%d %H:%M %z') AS TIMESTAMPTZ) END AS ts
FROM c
"""


def _distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _headlines(spark, data_dir).select("title").where(F.col("title").isNotNull()).distinct()


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles with the corpus and helper punctuation variants removed."""
    t = _distinct_titles(spark, data_dir)
    return t.select("title", text.strip_punctuation(F.col("title"), "corpus").alias("corpus"),
                    text.strip_punctuation(F.col("title"), "helper").alias("helper"))


STRIP_PUNCTUATION_SQL = r"""
SELECT title,
  regexp_replace(title, '[\x09-\x0D\x20\+\.\!\/\_\,\$\%\^\*\(\"\''\~\@\#\&—！：，。？、￥…（）《》“”]', '', 'g') AS corpus,
  regexp_replace(title, '[\x09-\x0D\x20\+\.\!\/\_\,\$\%\^\*\(\"\''\~\@\#\&—！：，。？、￥…（）]', '', 'g') AS helper
FROM (SELECT DISTINCT title FROM headlines WHERE title IS NOT NULL)
"""


def strip_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles with every printable ASCII character and ASCII space removed."""
    t = _distinct_titles(spark, data_dir)
    return t.select("title", text.strip_ascii(F.col("title")).alias("stripped"))


STRIP_ASCII_SQL = r"""
SELECT title, regexp_replace(title, '[\x09-\x0D\x20-\x7E]', '', 'g') AS stripped
FROM (SELECT DISTINCT title FROM headlines WHERE title IS NOT NULL)
"""
