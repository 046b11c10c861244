"""Headline reports against independent DuckDB statements of the same result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsloom.operators import browse
from newsloom.plans import headline_reports as hr
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (hr.count_by_label, hr.COUNT_BY_LABEL_SQL),
    (hr.news_count, hr.NEWS_COUNT_SQL),
    (hr.frequent_items_exact, hr.FREQUENT_ITEMS_EXACT_SQL),
    (hr.news_without_title, hr.NEWS_WITHOUT_TITLE_SQL),
    (hr.latest_per_source, hr.LATEST_PER_SOURCE_SQL),
    (hr.count_by_source_label, hr.COUNT_BY_SOURCE_LABEL_SQL),
    (hr.latest_per_label, hr.LATEST_PER_LABEL_SQL),
    (hr.latest_news, hr.LATEST_NEWS_SQL),
    (hr.earliest_news, hr.EARLIEST_NEWS_SQL),
    (hr.news_sorted_by_time, hr.NEWS_SORTED_BY_TIME_SQL),
    (hr.crawl_delay_by_site, hr.CRAWL_DELAY_BY_SITE_SQL),
    (hr.news_by_label, hr.NEWS_BY_LABEL_SQL),
    (hr.news_search_exact, hr.NEWS_SEARCH_EXACT_SQL),
    (hr.news_search_keyword, hr.NEWS_SEARCH_KEYWORD_SQL),
    (hr.category_timeline, hr.CATEGORY_TIMELINE_SQL),
    (hr.labels_by_time, hr.LABELS_BY_TIME_SQL),
    (hr.category_preview, hr.CATEGORY_PREVIEW_SQL),
    (hr.news_head, hr.NEWS_HEAD_SQL),
    (hr.sites_list, hr.SITES_LIST_SQL),
    (hr.site_news_counts, hr.SITE_NEWS_COUNTS_SQL),
    (hr.url_title_edits, hr.URL_TITLE_EDITS_SQL),
    (hr.news_dedup_by_url, hr.NEWS_DEDUP_BY_URL_SQL),
    (hr.repeated_urls, hr.REPEATED_URLS_SQL),
    (hr.complete_time, hr.COMPLETE_TIME_SQL),
    (hr.strip_punctuation, hr.STRIP_PUNCTUATION_SQL),
    (hr.strip_ascii, hr.STRIP_ASCII_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_positions_follow_order(spark):
    out = hr.news_sorted_by_time(spark, data_dir("sf0.01"), ascending=False).orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1, len(out) + 1))
    keys = [(r.time is None, r.time) for r in out]
    non_null = [t for n, t in keys if not n]
    assert non_null == sorted(non_null, reverse=True)
    assert all(n for n, _ in keys[len(non_null):])


def test_latest_news_order_and_ties(spark):
    out = hr.latest_news(spark, data_dir("odd")).orderBy("rank").collect()
    assert [r.rank for r in out] == list(range(1, 11))
    assert [r.time for r in out] == sorted([r.time for r in out], reverse=True)


def test_sketch_has_no_false_negatives(spark):
    d = data_dir("odd")
    sketch = {r.col_name: set(r["items"]) for r in hr.frequent_items_sketch(spark, d).collect()}
    exact = hr.frequent_items_exact(spark, d).collect()
    for r in exact:
        assert r.item in sketch[r.col_name]
    assert all(len(v) <= 100 for v in sketch.values())


def test_complete_time_other_year(spark):
    df = hr.complete_time(spark, data_dir("sf0.01"), year=2017)
    leap = df.where(F.col("completed").startswith("2017-02-29")).where(F.col("ts").isNotNull()).count()
    assert leap == 0


def test_search_exact_all_parameters(spark):
    d = data_dir("sf0.01")
    row = hr.latest_news(spark, d).where("rank = 1").first()
    hits = hr.news_search_exact(spark, d, label=row.label, time=row.time, title=row.title).collect()
    assert hits and all((h.label, h.time, h.title) == (row.label, row.time, row.title) for h in hits)


def test_keyword_is_literal(spark):
    d = data_dir("odd")
    assert hr.news_search_keyword(spark, d, kw=".*").count() == duck(d).execute(
        "SELECT count(*) FROM headlines WHERE contains(title, '.*')").fetchall()[0][0]
    assert hr.news_search_keyword(spark, d, kw="").count() == duck(d).execute(
        "SELECT count(*) FROM headlines WHERE title IS NOT NULL").fetchall()[0][0]


def test_sql_view_runs_statements(spark):
    d = data_dir("odd")
    con = duck(d)
    assert_same_rows(hr.news_sql_view(spark, d), con, hr.NEWS_SQL_VIEW_SQL)
    stmt = "SELECT title, url FROM news WHERE label = '科技' AND time IS NOT NULL"
    assert_same_rows(hr.news_sql_view(spark, d, stmt), con,
                     "SELECT title, url FROM headlines WHERE label = '科技' AND time IS NOT NULL")


def test_repeated_notice_is_split_over_partitions(spark):
    h = hr._headlines(spark, data_dir("sf0.1")).select(*hr.NEWS_COLS, *hr.SIGHTING)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "32")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        placed = browse.with_positions(h, browse.time_order(True)).withColumn("part", F.spark_partition_id())
        sizes = [r["count"] for r in placed.groupBy("part").count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(sizes) <= 2 * sum(sizes) / len(sizes)
