"""One job from stored listing pages to an updated news store and training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text
from ..operators import segment
from ..operators.small import size_checked_broadcast
from ..session import ensure_checkpoint_dir, work_path
from ..sources import listing
from ..sources.releases import Releases
from ..tables import read_table

NEWS = "url string, label string, title string, time string, corpus_title string, page_id long, item_no int"
CORPUS = "label string, title string"
FAILED = "page_id long, url string, fetched_at timestamp"
URL_BROADCAST_ROWS = 5_000_000


def _without(rows: DataFrame, held: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key``, which they hold once, is not in ``held``.

    The larger table is only probed: its keys are met with those of ``rows``, and the few found are taken out.
    """
    found = held.select(key).join(size_checked_broadcast(rows.select(key), URL_BROADCAST_ROWS), key, "left_semi").distinct()
    return rows.join(found, key, "left_anti")


def refresh(pages: DataFrame, store: DataFrame, lexicon: DataFrame, releases: Releases, year: int = 2016) -> None:
    """Add the new articles of ``pages`` to the news and the corpus, and record pages that gave none.

    An article is new if neither ``store`` nor an earlier refresh has its url.  Its first item counts, by the time its page
    was fetched, then ``page_id`` and ``item_no``.  All three tables change together; a second run adds nothing.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    items = listing.extract_items(pages, year, keep=("page_id", "fetched_at")).where("url != ''")
    first = items.groupBy("url").agg(F.min(F.struct(
        "fetched_at", "page_id", "item_no", "label", "title", "time")).alias("r")).select("url", "r.*").checkpoint()
    fresh = _without(_without(first, store, "url"), releases.read("news", NEWS), "url").withColumn(
        "text", text.clean_title(F.coalesce("title", F.lit(""))))
    news = segment.with_words(fresh, lexicon).withColumn("corpus_title", F.array_join("words", " ")).select("url", "label", "title", "time", "corpus_title", "page_id", "item_no").checkpoint()
    empty = listing.item_counts(pages, keep=("page_id", "url", "fetched_at")).where("items = 0").drop("items")
    releases.append({"news": news, "corpus": news.select("label", F.col("corpus_title").alias("title")),
                     "failed": _without(empty, releases.read("failed", FAILED), "page_id")})


def crawl_refresh(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Refresh the news in ``folder`` from all stored pages; returns what the refreshes have added to the headlines."""
    releases = Releases(spark, folder or work_path(spark, "refresh", fresh=True))
    refresh(read_table(spark, data_dir, "listing_pages"), read_table(spark, data_dir, "headlines"),
            read_table(spark, data_dir, "lexicon"), releases)
    return releases.read("news", NEWS)
