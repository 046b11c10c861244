"""A stored index of titles by character pairs, for keyword searches that read little."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .small import size_checked_broadcast

PARTS = 64
PLACE = ("crawl_id", "page_no", "item_no")
HITS_BROADCAST_ROWS = 2_000_000


def pairs_of(title: Column) -> Column:
    """The distinct pairs of adjacent characters, as stored; one character is its own pair and '' has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(title) - 1, F.lit(1)))
    return F.when(title == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.transform(starts, lambda i: F.substring(title, i, 2))))


def _part(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int").alias("part")


def save_index(headlines: DataFrame, path: str) -> None:
    """Write the index of ``headlines`` to ``path``, which must not exist.

    ``entries`` has one row per pair and distinct title, named by the title's first row; ``pairs`` lists the pairs; and
    ``rows`` has every headline row under the name of its title.  Both large tables are cut into parts by a hash and
    sorted within, so a search reads few parts and few row groups of them.
    """
    first = headlines.groupBy("title").agg(F.min(F.struct(*PLACE)).alias("first"))
    named = first.select("title", "first.*")
    entries = named.select(F.explode(pairs_of(F.col("title"))).alias("pair"), *PLACE).withColumn("part", _part("pair"))
    (entries.repartitionByRange("part", "pair", *PLACE).sortWithinPartitions("part", "pair")
     .write.partitionBy("part").parquet(f"{path}/entries"))
    headlines.sparkSession.read.parquet(f"{path}/entries").select("pair", "part").distinct().write.parquet(f"{path}/pairs")
    rows = headlines.select("title", "label", "url", "time").join(named, "title").withColumn("part", _part(*PLACE))
    # The url spreads a title that many rows repeat.
    (rows.repartitionByRange("part", *PLACE, "url", "time").sortWithinPartitions("part", *PLACE)
     .write.partitionBy("part").parquet(f"{path}/rows"))


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/entries").select("pair", *PLACE)


def search_index(spark: SparkSession, path: str, keyword: str) -> DataFrame:
    """Every headline row whose title holds ``keyword``, from the saved index alone.

    Titles that have all pairs of the keyword are looked up and then compared with the keyword itself.  For a single
    character, the pairs with it are taken from the list of pairs, which is bounded by the characters in use.
    """
    rows = spark.read.parquet(f"{path}/rows")
    if keyword:
        pairs = spark.read.parquet(f"{path}/pairs")
        wanted = {keyword[i:i + 2] for i in range(len(keyword) - 1)}
        held = pairs.where(F.col("pair").isin(*wanted) if wanted else F.contains("pair", F.lit(keyword))).collect()
        entries = spark.read.parquet(f"{path}/entries").where(
            F.col("part").isin(*{r.part for r in held}) & F.col("pair").isin(*{r.pair for r in held}))
        hits = entries.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= max(1, len(wanted)))
        hits = hits.select(*PLACE, _part(*PLACE))
        rows = rows.join(size_checked_broadcast(hits, HITS_BROADCAST_ROWS), ["part", *PLACE]).where(
            F.contains("title", F.lit(keyword)))
    return rows.select("label", "title", "url", "time")
