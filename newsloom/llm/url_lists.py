"""Which lists named a page's host at the moment it was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Widths of the time blocks, in days.  An interval is cut at the width of which it spans up to 17 blocks.
WIDTHS = (1, 16, 256, 4096, 65536)
OPEN_END = "9999-12-31"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``host``, ``since`` and ``until`` (not included) from dated ``add`` and ``remove`` entries.

    ``entries`` has ``list``, ``host``, ``action`` and ``at``.  A state lasts until the next entry for the same
    host; of entries at the same moment a removal counts.  Entries with a null in any of these are ignored.
    """
    dated = (entries.select("list", F.lower("host").alias("host"), "action", "at").dropna()
             .groupBy("list", "host", "at").agg(F.max("action").alias("action")))
    order = Window.partitionBy("list", "host").orderBy("at")
    return (dated.withColumn("until", F.coalesce(F.lead("at").over(order), F.lit(OPEN_END).cast("timestamp")))
            .where("action = 'add'").select("list", "host", F.col("at").alias("since"), "until"))


def lists_at_fetch(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``fetched_at`` and ``lists``: those that named the host, or a domain above it, just then.

    Intervals of one host don't overlap, so a time block holds few of them and a capture meets only those of its
    own block: a host with any number of captures and entries never joins all of them with each other.  Captures
    without a readable host or time are on no list; rows with the same ``page_id``, ``url`` and time have one result each.
    """
    day = F.unix_date(F.to_date("since"))
    last = F.unix_date(F.to_date("until"))
    width = F.lit(WIDTHS[-1])
    for w in reversed(WIDTHS[:-1]):
        width = F.when(last - day < 16 * w, F.lit(w)).otherwise(width)
    blocks = (validity_intervals(entries).withColumn("width", width)
              .withColumn("block", F.explode(F.sequence(F.floor(day / F.col("width")), F.floor(last / F.col("width"))))))
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = captures.select("page_id", "url", "fetched_at")
    parts = F.split("whole", r"\.")
    asked = (pages.distinct().withColumn("whole", host).where("whole != '' and fetched_at is not null")
             .withColumn("host", F.explode(F.transform(
                 F.sequence(F.lit(1), F.size(parts)),
                 lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))))
             .withColumn("width", F.explode(F.array(*map(F.lit, WIDTHS))))
             .withColumn("block", F.floor(F.unix_date(F.to_date("fetched_at")) / F.col("width"))))
    found = (asked.join(blocks, ["host", "width", "block"]).where("since <= fetched_at and fetched_at < until")
             .groupBy("page_id", "url", "fetched_at").agg(F.sort_array(F.collect_set("list")).alias("lists")))
    keys = ("page_id", "url", "fetched_at")
    same = " and ".join(f"p.{c} <=> f.{c}" for c in keys)
    return pages.alias("p").join(found.alias("f"), F.expr(same), "left").select(
        *(f"p.{c}" for c in keys), F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
