"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it is connected to) for every node of ``links`` (``a``, ``b``).

    Every round takes the least root among a node and its neighbours, then the root of that root, so the rounds
    grow with the logarithm of the longest chain.  They go on until nothing changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        near = (both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        least = stored(roots.join(near, "node").select("node", F.col("root").alias("was"),
                                                       F.least("root", "near").alias("root")), "roots")
        far = least.select(F.col("node").alias("root"), F.col("root").alias("far"))
        moved = stored(least.join(far, "root").select("node", "was", F.col("far").alias("root")), "roots")
        roots = moved.drop("was")
        if moved.where("root != was").isEmpty():
            return roots
