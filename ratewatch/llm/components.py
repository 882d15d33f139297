"""Connected components of a link table, in rounds of joins on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.work import WorkTables


def connected_components(links: DataFrame, work: WorkTables) -> DataFrame:
    """Columns (node, component): the smallest node reachable from each linked node.

    ``links`` has columns (a, b) in any direction. Each round points every
    node's larger neighbours at the smallest node around it, then every smaller
    neighbour likewise, until no link changes; the number of rounds grows with
    the logarithm of the longest path. A node's neighbours are only ever
    reduced to their minimum, so no neighbourhood is gathered in memory.
    """
    links = work.write(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links0"
    )
    turn, before = 0, None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.unionByName(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
        turn += 1
        after = work.write(small, f"links{turn}")
        state = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        work.drop(f"links{turn - 1}")
        links = after
        if state == before:
            break
        before = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
