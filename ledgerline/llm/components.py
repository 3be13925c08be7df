"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Each round hangs every node's larger neighbours, then its smaller ones,
    onto the smallest neighbour, until only stars are left.  Each round's links
    are written to the shared checkpoint folder.  Nodes without links are not
    in the result.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = links.where("a <> b").select(low.alias("a"), high.alias("b")).distinct().checkpoint()
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()
        up = large.groupBy("b").agg(F.min("a").alias("least"))
        small = large.join(up, "b").select(F.col("least").alias("x"), F.explode(F.array("a", "b")).alias("b"))
        stars = small.where("x <> b").select(F.col("x").alias("a"), "b").distinct().checkpoint()
        # A forest of stars: no node hangs on two others, and no centre hangs on anything.
        left = stars.groupBy("b").agg(F.count("*").alias("n")).where("n > 1").limit(1).count()
        if not left and stars.join(stars.select(F.col("b").alias("a")), "a", "left_semi").limit(1).count() == 0:
            break
        links = stars
    centres = stars.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return centres.union(stars.select(F.col("b").alias("node"), F.col("a").alias("component")))
