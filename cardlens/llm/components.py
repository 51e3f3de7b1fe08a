"""Connected components of a link table too large for one machine.

Alternates the two star operations of Kiveris et al. ("Connected Components in
MapReduce and Beyond", 2014): every node is linked to the smallest node it
knows, until each component is a star around its smallest node. Each pass is
written as a table, so a lost executor repeats one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.tables import Stored


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least of its neighbourhood."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two integer columns, the ends of each link in any order. Nulls
    and links of a node to itself are ignored. Returns ``node`` and ``component``
    for every node but the smallest of each component.
    """
    now = Stored(links.toDF("a", "b").dropna()
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct())
    seen = None
    while True:
        last, now = now, Stored(_smaller_to_least(_larger_to_least(now.rows)))
        last.drop()
        state = now.rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.rows.toDF("node", "component")
        seen = state
