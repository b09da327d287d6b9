"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.stage_tables import StageTables


def connected_components(links: DataFrame, tables: StageTables) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns ``a`` and ``b``; the result has ``node`` and
    ``component`` for every linked node that is not its component's smallest.

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones, until every node hangs directly on the
    smallest of its component. The number of rounds grows with the logarithm
    of the longest chain. Only links move, never a whole component.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = tables.keep("links", links.where("a <> b").select(larger, smaller).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upper = tables.keep("links", both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = tables.keep("links", lower.union(lowest).distinct())
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
