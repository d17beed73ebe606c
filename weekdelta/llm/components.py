"""Connected components of a link table, by repeated star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekdelta.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and the least ``root`` that it reaches, for every node in the (bigint) columns ``a`` and ``b``.

    Each round ties a node's neighbours to the least of them, first the larger neighbours, then the
    smaller ones, until every node hangs directly on its root. Rounds grow with the logarithm of the longest
    chain. Each is written to the shared checkpoint folder.
    """
    links, before = cut_lineage(links.where("a != b").select("a", "b").distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        links = _star(both, F.col("b") > F.col("a"))
        downward = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = cut_lineage(_star(downward, F.lit(True)))


def _star(links: DataFrame, moved) -> DataFrame:
    """Tie each node ``a`` and its neighbours ``b`` (those that are ``moved``) to the least of them all."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    tied = links.join(least.hint("merge"), "a")
    return tied.where(moved).select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", "least")).where("a != b").distinct()
