"""Following a security whose code changed: the code that ended is matched with a new one of a similar name.

Names are alike when at least half of their pairs of neighbouring characters
are shared. Two such names must share one of their rarest pairs, so only names
that meet in one of these are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekdelta.catalog import CODE
from weekdelta.session import cut_lineage

WEEKS = 4
ALIKE = 0.5


def character_pairs(name: Column) -> Column:
    """Distinct pairs of neighbouring characters; an empty array for NULL and for single characters."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 1, F.lit(1)))
    pairs = F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(2))))
    return F.when(F.length(name) > 1, pairs).otherwise(F.array().cast("array<string>"))


def _with_rare_pairs(side: DataFrame, counts: DataFrame, id_column: str) -> DataFrame:
    """One row for each of a name's rarest pairs, as many as a name that is alike can't all miss."""
    ranked = side.withColumn("pair", F.explode("pairs")).join(counts, "pair").groupBy(id_column).agg(
        F.array_sort(F.collect_list(F.struct("n", "pair"))).alias("ranked"))
    kept = F.slice("ranked", F.lit(1), F.size("ranked") - F.ceil(F.size("ranked") * ALIKE).cast("int") + 1)
    return side.join(ranked.select(id_column, F.explode(kept["pair"]).alias("pair")), id_column)


def candidates(lives: DataFrame, dates: list[str]) -> DataFrame:
    """Pairs of an ended code and one first listed on one of the next four of ``dates``, with similar names."""
    following = {d: dates[i + 1:i + 1 + WEEKS] for i, d in enumerate(dates[:-1])}
    days = lives.sparkSession.createDataFrame(
        [(last, first) for last, later in following.items() for first in later], "last_date string, first_date string")
    old = lives.select(F.col(CODE).alias("old_code"), "last_date", F.upper("last_name").alias("old_name"))
    old = old.withColumn("pairs", character_pairs(F.col("old_name"))).where(F.col("last_date") < dates[-1])
    new = lives.select(F.col(CODE).alias("new_code"), "first_date", F.upper("first_name").alias("new_name"))
    new = new.withColumn("pairs", character_pairs(F.col("new_name"))).where(F.col("first_date") > dates[0])
    counts = old.select("pairs").unionByName(new.select("pairs")).select(F.explode("pairs").alias("pair")).groupBy(
        "pair").agg(F.count(F.lit(1)).alias("n"))
    old = _with_rare_pairs(old, counts, "old_code").withColumnRenamed("pairs", "old_pairs").join(days, "last_date")
    new = _with_rare_pairs(new, counts, "new_code").withColumnRenamed("pairs", "new_pairs")
    shared = F.size(F.array_intersect("old_pairs", "new_pairs"))
    similarity = shared / (F.size("old_pairs") + F.size("new_pairs") - shared)
    return (old.join(new, ["first_date", "pair"]).where("old_code <> new_code").withColumn("similarity", similarity)
            .where(F.col("similarity") >= ALIKE)
            .select("old_code", "new_code", "last_date", "first_date", "old_name", "new_name", "similarity").distinct())


def best_matches(pairs: DataFrame) -> DataFrame:
    """Pairs accepted from the best downwards, each code at most once on each side.

    A pair that is the best one left for both of its codes is sure to be accepted. Each
    round accepts all such pairs and drops the others of their codes, until none is left.
    """
    order = F.struct(-F.col("similarity"), "first_date", "old_code", "new_code")
    left = cut_lineage(pairs.withColumn("place", order))
    accepted = []
    while not left.isEmpty():
        for_old = left.groupBy("old_code").agg(F.min("place").alias("place"))
        for_new = left.groupBy("new_code").agg(F.min("place").alias("place"))
        found = cut_lineage(left.join(for_old, ["old_code", "place"], "left_semi")
                            .join(for_new, ["new_code", "place"], "left_semi"))
        accepted.append(found)
        left = cut_lineage(left.join(found, "old_code", "left_anti").join(found, "new_code", "left_anti"))
    out = left
    for found in accepted:
        out = out.unionByName(found)
    return out.select("old_code", "new_code", "last_date", "first_date", "old_name", "new_name", "similarity")


def code_successions(lives: DataFrame, dates: list[str]) -> DataFrame:
    """Each ended code with the new code that continues it; ``dates`` are all listed dates, ascending."""
    if not dates:
        dates = [""]
    return best_matches(candidates(lives, dates))
