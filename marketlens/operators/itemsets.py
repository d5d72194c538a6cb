"""Frequent sets of items with totals of any measures, grown by joins and grouped sums."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir


def frequent_sets(groups: DataFrame, count: str, measures: list[str], least: int) -> DataFrame:
    """Every non-empty set of items that rows with a total ``count`` of at least ``least`` have in full.

    ``groups`` has ``items``, a sorted array of distinct strings, with a count and measures to add up.
    Returns ``items``, ``count`` and ``measures`` per set.

    Sets grow by one item a round, in the items' order. A row of a round is a set found so far and the
    items that may still follow it, so rows that differ only in passed items merge, and sets below the
    bound take all their extensions with them. No row set passes through the driver.
    """
    ensure_checkpoint_dir(groups.sparkSession)
    totals = [count, *measures]
    sums = [F.sum(c).alias(c) for c in totals]
    grown = groups.select(F.array().cast("array<string>").alias("found"), F.col("items").alias("rest"), *totals)
    rounds = []
    while True:
        step = grown.select("found", "rest", *totals, F.posexplode("rest").alias("at", "item")).select(
            F.concat("found", F.array("item")).alias("found"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), *totals)
        step = step.groupBy("found", "rest").agg(*sums).checkpoint()
        frequent = step.groupBy("found").agg(*sums).where(F.col(count) >= least).checkpoint()
        rounds.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, rounds).withColumnRenamed("found", "items")
        grown = step.where(F.size("rest") > 0).join(frequent.select("found"), "found", "left_semi")
