"""Joins of a large fact table to a lookup table, safe against size and key skew.

The planner checks a lookup's size and broadcasts only a small one; others are joined by
key. Keys that carry a large share of the fact rows (one product can be on a tenth of all
order lines) can be split off and served from a broadcast of just their lookup rows, whose
number is bounded by ``1 / hot_share``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    hot_share: float | None = None,
) -> DataFrame:
    """Join ``fact`` to ``lookup`` on ``key`` (``lookup`` holds each key at most once).

    * ``hot_share``: split off fact keys holding at least that share of the fact rows and
      serve them from a broadcast of their own lookup rows.
    * Otherwise the planner chooses: Spark broadcasts a side whose measured size is under
      ``spark.sql.autoBroadcastJoinThreshold`` (re-checked at runtime by adaptive
      execution) and else sorts and merges, splitting skewed partitions of the fact side.
    """
    if hot_share is not None:
        return split_hot_keys_join(fact, lookup, key, how, hot_share)
    return fact.join(lookup, key, how)


def split_hot_keys_join(fact: DataFrame, lookup: DataFrame, key: str, how: str, hot_share: float) -> DataFrame:
    """Join with hot keys served by a broadcast; at most ``1 / hot_share`` keys can be hot."""
    total = fact.count()
    if total == 0:
        return fact.join(lookup, key, how)
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") >= F.lit(hot_share * total)).select(key)
    hot_lookup = lookup.join(F.broadcast(hot), key, "left_semi")
    marked = fact.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), key, "left")
    hot_rows = marked.where(F.col("_hot")).drop("_hot").join(F.broadcast(hot_lookup), key, how)
    cold_rows = marked.where(F.col("_hot").isNull()).drop("_hot").join(lookup, key, how)
    return hot_rows.unionByName(cold_rows)
