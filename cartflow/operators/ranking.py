"""Exact ranks without a single-task window.

Both helpers rank in two levels: rows go to buckets whose order agrees with the ranking
(hash prefixes, or score ranges), bucket totals (a table whose size is fixed by the bucket
count, not by the data) get running sums, and only rows inside one bucket are ranked by
a window partitioned by that bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_PREFIX_HEX = 3  # 16^3 = 4096 hash buckets per class


def split_key(key: str, seed: int) -> Column:
    """Lowercase hex MD5 of the UTF-8 text ``"<seed>:<key>"``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def class_quotas(counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Exact per-class test quotas: ``ceil(fraction * n)`` rows shared by largest remainder.

    Each class gets ``floor(t * n_c / n)``; a shortfall goes to the classes with the largest
    remainders, the smaller class value first on a tie.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    t = -(-round(fraction * n * 1_000_000) // 1_000_000)
    t = min(n, max(0, int(t)))
    quotas = {c: (t * k) // n for c, k in counts.items()}
    remainders = {c: (t * k) % n for c, k in counts.items()}
    short = t - sum(quotas.values())
    for c in sorted(counts, key=lambda c: (-remainders[c], c))[:short]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame, label: str, key: str = "order_id", seed: int = 42, test_fraction: float = 0.2
) -> DataFrame:
    """Add ``split`` ('test' or 'train'): per class, the quota of rows with the smallest
    (hash key, key) are 'test'. The result does not depend on partitioning or row order.
    """
    counts = {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(counts, test_fraction)
    spark = df.sparkSession
    quota_df = spark.createDataFrame([(c, q) for c, q in quotas.items()], f"{label} int, _quota long")

    keyed = df.withColumn("_key", split_key(key, seed)).withColumn("_bkt", F.substring("_key", 1, HASH_PREFIX_HEX))
    buckets = keyed.groupBy(label, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        buckets.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .join(F.broadcast(quota_df), label)
        .withColumn(
            "_state",
            F.when(F.col("_before") + F.col("_n") <= F.col("_quota"), F.lit("test"))
            .when(F.col("_before") >= F.col("_quota"), F.lit("train"))
            .otherwise(F.lit("edge")),
        )
        .withColumn("_left", F.col("_quota") - F.col("_before"))
        .select(label, "_bkt", "_state", "_left")
    )
    # At most (classes x 4096) rows: safe to broadcast.
    marked = keyed.join(F.broadcast(plan), [label, "_bkt"])
    settled = marked.where(F.col("_state") != "edge").withColumn("split", F.col("_state"))
    in_edge = Window.partitionBy(label, "_bkt").orderBy("_key", key)
    edge = marked.where(F.col("_state") == "edge").withColumn(
        "split", F.when(F.row_number().over(in_edge) <= F.col("_left"), F.lit("test")).otherwise(F.lit("train"))
    )
    return settled.unionByName(edge).drop("_key", "_bkt", "_state", "_left")


def score_curve(
    scored: DataFrame, groups: list[str], score: str = "y_prob", label: str = "y_true", buckets: int = 4096
) -> DataFrame:
    """One row per group and distinct score with ``pos``, ``neg`` and the running totals
    ``tp``/``fp`` of positives and negatives scoring at least that score.

    Scores are expected in [0, 1]; others are clamped into the edge buckets, which keeps the
    result exact and only affects balance.
    """
    per_score = (
        scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*groups, score)
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
        )
        .withColumn("_b", F.least(F.lit(buckets - 1), F.greatest(F.lit(0), F.floor(F.col(score) * buckets))).cast("int"))
    )
    totals = per_score.groupBy(*groups, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    higher = Window.partitionBy(*groups).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_b",
        F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_pos_above"),
        F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_neg_above"),
    )
    within = Window.partitionBy(*groups, "_b").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_score.join(offsets, groups + ["_b"])
        .withColumn("tp", (F.col("_pos_above") + F.sum("pos").over(within)).cast("long"))
        .withColumn("fp", (F.col("_neg_above") + F.sum("neg").over(within)).cast("long"))
        .select(*groups, score, "pos", "neg", "tp", "fp")
    )
