"""Summaries, histograms, frequency tables and correlations as distributed aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.columns import equal_width_bin


def frequencies(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per non-null key combination; null keys are left out."""
    keep = F.lit(True)
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    return df.where(keep).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order) with a 1-based rank.

    Spark plans order-by-limit as a per-partition top-k merged once, so only ``k`` rows per
    partition ever move; the rank is then numbered over those ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sorted_frequencies(counts: DataFrame, key: str, by_count: bool = False, name: str = "n") -> DataFrame:
    """A frequency table with ``pos``: its 1-based place sorted by key, or by count
    descending then key. Numbering uses the distributed position operator.
    """
    from cartflow.operators.sequence import global_positions

    order = [F.col(name).desc(), F.col(key).asc()] if by_count else [F.col(key).asc()]
    return global_positions(counts, order, "pos")


def preview(df: DataFrame, key: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key`` (a unique key), with their rank."""
    return top_k(df, n, [F.col(k).asc() for k in key], "row")


def summary(df: DataFrame, value: str) -> DataFrame:
    """n, mean, sample sd, min, interpolated quartiles and max of a numeric column.

    Exact quartiles use Spark's ``percentile`` aggregate, which keeps one counter per
    distinct value and merges them map-side; meant for columns of few distinct values
    such as whole-day gaps. Use ``approx_quantiles`` for high-cardinality columns.
    """
    v = F.col(value).cast("double")
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return df.where(F.col(value).isNotNull()).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    ).select(
        "n", "mean", "sd", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        "max",
    )


def approx_quantiles(df: DataFrame, value: str, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """Quantiles from Spark's mergeable quantile sketch: one row per probability.

    Each returned value is an input element whose rank is within ``1 / accuracy`` of the
    target, and the sketch memory does not grow with the number of rows.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    sketch = df.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("_v")
    )
    zipped = F.arrays_zip(probs.alias("p"), F.col("_v").alias("value"))
    return sketch.select(F.explode(zipped).alias("_z")).select(
        F.col("_z.p").alias("p"), F.col("_z.value").alias("value")
    )


def histogram(df: DataFrame, value: str, n_bins: int, groups: list[str] | None = None) -> DataFrame:
    """Equal-width histogram per group, empty bins included.

    Bins span the group's min to max (a constant group is widened by 0.5 each side), edges
    are ``lo + i*width`` in double, and the last bin is closed. Output columns: the group
    columns, ``bin``, ``lower``, ``upper``, ``n`` and ``density`` (``n / (count * width)``).
    The per-group range table has one row per group and is broadcast.
    """
    groups = list(groups or [])
    keys = groups or ["_all"]
    values = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    if not groups:
        values = values.withColumn("_all", F.lit(0))
    ranges = (
        values.groupBy(*keys)
        .agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"), F.count(F.lit(1)).alias("_total"))
        .withColumn("_lo", F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")))
        .withColumn("_hi", F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")))
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(n_bins)))
        .select(*keys, "_lo", "_w", "_total")
    )
    binned = values.join(ranges, keys).select(
        *keys, equal_width_bin(F.col("_v"), F.col("_lo"), F.col("_w"), n_bins).alias("bin")
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(*keys, "_lo", "_w", "_total", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    out = (
        grid.join(counts, keys + ["bin"], "left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
        .withColumn("lower", F.col("_lo") + F.col("bin") * F.col("_w"))
        .withColumn("upper", F.col("_lo") + (F.col("bin") + 1) * F.col("_w"))
        .withColumn("density", F.col("n") / (F.col("_total") * F.col("_w")))
    )
    return out.select(*groups, F.col("bin").cast("int").alias("bin"), "lower", "upper", "n", "density")


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-null; null on zero variance."""
    if x == y:
        sxx = F.regr_sxx(F.col(y).cast("double"), F.col(x).cast("double"))
        return F.when(sxx > 0, F.lit(1.0))
    a, b = F.col(x).cast("double"), F.col(y).cast("double")
    sxy = F.regr_sxy(b, a)
    sxx = F.regr_sxx(b, a)
    syy = F.regr_syy(b, a)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # greatest/least skip nulls, so clamp only a defined value
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame, variables: list[str]) -> DataFrame:
    """Long-form Pearson matrix: one row per ordered pair (row_var, col_var, r).

    One aggregation pass computes every pair's co-moments; the matrix is then unpivoted.
    """
    pairs = {}
    aggs = []
    for i, a in enumerate(variables):
        for j, b in enumerate(variables):
            if j < i:
                continue
            alias = f"_r_{i}_{j}"
            pairs[(i, j)] = pairs[(j, i)] = alias
            aggs.append(pearson(a, b).alias(alias))
    wide = df.agg(*aggs)
    cells = [
        F.struct(F.lit(a).alias("row_var"), F.lit(b).alias("col_var"), F.col(pairs[(i, j)]).alias("r"))
        for i, a in enumerate(variables)
        for j, b in enumerate(variables)
    ]
    return wide.select(F.explode(F.array(*cells)).alias("_c")).select("_c.row_var", "_c.col_var", "_c.r")


def column_summaries(df: DataFrame, columns: list[str], name: str = "feature") -> DataFrame:
    """Per column: n, mean, sample sd, min and max as doubles, one row per column."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"_n{i}"),
            F.avg(v).alias(f"_mean{i}"),
            F.stddev_samp(v).alias(f"_sd{i}"),
            F.min(v).alias(f"_min{i}"),
            F.max(v).alias(f"_max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias(name),
            F.col(f"_n{i}").alias("n"),
            F.col(f"_mean{i}").alias("mean"),
            F.col(f"_sd{i}").alias("sd"),
            F.col(f"_min{i}").alias("min"),
            F.col(f"_max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_s")).select(f"_s.{name}", "_s.n", "_s.mean", "_s.sd", "_s.min", "_s.max")
