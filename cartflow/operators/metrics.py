"""Evaluation of scored rows (columns ``y_true``, ``y_prob``, ``y_pred``), per group.

Every metric takes optional grouping columns (usually ``model``), so one plan evaluates
every model at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions.columns import above_threshold, ratio
from cartflow.operators.ranking import score_curve


def predict_class(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``y_pred`` = 1 when ``y_prob`` is strictly above ``threshold``; null score gives null."""
    return scored.withColumn("y_pred", above_threshold("y_prob", threshold))


def _cell(t: int, p: int) -> Column:
    return F.sum(F.when((F.col("y_true") == t) & (F.col("y_pred") == p), 1).otherwise(0)).cast("long")


def confusion_counts(predicted: DataFrame, groups: list[str]) -> DataFrame:
    """One row per group with ``tn``, ``fp``, ``fn``, ``tp``."""
    return predicted.groupBy(*groups).agg(
        _cell(0, 0).alias("tn"), _cell(0, 1).alias("fp"), _cell(1, 0).alias("fn"), _cell(1, 1).alias("tp")
    )


def confusion_matrix(predicted: DataFrame, groups: list[str]) -> DataFrame:
    """Four rows per group, one per (y_true, y_pred) cell; empty cells show 0."""
    counts = confusion_counts(predicted, groups)
    cells = F.array(*[
        F.struct(F.lit(t).alias("y_true"), F.lit(p).alias("y_pred"), F.col(name).alias("n"))
        for t, p, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    ])
    return counts.select(*groups, F.explode(cells).alias("_c")).select(
        *groups, "_c.y_true", "_c.y_pred", F.col("_c.n").cast("long").alias("n")
    )


def ranking_metrics(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Exact ROC-AUC (ties count half) and step-wise average precision per group."""
    curve = score_curve(scored, groups)
    return curve.groupBy(*groups).agg(
        F.try_divide(
            F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)),
            F.sum("pos").cast("double") * F.sum("neg").cast("double"),
        ).alias("roc_auc"),
        F.try_divide(F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))), F.sum("pos").cast("double")).alias(
            "average_precision"
        ),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    ).withColumn(
        "roc_auc", F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("roc_auc"))
    ).withColumn("average_precision", F.when(F.col("_p") > 0, F.col("average_precision"))).drop("_p", "_n")


def approx_roc_auc(scored: DataFrame, groups: list[str], bins: int = 65536) -> DataFrame:
    """ROC-AUC from fixed score bins over [0, 1]: one aggregation, state of ``bins`` counts
    per group. Pairs in the same bin count as ties, so the error is at most half the share
    of positive-negative pairs that share a bin.
    """
    binned = scored.where(F.col("y_prob").isNotNull() & F.col("y_true").isNotNull()).withColumn(
        "_s", F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor(F.col("y_prob") * bins))).cast("double")
    )
    curve = score_curve(binned.drop("y_prob").withColumnRenamed("_s", "y_prob"), groups, buckets=1)
    return curve.groupBy(*groups).agg(
        F.try_divide(
            F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)),
            F.sum("pos").cast("double") * F.sum("neg").cast("double"),
        ).alias("roc_auc_approx"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    ).withColumn("roc_auc_approx", F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("roc_auc_approx"))).drop("_p", "_n")


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_report(predicted: DataFrame, groups: list[str]) -> DataFrame:
    """Five rows per group: classes '0' and '1', 'accuracy', 'macro avg', 'weighted avg'.

    Undefined precision, recall or F1 (0/0) is 0; no rounding.
    """
    c = confusion_counts(predicted, groups)
    tn, fp, fn, tp = (F.col(x) for x in ["tn", "fp", "fn", "tp"])
    s0, s1 = tn + fp, tp + fn
    total = s0 + s1
    p0, r0 = ratio(tn, tn + fn, 0.0), ratio(tn, s0, 0.0)
    p1, r1 = ratio(tp, tp + fp, 0.0), ratio(tp, s1, 0.0)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)

    def row(label: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(label).alias("row_label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), s.cast("long").alias("support"),
        )

    def weighted(a: Column, b: Column) -> Column:
        return ratio(a * s0 + b * s1, total, 0.0)

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), ratio(tn + tp, total, 0.0), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), total),
    )
    return c.select(*groups, F.explode(rows).alias("_r")).select(
        *groups, "_r.row_label", "_r.precision", "_r.recall", "_r.f1", "_r.support"
    )


def threshold_metrics(scored: DataFrame, groups: list[str], thresholds: list[float]) -> DataFrame:
    """Positive-class precision and recall at each threshold, from one aggregation pass."""
    aggs = []
    for i, t in enumerate(thresholds):
        above = F.col("y_prob") > F.lit(t)
        pos = F.col("y_true") == 1
        aggs += [
            F.sum(F.when(above & pos, 1).otherwise(0)).cast("long").alias(f"_tp{i}"),
            F.sum(F.when(above & ~pos, 1).otherwise(0)).cast("long").alias(f"_fp{i}"),
            F.sum(F.when(~above & pos, 1).otherwise(0)).cast("long").alias(f"_fn{i}"),
        ]
    wide = scored.where(F.col("y_prob").isNotNull() & F.col("y_true").isNotNull()).groupBy(*groups).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"_tp{i}").alias("tp"), F.col(f"_fp{i}").alias("fp"), F.col(f"_fn{i}").alias("fn"),
        )
        for i, t in enumerate(thresholds)
    ])
    out = wide.select(*groups, F.explode(rows).alias("_r")).select(*groups, "_r.threshold", "_r.tp", "_r.fp", "_r.fn")
    return out.withColumn("precision", ratio(F.col("tp"), F.col("tp") + F.col("fp"), 0.0)).withColumn(
        "recall", ratio(F.col("tp"), F.col("tp") + F.col("fn"), 0.0)
    )


def model_comparison(scored: DataFrame, groups: list[str], threshold: float = 0.5) -> DataFrame:
    """Headline metrics and confusion counts side by side, one row per group."""
    predicted = predict_class(scored, threshold)
    counts = confusion_counts(predicted, groups).withColumn(
        "n", F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    )
    sizes = scored.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rows"))
    ranks = ranking_metrics(scored, groups)
    return (
        sizes.join(counts, groups, "left")
        .join(ranks, groups, "left")
        .select(
            *groups,
            F.col("_rows").alias("n"),
            "roc_auc",
            "average_precision",
            ratio(F.col("tn") + F.col("tp"), F.col("_rows")).alias("accuracy"),
            "tn", "fp", "fn", "tp",
        )
    )


def report_lines(report: DataFrame, groups: list[str], digits: int = 2) -> DataFrame:
    """The classification report as fixed-width text lines (``line_no``, ``line``) per group.

    Layout: a header, the two class rows, a blank line, then accuracy and the two averages,
    labels right-aligned to 12 characters, values to 9 with ``digits`` decimals.
    """
    num = f"%9.{digits}f"
    body = F.format_string(
        f"%12s  {num} {num} {num} %9d", F.col("row_label"), F.col("precision"), F.col("recall"), F.col("f1"), F.col("support")
    )
    accuracy = F.format_string(f"%12s  %9s %9s {num} %9d", F.col("row_label"), F.lit(""), F.lit(""), F.col("f1"), F.col("support"))
    position = (
        F.when(F.col("row_label") == "0", 2).when(F.col("row_label") == "1", 3)
        .when(F.col("row_label") == "accuracy", 5).when(F.col("row_label") == "macro avg", 6).otherwise(7)
    )
    rows = report.select(
        *groups, position.alias("line_no"),
        F.when(F.col("row_label") == "accuracy", accuracy).otherwise(body).alias("line"),
    )
    header = F.format_string("%12s  %9s %9s %9s %9s", F.lit(""), F.lit("precision"), F.lit("recall"), F.lit("f1-score"), F.lit("support"))
    keys = report.select(*groups).distinct()
    fixed = keys.select(
        *groups,
        F.explode(F.array(
            F.struct(F.lit(0).alias("line_no"), header.alias("line")),
            F.struct(F.lit(1).alias("line_no"), F.lit("").alias("line")),
            F.struct(F.lit(4).alias("line_no"), F.lit("").alias("line")),
        )).alias("_l"),
    ).select(*groups, "_l.line_no", "_l.line")
    return rows.unionByName(fixed)


def distinct_models(scored: DataFrame) -> DataFrame:
    """The model names present in a stacked prediction table."""
    return scored.select("model").where(F.col("model").isNotNull()).distinct()
