"""Split and evaluation operators against hand-checked values and invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartflow.operators import metrics
from cartflow.operators.ranking import class_quotas, stratified_split

SIX = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.3), (0, 0.1)]


def _scores(spark, rows=SIX, model="m"):
    return spark.createDataFrame([(model, i, t, p) for i, (t, p) in enumerate(rows)], "model string, order_id long, y_true int, y_prob double")


def test_auc_and_average_precision(spark):
    row = metrics.ranking_metrics(_scores(spark), ["model"]).first()
    assert row.roc_auc == pytest.approx(0.833333, abs=1e-6)
    assert row.average_precision == pytest.approx(0.805556, abs=1e-6)


def test_auc_is_unchanged_by_increasing_transform(spark):
    base = _scores(spark)
    squashed = base.withColumn("y_prob", F.col("y_prob") * F.col("y_prob") * 0.5)
    a = metrics.ranking_metrics(base, ["model"]).first().roc_auc
    b = metrics.ranking_metrics(squashed, ["model"]).first().roc_auc
    assert a == pytest.approx(b)


def test_auc_null_without_both_classes(spark):
    row = metrics.ranking_metrics(_scores(spark, [(1, 0.2), (1, 0.4)]), ["model"]).first()
    assert row.roc_auc is None and row.average_precision == 1.0


def test_confusion_and_threshold(spark):
    cm = {(r.y_true, r.y_pred): r.n for r in metrics.confusion_matrix(metrics.predict_class(_scores(spark)), ["model"]).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}


def test_report_from_published_counts(spark):
    rows = [(0, 0)] * 351769 + [(0, 1)] * 57563 + [(1, 0)] * 104174 + [(1, 1)] * 155711
    df = spark.createDataFrame([("x", t, p) for t, p in rows], "model string, y_true int, y_pred int")
    rep = {r.row_label: r for r in metrics.classification_report(df, ["model"]).collect()}
    assert round(rep["0"].precision, 2) == 0.77 and round(rep["0"].recall, 2) == 0.86
    assert round(rep["1"].precision, 2) == 0.73 and round(rep["1"].recall, 2) == 0.60
    assert round(rep["accuracy"].f1, 2) == 0.76 and rep["accuracy"].support == 669217
    lines = [r.line for r in metrics.report_lines(metrics.classification_report(df, ["model"]), ["model"]).orderBy("line_no").collect()]
    assert lines[0] == "              precision    recall  f1-score   support"
    assert lines[2] == "           0       0.77      0.86      0.81    409332"
    assert lines[5] == "    accuracy                           0.76    669217"


def test_class_quotas():
    assert class_quotas({0: 9120, 1: 5623}, 0.2) == {0: 1824, 1: 1125}
    q = class_quotas({0: 3, 1: 3}, 0.2)
    assert sum(q.values()) == 2 and q == {0: 1, 1: 1}
    assert class_quotas({0: 5, 1: 5}, 0.25) == {0: 2, 1: 1}


def test_split_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("order_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    a = {r.order_id: r.split for r in stratified_split(df, "label").collect()}
    b = {r.order_id: r.split for r in stratified_split(df.repartition(13), "label").collect()}
    assert a == b and len(a) == 2000
    tests = [k for k, v in a.items() if v == "test"]
    assert len(tests) == 400


def test_approx_auc_close_to_exact(spark):
    df = spark.range(0, 5000).select(
        F.lit("m").alias("model"), (F.col("id") % 2).cast("int").alias("y_true"),
        ((F.col("id") * 37 % 1000) / 1000.0 + (F.col("id") % 2) * 0.1).alias("y_prob"),
    ).withColumn("y_prob", F.least(F.lit(1.0), F.col("y_prob")))
    exact = metrics.ranking_metrics(df, ["model"]).first().roc_auc
    approx = metrics.approx_roc_auc(df, ["model"]).first().roc_auc_approx
    assert abs(exact - approx) <= 0.01


def test_distinct_models(spark):
    stacked = _scores(spark, model="a").unionByName(_scores(spark, model="b")).unionByName(_scores(spark, model="a"))
    assert sorted(r.model for r in metrics.distinct_models(stacked).collect()) == ["a", "b"]
