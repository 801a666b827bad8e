"""Approximate and composite jobs against exact answers computed on the same tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cartflow.plans import evaluation, experiments, profile, training
from conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_approx_gap_quartiles_rank_bounds(spark, folder):
    values = sorted(r[0] for r in training.clean_orders(spark, folder).select("days_since_prior_order").collect())
    n = len(values)
    for row in profile.approx_gap_quartiles(spark, folder).collect():
        assert row.value in values
        assert sum(1 for v in values if v <= row.value) >= math.ceil((row.p - 0.01) * n)
        assert sum(1 for v in values if v >= row.value) >= math.ceil((1 - row.p - 0.01) * n)


def test_approx_department_diversity_error(spark, folder):
    exact = {r.user_id: r.unique_departments for r in training.department_diversity(spark, folder).collect()}
    approx = {r.user_id: r.unique_departments_approx for r in profile.approx_department_diversity(spark, folder).collect()}
    assert set(exact) == set(approx)
    close = sum(1 for u, e in exact.items() if abs(approx[u] - e) <= max(1, 0.05 * e))
    assert close >= 0.95 * len(exact)
    for u, e in exact.items():
        assert abs(approx[u] - e) <= max(1, 0.2 * e) and (approx[u] == 0) == (e == 0)


def test_sketches_stay_with_their_shopper(spark):
    plan = profile.approx_department_diversity(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # one exchange, of orders; none carries sketches
    assert plan.count("Exchange hashpartitioning(user_id") == 1 and "REPARTITION_BY_COL" in plan


def test_approx_top_products_bounds(spark, folder):
    items = training.order_items(spark, folder).where(F.col("product_id").isNotNull())
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    n = sum(exact.values())
    got = {r.product_id: r.n_approx for r in profile.approx_top_products(spark, folder).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    for p, c in got.items():
        assert exact[p] >= 0.005 * n and abs(c - exact[p]) <= 0.005 * n


def test_approx_roc_auc_close_to_exact(spark, folder):
    exact = {r.model: r.roc_auc for r in evaluation.roc_auc(spark, folder).collect()}
    approx = {r.model: r.roc_auc_approx for r in evaluation.approx_roc_auc(spark, folder).collect()}
    assert set(exact) == set(approx)
    for m in exact:
        assert abs(exact[m] - approx[m]) <= 0.01


def test_shopping_profile_agrees_with_single_profiles(spark, folder):
    rows = profile.shopping_profile(spark, folder).collect()
    dow = {int(r.key): r.n for r in rows if r.profile == "orders_by_dow"}
    assert dow == {r.order_dow: r.n for r in profile.orders_by_dow(spark, folder).collect()}
    depts = {r.key: r.n for r in rows if r.profile == "department_counts"}
    assert depts == {r.department: r.n for r in profile.department_counts(spark, folder).collect()}
    assert sum(r.n for r in rows if r.profile == "gap_histogram") == training.clean_orders(spark, folder).count()


def test_prediction_comparison_agrees_with_model_comparison(spark, folder):
    direct = {r.model: r for r in evaluation.model_comparison(spark, folder).collect()}
    stored = {r.model: r for r in experiments.prediction_comparison(spark, folder).collect()}
    assert set(direct) == set(stored)
    for m, r in direct.items():
        assert (r.tn, r.fp, r.fn, r.tp) == (stored[m].tn, stored[m].fp, stored[m].fn, stored[m].tp)
        assert r.roc_auc == pytest.approx(stored[m].roc_auc)


def test_report_text_lines_per_model(spark):
    lines = evaluation.classification_report_text(spark, data_dir("sf0.001")).collect()
    for model in {r.model for r in lines}:
        mine = sorted((r.line_no, r.line) for r in lines if r.model == model)
        assert [no for no, _ in mine] == list(range(8))
        assert mine[5][1].strip().startswith("accuracy")
