"""Every job with equivalent SQL returns exactly the rows DuckDB computes from the raw tables."""

from __future__ import annotations

import pytest

from cartflow.plans import evaluation, profile, training
from conftest import assert_same_rows, data_dir, duck


CORE = [
    "typed_orders", "orders_with_basket", "items_with_category", "user_features", "order_labels",
    "training_table", "order_history",
]


@pytest.mark.parametrize("name", CORE)
def test_core_jobs_match_sql_on_dirty_tables(spark, name):
    folder = data_dir("odd")
    result = getattr(training, name)(spark, folder)
    assert_same_rows(result, duck(folder), getattr(training, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["stratified_split", "roc_auc", "average_precision", "classification_report"])
def test_evaluation_jobs_match_sql_on_dirty_tables(spark, name):
    folder = data_dir("odd")
    assert_same_rows(getattr(evaluation, name)(spark, folder), duck(folder), getattr(evaluation, f"{name.upper()}_SQL"))
