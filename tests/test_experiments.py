"""Model jobs on the smallest tables: shapes, laws and the logistic optimum."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from cartflow.plans import experiments
from conftest import data_dir


@pytest.fixture(scope="module")
def run(spark):
    return experiments.Experiment(spark, data_dir("sf0.001"))


def test_restart_reuses_finished_stages(spark, run):
    run.model("logistic")
    again = experiments.Experiment(spark, data_dir("sf0.001"), run_dir=run.run_dir)
    again.model("logistic")
    assert ("models/logistic", "reused") in again.log


def test_prediction_sets_round_trip(spark):
    folder = data_dir("sf0.001")
    stacked = experiments.stacked_predictions(spark, folder)
    assert stacked.groupBy("model").count().count() == 3
    assert stacked.where(F.col("y_pred") != (F.col("y_prob") > 0.5).cast("int")).count() == 0


def test_saved_report_is_fixed_width_text(spark, run):
    run.run_model("logistic")
    lines = [r.value for r in spark.read.text(run.path("reports/logistic")).collect()]
    assert lines[0].split() == ["precision", "recall", "f1-score", "support"]
    assert len(lines) == 8 and lines[1] == "" and lines[4] == ""
    assert lines[5].strip().startswith("accuracy")


def test_rewritten_input_changes_its_mark(spark, tmp_path):
    from cartflow.config import RAW_TABLES

    for name in RAW_TABLES:
        (tmp_path / f"{name}.parquet").write_bytes(b"one")
    before = experiments.input_mark(spark, str(tmp_path))
    assert experiments.input_mark(spark, str(tmp_path)) == before
    (tmp_path / "products.parquet").write_bytes(b"three")
    assert experiments.input_mark(spark, str(tmp_path)) != before
