"""Forecasts of returning shoppers, shopper segments, and model jobs on CSV files."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartflow.operators.sequence import running_sums
from cartflow.plans import experiments, segments
from cartflow.plans.data import OrderData
from cartflow.session import new_work_dir
from cartflow.sources.csv import CSV_FILES, read_csv_table, write_csv_table
from conftest import data_dir


def test_running_sums_continue_over_blocks(spark):
    rows = [(u, n, n % 3 if n % 5 else None) for u in (1, 2) for n in range(1, 30)]
    df = spark.createDataFrame(rows, "u long, n int, v int")
    found = running_sums(df, "u", ["n"], {"total": "v"}, block_size=7).collect()
    assert len(found) == len(rows)
    assert all(r.total == sum(v or 0 for u, n, v in rows if u == r.u and n <= r.n) for r in found)


def test_segments_are_nearest_means(spark):
    rows = [(i, 5.0 + 10 * (i % 4), 4 + i % 4, 3.0, 2) for i in range(40)] + [(99, None, 1, 1.0, 1)]
    df = spark.createDataFrame(rows, f"user_id long, {segments.HABITS[0]} double, total_orders int, avg_basket_size double, unique_departments long")
    found = segments.segment_shoppers(df, new_work_dir(spark, "segments")).collect()
    assert {(r.user_id % 4, r.segment) for r in found} == {(i, i) for i in range(4)} and len(found) == 40
    assert max(r.distance for r in found) < 1e-9
    few = segments.segment_shoppers(df.where("user_id < 2"), new_work_dir(spark, "segments"))
    assert sorted(r.segment for r in few.collect()) == [0, 1]
    assert segments.segment_shoppers(df.limit(0), new_work_dir(spark, "segments")).count() == 0


@pytest.fixture(scope="module")
def csv_folder(spark):
    folder = new_work_dir(spark, "csv-tables")
    data = OrderData(spark, data_dir("sf0.001"))
    for name, file in CSV_FILES.items():
        write_csv_table(data.raw[name], f"{folder}/{file}")
    return folder


def test_baseline_from_csv_equals_baseline_from_parquet(spark, csv_folder):
    found = experiments.csv_baseline(spark, csv_folder)
    expected = experiments.Experiment(spark, data_dir("sf0.001")).run_model("logistic")
    assert found.dtypes == expected.dtypes
    both = found.alias("a").join(expected.alias("b"), "order_id")
    assert both.where(F.abs(F.col("a.y_prob") - F.col("b.y_prob")) < 1e-6).count() == found.count() == expected.count()
    assert found.drop("y_prob").exceptAll(expected.drop("y_prob")).count() == 0


def test_csv_predictions_read_back_as_written(spark):
    folder = data_dir("sf0.001")
    found = experiments.csv_predictions(spark, folder)
    expected = experiments.stacked_predictions(spark, folder)
    assert found.select(expected.columns).exceptAll(expected).count() == 0 and found.count() == expected.count()


def test_odd_texts_survive_csv(spark):
    # Names made up to hold everything that CSV quoting can get wrong.
    names = ['a,"b"', " two\nlines ", "cr\r\nlf", "back\\slash", "", "NA", '"', "\\", "#x", "é\t"]
    df = spark.createDataFrame([(2**53 + 1 + i, n, 1, None) for i, n in enumerate(names)], "product_id long, product_name string, aisle_id long, department_id long")
    path = new_work_dir(spark, "csv-names")
    write_csv_table(df, path)
    assert sorted(map(tuple, read_csv_table(spark, path, "products").collect())) == sorted(map(tuple, df.collect()))
