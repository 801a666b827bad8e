"""Histograms, summaries, and correlations on small known inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartflow.operators import stats


def _values(spark, values, name="v"):
    return spark.createDataFrame([(float(v),) for v in values], f"{name} double")


def test_summary_quartiles_interpolate(spark):
    row = stats.summary(_values(spark, [0, 3, 5, 10]), "v").first()
    assert row.n == 4 and row.mean == 4.5 and row.sd == pytest.approx(4.203173, abs=1e-6)
    assert (row.q25, row.q50, row.q75) == (2.25, 4.0, 6.25)


def test_histogram_two_bins(spark):
    rows = stats.histogram(_values(spark, [0, 3, 5, 10]), "v", 2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r.n) for r in rows] == [(0.0, 5.0, 2), (5.0, 10.0, 2)]
    assert [r.density for r in rows] == [0.1, 0.1]


def test_histogram_of_constant_values(spark):
    rows = stats.histogram(_values(spark, [1, 1]), "v", 2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r.n) for r in rows] == [(0.5, 1.0, 0), (1.0, 1.5, 2)]


def test_histogram_counts_add_up_and_density_integrates(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97 / 7.0).alias("v"), (F.col("id") % 3).alias("g"))
    h = stats.histogram(df, "v", 30, ["g"]).collect()
    assert sum(r.n for r in h) == 1000
    for g in range(3):
        assert sum(r.density * (r.upper - r.lower) for r in h if r.g == g) == pytest.approx(1.0)


def test_correlation_with_gaps_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 5.0), (4.0, 3.0), (None, 9.0), (7.0, None)], "a double, b double")
    cells = {(r.row_var, r.col_var): r.r for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert cells[("a", "b")] == pytest.approx(0.327327, abs=1e-6) and cells[("b", "a")] == cells[("a", "b")]
    assert cells[("a", "a")] == 1.0
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "a double, b double")
    cells = {(r.row_var, r.col_var): r.r for r in stats.correlation_matrix(const, ["a", "b"]).collect()}
    assert cells[("a", "b")] is None and cells[("a", "a")] is None


def test_approx_quantiles_rank_error(spark):
    values = list(range(1000))
    rows = stats.approx_quantiles(_values(spark, values), "v", [0.25, 0.5, 0.75]).collect()
    for r in rows:
        below = sum(1 for x in values if x <= r.value)
        above = sum(1 for x in values if x >= r.value)
        assert below >= (r.p - 0.01) * 1000 and above >= (1 - r.p - 0.01) * 1000


def test_sorted_frequencies_and_preview(spark):
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "department string, n long")
    by_key = {r.department: r.pos for r in stats.sorted_frequencies(counts, "department").collect()}
    assert by_key == {"a": 1, "b": 2, "c": 3, "d": 4}
    by_count = {r.department: r.pos for r in stats.sorted_frequencies(counts, "department", by_count=True).collect()}
    assert by_count == {"c": 1, "a": 2, "b": 3, "d": 4}
    first = stats.preview(spark.range(0, 100).withColumn("v", F.col("id") * 2).repartition(4), ["id"]).orderBy("row").collect()
    assert [(r.row, r.id) for r in first] == [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4)]
