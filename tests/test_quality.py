"""Table checks and cleaning: rows are dealt out once, before copies are looked for."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartflow.operators.cleaning import typed_orders
from cartflow.sources.tables import SHOP_ORDERS_SCHEMA


def grouped_before_dealt(df: DataFrame) -> bool:
    """Whether rows are grouped before the first exchange above the input."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Aggregate" in plan[plan.rindex("Exchange") :]


def test_typed_orders_deals_rows_out_before_it_drops_copies(spark):
    assert not grouped_before_dealt(typed_orders(spark.createDataFrame([], SHOP_ORDERS_SCHEMA)))
