"""Input cleaning: typed orders, zero-filled gaps and the combined order-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.config import GAP, LINE_COLUMNS, ORDER_COLUMNS
from cartflow.functions.columns import nan_to_null


def typed_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per ``order_id`` with NaN gaps turned into nulls.

    Rows sharing an order_id are copies of one delivery, so deduplicating on the key alone
    keeps every value. Copies are few: rows are dealt out by order first, since looking for copies
    in every input task would sort the whole table once more.
    """
    return (
        shop_orders.withColumn(GAP, nan_to_null(GAP))
        .repartition("order_id")
        .dropDuplicates(["order_id"])
        .select(*ORDER_COLUMNS)
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Replace every missing gap (first orders, NaN or null in the source) with 0."""
    return orders.fillna(0.0, subset=[GAP])


def order_items(prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    """All order lines of both files, repeats kept, tagged with the file they came from."""
    prior = prior_lines.withColumn("item_file", F.lit("prior"))
    train = train_lines.withColumn("item_file", F.lit("train"))
    return prior.unionByName(train, allowMissingColumns=True).select(*LINE_COLUMNS)
