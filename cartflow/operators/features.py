"""Order-level and shopper-level features, the next-order label and the modelling table.

The composition is written for a shuffle-light plan:

* lines meet the catalogue once (a broadcast of the small catalogue projection, or a
  skew-split key join), and are reduced per order to a basket size and the order's
  distinct departments before they meet the order table;
* the order table is deduplicated and joined on ``order_id`` so both sides share one
  hash partitioning;
* shopper aggregates use partial (map-side) aggregation, so a shopper with a huge
  history costs no more than a normal one in the shuffle;
* the next-order label uses blocked windows (:mod:`cartflow.operators.sequence`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.config import FEATURES, GAP, HORIZON_DAYS, LABEL, NEXT_GAP, ORDER_COLUMNS, TRAINING_COLUMNS
from cartflow.functions.columns import strictly_below
from cartflow.operators.joins import lookup_join
from cartflow.operators.sequence import next_in_group


def product_catalog(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Products with aisle and department names; a missing id or lookup gives a null name."""
    return (
        lookup_join(products, aisles.select("aisle_id", "aisle"), "aisle_id")
        .transform(
            lambda df: lookup_join(
                df, departments.select("department_id", "department"), "department_id"
            )
        )
        .select("product_id", "product_name", "aisle_id", "department_id", "aisle", "department")
    )


def basket_size(items: DataFrame) -> DataFrame:
    """Lines with a non-null product per order that has lines, repeats counted."""
    return items.groupBy("order_id").agg(F.count("product_id").alias("basket_size"))


def orders_with_basket(orders: DataFrame, baskets: DataFrame) -> DataFrame:
    """Orders with their basket size; null for an order with no line."""
    return orders.join(baskets, "order_id", "left").select(*ORDER_COLUMNS, "basket_size")


def lines_with_category(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Order lines with the department and aisle names of their product."""
    return lookup_join(items, catalog.select("product_id", "department", "aisle"), "product_id")


def lines_with_names(items: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Order lines with the department and aisle names of their product.

    Each lookup table joins on its own: their sizes are known from the files, so the planner
    can broadcast the small ones. It overrates the size of a joined catalogue, and would
    shuffle every line by product instead.
    """
    return (
        items.join(products.select("product_id", "aisle_id", "department_id"), "product_id", "left")
        .join(aisles.select("aisle_id", "aisle"), "aisle_id", "left")
        .join(departments.select("department_id", "department"), "department_id", "left")
        .select(*items.columns, "department", "aisle")
    )


def lines_with_owner(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with the shopper who placed their order."""
    return items.join(orders.select("order_id", "user_id"), "order_id", "left").select(*items.columns, "user_id")


def order_departments(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (order, department) pairs of the lines; a null department marks "has lines"."""
    return lines_with_category(items, catalog).select("order_id", "department").distinct()


def order_line_summary(named_lines: DataFrame) -> DataFrame:
    """One pass over the lines: per order, ``basket_size`` and the set of its known
    ``departments`` (at most one entry per department, so bounded by the catalogue's
    department count, whatever the basket size).
    """
    return named_lines.groupBy("order_id").agg(
        F.count("product_id").alias("basket_size"),
        F.collect_set("department").alias("departments"),
    )


def diversity_from_orders(enriched: DataFrame) -> DataFrame:
    """Distinct department names per shopper from orders carrying their ``departments`` set.

    Only orders with lines (a non-null set) count; a shopper whose lines have no known
    department gets 0. Exploded (shopper, department) pairs combine map-side.
    """
    return (
        enriched.where(F.col("user_id").isNotNull() & F.col("departments").isNotNull())
        .select("user_id", F.explode_outer("departments").alias("department"))
        .groupBy("user_id")
        .agg(F.count_distinct("department").alias("unique_departments"))
    )


def department_diversity(order_depts: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct non-null department names per shopper with at least one attributed line.

    Grouping first by (shopper, department) and then by shopper lets Spark combine rows
    map-side at both steps, so a shopper with many orders is not a hot spot.
    """
    owners = orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id")
    return (
        order_depts.join(owners, "order_id")
        .groupBy("user_id")
        .agg(F.count_distinct("department").alias("unique_departments"))
    )


def user_order_stats(orders_basket: DataFrame) -> DataFrame:
    """Mean gap, highest order number and mean basket size per non-null shopper."""
    return (
        orders_basket.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.avg(GAP).alias("avg_days_between_orders"),
            F.max("order_number").alias("total_orders"),
            F.avg("basket_size").alias("avg_basket_size"),
        )
    )


def user_features(stats: DataFrame, diversity: DataFrame) -> DataFrame:
    """The four shopper features; ``unique_departments`` is null for a shopper without lines."""
    return stats.join(diversity, "user_id", "left").select(
        "user_id", "avg_days_between_orders", "total_orders", "avg_basket_size", "unique_departments"
    )


def label_orders(orders_basket: DataFrame, horizon_days: float = HORIZON_DAYS) -> DataFrame:
    """Add the next order's gap and the label "next order strictly within the horizon".

    The next order is the same shopper's order with the smallest (order_number, order_id)
    above this one; holes in order_number are ignored. Last orders keep label 0.
    """
    return (
        next_in_group(orders_basket, "user_id", ["order_number", "order_id"], GAP, NEXT_GAP)
        .withColumn(LABEL, strictly_below(NEXT_GAP, horizon_days))
        .select(*orders_basket.columns, NEXT_GAP, LABEL)
    )


def assemble_training_table(labeled: DataFrame, features: DataFrame) -> DataFrame:
    """Labelled orders with their shopper's features, complete rows only.

    Labels and shopper aggregates are computed before this filter, so a dropped order
    still counts in its shopper's features and its predecessor's label.
    """
    complete = F.lit(True)
    for c in FEATURES + [LABEL]:
        complete = complete & F.col(c).isNotNull()
    return labeled.join(features, "user_id", "left").where(complete).select(*TRAINING_COLUMNS)


def drop_last_orders(training: DataFrame) -> DataFrame:
    """Keep only rows whose order has a next order of the same shopper."""
    return training.where(F.col(NEXT_GAP).isNotNull())
