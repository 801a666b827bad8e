"""The shared lazy plan from the six raw tables to the modelling table.

:class:`OrderData` names every intermediate table once, so the jobs that need several of
them build one plan, and Spark reuses the exchanges they share.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import cleaning, features
from cartflow.session import new_work_dir
from cartflow.sources.tables import RawTables


class OrderData:
    """Lazy DataFrames of one data folder, from raw tables to the training table."""

    def __init__(self, spark: SparkSession, data_dir: str | None, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = RawTables(spark, data_dir, tables)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> "OrderData":
        """Build on already loaded raw tables (for example from ``sources.csv``)."""
        return cls(spark, None, tables)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.typed_orders(self.raw.shop_orders)

    @cached_property
    def clean_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.orders)

    @cached_property
    def items(self) -> DataFrame:
        return cleaning.order_items(self.raw.prior_lines, self.raw.train_lines)

    @cached_property
    def catalog(self) -> DataFrame:
        return features.product_catalog(self.raw.products, self.raw.aisles, self.raw.departments)

    @cached_property
    def baskets(self) -> DataFrame:
        return features.basket_size(self.items)

    @cached_property
    def named_lines(self) -> DataFrame:
        return features.lines_with_names(self.items, self.raw.products, self.raw.aisles, self.raw.departments)

    @cached_property
    def enriched_orders(self) -> DataFrame:
        """Cleaned orders with basket size and department set, stored once.

        The lines are read and joined to the catalogue in a single pass; labels, shopper
        statistics and department counts all read this order-sized table, and the stored
        copy cuts the lineage back to the line files.
        """
        summary = features.order_line_summary(self.named_lines)
        enriched = self.clean_orders.join(summary, "order_id", "left").select(
            *self.clean_orders.columns, "basket_size", "departments"
        )
        path = new_work_dir(self.spark, "enriched-orders")
        enriched.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def orders_basket(self) -> DataFrame:
        """Cleaned orders with basket size, from the lines alone."""
        return features.orders_with_basket(self.clean_orders, self.baskets)

    @cached_property
    def items_with_category(self) -> DataFrame:
        """Every line with its shopper and names; the names come last, so they aren't shuffled."""
        owned = features.lines_with_owner(self.items, self.orders)
        return features.lines_with_names(owned, self.raw.products, self.raw.aisles, self.raw.departments)

    @cached_property
    def diversity(self) -> DataFrame:
        return features.diversity_from_orders(self.enriched_orders)

    @cached_property
    def user_stats(self) -> DataFrame:
        return features.user_order_stats(self.orders_basket)

    @cached_property
    def user_features(self) -> DataFrame:
        return features.user_features(features.user_order_stats(self.enriched_orders), self.diversity)

    @cached_property
    def labeled(self) -> DataFrame:
        return features.label_orders(self.orders_basket)

    @cached_property
    def training(self) -> DataFrame:
        """The modelling table as a lazy plan."""
        labeled = features.label_orders(self.enriched_orders.drop("departments"))
        return features.assemble_training_table(labeled, self.user_features)

    @cached_property
    def stored_training(self) -> DataFrame:
        """The modelling table written once as Parquet under the checkpoint folder and read back.

        Later steps (split, fits, evaluation) read the stored copy, which cuts the lineage and
        keeps a lost executor from recomputing the whole feature plan.
        """
        path = new_work_dir(self.spark, "training-table")
        self.training.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
