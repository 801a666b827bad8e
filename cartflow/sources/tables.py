"""Readers for the raw order tables, with declared schemas bound by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOP_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior_order", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
])

AISLES_SCHEMA = T.StructType([
    T.StructField("aisle_id", T.LongType()),
    T.StructField("aisle", T.StringType()),
])

DEPARTMENTS_SCHEMA = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department", T.StringType()),
])

SCHEMAS = {
    "shop_orders": SHOP_ORDERS_SCHEMA,
    "prior_lines": LINES_SCHEMA,
    "train_lines": LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "aisles": AISLES_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir/name.parquet`` with its declared schema.

    Parquet binds the declared columns by name, so column order in the file does not
    matter, and only the declared columns are read.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class RawTables:
    """The six raw tables of one data folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str | None, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def shop_orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def prior_lines(self) -> DataFrame:
        return self["prior_lines"]

    @property
    def train_lines(self) -> DataFrame:
        return self["train_lines"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def aisles(self) -> DataFrame:
        return self["aisles"]

    @property
    def departments(self) -> DataFrame:
        return self["departments"]
