"""Data jobs from the raw tables to the modelling table.

Each job takes ``(spark, data_dir)``, reads the raw tables of that folder and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over the raw tables
(registered as views under their names); the tests run them in DuckDB as an independent
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.config import HORIZON_DAYS, NEXT_GAP
from cartflow.operators.features import drop_last_orders as _drop_last
from cartflow.operators.sequence import global_positions, next_in_group
from cartflow.plans.data import OrderData

# ---------------------------------------------------------------------------------------
# Equivalent SQL: common table expressions for the cleaned inputs and the features.

BASE_CTES = """
o AS (
  SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
         CASE WHEN isnan(days_since_prior_order) THEN NULL ELSE days_since_prior_order END
           AS days_since_prior_order,
         loaded_at
  FROM (SELECT DISTINCT * FROM shop_orders) AS d
),
co AS (
  SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
         coalesce(days_since_prior_order, 0.0) AS days_since_prior_order, loaded_at
  FROM o
),
l AS (
  SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS item_file FROM prior_lines
  UNION ALL
  SELECT order_id, product_id, add_to_cart_order, reordered, 'train' AS item_file FROM train_lines
),
cat AS (
  SELECT p.product_id, p.product_name, p.aisle_id, p.department_id, a.aisle, d.department
  FROM products p
  LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
  LEFT JOIN departments d ON p.department_id = d.department_id
),
bs AS (
  SELECT order_id, count(product_id) AS basket_size FROM l GROUP BY order_id
),
owb AS (
  SELECT co.*, bs.basket_size FROM co LEFT JOIN bs ON co.order_id = bs.order_id
),
iwc AS (
  SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, l.item_file,
         o.user_id, cat.department, cat.aisle
  FROM l
  LEFT JOIN o ON l.order_id = o.order_id
  LEFT JOIN cat ON l.product_id = cat.product_id
),
dd AS (
  SELECT user_id, count(DISTINCT department) AS unique_departments
  FROM iwc WHERE user_id IS NOT NULL GROUP BY user_id
),
uos AS (
  SELECT user_id, avg(days_since_prior_order) AS avg_days_between_orders,
         max(order_number) AS total_orders, avg(basket_size) AS avg_basket_size
  FROM owb WHERE user_id IS NOT NULL GROUP BY user_id
),
uf AS (
  SELECT uos.*, dd.unique_departments FROM uos LEFT JOIN dd ON uos.user_id = dd.user_id
),
lab AS (
  SELECT owb.*,
         CASE WHEN user_id IS NULL THEN NULL
              ELSE lead(days_since_prior_order) OVER (PARTITION BY user_id ORDER BY order_number, order_id)
         END AS days_until_next_order
  FROM owb
),
lab2 AS (
  SELECT *, CAST(CASE WHEN days_until_next_order < 7 THEN 1 ELSE 0 END AS INTEGER) AS label_within7days
  FROM lab
),
tt AS (
  SELECT lab2.order_id, lab2.user_id, lab2.order_number, lab2.order_dow, lab2.order_hour_of_day,
         lab2.days_since_prior_order, lab2.basket_size, lab2.days_until_next_order, lab2.label_within7days,
         uf.avg_days_between_orders, uf.total_orders, uf.avg_basket_size, uf.unique_departments
  FROM lab2 JOIN uf ON lab2.user_id = uf.user_id
  WHERE lab2.days_since_prior_order IS NOT NULL AND lab2.basket_size IS NOT NULL
    AND uf.avg_days_between_orders IS NOT NULL AND uf.total_orders IS NOT NULL
    AND uf.avg_basket_size IS NOT NULL AND uf.unique_departments IS NOT NULL
    AND lab2.label_within7days IS NOT NULL
)
"""


def with_base(select: str) -> str:
    return "WITH " + BASE_CTES.strip() + "\n" + select.strip()


TYPED_ORDERS_SQL = with_base("SELECT * FROM o")
CLEAN_ORDERS_SQL = with_base("SELECT * FROM co")
ORDER_ITEMS_SQL = with_base("SELECT * FROM l")
PRODUCT_CATALOG_SQL = with_base("SELECT * FROM cat")
BASKET_SIZE_SQL = with_base("SELECT * FROM bs")
ORDERS_WITH_BASKET_SQL = with_base("SELECT * FROM owb")
ITEMS_WITH_CATEGORY_SQL = with_base("SELECT * FROM iwc")
DEPARTMENT_DIVERSITY_SQL = with_base("SELECT * FROM dd")
USER_ORDER_STATS_SQL = with_base("SELECT * FROM uos")
USER_FEATURES_SQL = with_base("SELECT * FROM uf")
ORDER_LABELS_SQL = with_base("SELECT * FROM lab2")
TRAINING_TABLE_SQL = with_base("SELECT * FROM tt")
DROP_LAST_ORDERS_SQL = with_base("SELECT * FROM tt WHERE days_until_next_order IS NOT NULL")
ORDER_HISTORY_SQL = with_base(
    "SELECT co.*, row_number() OVER (ORDER BY user_id ASC NULLS LAST, order_number, order_id) AS pos FROM co"
)

# ---------------------------------------------------------------------------------------
# Jobs.


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in declared types, one row per order, NaN gaps as nulls."""
    return OrderData(spark, data_dir).orders


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with every missing gap replaced by 0."""
    return OrderData(spark, data_dir).clean_orders


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of both line files, repeats kept, tagged by file."""
    return OrderData(spark, data_dir).items


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with their aisle and department names."""
    return OrderData(spark, data_dir).catalog


def basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products scanned per order that has lines."""
    return OrderData(spark, data_dir).baskets


def orders_with_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders with their basket size."""
    return OrderData(spark, data_dir).orders_basket


def items_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with shopper, department and aisle."""
    return OrderData(spark, data_dir).items_with_category


def department_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct department names per shopper."""
    return OrderData(spark, data_dir).diversity


def user_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gap, highest order number and mean basket size per shopper."""
    return OrderData(spark, data_dir).user_stats


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four shopper-level features."""
    return OrderData(spark, data_dir).user_features


def order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order labelled by whether the shopper's next order came within seven days."""
    return OrderData(spark, data_dir).labeled


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole data job: raw tables to the stored modelling table, read back."""
    return OrderData(spark, data_dir).stored_training


def drop_last_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose order has a next order."""
    return _drop_last(OrderData(spark, data_dir).training)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders numbered by shopper (nulls last), then order number, then order id."""
    orders = OrderData(spark, data_dir).clean_orders
    return global_positions(
        orders,
        [F.col("user_id").asc_nulls_last(), F.col("order_number").asc(), F.col("order_id").asc()],
        "pos",
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five orders in shopper order."""
    return order_history(spark, data_dir).where(F.col("pos") <= 5)


PREVIEW_SQL = f"SELECT * FROM ({ORDER_HISTORY_SQL}) WHERE pos <= 5"


def shopper_basket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper, whether baskets grow: the slope of basket size over order numbers, and the
    mean change of baskets that come before a long and before a short gap."""
    orders = OrderData(spark, data_dir).labeled.where("user_id is not null and basket_size is not null")
    # Counted backwards, the order before is the next one.
    backwards = orders.withColumn("back", -F.col("order_number")).withColumn("back_id", -F.col("order_id"))
    changes = next_in_group(backwards, "user_id", ["back", "back_id"], "basket_size", "before")
    changes = changes.withColumn("change", F.col("basket_size") - F.col("before"))
    settled = lambda value: F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)
    slope = F.when(F.min("order_number") < F.max("order_number"), F.regr_slope("basket_size", "order_number"))
    mean = lambda rows: F.avg(F.when(rows, F.col("change")))
    return changes.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        settled(slope).alias("slope"),
        settled(mean(F.col(NEXT_GAP) >= HORIZON_DAYS)).alias("change_before_long_gap"),
        settled(mean(F.col(NEXT_GAP) < HORIZON_DAYS)).alias("change_before_short_gap"),
    )


SHOPPER_BASKET_TREND_SQL = f"""
WITH o AS (
    SELECT *, basket_size - lag(basket_size) OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS change
    FROM ({ORDER_LABELS_SQL}) WHERE user_id IS NOT NULL AND basket_size IS NOT NULL
), t AS (
    SELECT user_id, count(*) AS n_orders,
        CASE WHEN min(order_number) < max(order_number) THEN regr_slope(basket_size, order_number) END AS slope,
        avg(change) FILTER (days_until_next_order >= 7) AS long, avg(change) FILTER (days_until_next_order < 7) AS short
    FROM o GROUP BY user_id
)
SELECT user_id, n_orders, CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS slope,
    CASE WHEN abs(long) < 1e-9 THEN 0 ELSE long END AS change_before_long_gap,
    CASE WHEN abs(short) < 1e-9 THEN 0 ELSE short END AS change_before_short_gap
FROM t
"""
