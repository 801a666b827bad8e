"""Forecast of what shoppers buy again in an order whose lines aren't known yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.config import LABEL, SEED
from cartflow.operators import metrics, models
from cartflow.operators.ranking import split_key
from cartflow.operators.sequence import running_sums
from cartflow.plans.data import OrderData
from cartflow.session import new_work_dir

BUYING_FEATURES = ["times_bought", "buy_share", "orders_since"]


def repeat_candidates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every product a shopper bought before each order marked 'train' or 'test', and how often.

    ``times_bought`` counts earlier orders with the product, ``buy_share`` is their share of all
    earlier orders, and ``orders_since`` is 1 if the order just before had it. The label is 1 if
    the order has the product too, 0 if it has only others and null if it has no lines. Repeated
    lines count once; orders without a shopper and lines without a product not at all.
    """
    known = orders.where("user_id is not null").select("order_id", "user_id", "order_number", "eval_set", F.lit(1).alias("one"))
    placed = running_sums(known, "user_id", ["order_number", "order_id"], {"place": "one"})
    # The join leaves lines partitioned by order, so repeats go without another shuffle.
    bought = lines.where("product_id is not null").select("order_id", "product_id")
    bought = bought.join(placed.drop("order_number", "one"), "order_id").distinct()
    targets = placed.where("eval_set in ('train', 'test')").select("order_id", "eval_set", "user_id", F.col("place").alias("target_place"))
    own = bought.where("eval_set in ('train', 'test')").select("order_id", "product_id", F.lit(1).alias("again"))
    earlier = bought.select("user_id", "product_id", "place").join(targets, "user_id").where("place < target_place")
    counts = earlier.groupBy("order_id", "user_id", "eval_set", "target_place", "product_id").agg(
        F.count(F.lit(1)).alias("times_bought"), F.max("place").alias("last_place")
    )
    filled = own.select("order_id").distinct().withColumn("filled", F.lit(True))
    return counts.join(own, ["order_id", "product_id"], "left").join(filled, "order_id", "left").select(
        "order_id",
        "user_id",
        "eval_set",
        "product_id",
        "times_bought",
        (F.col("times_bought") / (F.col("target_place") - 1)).alias("buy_share"),
        (F.col("target_place") - F.col("last_place")).cast("long").alias("orders_since"),
        F.when(F.col("filled"), F.coalesce("again", F.lit(0))).alias(LABEL),
    )


def with_chances(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` with the chance of a purchase, by a logistic model of the labels in ``known``; null
    if these are all the same."""
    if known.select(LABEL).distinct().count() < 2:
        return rows.withColumn("y_prob", F.lit(None).cast("double"))
    return rows.withColumn("y_prob", models.logistic_probability(models.fit("logistic", known, BUYING_FEATURES)))


def next_basket_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every latest order without lines, the chance of each earlier product to be in it.

    The latest orders that do have lines train the model. A trial fit without a fifth of them
    gives the ROC-AUC and average precision that are stored beside the forecasts.
    """
    data = OrderData(spark, data_dir)
    folder = new_work_dir(spark, "next-basket")
    repeat_candidates(data.orders, data.items).write.parquet(f"{folder}/candidates")
    rows = spark.read.parquet(f"{folder}/candidates")
    known = rows.where(f"eval_set = 'train' and {LABEL} is not null")
    held_out = F.conv(F.substring(split_key("order_id", SEED), 1, 8), 16, 10).cast("long") % 5 == 0
    trial = with_chances(known.where(held_out), known.where(~held_out)).withColumn("y_true", F.col(LABEL))
    metrics.ranking_metrics(trial.withColumn("model", F.lit("next_basket")), ["model"]).write.parquet(f"{folder}/metrics")
    forecasts = with_chances(rows.where("eval_set = 'test'"), known)
    forecasts.select("order_id", "user_id", "product_id", *BUYING_FEATURES, "y_prob").write.parquet(f"{folder}/predictions")
    return spark.read.parquet(f"{folder}/predictions")
