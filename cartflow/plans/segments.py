"""Products bought together, and shoppers of similar habits."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.config import SEED
from cartflow.plans.data import OrderData
from cartflow.session import new_work_dir

LEAST_SHARE = 1000  # a pair counts if it is in at least one of this many baskets
SEGMENTS = 4
STARTS = 8  # k-means runs from different starting points; the tightest result is kept
HABITS = ["avg_days_between_orders", "total_orders", "avg_basket_size", "unique_departments"]


def basket_affinities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in at least one basket of a thousand, and how far beyond chance.

    A product of such a pair is itself in that many baskets, so rarer ones go before baskets are
    paired with themselves; what is left is at most a thousand times the mean basket size.
    """
    path = new_work_dir(spark, "baskets")
    lines = OrderData(spark, data_dir).items.where("product_id is not null")
    lines.select("order_id", "product_id").distinct().write.parquet(path)
    baskets = spark.read.parquet(path)
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * LEAST_SHARE >= total)
    common = baskets.join(counts, "product_id", "left_semi").select("order_id", "product_id")
    a, b = common.toDF("order_id", "product_a"), common.toDF("order_id", "product_b")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.where(F.col("n") * LEAST_SHARE >= total)
    sized = pairs.join(counts.toDF("product_a", "n_a"), "product_a").join(counts.toDF("product_b", "n_b"), "product_b")
    n = F.col("n").cast("double")
    return sized.select(
        "product_a",
        "product_b",
        "n",
        (n / total).alias("support"),
        (n / F.col("n_a")).alias("confidence_ab"),
        (n / F.col("n_b")).alias("confidence_ba"),
        (n * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


BASKET_AFFINITIES_SQL = """
WITH b AS (
  SELECT DISTINCT order_id, product_id
  FROM (SELECT order_id, product_id FROM prior_lines UNION ALL SELECT order_id, product_id FROM train_lines)
  WHERE product_id IS NOT NULL
), t AS (SELECT count(DISTINCT order_id)::DOUBLE AS total FROM b),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT product_a, product_b, p.n, p.n / total AS support, p.n / a.n AS confidence_ab, p.n / c.n AS confidence_ba,
  p.n * total / (a.n::DOUBLE * c.n) AS lift
FROM p JOIN c a ON a.product_id = product_a JOIN c ON c.product_id = product_b CROSS JOIN t
WHERE 1000 * p.n >= total
"""


def clustered(points: DataFrame, names: list[str]) -> DataFrame:
    """Add ``cluster``: the tightest of several k-means results; few different points are one each."""
    different = points.select(*names).distinct().limit(SEGMENTS + 1).collect()
    if len(different) <= SEGMENTS:
        same = [reduce(Column.__and__, (F.col(n) == F.lit(row[n]) for n in names)) for row in different]
        return points.withColumn("cluster", F.coalesce(*(F.when(s, i) for i, s in enumerate(same))))
    fits = [KMeans(k=SEGMENTS, initSteps=10, maxIter=200, tol=1e-6, seed=SEED + i, predictionCol="cluster").fit(points) for i in range(STARTS)]
    return min(fits, key=lambda m: m.summary.trainingCost).transform(points)


def segment_shoppers(features: DataFrame, folder: str) -> DataFrame:
    """(user_id, segment, distance): shoppers split by k-means over their scaled ``HABITS``.

    Segments are numbered by rising mean days between orders; ``distance`` is to the segment's
    mean. Shoppers with a missing habit are left out. ``folder`` receives the scaled rows and,
    under ``segments``, each segment's size and mean habits.
    """
    spark = features.sparkSession
    known = features.dropna(subset=HABITS)
    found = known.agg(*(f(h).alias(f"{h}_{n}") for h in HABITS for n, f in (("mean", F.avg), ("spread", F.stddev_samp)))).first()

    def scaled(habit: str) -> Column:
        spread = found[f"{habit}_spread"]
        return (F.col(habit) - found[f"{habit}_mean"]) / spread if spread else F.lit(0.0)

    names = [f"scaled_{h}" for h in HABITS]
    rows = known.select("user_id", *HABITS, *(scaled(h).alias(n) for h, n in zip(HABITS, names)))
    VectorAssembler(inputCols=names, outputCol="features").transform(rows).write.parquet(f"{folder}/scaled")
    points = spark.read.parquet(f"{folder}/scaled")
    if not points.head(1):
        return points.select("user_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    placed = clustered(points, names)
    means = [F.avg(c).alias(f"mean_{c}") for c in [*HABITS, *names]]
    # One row for each segment, four at most.
    segments = sorted(placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("shoppers"), *means).collect(), key=lambda r: (r[f"mean_{HABITS[0]}"], r.cluster))
    described = [(i, *(r[c] for c in r.__fields__ if c != "cluster"), r.cluster) for i, r in enumerate(segments)]
    columns = ["segment", *(c for c in segments[0].__fields__ if c != "cluster"), "cluster"]
    table = spark.createDataFrame(described, columns).withColumn("segment", F.col("segment").cast("int"))
    table.select("segment", "shoppers", *(f"mean_{h}" for h in HABITS)).write.parquet(f"{folder}/segments")
    squares = sum(((F.col(n) - F.col(f"mean_{n}")) ** 2 for n in names), F.lit(0.0))
    return placed.select("user_id", "cluster", *names).join(table, "cluster").select("user_id", "segment", F.sqrt(squares).alias("distance"))


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four segments of shoppers with similar ordering habits."""
    return segment_shoppers(OrderData(spark, data_dir).user_features, new_work_dir(spark, "shopper-segments"))
