"""Exploratory profiles of orders, baskets, gaps, weekdays, hours, departments and reorders.

Line-level profiles aggregate lines per product (or per order) first and only then attach
catalogue names (or shoppers), so the join sees one row per product instead of one per
line and a hot product costs one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartflow.config import FEATURES, GAP, LABEL
from cartflow.functions.columns import ratio
from cartflow.operators import stats
from cartflow.operators.joins import lookup_join
from cartflow.plans.data import OrderData
from cartflow.plans.training import with_base

# ---------------------------------------------------------------------------------------
# Operators over the shared plan.


def product_line_stats(items: DataFrame) -> DataFrame:
    """Per product (null included): lines, repeats counted, and reordered sum and count."""
    return items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("reordered").alias("_reordered_sum"),
        F.count("reordered").alias("_reordered_n"),
    )


def category_line_stats(data: OrderData, category: str) -> DataFrame:
    """Lines and repeat share per non-null category name (``department`` or ``aisle``)."""
    per_product = product_line_stats(data.items)
    names = data.catalog.select("product_id", category)
    return (
        lookup_join(per_product, names, "product_id")
        .where(F.col(category).isNotNull())
        .groupBy(category)
        .agg(
            F.sum("n").cast("long").alias("n"),
            ratio(F.sum("_reordered_sum"), F.sum("_reordered_n")).alias("reorder_rate"),
        )
    )


# ---------------------------------------------------------------------------------------
# Jobs.


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the six raw tables and of the training table."""
    data = OrderData(spark, data_dir)
    tables = [(name, data.raw[name]) for name in ["shop_orders", "prior_lines", "train_lines", "products", "aisles", "departments"]]
    tables.append(("training_table", data.training))
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, min, quartiles and max of the zero-filled gap."""
    return stats.summary(OrderData(spark, data_dir).clean_orders, GAP)


def approx_gap_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the zero-filled gap from a bounded-memory quantile sketch."""
    return stats.approx_quantiles(OrderData(spark, data_dir).clean_orders, GAP, [0.25, 0.5, 0.75])


def orders_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per weekday code (0 = Sunday)."""
    return stats.frequencies(OrderData(spark, data_dir).orders, ["order_dow"])


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per hour of day; orders without an hour are not counted."""
    return stats.frequencies(OrderData(spark, data_dir).orders, ["order_hour_of_day"])


def dow_hour_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per weekday and hour of day."""
    return stats.frequencies(OrderData(spark, data_dir).orders, ["order_dow", "order_hour_of_day"])


def department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per department name, exactly as stored."""
    return category_line_stats(OrderData(spark, data_dir), "department").select("department", "n")


def department_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and share of repeat purchases per department name."""
    return category_line_stats(OrderData(spark, data_dir), "department")


def aisle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per aisle name; ids sharing a name form one row."""
    return category_line_stats(OrderData(spark, data_dir), "aisle").select("aisle", "n")


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten departments with the most lines (ties by name), ranked."""
    counts = department_counts(spark, data_dir)
    return stats.top_k(counts, 10, [F.col("n").desc(), F.col("department").asc()]).select("rank", "department", "n")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most bought products (ties by id) with their catalogue names."""
    data = OrderData(spark, data_dir)
    counts = stats.frequencies(data.items, ["product_id"])
    top = stats.top_k(counts, 10, [F.col("n").desc(), F.col("product_id").asc()])
    names = data.raw.products.select("product_id", "product_name")
    return top.join(names, "product_id", "left").select("rank", "product_id", "product_name", "n")


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least 1% of lines, from Spark's bounded frequency sketch.

    At most 100 products can have 1% each; the sketch tracks 10,000, so a count is off by far
    less than the quarter of a percent left below the bound.
    """
    bought = OrderData(spark, data_dir).items.where(F.col("product_id").isNotNull())
    top = bought.agg(F.expr("approx_top_k(product_id, 200, 10000)").alias("top"), F.count(F.lit(1)).alias("n"))
    found = top.select("n", F.explode("top").alias("t")).where("t.count >= 0.0075 * n")
    return found.select(F.col("t.item").alias("product_id"), F.col("t.count").alias("n_approx"))


def reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all order lines that are repeat purchases."""
    items = OrderData(spark, data_dir).items
    return items.agg(F.avg(F.col("reordered").cast("double")).alias("reorder_rate"))


def reorder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-time and repeat line counts."""
    return stats.frequencies(OrderData(spark, data_dir).items, ["reordered"])


def user_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and repeat share per shopper, from per-order partial counts."""
    data = OrderData(spark, data_dir)
    per_order = data.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("reordered").alias("_rs"), F.count("reordered").alias("_rn")
    )
    owners = data.orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id")
    return (
        per_order.join(owners, "order_id")
        .groupBy("user_id")
        .agg(F.sum("_n").cast("long").alias("n_lines"), ratio(F.sum("_rs"), F.sum("_rn")).alias("reorder_rate"))
    )


def approx_department_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct departments per shopper from a HyperLogLog++ sketch per shopper.

    Orders meet by shopper first, so a task holds the sketches of its own shoppers only.
    """
    enriched = OrderData(spark, data_dir).enriched_orders
    return (
        enriched.where(F.col("user_id").isNotNull() & F.col("departments").isNotNull())
        .select("user_id", "departments")
        .repartition("user_id")
        .select("user_id", F.explode_outer("departments").alias("department"))
        .groupBy("user_id")
        .agg(F.approx_count_distinct("department", 0.03).alias("unique_departments_approx"))
    )


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of basket size, empty bins included."""
    h = stats.histogram(OrderData(spark, data_dir).baskets, "basket_size", 30)
    return h.select("bin", "lower", "upper", "n")


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of the zero-filled gap, empty bins included."""
    h = stats.histogram(OrderData(spark, data_dir).clean_orders, GAP, 30)
    return h.select("bin", "lower", "upper", "n")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the six features and the label over the training table."""
    return stats.correlation_matrix(OrderData(spark, data_dir).training, FEATURES + [LABEL])


def label_rate_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training orders followed by a new order within seven days, per weekday."""
    training = OrderData(spark, data_dir).training
    return training.groupBy("order_dow").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("long").alias("positives"),
    ).withColumn("positive_rate", F.col("positives") / F.col("n"))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample sd, min and max of each model feature."""
    return stats.column_summaries(OrderData(spark, data_dir).training, FEATURES)


def shopping_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exploratory profile in one long table: (profile, key, n, value).

    Counts land in ``n`` and statistics in ``value``; ``key`` names the bucket or the
    statistic. A histogram's ``value`` is the lower edge of the bin. All profiles are one Spark job over shared scans of the raw tables.
    """
    data = OrderData(spark, data_dir)

    def counts(name: str, df: DataFrame, key: str, value: str | None = None) -> DataFrame:
        return df.select(
            F.lit(name).alias("profile"), F.col(key).cast("string").alias("key"),
            F.col("n").cast("long").alias("n"), (F.col(value) if value else F.lit(None)).cast("double").alias("value"),
        )

    def values(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in cols])
        return df.select(F.explode(cells).alias("_c")).select(
            F.lit(name).alias("profile"), F.col("_c.k").alias("key"),
            F.lit(None).cast("long").alias("n"), F.col("_c.v").alias("value"),
        )

    per_product = product_line_stats(data.items)
    named = lookup_join(per_product, data.catalog.select("product_id", "department", "aisle"), "product_id")
    departments = named.where(F.col("department").isNotNull()).groupBy("department").agg(F.sum("n").alias("n"))
    aisles = named.where(F.col("aisle").isNotNull()).groupBy("aisle").agg(F.sum("n").alias("n"))
    products = stats.top_k(
        per_product.where(F.col("product_id").isNotNull()), 10, [F.col("n").desc(), F.col("product_id").asc()]
    )
    dow_hour = stats.frequencies(data.orders, ["order_dow", "order_hour_of_day"]).select(
        F.concat_ws(":", "order_dow", "order_hour_of_day").alias("key"), "n"
    )
    parts = [
        counts("orders_by_dow", stats.frequencies(data.orders, ["order_dow"]), "order_dow"),
        counts("orders_by_hour", stats.frequencies(data.orders, ["order_hour_of_day"]), "order_hour_of_day"),
        counts("dow_hour_orders", dow_hour, "key"),
        counts("department_counts", departments, "department"),
        counts("aisle_counts", aisles, "aisle"),
        counts("top_products", products, "product_id"),
        counts("reorder_counts", stats.frequencies(data.items, ["reordered"]), "reordered"),
        counts("basket_size_histogram", stats.histogram(data.baskets, "basket_size", 30), "bin", "lower"),
        counts("gap_histogram", stats.histogram(data.clean_orders, GAP, 30), "bin", "lower"),
        values("gap_summary", stats.summary(data.clean_orders, GAP), ["n", "mean", "sd", "min", "q25", "q50", "q75", "max"]),
        values(
            "basket_summary",
            data.baskets.agg(F.avg("basket_size").alias("mean"), F.max("basket_size").alias("max")),
            ["mean", "max"],
        ),
        values("reorder_rate", data.items.agg(F.avg(F.col("reordered").cast("double")).alias("reorder_rate")), ["reorder_rate"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------------------
# Equivalent SQL.

TABLE_SHAPES_SQL = with_base("""
SELECT 'shop_orders' AS table_name, count(*) AS row_count, 8 AS column_count FROM shop_orders
UNION ALL SELECT 'prior_lines', count(*), 4 FROM prior_lines
UNION ALL SELECT 'train_lines', count(*), 4 FROM train_lines
UNION ALL SELECT 'products', count(*), 4 FROM products
UNION ALL SELECT 'aisles', count(*), 2 FROM aisles
UNION ALL SELECT 'departments', count(*), 2 FROM departments
UNION ALL SELECT 'training_table', count(*), 13 FROM tt
""")

GAP_SUMMARY_SQL = with_base("""
SELECT count(days_since_prior_order) AS n, avg(days_since_prior_order) AS mean,
       stddev_samp(days_since_prior_order) AS sd, min(days_since_prior_order) AS min,
       quantile_cont(days_since_prior_order, 0.25) AS q25, quantile_cont(days_since_prior_order, 0.5) AS q50,
       quantile_cont(days_since_prior_order, 0.75) AS q75, max(days_since_prior_order) AS max
FROM co
""")

ORDERS_BY_DOW_SQL = with_base("SELECT order_dow, count(*) AS n FROM o GROUP BY order_dow")
ORDERS_BY_HOUR_SQL = with_base(
    "SELECT order_hour_of_day, count(*) AS n FROM o WHERE order_hour_of_day IS NOT NULL GROUP BY order_hour_of_day"
)
DOW_HOUR_ORDERS_SQL = with_base(
    "SELECT order_dow, order_hour_of_day, count(*) AS n FROM o WHERE order_hour_of_day IS NOT NULL "
    "GROUP BY order_dow, order_hour_of_day"
)
DEPARTMENT_COUNTS_SQL = with_base(
    "SELECT department, count(*) AS n FROM iwc WHERE department IS NOT NULL GROUP BY department"
)
DEPARTMENT_REORDER_RATES_SQL = with_base(
    "SELECT department, count(*) AS n, avg(reordered) AS reorder_rate FROM iwc "
    "WHERE department IS NOT NULL GROUP BY department"
)
AISLE_COUNTS_SQL = with_base("SELECT aisle, count(*) AS n FROM iwc WHERE aisle IS NOT NULL GROUP BY aisle")
TOP_DEPARTMENTS_SQL = with_base("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, department) AS INTEGER) AS rank, department, n
FROM (SELECT department, count(*) AS n FROM iwc WHERE department IS NOT NULL GROUP BY department) AS c
ORDER BY n DESC, department LIMIT 10
""")
TOP_PRODUCTS_SQL = with_base("""
SELECT CAST(row_number() OVER (ORDER BY c.n DESC, c.product_id) AS INTEGER) AS rank, c.product_id, p.product_name, c.n
FROM (SELECT product_id, count(*) AS n FROM l WHERE product_id IS NOT NULL GROUP BY product_id) AS c
LEFT JOIN products p ON c.product_id = p.product_id
ORDER BY c.n DESC, c.product_id LIMIT 10
""")
REORDER_RATE_SQL = with_base("SELECT avg(reordered) AS reorder_rate FROM l")
REORDER_COUNTS_SQL = with_base("SELECT reordered, count(*) AS n FROM l WHERE reordered IS NOT NULL GROUP BY reordered")
USER_REORDER_RATES_SQL = with_base(
    "SELECT user_id, count(*) AS n_lines, avg(reordered) AS reorder_rate FROM iwc "
    "WHERE user_id IS NOT NULL GROUP BY user_id"
)


def histogram_sql(values: str, n_bins: int) -> str:
    """Extra CTEs and the final SELECT of an equal-width histogram of ``values`` (column ``v``)."""
    return f""",
vals AS ({values}),
rng AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals
),
par AS (SELECT lo, (hi - lo) / {n_bins}.0 AS w FROM rng),
g AS (
  SELECT v, lo, w, least({n_bins - 1}, greatest(0, CAST(floor((v - lo) / w) AS INTEGER))) AS g0 FROM vals, par
),
g1 AS (SELECT v, lo, w, CASE WHEN v < lo + g0 * w THEN g0 - 1 ELSE g0 END AS g1 FROM g),
g2 AS (
  SELECT CASE WHEN g1 < {n_bins - 1} AND v >= lo + (g1 + 1) * w THEN g1 + 1 ELSE g1 END AS bin FROM g1
),
cnt AS (SELECT bin, count(*) AS n FROM g2 GROUP BY bin),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(0, {n_bins}))
SELECT bins.bin, par.lo + bins.bin * par.w AS lower, par.lo + (bins.bin + 1) * par.w AS upper,
       coalesce(cnt.n, 0) AS n
FROM bins CROSS JOIN par LEFT JOIN cnt ON bins.bin = cnt.bin
"""


BASKET_SIZE_HISTOGRAM_SQL = with_base(histogram_sql("SELECT CAST(basket_size AS DOUBLE) AS v FROM bs", 30))
GAP_HISTOGRAM_SQL = with_base(histogram_sql("SELECT days_since_prior_order AS v FROM co", 30))

_FEATURES_AND_LABEL = FEATURES + [LABEL]


def _corr_cell(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN regr_sxx(CAST({a} AS DOUBLE), CAST({a} AS DOUBLE)) > 0 THEN 1.0 END"
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    r = f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"
    return f"CASE WHEN ({r}) IS NOT NULL THEN greatest(-1.0, least(1.0, {r})) END"


CORRELATION_MATRIX_SQL = with_base(
    "\nUNION ALL\n".join(
        f"SELECT '{a}' AS row_var, '{b}' AS col_var, {_corr_cell(a, b)} AS r FROM tt"
        for a in _FEATURES_AND_LABEL
        for b in _FEATURES_AND_LABEL
    )
)

LABEL_RATE_BY_DOW_SQL = with_base("""
SELECT order_dow, count(*) AS n, CAST(sum(CASE WHEN label_within7days = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       CAST(sum(CASE WHEN label_within7days = 1 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS positive_rate
FROM tt GROUP BY order_dow
""")

FEATURE_SUMMARY_SQL = with_base(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
        f"stddev_samp(CAST({c} AS DOUBLE)) AS sd, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM tt"
        for c in FEATURES
    )
)


# ---------------------------------------------------------------------------------------
# Further profiles of the same data.


def product_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue-known product: lines, distinct shoppers and share of repeat purchases.

    Lines are reduced to (product, shopper) partial counts before the catalogue join, so a
    product on a tenth of all lines moves as one row per shopper.
    """
    data = OrderData(spark, data_dir)
    owners = data.orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id")
    per_order_product = data.items.where(F.col("product_id").isNotNull()).groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("reordered").alias("_rs"), F.count("reordered").alias("_rn")
    )
    per_product = (
        per_order_product.join(owners, "order_id", "left")
        .groupBy("product_id")
        .agg(
            F.sum("_n").cast("long").alias("n_lines"),
            F.count_distinct("user_id").alias("n_shoppers"),
            ratio(F.sum("_rs"), F.sum("_rn")).alias("reorder_rate"),
        )
    )
    names = data.raw.products.select("product_id", "product_name")
    return per_product.join(names, "product_id").select("product_id", "product_name", "n_lines", "n_shoppers", "reorder_rate")


def label_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training orders followed by a new order within seven days, per hour of day."""
    training = OrderData(spark, data_dir).training
    return (
        training.where(F.col("order_hour_of_day").isNotNull())
        .groupBy("order_hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("long").alias("positives"),
        )
        .withColumn("positive_rate", F.col("positives") / F.col("n"))
    )


PRODUCT_REORDER_RATES_SQL = with_base("""
SELECT l.product_id, p.product_name, count(*) AS n_lines, count(DISTINCT o.user_id) AS n_shoppers,
       avg(l.reordered) AS reorder_rate
FROM l JOIN products p ON l.product_id = p.product_id
LEFT JOIN o ON l.order_id = o.order_id
GROUP BY l.product_id, p.product_name
""")

LABEL_RATE_BY_HOUR_SQL = with_base("""
SELECT order_hour_of_day, count(*) AS n,
       CAST(sum(CASE WHEN label_within7days = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       CAST(sum(CASE WHEN label_within7days = 1 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS positive_rate
FROM tt WHERE order_hour_of_day IS NOT NULL GROUP BY order_hour_of_day
""")


def shopper_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper, the spread of their own gaps between orders: count and interpolated
    quartiles of the recorded gaps (first orders and missing gaps are left out), to tell
    regular shoppers from irregular ones.

    Spark's exact ``percentile`` keeps one counter per distinct gap value per shopper; gaps
    are whole days, so a shopper's state stays small however many orders they place.
    """
    orders = OrderData(spark, data_dir).orders
    gaps = orders.where(F.col("user_id").isNotNull() & F.col(GAP).isNotNull())
    q = F.percentile(F.col(GAP), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return gaps.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("_q")).select(
        "user_id", "n_gaps",
        F.col("_q")[0].alias("gap_q25"), F.col("_q")[1].alias("gap_median"), F.col("_q")[2].alias("gap_q75"),
    )


SHOPPER_GAP_PROFILE_SQL = with_base("""
SELECT user_id, count(*) AS n_gaps,
       quantile_cont(days_since_prior_order, 0.25) AS gap_q25,
       quantile_cont(days_since_prior_order, 0.5) AS gap_median,
       quantile_cont(days_since_prior_order, 0.75) AS gap_q75
FROM o WHERE user_id IS NOT NULL AND days_since_prior_order IS NOT NULL GROUP BY user_id
""")


def sorted_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by weekday and hour in order of value, lines by department in order of count."""

    def table(counts: DataFrame, key: str, *order: Column) -> DataFrame:
        # One row for each weekday, hour or department: few enough to number in one window.
        place = F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos")
        return counts.select(F.lit(key).alias("variable"), F.col(key).cast("string").alias("value"), "n", place)

    days = table(orders_by_dow(spark, data_dir), "order_dow", F.col("order_dow"))
    hours = table(orders_by_hour(spark, data_dir), "order_hour_of_day", F.col("order_hour_of_day"))
    return days.union(hours).union(table(department_counts(spark, data_dir), "department", F.desc("n"), F.col("department")))


SORTED_FREQUENCIES_SQL = f"""
SELECT 'order_dow' AS variable, CAST(order_dow AS VARCHAR) AS value, n, CAST(row_number() OVER (ORDER BY order_dow) AS INT) AS pos
FROM ({ORDERS_BY_DOW_SQL})
UNION ALL
SELECT 'order_hour_of_day', CAST(order_hour_of_day AS VARCHAR), n, CAST(row_number() OVER (ORDER BY order_hour_of_day) AS INT)
FROM ({ORDERS_BY_HOUR_SQL})
UNION ALL
SELECT 'department', department, n, CAST(row_number() OVER (ORDER BY n DESC, department) AS INT)
FROM ({DEPARTMENT_COUNTS_SQL})
"""
