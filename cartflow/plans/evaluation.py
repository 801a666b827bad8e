"""Split, class weights, stand-in scores and every evaluation job.

The stand-in scores are three fixed formulas of the features (``cadence``, ``recency`` and
``volume``). They give the evaluation jobs a determined input that needs no fitted model;
fitted models' predictions flow through the same operators in the experiment jobs.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartflow.config import LABEL, SEED, TEST_FRACTION
from cartflow.operators import metrics, stats
from cartflow.operators.ranking import stratified_split as _split
from cartflow.plans.data import OrderData
from cartflow.plans.training import with_base
from cartflow.session import new_work_dir

THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def stand_in_models() -> dict:
    """Stand-in models: name and score formula over the training-table features."""
    return {
        "cadence": 1 - F.col("avg_days_between_orders") / 30.0,
        "recency": 1 - F.col("days_since_prior_order") / 30.0,
        "volume": F.col("total_orders").cast("double") / (F.col("total_orders") + 10),
    }

SEGMENTS = [("1-9", 1, 9), ("10-29", 10, 29), ("30-99", 30, 99), ("100+", 100, None)]


def balanced_weights(train_rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Class weights ``n / (2 n_class)`` over the given rows, one row per label present."""
    counts = train_rows.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    # One row per class: the total is a window over that tiny table.
    total = F.sum("n_class").over(Window.partitionBy())
    return counts.select(label, "n_class", (total / (2.0 * F.col("n_class"))).alias("weight"))


def segment_of(total_orders: str = "total_orders"):
    c = F.col(total_orders)
    expr = None
    for name, lo, hi in SEGMENTS:
        cond = (c >= lo) if hi is None else c.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


class EvalData:
    """The stored training table, its split and the stand-in scores of its test rows."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = SEED, test_fraction: float = TEST_FRACTION):
        self.data = OrderData(spark, data_dir)
        self.seed = seed
        self.test_fraction = test_fraction

    @cached_property
    def training(self) -> DataFrame:
        return self.data.stored_training

    @cached_property
    def split(self) -> DataFrame:
        """Training rows with their ``split``, stored once so later steps read a file."""
        path = new_work_dir(self.data.spark, "split")
        _split(self.training, LABEL, "order_id", self.seed, self.test_fraction).write.mode("overwrite").parquet(path)
        return self.data.spark.read.parquet(path)

    @cached_property
    def test_rows(self) -> DataFrame:
        return self.split.where(F.col("split") == "test").drop("split")

    @cached_property
    def train_rows(self) -> DataFrame:
        return self.split.where(F.col("split") == "train").drop("split")

    @cached_property
    def scores(self) -> DataFrame:
        parts = [
            self.test_rows.select(
                F.lit(name).alias("model"), "order_id", F.col(LABEL).alias("y_true"), score.cast("double").alias("y_prob")
            )
            for name, score in stand_in_models().items()
        ]
        return reduce(DataFrame.unionByName, parts)

    @cached_property
    def predicted(self) -> DataFrame:
        return metrics.predict_class(self.scores)


# ---------------------------------------------------------------------------------------
# Jobs.


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of the training table with exact per-class sizes."""
    return EvalData(spark, data_dir).split.select("order_id", LABEL, "split")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights n / (2 n_class) of the two labels over the train rows."""
    return balanced_weights(EvalData(spark, data_dir).train_rows)


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three fixed stand-in scores per test order."""
    return EvalData(spark, data_dir).scores


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard predictions at the 0.5 threshold (exactly 0.5 predicts 0)."""
    return EvalData(spark, data_dir).predicted


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of true against predicted class per model, empty cells as 0."""
    return metrics.confusion_matrix(EvalData(spark, data_dir).predicted, ["model"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per model, ties counting one half."""
    return metrics.ranking_metrics(EvalData(spark, data_dir).scores, ["model"]).select("model", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision per model."""
    return metrics.ranking_metrics(EvalData(spark, data_dir).scores, ["model"]).select("model", "average_precision")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area per model from fixed score bins, for inputs too large to rank exactly."""
    return metrics.approx_roc_auc(EvalData(spark, data_dir).scores, ["model"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy and averages per model."""
    return metrics.classification_report(EvalData(spark, data_dir).predicted, ["model"])


def classification_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-model report as fixed-width text lines."""
    report = metrics.classification_report(EvalData(spark, data_dir).predicted, ["model"])
    return metrics.report_lines(report, ["model"])


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class precision and recall at thresholds 0.1 to 0.9 per model."""
    return metrics.threshold_metrics(EvalData(spark, data_dir).scores, ["model"], THRESHOLDS)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics and confusion counts per model."""
    return metrics.model_comparison(EvalData(spark, data_dir).scores, ["model"])


def model_quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in ROC area and positive count per shopper-history segment."""
    ev = EvalData(spark, data_dir)
    segmented = ev.scores.join(ev.test_rows.select("order_id", segment_of().alias("segment")), "order_id")
    sizes = segmented.groupBy("model", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("y_true") == 1, 1).otherwise(0)).cast("long").alias("positives")
    )
    auc = metrics.ranking_metrics(segmented, ["model", "segment"]).select("model", "segment", "roc_auc")
    return sizes.join(auc, ["model", "segment"], "left").select("model", "segment", "n", "positives", "roc_auc")


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty-bin score density per model and true class."""
    return stats.histogram(EvalData(spark, data_dir).scores, "y_prob", 40, ["model", "y_true"])


def feature_vs_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order gap of the shopper against the score, per model and test order."""
    ev = EvalData(spark, data_dir)
    return ev.scores.join(ev.test_rows.select("order_id", "avg_days_between_orders"), "order_id").select(
        "model", "order_id", "avg_days_between_orders", "y_prob"
    )


# ---------------------------------------------------------------------------------------
# Equivalent SQL.

EVAL_CTES = """,
class_counts AS (SELECT label_within7days AS c, count(*) AS nc FROM tt GROUP BY label_within7days),
tot AS (SELECT CAST(sum(nc) AS BIGINT) AS n, CAST((sum(nc) * 2 + 9) // 10 AS BIGINT) AS t FROM class_counts),
q0 AS (SELECT c, (t * nc) // n AS base, (t * nc) % n AS rem, t FROM class_counts, tot),
q1 AS (
  SELECT c, base, rem, t, sum(base) OVER () AS assigned, row_number() OVER (ORDER BY rem DESC, c) AS rk FROM q0
),
quota AS (SELECT c, base + CASE WHEN rk <= t - assigned THEN 1 ELSE 0 END AS quota FROM q1),
ranked AS (
  SELECT tt.*, row_number() OVER (
    PARTITION BY label_within7days ORDER BY md5('42:' || CAST(order_id AS VARCHAR)), order_id) AS rn
  FROM tt
),
split AS (
  SELECT ranked.*, CASE WHEN rn <= quota THEN 'test' ELSE 'train' END AS split
  FROM ranked JOIN quota ON ranked.label_within7days = quota.c
),
test AS (SELECT * FROM split WHERE split = 'test'),
scores AS (
  SELECT 'cadence' AS model, order_id, label_within7days AS y_true, 1 - avg_days_between_orders / 30.0 AS y_prob FROM test
  UNION ALL
  SELECT 'recency', order_id, label_within7days, 1 - days_since_prior_order / 30.0 FROM test
  UNION ALL
  SELECT 'volume', order_id, label_within7days, CAST(total_orders AS DOUBLE) / (total_orders + 10) FROM test
),
pred AS (
  SELECT *, CAST(CASE WHEN y_prob IS NULL THEN NULL WHEN y_prob > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS y_pred
  FROM scores
),
cm AS (
  SELECT model,
    CAST(sum(CASE WHEN y_true = 0 AND y_pred = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
    CAST(sum(CASE WHEN y_true = 0 AND y_pred = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
    CAST(sum(CASE WHEN y_true = 1 AND y_pred = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
    CAST(sum(CASE WHEN y_true = 1 AND y_pred = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp
  FROM pred GROUP BY model
),
ps AS (
  SELECT model, y_prob, sum(CASE WHEN y_true = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y_true = 1 THEN 0 ELSE 1 END) AS neg
  FROM scores WHERE y_prob IS NOT NULL GROUP BY model, y_prob
),
curve AS (
  SELECT model, y_prob, pos, neg,
    sum(pos) OVER (PARTITION BY model ORDER BY y_prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY model ORDER BY y_prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
  FROM ps
),
rank_metrics AS (
  SELECT model,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
      THEN sum(neg * (tp - pos / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS roc_auc,
    CASE WHEN sum(pos) > 0 THEN sum(pos * tp / CAST(tp + fp AS DOUBLE)) / sum(pos) END AS average_precision
  FROM curve GROUP BY model
)
"""


def with_eval(select: str) -> str:
    return with_base(EVAL_CTES + select)


STRATIFIED_SPLIT_SQL = with_eval("SELECT order_id, label_within7days, split FROM split")
BALANCED_CLASS_WEIGHTS_SQL = with_eval("""
SELECT label_within7days, count(*) AS n_class,
       (SELECT count(*) FROM split WHERE split = 'train') / (2.0 * count(*)) AS weight
FROM split WHERE split = 'train' GROUP BY label_within7days
""")
STAND_IN_SCORES_SQL = with_eval("SELECT * FROM scores")
PREDICT_CLASS_SQL = with_eval("SELECT * FROM pred")
CONFUSION_MATRIX_SQL = with_eval("""
SELECT model, 0 AS y_true, 0 AS y_pred, tn AS n FROM cm
UNION ALL SELECT model, 0, 1, fp FROM cm
UNION ALL SELECT model, 1, 0, fn FROM cm
UNION ALL SELECT model, 1, 1, tp FROM cm
""")
ROC_AUC_SQL = with_eval("SELECT model, roc_auc FROM rank_metrics")
AVERAGE_PRECISION_SQL = with_eval("SELECT model, average_precision FROM rank_metrics")
CLASSIFICATION_REPORT_SQL = with_eval(""",
pr AS (
  SELECT model, tn, fp, fn, tp, tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS total,
    CASE WHEN tn + fn > 0 THEN tn / CAST(tn + fn AS DOUBLE) ELSE 0.0 END AS p0,
    CASE WHEN tn + fp > 0 THEN tn / CAST(tn + fp AS DOUBLE) ELSE 0.0 END AS r0,
    CASE WHEN tp + fp > 0 THEN tp / CAST(tp + fp AS DOUBLE) ELSE 0.0 END AS p1,
    CASE WHEN tp + fn > 0 THEN tp / CAST(tp + fn AS DOUBLE) ELSE 0.0 END AS r1
  FROM cm
),
f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1
  FROM pr
)
SELECT model, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL,
  CASE WHEN total > 0 THEN (tn + tp) / CAST(total AS DOUBLE) ELSE 0.0 END, total FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT model, 'weighted avg',
  CASE WHEN total > 0 THEN (p0 * s0 + p1 * s1) / total ELSE 0.0 END,
  CASE WHEN total > 0 THEN (r0 * s0 + r1 * s1) / total ELSE 0.0 END,
  CASE WHEN total > 0 THEN (f0 * s0 + f1 * s1) / total ELSE 0.0 END, total FROM f
""")
THRESHOLD_METRICS_SQL = with_eval(""",
th AS (SELECT CAST(range AS DOUBLE) / 10.0 AS threshold FROM range(1, 10)),
c AS (
  SELECT model, threshold,
    CAST(sum(CASE WHEN y_prob > threshold AND y_true = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
    CAST(sum(CASE WHEN y_prob > threshold AND y_true <> 1 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
    CAST(sum(CASE WHEN NOT (y_prob > threshold) AND y_true = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fn
  FROM scores, th WHERE y_prob IS NOT NULL GROUP BY model, threshold
)
SELECT model, threshold, tp, fp, fn,
  CASE WHEN tp + fp > 0 THEN tp / CAST(tp + fp AS DOUBLE) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / CAST(tp + fn AS DOUBLE) ELSE 0.0 END AS recall
FROM c
""")
MODEL_COMPARISON_SQL = with_eval("""
SELECT cm.model, tn + fp + fn + tp AS n, rank_metrics.roc_auc, rank_metrics.average_precision,
  (tn + tp) / CAST(tn + fp + fn + tp AS DOUBLE) AS accuracy, tn, fp, fn, tp
FROM cm JOIN rank_metrics ON cm.model = rank_metrics.model
""")
FEATURE_VS_SCORE_SQL = with_eval("""
SELECT scores.model, scores.order_id, test.avg_days_between_orders, scores.y_prob
FROM scores JOIN test ON scores.order_id = test.order_id
""")
MODEL_QUALITY_BY_SEGMENT_SQL = with_eval(""",
seg AS (
  SELECT scores.*, CASE WHEN total_orders BETWEEN 1 AND 9 THEN '1-9' WHEN total_orders BETWEEN 10 AND 29 THEN '10-29'
                        WHEN total_orders BETWEEN 30 AND 99 THEN '30-99' WHEN total_orders >= 100 THEN '100+' END AS segment
  FROM scores JOIN test ON scores.order_id = test.order_id
),
sps AS (
  SELECT model, segment, y_prob, sum(CASE WHEN y_true = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN y_true = 1 THEN 0 ELSE 1 END) AS neg
  FROM seg WHERE y_prob IS NOT NULL GROUP BY model, segment, y_prob
),
scurve AS (
  SELECT *, sum(pos) OVER (PARTITION BY model, segment ORDER BY y_prob DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp
  FROM sps
),
sauc AS (
  SELECT model, segment,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
      THEN sum(neg * (tp - pos / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS roc_auc
  FROM scurve GROUP BY model, segment
),
sz AS (
  SELECT model, segment, count(*) AS n, CAST(sum(CASE WHEN y_true = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives
  FROM seg GROUP BY model, segment
)
SELECT sz.model, sz.segment, sz.n, sz.positives, sauc.roc_auc
FROM sz LEFT JOIN sauc ON sz.model = sauc.model AND sz.segment IS NOT DISTINCT FROM sauc.segment
""")
SCORE_DENSITY_SQL = with_eval(""",
vals AS (SELECT model, y_true, y_prob AS v FROM scores WHERE y_prob IS NOT NULL),
par AS (
  SELECT model, y_true,
    CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
    ((CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END)
      - (CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END)) / 40.0 AS w,
    count(*) AS total
  FROM vals GROUP BY model, y_true
),
g AS (
  SELECT vals.model, vals.y_true, v, lo, w, least(39, greatest(0, CAST(floor((v - lo) / w) AS INTEGER))) AS g0
  FROM vals JOIN par ON vals.model = par.model AND vals.y_true = par.y_true
),
g1 AS (SELECT model, y_true, v, lo, w, CASE WHEN v < lo + g0 * w THEN g0 - 1 ELSE g0 END AS g1 FROM g),
g2 AS (
  SELECT model, y_true, CASE WHEN g1 < 39 AND v >= lo + (g1 + 1) * w THEN g1 + 1 ELSE g1 END AS bin FROM g1
),
cnt AS (SELECT model, y_true, bin, count(*) AS n FROM g2 GROUP BY model, y_true, bin),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(0, 40))
SELECT par.model, par.y_true, bins.bin, par.lo + bins.bin * par.w AS lower, par.lo + (bins.bin + 1) * par.w AS upper,
  coalesce(cnt.n, 0) AS n, coalesce(cnt.n, 0) / (par.total * par.w) AS density
FROM par CROSS JOIN bins
LEFT JOIN cnt ON cnt.model = par.model AND cnt.y_true = par.y_true AND cnt.bin = bins.bin
""")
STACKED_PREDICTIONS_SQL = with_eval("""
SELECT pred.model, pred.order_id, test.user_id, pred.y_true, pred.y_pred, pred.y_prob
FROM pred JOIN test ON pred.order_id = test.order_id
""")
