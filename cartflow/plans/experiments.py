"""Model experiments: build the data, split once, fit, score, evaluate and save.

An :class:`Experiment` keeps everything under one run folder on shared storage:

``raw_table_checks/``, ``training_table/``, ``split/``, ``models/<kind>/``, ``predictions/<kind>/``,
``reports/<kind>/``, ``correlation/`` and ``progress/`` (one JSON row per finished stage).

Before running a stage it reads ``progress``; a finished stage is reused, not repeated.
Restarting a stopped run with the same folder therefore continues from its last saved
state, and every model of a run shares the same stored split. Boosted trees also store their
rounds under ``fits/``, so that a stop during the fit costs a few rounds only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cartflow.config import FEATURES, LABEL, SEED, TEST_FRACTION
from cartflow.operators import metrics, models, stats
from cartflow.operators.ranking import stratified_split
from cartflow.plans.data import OrderData
from cartflow.session import new_work_dir
from cartflow.sources.csv import read_csv_tables
from cartflow.sources.predictions import PREDICTION_SCHEMA, read_predictions, stack_predictions, write_predictions, write_report


class Experiment:
    """One run folder holding the stored inputs, fitted models and outputs of model jobs.

    ``data`` is a folder of Parquet tables, or an :class:`OrderData` on tables from elsewhere.
    Predictions are written as ``prediction_format``, ``parquet`` or ``csv``.
    """

    def __init__(
        self, spark: SparkSession, data: str | OrderData, run_dir: str | None = None, prediction_format: str = "parquet", **model_overrides
    ):
        self.spark = spark
        self.data = data if isinstance(data, OrderData) else OrderData(spark, data)
        self.prediction_format = prediction_format
        self.run_dir = (run_dir or new_work_dir(spark, "experiment")).rstrip("/")
        self.model_overrides = model_overrides
        self.log: list[tuple[str, str]] = []

    # -- progress --------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def finished(self) -> set[str]:
        try:
            rows = self.spark.read.schema("stage string").json(self.path("progress")).collect()
        except AnalysisException:
            return set()
        return {r["stage"] for r in rows}

    def _mark(self, stage: str) -> None:
        self.spark.createDataFrame([(stage,)], "stage string").coalesce(1).write.mode("append").json(self.path("progress"))

    def stage(self, name: str, run: Callable[[str], None]) -> str:
        """Run ``run(path)`` unless the stage already finished; return the stage's path."""
        target = self.path(name)
        if name in self.finished():
            self.log.append((name, "reused"))
            return target
        run(target)
        self._mark(name)
        self.log.append((name, "computed"))
        return target

    # -- stages ----------------------------------------------------------------------
    def checks(self) -> DataFrame:
        """Rule-violation counts of the raw tables, stored before any feature is built."""
        from cartflow.plans.quality import table_checks

        path = self.stage("raw_table_checks", lambda p: table_checks(self.data.raw).write.mode("overwrite").parquet(p))
        return self.spark.read.parquet(path)

    def training(self) -> DataFrame:
        self.checks()
        path = self.stage("training_table", lambda p: self.data.training.write.mode("overwrite").parquet(p))
        return self.spark.read.parquet(path)

    def split(self) -> DataFrame:
        def build(p: str) -> None:
            stratified_split(self.training(), LABEL, "order_id", SEED, TEST_FRACTION).write.mode("overwrite").parquet(p)

        return self.spark.read.parquet(self.stage("split", build))

    def train_rows(self) -> DataFrame:
        return self.split().where(F.col("split") == "train").drop("split")

    def test_rows(self) -> DataFrame:
        return self.split().where(F.col("split") == "test").drop("split")

    def model(self, kind: str) -> PipelineModel:
        def build(p: str) -> None:
            overrides = self.model_overrides.get(kind, {})
            progress = self.path(f"fits/{kind}")
            models.fit(kind, self.train_rows(), progress_dir=progress, **overrides).write().overwrite().save(p)

        return PipelineModel.load(self.stage(f"models/{kind}", build))

    def predictions(self, kind: str) -> DataFrame:
        def build(p: str) -> None:
            write_predictions(models.score(self.model(kind), self.test_rows()), p, self.prediction_format)

        return read_predictions(self.spark, self.stage(f"predictions/{kind}", build), self.prediction_format)

    def report(self, kind: str) -> DataFrame:
        """Per-class report of the model's saved predictions; also saved as text."""
        predicted = self.predictions(kind).withColumn("model", F.lit(kind))
        report = metrics.classification_report(predicted, ["model"])

        def build(p: str) -> None:
            write_report(metrics.report_lines(report, ["model"]).drop("model"), p)

        self.stage(f"reports/{kind}", build)
        return report

    def correlation(self) -> DataFrame:
        def build(p: str) -> None:
            stats.correlation_matrix(self.training(), FEATURES + [LABEL]).write.mode("overwrite").parquet(p)

        return self.spark.read.parquet(self.stage("correlation", build))

    def run_model(self, kind: str) -> DataFrame:
        """The whole job of one model; returns its test predictions."""
        if kind == "logistic":
            self.correlation()
        self.report(kind)
        return self.predictions(kind)

    def prediction_sets(self, kinds: list[str]) -> dict[str, str]:
        return {kind: self.path(f"predictions/{kind}") for kind in kinds}

    def progress(self) -> DataFrame:
        return self.spark.createDataFrame(list(enumerate(self.log)), "step int, entry struct<stage:string,status:string>").select(
            "step", "entry.stage", "entry.status"
        )


def compare_predictions(spark: SparkSession, sets: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """The comparison job: stack saved prediction sets by model and derive densities,
    feature-score points and metrics. Densities and points are stored under ``out_dir``;
    the per-model metrics table is returned.
    """
    stacked = stack_predictions(spark, sets)
    out_dir = (out_dir or new_work_dir(spark, "comparison")).rstrip("/")
    stats.histogram(stacked, "y_prob", 40, ["model", "y_true"]).write.mode("overwrite").parquet(f"{out_dir}/score_density")
    stacked.select("model", "order_id", "avg_days_between_orders", "y_prob").write.mode("overwrite").parquet(
        f"{out_dir}/feature_vs_score"
    )
    metrics.model_comparison(stacked, ["model"]).write.mode("overwrite").parquet(f"{out_dir}/model_comparison")
    return spark.read.parquet(f"{out_dir}/model_comparison")


# ---------------------------------------------------------------------------------------
# Jobs.

PREDICTION_COLUMNS = ["order_id", "y_true", "y_pred", "y_prob"]

# Run folder of the shared experiment per (application, data folder), with a mark of the input
# it was built from; the model jobs of one session share one split and one fit per model.
_SHARED_RUNS: dict[tuple[str, str], tuple[tuple, str]] = {}


def input_mark(spark: SparkSession, data_dir: str) -> tuple:
    """Changes whenever an input file is added, removed or written again."""
    from cartflow.config import RAW_TABLES

    files = spark.read.format("binaryFile").load([f"{data_dir}/{name}.parquet" for name in RAW_TABLES])
    one = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(one), F.sum("length"), F.max("modificationTime")).first())


def shared_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    """The session's experiment for ``data_dir``: jobs share its stored split and models.

    A new run starts when the folder's input files change, also under the same names.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    files = input_mark(spark, data_dir)
    known = _SHARED_RUNS.get(key)
    if known and known[0] == files:
        return Experiment(spark, data_dir, run_dir=known[1])
    run = Experiment(spark, data_dir)
    _SHARED_RUNS[key] = (files, run.run_dir)
    return run


def logistic_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic job: stored data, split, fit, score, report and correlation; test predictions."""
    return shared_experiment(spark, data_dir).run_model("logistic").select(*PREDICTION_COLUMNS)


def csv_baseline(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """The logistic job over a folder of CSV tables, with its test predictions saved as CSV.

    Every call without ``run_dir`` is a new run, so changed files give new predictions.
    """
    data = OrderData.from_tables(spark, read_csv_tables(spark, folder))
    return Experiment(spark, data, run_dir, prediction_format="csv").run_model("logistic")


def forest_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest job: class-balanced random forest on the shared split; test predictions."""
    return shared_experiment(spark, data_dir).run_model("forest").select(*PREDICTION_COLUMNS)


def boosted_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosting job: gradient-boosted trees on the shared split; test predictions."""
    return shared_experiment(spark, data_dir).run_model("boosted").select(*PREDICTION_COLUMNS)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and intercept of the logistic model fitted on the train rows."""
    exp = shared_experiment(spark, data_dir)
    return spark.createDataFrame(models.coefficients(exp.model("logistic")), "term string, coefficient double")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised importance of each feature in the forest of the forest job."""
    exp = shared_experiment(spark, data_dir)
    return spark.createDataFrame(models.importances(exp.model("forest")), "feature string, importance double")


def all_models_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three model jobs on one shared split, then the comparison of their predictions."""
    exp = shared_experiment(spark, data_dir)
    for kind in models.MODEL_KINDS:
        exp.run_model(kind)
    return compare_predictions(spark, exp.prediction_sets(models.MODEL_KINDS), exp.path("comparison"))


def resume_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a logistic job after its fit, restart it on the same run folder and report
    which stages the restart reused and which it computed.
    """
    first = Experiment(spark, data_dir)
    first.model("logistic")
    restarted = Experiment(spark, data_dir, run_dir=first.run_dir)
    restarted.run_model("logistic")
    return restarted.progress()


def stand_in_prediction_sets(spark: SparkSession, data_dir: str, run_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write one prediction set per stand-in model under ``run_dir``, overwriting."""
    from cartflow.plans.evaluation import EvalData, stand_in_models

    test_rows = EvalData(spark, data_dir).test_rows
    sets = {}
    for name, formula in stand_in_models().items():
        rows = test_rows.withColumn("y_true", F.col(LABEL)).withColumn("y_prob", formula.cast("double"))
        path = f"{run_dir.rstrip('/')}/predictions/{name}"
        write_predictions(metrics.predict_class(rows), path, fmt)
        sets[name] = path
    return sets


def stacked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each stand-in model's prediction set, read them back and stack them by model."""
    sets = stand_in_prediction_sets(spark, data_dir, new_work_dir(spark, "stand-in-predictions"))
    return stack_predictions(spark, sets).select("model", "order_id", "user_id", "y_true", "y_pred", "y_prob")


def csv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each stand-in model's predictions as CSV, read the files back and stack them by model."""
    sets = stand_in_prediction_sets(spark, data_dir, new_work_dir(spark, "csv-predictions"), "csv")
    return stack_predictions(spark, sets, "csv").select("model", *PREDICTION_SCHEMA.fieldNames())


def prediction_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison job over the stand-in models' saved prediction sets."""
    run_dir = new_work_dir(spark, "stand-in-comparison")
    sets = stand_in_prediction_sets(spark, data_dir, run_dir)
    return compare_predictions(spark, sets, f"{run_dir}/comparison")


def distinct_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the models that have saved predictions."""
    return metrics.distinct_models(stacked_predictions(spark, data_dir))
