"""Binary classifier: fit a logistic regression, score, evaluate, record runs, reload.

The fitted object is a whole Spark ML pipeline (feature assembly and model), so a stored
model scores raw rows later without repeating the feature steps. Runs are recorded in a
runs table, one appended row per run, and each run's model is stored under its id.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varda.session import run_directory
from varda.sources.tables import read_table

TABLE = "training_points"
FEATURES = ("feature_1", "feature_2")
LABEL = "label"
ALGORITHM = "LogisticRegression"

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("elastic_net_param", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("feature_count", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class TrainingParams:
    """Iterations, regularization strength and elastic-net mix of the regression."""
    max_iter: int = 20
    reg_param: float = 0.05
    elastic_net_param: float = 0.0


# The alternative setting used for the second experiment.
ALTERNATIVE_PARAMS = TrainingParams(max_iter=30, reg_param=0.25, elastic_net_param=0.1)


def split(points: DataFrame, name: str) -> DataFrame:
    """Rows of one split ('train' or 'test')."""
    return points.where(F.col("split") == F.lit(name))


def classifier_pipeline(params: TrainingParams) -> Pipeline:
    """Feature assembly followed by logistic regression with an intercept."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(
        featuresCol="features",
        labelCol=LABEL,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        elasticNetParam=params.elastic_net_param,
        fitIntercept=True,
    )
    return Pipeline(stages=[assembler, model])


def fit(points: DataFrame, params: TrainingParams = TrainingParams()) -> PipelineModel:
    """Fit the pipeline on the train split."""
    return classifier_pipeline(params).fit(split(points, "train"))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds prediction, probability_0 and probability_1 to every row."""
    scored = model.transform(rows)
    probs = vector_to_array(F.col("probability"))
    return scored.withColumns(
        {"probability_0": probs[0], "probability_1": probs[1]}
    ).drop("features", "rawPrediction", "probability")


def accuracy(scored: DataFrame) -> DataFrame:
    """(test_rows, accuracy): share of rows whose prediction equals the label."""
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("accuracy"),
    )


def model_summary(model: PipelineModel, train_rows: DataFrame) -> DataFrame:
    """(train_rows, coefficient_1, coefficient_2, intercept) of a fitted pipeline."""
    lr = model.stages[-1]
    coefficients = [float(x) for x in lr.coefficients.toArray()]
    return train_rows.agg(F.count(F.lit(1)).alias("train_rows")).select(
        "train_rows",
        F.lit(coefficients[0]).alias("coefficient_1"),
        F.lit(coefficients[1]).alias("coefficient_2"),
        F.lit(float(lr.intercept)).alias("intercept"),
    )


def record_run(
    points: DataFrame, model: PipelineModel, params: TrainingParams, runs_path: str, models_path: str
) -> DataFrame:
    """Store the model under a new run id and append the run's row to the runs table."""
    run_id = uuid.uuid4().hex
    model.write().overwrite().save(f"{models_path}/{run_id}")
    is_test = F.col("split") == "test"
    measured = score(model, points).agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.avg(F.when(is_test, (F.col("prediction") == F.col(LABEL)).cast("double"))).alias("accuracy"),
    )
    row = measured.select(
        F.lit(run_id).alias("run_id"),
        F.lit(ALGORITHM).alias("algorithm"),
        "train_rows",
        "test_rows",
        F.lit(params.max_iter).cast("int").alias("max_iter"),
        F.lit(float(params.reg_param)).alias("reg_param"),
        F.lit(float(params.elastic_net_param)).alias("elastic_net_param"),
        "accuracy",
        F.lit(len(FEATURES)).cast("int").alias("feature_count"),
    )
    row.write.mode("append").parquet(runs_path)
    return row.sparkSession.read.schema(RUNS_SCHEMA).parquet(runs_path).where(F.col("run_id") == run_id)


def cross_validated_accuracies(
    points: DataFrame, settings: Sequence[TrainingParams], folds: int = 5, parallelism: int = 2
) -> list[float]:
    """Mean accuracy of each setting over folds of the train split.

    The fold is the remainder of ``point_id``, so reruns agree. Each model learns from the
    other folds only, and rows of other splits take no part.
    """
    rows = split(points, "train").withColumn("fold", F.pmod("point_id", F.lit(folds)).cast("int"))
    pipeline = classifier_pipeline(settings[0])
    regression = pipeline.getStages()[-1]
    grid = [
        {
            regression.maxIter: params.max_iter,
            regression.regParam: params.reg_param,
            regression.elasticNetParam: params.elastic_net_param,
        }
        for params in settings
    ]
    validator = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(labelCol=LABEL, metricName="accuracy"),
        numFolds=folds,
        foldCol="fold",
        parallelism=parallelism,
    )
    return list(map(float, validator.fit(rows).avgMetrics))


def choose_model(points: DataFrame, settings: Sequence[TrainingParams], folder: str) -> DataFrame:
    """Compare settings by cross-validation, and store the model of the better one.

    Each setting's model, trained on the whole train split, is recorded under ``folder`` in the
    table ``runs`` and among the ``models``; the chosen one also goes to ``chosen``. Returns a
    row for each setting with ``cv_accuracy``, ``test_accuracy`` and ``chosen``. Test rows only
    measure. On a tie, the setting with fewer iterations is chosen.
    """
    accuracies = cross_validated_accuracies(points, settings)
    best = max(range(len(settings)), key=lambda i: (accuracies[i], -settings[i].max_iter))
    rows = []
    for i, params in enumerate(settings):
        model = fit(points, params)
        run = record_run(points, model, params, f"{folder}/runs", f"{folder}/models").first()
        if i == best:
            model.write().overwrite().save(f"{folder}/chosen")
        rows.append((run.max_iter, run.reg_param, run.elastic_net_param, accuracies[i], run.accuracy, i == best))
    return points.sparkSession.createDataFrame(
        rows,
        "max_iter int, reg_param double, elastic_net_param double, cv_accuracy double, test_accuracy double, chosen boolean",
    )


# ---------------------------------------------------------------- jobs over a base folder


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def train_logistic_model(
    spark: SparkSession, base_dir: str, params: TrainingParams = TrainingParams()
) -> DataFrame:
    """Fit on the train split, store the fitted pipeline, return its coefficients."""
    points = _points(spark, base_dir)
    model = fit(points, params)
    model.write().overwrite().save(f"{run_directory(spark, 'model')}/pipeline")
    return model_summary(model, split(points, "train"))


def score_model(spark: SparkSession, base_dir: str, params: TrainingParams = TrainingParams()) -> DataFrame:
    """Held-out rows scored by a freshly fitted model."""
    points = _points(spark, base_dir)
    model = fit(points, params)
    return score(model, split(points, "test")).select(
        "point_id", LABEL, "prediction", "probability_0", "probability_1"
    )


def evaluate_accuracy(spark: SparkSession, base_dir: str, params: TrainingParams = TrainingParams()) -> DataFrame:
    """Accuracy of a freshly fitted model on the held-out rows."""
    points = _points(spark, base_dir)
    return accuracy(score(fit(points, params), split(points, "test")))


def training_run_summary(
    spark: SparkSession, base_dir: str, params: TrainingParams = TrainingParams()
) -> DataFrame:
    """Fit, evaluate and record one run; returns its runs-table row."""
    points = _points(spark, base_dir)
    folder = run_directory(spark, "training-runs")
    return record_run(points, fit(points, params), params, f"{folder}/runs", f"{folder}/models")


def model_roundtrip_scoring(
    spark: SparkSession, base_dir: str, params: TrainingParams = TrainingParams()
) -> DataFrame:
    """Store the fitted pipeline, reload it and score every point with the reloaded copy."""
    points = _points(spark, base_dir)
    path = f"{run_directory(spark, 'model-roundtrip')}/pipeline"
    fit(points, params).write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    return score(reloaded, points).select("point_id", "prediction", "probability_1")


def model_cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choose between the default and the alternative setting; stores the better model."""
    return choose_model(_points(spark, base_dir), (TrainingParams(), ALTERNATIVE_PARAMS), run_directory(spark, "model-choice"))
