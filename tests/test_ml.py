"""Classifier: probabilities, the accuracy law, run records and an exact reload."""

from __future__ import annotations

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import assert_same_rows, spark_rows
from varda.plans import ml, shop
from varda.sinks.warehouse import Warehouse
from varda.sources.tables import read_table


def test_scores_are_probabilities_and_reload_scores_identically(spark, sf_dir):
    points = read_table(spark, sf_dir, ml.TABLE)
    model = ml.fit(points)
    scored = ml.score(model, points).select("point_id", "prediction", "probability_0", "probability_1")
    for r in scored.collect():
        assert abs(r["probability_0"] + r["probability_1"] - 1) < 1e-9
        assert r["prediction"] == (1.0 if r["probability_1"] > 0.5 else 0.0)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    model.write().save(path)
    again = ml.score(PipelineModel.load(path), points).select(*scored.columns)
    assert_same_rows(spark_rows(again), spark_rows(scored), "reload")
    lr = model.stages[-1]
    assert lr.coefficients[0] + lr.coefficients[1] > 0


def test_accuracy_law_with_enough_test_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    acc = ml.evaluate_accuracy(spark, base).first()
    assert acc["test_rows"] >= 500 and acc["accuracy"] >= 0.80


def test_alternative_setting_and_run_record(spark, sf_dir):
    points = read_table(spark, sf_dir, ml.TABLE)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    model = ml.fit(points, ml.ALTERNATIVE_PARAMS)
    first = ml.record_run(points, model, ml.ALTERNATIVE_PARAMS, f"{folder}/runs", f"{folder}/models").first()
    ml.record_run(points, model, ml.ALTERNATIVE_PARAMS, f"{folder}/runs", f"{folder}/models")
    runs = spark.read.parquet(f"{folder}/runs").collect()
    assert len(runs) == 2 and len({r["run_id"] for r in runs}) == 2
    assert (first["max_iter"], first["reg_param"], first["elastic_net_param"]) == (30, 0.25, 0.1)
    assert os.path.isdir(f"{folder}/models/{first['run_id']}")


def test_run_record_matches_the_evaluation(spark, sf_dir):
    recorded = ml.training_run_summary(spark, sf_dir).first()
    evaluated = ml.evaluate_accuracy(spark, sf_dir).first()
    assert recorded["test_rows"] == evaluated["test_rows"]
    assert abs(recorded["accuracy"] - evaluated["accuracy"]) < 1e-12
    assert recorded["train_rows"] + recorded["test_rows"] == read_table(spark, sf_dir, ml.TABLE).count()


def test_scoring_works_after_a_document_load_in_the_same_session(spark, data_root, sf_dir):
    base = os.path.join(data_root, "odd")
    frames = {name: read_table(spark, base, name) for name in shop.COLLECTIONS}
    shop.load_documents(frames, Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))).collect()
    assert ml.score_model(spark, sf_dir).count() > 0


def test_cross_validation_equals_fitting_each_fold(spark, sf_dir):
    points = read_table(spark, sf_dir, ml.TABLE)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    settings = (ml.TrainingParams(), ml.ALTERNATIVE_PARAMS)
    rows = ml.choose_model(points, settings, folder).orderBy("max_iter").collect()
    train = ml.split(points, "train")
    for row, params in zip(rows, settings):
        shares = []
        for fold in range(5):
            model = ml.classifier_pipeline(params).fit(train.where(f"point_id % 5 != {fold}"))
            shares.append(ml.accuracy(ml.score(model, train.where(f"point_id % 5 = {fold}"))).first()["accuracy"])
        assert abs(row.cv_accuracy - sum(shares) / 5) < 1e-12
    chosen = max(rows, key=lambda row: (row.cv_accuracy, -row.max_iter))
    assert [row.chosen for row in rows] == [row == chosen for row in rows]
    stored = PipelineModel.load(f"{folder}/chosen")
    assert stored.stages[-1].getMaxIter() == chosen.max_iter
    tested = ml.accuracy(ml.score(stored, ml.split(points, "test"))).first()
    assert tested["accuracy"] == chosen.test_accuracy and spark.read.parquet(f"{folder}/runs").count() == 2


def test_test_rows_influence_no_choice(spark, sf_dir):
    points = read_table(spark, sf_dir, ml.TABLE)
    flipped = points.withColumn("label", F.when(F.col("split") == "test", 1 - F.col("label")).otherwise(F.col("label")))
    settings = (ml.TrainingParams(), ml.ALTERNATIVE_PARAMS)
    assert ml.cross_validated_accuracies(points, settings) == ml.cross_validated_accuracies(flipped, settings)
