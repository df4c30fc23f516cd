"""Weighted logistic model: closed form, one-class rejection, save/load, training-scoring agreement."""

import math

import pytest
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import functions as F

from clickwise.operators.balance import OneClassError
from clickwise.plans import jobs, model
from clickwise.plans.model import DEFAULT_SETTINGS, ModelSettings, logistic_regression, score_impressions

SMALL = ModelSettings(hash_bins=4096, max_iter=10, sample_fraction=0.5, seed=42)


def test_weighted_fit_matches_closed_form(spark):
    rows = [("a", 1.0)] * 3 + [("a", 0.0)] * 7 + [("b", 1.0)] * 1 + [("b", 0.0)] * 9
    df = spark.createDataFrame(rows, "g string, label double").withColumn(
        "weight", F.when(F.col("label") == 1.0, 4.0).otherwise(1.0)
    )
    feats = FeatureHasher(inputCols=["g"], outputCol="features", numFeatures=1024).transform(df)
    lr = logistic_regression(ModelSettings(reg_param=0.0, max_iter=200))
    model = lr.fit(feats)
    probs = {r["g"]: float(r["probability"][1]) for r in model.transform(feats).select("g", "probability").distinct().collect()}
    assert probs["a"] == pytest.approx(12 / 19, abs=1e-3)
    assert probs["b"] == pytest.approx(4 / 13, abs=1e-3)


def test_one_class_training_is_rejected(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/ad_impressions.parquet").withColumn("click", F.lit(0))
    with pytest.raises(OneClassError):
        jobs.train(log, SMALL)


@pytest.fixture(scope="module")
def small_run(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/ad_impressions.parquet")
    return log, jobs.train(log, SMALL)


def test_both_classes_carry_equal_weight(small_run):
    _, run = small_run
    scores = jobs.training_scores(run).where("side = 'train'")
    w = {r["label"]: r["w"] for r in scores.groupBy("label").agg(F.sum("weight").alias("w")).collect()}
    assert w[1.0] == pytest.approx(w[0.0])


def test_save_and_load_give_identical_scores(spark, sf0001, small_run, tmp_path):
    _, run = small_run
    todo = spark.read.parquet(f"{sf0001}/unscored_impressions.parquet")
    out = jobs.save_load_scores(run.model, str(tmp_path / "model"), todo)
    rows = out.collect()
    assert len(rows) == todo.count()
    assert all(r["click_before"] == r["click_after"] for r in rows)


def test_scoring_path_matches_training_path(small_run):
    log, run = small_run
    train_side = jobs.training_scores(run).select("id", F.col("probability").alias("p_train"))
    once = log.groupBy("id").count().where("count = 1").select("id")
    scored = score_impressions(run.model, log.join(once, "id")).select("id", F.col("click").alias("p_score"))
    joined = train_side.join(scored, "id").collect()
    assert joined
    assert all(r["p_train"] == pytest.approx(r["p_score"], abs=1e-12) for r in joined)


def test_null_features_score_null_and_stay(spark, small_run):
    log, run = small_run
    some = log.limit(20).withColumn("C14", F.lit(None).cast("int"))
    rows = score_impressions(run.model, some).collect()
    assert len(rows) == 20 and all(r["click"] is None for r in rows)


def test_strong_l1_zeroes_every_coefficient(small_run):
    log, _ = small_run
    out = jobs.train_elastic_net(log, [SMALL.with_values(reg_param=10.0, elastic_net=1.0)]).first()
    assert out["nonzero"] == 0
    assert out["val_auc"] == pytest.approx(0.5)


def test_fitted_model_probabilities_in_range(small_run):
    _, run = small_run
    assert run.val_auc is None or 0.0 <= run.val_auc <= 1.0
    r = jobs.training_scores(run).agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 < r[0] <= r[1] < 1.0


def test_calibration_bins_cover_the_validation_side(small_run):
    _, run = small_run
    rows = jobs.validation_calibration(run).collect()
    assert sum(r["rows"] for r in rows) == run.scored_validation.where("probability_1 IS NOT NULL").count()
    assert all(0 <= r["bin"] <= 9 and 0.0 <= r["mean_predicted"] <= 1.0 for r in rows)


def test_weekday_convention_is_saved_with_the_model(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/ad_impressions.parquet")
    run = jobs.train(log, SMALL.with_values(week_start="monday"))
    path = str(tmp_path / "m")
    jobs.save_model(run.model, path)
    loaded = jobs.load_model(path)
    assert loaded.stages[0].getOrDefault("weekStart") == "monday"
    sunday = {(r["id"], r["ingest_ts"]): r["day_of_week"] for r in jobs.train(log, SMALL).model.stages[0].transform(log).collect()}
    monday = {(r["id"], r["ingest_ts"]): r["day_of_week"] for r in loaded.stages[0].transform(log).collect()}
    pairs = [(sunday[k], monday[k]) for k in sunday if sunday[k] is not None]
    assert pairs and all(m == (s + 5) % 7 + 1 for s, m in pairs)


def test_probability_is_sigmoid_of_margin(small_run):
    _, run = small_run
    rows = run.scored_validation.select("probability_1", "margin").collect()
    assert rows
    for r in rows:
        assert r["probability_1"] == pytest.approx(1.0 / (1.0 + math.exp(-r["margin"])), rel=1e-9, abs=1e-12)


def test_training_rows_are_dealt_out_to_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(model, "ROWS_PER_PART", 100)
    vectors = spark.range(3000).select(F.array(F.col("id").cast("double")).alias("features")).coalesce(1)
    parts, settings = model.in_parts(vectors, 3000, DEFAULT_SETTINGS)
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) < 200
    assert settings.aggregation_depth == 3  # 30 gradients a pass, of which 2 reach the driver
    assert model.in_parts(vectors, 20, DEFAULT_SETTINGS) == (vectors, DEFAULT_SETTINGS)
