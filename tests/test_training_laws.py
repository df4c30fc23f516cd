"""Laws of the default training job on the scale-0.01 tables."""

import pytest
from pyspark.sql import functions as F

from clickwise.operators.dedupe import latest_per_key
from clickwise.operators.prepare import complete_features, filter_label, prepare_impressions
from clickwise.plans import click_jobs, jobs


@pytest.fixture(scope="module")
def metrics(spark, sf001):
    return click_jobs.train_ctr_model(spark, sf001).first()


def test_training_side_size(spark, sf001, metrics):
    log = spark.read.parquet(f"{sf001}/ad_impressions.parquet")
    eligible = filter_label(prepare_impressions(latest_per_key(log))).where(complete_features()).count()
    n = metrics["train_pos"] + metrics["train_neg"]
    sd = (eligible * 0.045 * 0.955) ** 0.5
    assert abs(n - 0.045 * eligible) <= 4 * sd


def test_weighted_mean_probability_matches_weighted_label(spark, sf001, metrics):
    scores = click_jobs.train_logistic(spark, sf001).where("side = 'train'")
    r = scores.agg(
        (F.sum(F.col("weight") * F.col("probability")) / F.sum("weight")).alias("p"),
        (F.sum(F.col("weight") * F.col("label")) / F.sum("weight")).alias("y"),
    ).first()
    assert abs(r["p"] - r["y"]) <= 0.01
    assert r["y"] == pytest.approx(0.5)


def test_saved_model_scores_like_the_model_in_memory(spark, sf001, metrics):
    before = {r["id"]: r["click"] for r in click_jobs.score_unscored_impressions(spark, sf001).collect()}
    loaded = jobs.load_model(click_jobs.model_path(spark, sf001))
    todo = spark.read.parquet(f"{sf001}/unscored_impressions.parquet")
    after = {r["id"]: r["click"] for r in jobs.score_impressions(loaded, todo).collect()}
    assert before.keys() == after.keys()
    assert all(before[k] == after[k] or abs(before[k] - after[k]) < 1e-12 for k in before if before[k] is not None)
    assert all(after[k] is None for k in before if before[k] is None)


def test_sweep_trial_logs_resolved_settings(spark, sf0001):
    row = click_jobs.run_sweep_trial(spark, sf0001, run_id="trial-a", config={"maxIter": 5, "hash_bins": 4096}).first()
    assert (row["maxIter"], row["hash_bins"], row["regParam"], row["elasticNetParam"], row["sample_fraction"], row["seed"]) == (
        5, 4096, 0.1, 0.0, 0.05, 42
    )
