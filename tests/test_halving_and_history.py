"""Sweeps that stop weak trials early, and the model that knows the past of devices, sites and apps."""

from pyspark.sql import functions as F

from clickwise.operators.history import impression_history
from clickwise.plans import click_jobs, history_jobs, jobs
from clickwise.plans.model import DEFAULT_SETTINGS

SPACE = "sweep_id string, sweep_name string, param string, distribution string, min_value double, max_value double, choices array<double>"


def test_scores_with_history(spark, sf0001, tmp_path):
    log, waiting = click_jobs.impressions(spark, sf0001), click_jobs.unscored(spark, sf0001)
    paths = [str(tmp_path / name) for name in ("model", "metrics", "predictions")]
    settings = DEFAULT_SETTINGS.with_values(sample_fraction=None, hash_bins=1024, max_iter=5)
    scored = history_jobs.score_with_history(log, waiting, *paths, settings=settings)
    rows = {r["id"]: r for r in scored.collect()}
    assert rows.keys() == {r["id"] for r in waiting.select("id").collect()}
    assert all(r["click"] is None or 0 <= r["click"] <= 1 for r in rows.values())

    # All waiting impressions are later than the log, so their history is every counted row of the value.
    counted = history_jobs.counted_history(log)
    for name, key in history_jobs.HISTORY_KEYS.items():
        totals = {r[0]: (r[1], r[2]) for r in counted.groupBy(key).agg(F.count("*"), F.sum("click")).collect()}
        hours = waiting.select("id", key, history_jobs.parse_hour_stamp("hour").isNotNull().alias("parses")).collect()
        for r in hours:
            expected = totals.get(r[key], (0, 0)) if r["parses"] and r[key] is not None else (None, None)
            assert (rows[r["id"]][f"{name}_impressions"], rows[r["id"]][f"{name}_clicks"]) == expected

    metrics = spark.read.parquet(paths[1]).first()
    assert 0 <= metrics["val_auc"] <= 1 and 0 <= metrics["val_auc_without_history"] <= 1
    loaded = jobs.load_model(paths[0])
    again = history_jobs.apply_model(loaded, history_jobs.add_history(waiting, counted)).select("id", "probability_1").collect()
    assert all(r[1] is rows[r[0]]["click"] is None or abs(r[1] - rows[r[0]]["click"]) < 1e-9 for r in again)


def test_history_finds_the_counted_rows_once(spark, sf0001, capsys):
    impression_history(click_jobs.impressions(spark, sf0001)).explain()
    assert "ingest_ts" not in capsys.readouterr().out  # the latest row of each id is known by then
