"""A small sweep: one row per trial, settings inside the space, exactly one best, trials logged."""

from clickwise.plans import click_jobs, jobs, run_reports
from clickwise.sources.runlog import read_logged_runs


def test_sweep_rows_and_best(spark, sf0001):
    data_dir = sf0001
    rows = click_jobs.hyperparameter_sweep(spark, data_dir, n_trials=3, parallelism=3).collect()
    assert sorted(r["trial"] for r in rows) == [1, 2, 3]
    scored = [r for r in rows if r["val_auc"] is not None]
    assert sum(r["is_best"] for r in rows) == (1 if scored else 0)
    if scored:
        best = max(scored, key=lambda r: (r["val_auc"], -r["trial"]))
        assert [r for r in rows if r["is_best"]][0]["trial"] == best["trial"]
    log = read_logged_runs(spark, f"{click_jobs.data_workspace(spark, data_dir)}/run-log").collect()
    assert len({r["run_id"] for r in log}) >= 3


def test_one_class_trials_do_not_end_a_sweep(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/ad_impressions.parquet").where("click = 0")
    waiting = spark.read.parquet(f"{sf0001}/unscored_impressions.parquet")
    space = click_jobs.search_space(spark, sf0001)
    sweep = space.orderBy("sweep_id").first()["sweep_id"]
    rows = jobs.hyperparameter_sweep(space, log, waiting, sweep, 2, str(tmp_path / "log"), str(tmp_path / "out")).collect()
    assert [(r["val_auc"], r["train_pos"], r["is_best"]) for r in rows] == [(None, 0, False)] * 2
    logged = read_logged_runs(spark, str(tmp_path / "log")).collect()
    assert [(r["sweep_id"], r["summary"]["val_auc"]) for r in logged] == [(sweep, None)] * 2


def test_grid_sweep_resumes_and_is_ranked(spark, sf0001, tmp_path):
    values = {"hash_bins": [1024.0, 2048.0], "maxIter": [2.0], "sample_fraction": [0.5], "seed": [1.0], "regParam": [0.1]}
    rows = [("grid", "made up", p, "choice", None, None, v) for p, v in values.items()]
    given = click_jobs.search_space(spark, sf0001)
    space = spark.createDataFrame(rows, "sweep_id string, sweep_name string, param string, distribution string, min_value double, max_value double, choices array<double>")
    assert set(space.columns) <= set(given.columns)
    tables = click_jobs.impressions(spark, sf0001), click_jobs.unscored(spark, sf0001)
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    assert jobs.run_grid_sweep(space, *tables, "grid", log, out, max_trials=1) == 1
    assert jobs.run_grid_sweep(space, *tables, "grid", log, out) == 1
    assert jobs.run_grid_sweep(space, *tables, "grid", log, out) == 0
    runs = read_logged_runs(spark, log).collect()
    assert sorted(r["config"]["hash_bins"] for r in runs) == [1024, 2048]
    ranked = run_reports.build_leaderboard(spark, sf0001, out_dir=str(tmp_path / "board"), run_log=log)
    assert {r["run_id"] for r in runs} <= {r["run_id"] for r in ranked.collect()}

    first = runs[0]
    jobs.run_sweep_trial(*tables, first["run_id"], first["config"].asDict(), log, out, sweep_id="grid")
    assert read_logged_runs(spark, log).where(f"run_id = '{first['run_id']}'").count() == 2


def test_trials_of_one_sample_and_width_share_their_vectors(spark, sf0001, tmp_path, hashings):
    values = {"hash_bins": [1024.0], "maxIter": [2.0], "sample_fraction": [0.5], "seed": [1.0], "regParam": [0.1, 0.2, 0.3]}
    rows = [("grid", "made up", p, "choice", None, None, v) for p, v in values.items()]
    space = spark.createDataFrame(rows, "sweep_id string, sweep_name string, param string, distribution string, min_value double, max_value double, choices array<double>")
    tables = click_jobs.impressions(spark, sf0001), click_jobs.unscored(spark, sf0001)
    assert jobs.run_grid_sweep(space, *tables, "grid", str(tmp_path / "log"), str(tmp_path / "out")) == 3
    assert hashings == [1024, 1024]  # the sample and the waiting impressions

    logged = read_logged_runs(spark, str(tmp_path / "log")).orderBy("config.regParam").first()
    alone = jobs.run_sweep_trial(*tables, "alone", logged["config"].asDict(), str(tmp_path / "log"), str(tmp_path / "out")).first()
    assert abs(alone["val_auc"] - logged["summary"]["val_auc"]) < 1e-9
    shared, own = (spark.read.csv(str(tmp_path / "out" / run), header=True, inferSchema=True) for run in (logged["run_id"], "alone"))
    both = shared.join(own.withColumnRenamed("click", "own"), "id").selectExpr("count(*)", "max(abs(click - own))", "count_if((click IS NULL) != (own IS NULL))").first()
    assert both[0] == tables[1].count() and both[1] < 1e-9 and both[2] == 0
