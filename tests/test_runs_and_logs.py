"""Leaderboard order, run log idempotence and upsert merging on hand-made rows."""

import datetime as dt
import math

from clickwise.operators import runs as R
from clickwise.operators.versions import merge, read_state
from clickwise.sources.runlog import append_run_metrics, read_run_log
from clickwise.spec import RUN_METRICS_SCHEMA, RUN_RECORD_SCHEMA

T0 = dt.datetime(2024, 1, 1)


# Run records built by this helper are made up for the tests.
def record(run_id, tags, auc, day, updated=0, state="finished", config=None):
    summary = None if auc is None else (auc, 10, 90)
    return (run_id, "s1", f"name-{run_id}", tags, state, config, summary,
            T0 + dt.timedelta(days=day), T0 + dt.timedelta(days=30, hours=updated))


def test_leaderboard_order_and_tag_filter(spark):
    runs = spark.createDataFrame([
        record("r1", ["sweep"], 0.71, 2),
        record("r2", ["sweep"], 0.71, 1),
        record("r3", ["sweep", "x"], 0.74, 3),
        record("r4", ["sweep"], None, 0),
        record("r5", None, 0.99, 4),
        record("r6", ["sweep"], float("nan"), 0),
        record("r7", ["Sweep"], 0.9, 0),
        record("r8", ["sweep "], 0.9, 0),
    ], RUN_RECORD_SCHEMA)
    board = {r["run_id"]: r["rank"] for r in R.leaderboard(runs, "sweep").collect()}
    assert board == {"r3": 1, "r2": 2, "r1": 3, "r4": 4, "r6": 5}
    top = R.top_runs(runs, "sweep", 2).collect()
    assert [r["run_id"] for r in sorted(top, key=lambda r: r["rank"])] == ["r3", "r2"]
    assert len(R.leaderboard(runs, "").collect()) == 8


def test_latest_record_wins(spark):
    runs = spark.createDataFrame([
        record("r1", ["sweep"], 0.6, 1, updated=0, state="running"),
        record("r1", ["sweep"], 0.8, 1, updated=5),
        record("r1", ["sweep"], 0.8, 1, updated=5),
    ], RUN_RECORD_SCHEMA)
    latest = R.latest_run_records(runs).collect()
    assert len(latest) == 1 and latest[0]["summary"]["val_auc"] == 0.8 and latest[0]["state"] == "finished"


def test_resolved_settings_fill_defaults(spark):
    cfg = (65536, None, 0.5, None, None, None)
    runs = spark.createDataFrame([record("r1", None, 0.7, 1, config=cfg), record("r2", None, 0.7, 1)], RUN_RECORD_SCHEMA)
    got = {r["run_id"]: r for r in R.resolve_trial_config(runs).collect()}
    assert got["r1"]["hash_bins"] == 65536 and got["r1"]["regParam"] == 0.1 and got["r1"]["defaulted"] == 4
    assert got["r2"]["defaulted"] == 6 and got["r2"]["seed"] == 42


def test_run_log_append_is_idempotent(spark, tmp_path):
    log = str(tmp_path / "runlog")
    rows = [(f"r{i}", float("nan") if i == 0 else 0.5 + i / 100, 1, 2, 262144, 0.1, 0.0, 20, 0.05, 42) for i in range(6)]
    df = spark.createDataFrame(rows, RUN_METRICS_SCHEMA)
    assert append_run_metrics(df.where("run_id < 'r3'"), log, "b1")
    assert append_run_metrics(df.where("run_id >= 'r3'"), log, "b2")
    assert not append_run_metrics(df.where("run_id >= 'r3'"), log, "b2")
    back = read_run_log(spark, log).collect()
    assert sorted(r["run_id"] for r in back) == [f"r{i}" for i in range(6)]
    assert any(math.isnan(r["val_auc"]) for r in back)


def t(h):
    return T0 + dt.timedelta(hours=h)


def test_upsert_rules(spark, tmp_path):
    target = str(tmp_path / "target")
    schema = "id string, click int, ingest_ts timestamp_ntz"
    merge(target, spark.createDataFrame([("a", 0, t(1)), ("b", 0, t(1))], schema), "d1")
    merge(target, spark.createDataFrame([("a", 1, t(2)), ("b", 1, t(1)), ("c", 1, t(0))], schema), "d2")
    merge(target, spark.createDataFrame([("a", 0, t(0))], schema), "d3")
    assert not merge(target, spark.createDataFrame([("a", 0, t(9))], schema), "d2")
    got = {r["id"]: r["click"] for r in read_state(spark, target, spark.createDataFrame([], schema).schema).collect()}
    assert got == {"a": 1, "b": 0, "c": 1}
