"""Run-log and search-space reports over the tables of a data folder.

``sweep_runs`` holds training-run records as synced from a tracking service
(several records per run possible, the latest is the truth); ``sweep_space``
holds each sweep's search space, one row per parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import runs as R
from clickwise.operators import search as S
from clickwise.session import table_path, workspace
from clickwise.sources.runlog import read_logged_runs
from clickwise.sources.sinks import output_folder, read_csv_folder, write_csv
from clickwise.spec import RUN_RECORD_SCHEMA

RUNS = "sweep_runs"
SPACE = "sweep_space"


def run_records(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    """The synced run records and, if named, those of a run log that sweeps wrote."""
    synced = spark.read.schema(RUN_RECORD_SCHEMA).parquet(table_path(data_dir, RUNS))
    return synced if run_log is None else synced.unionByName(read_logged_runs(spark, run_log))


def search_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, SPACE))


def filter_runs_by_tag(spark: SparkSession, data_dir: str, tag: str | None = R.DEFAULT_TAG) -> DataFrame:
    return R.filter_runs_by_tag(run_records(spark, data_dir), tag).select("run_id", "updated_at", "tags")


def flatten_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.flatten_runs(run_records(spark, data_dir))


def latest_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_run_records(run_records(spark, data_dir))


def resolve_trial_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.resolve_trial_config(run_records(spark, data_dir))


def build_leaderboard(
    spark: SparkSession, data_dir: str, tag: str | None = R.DEFAULT_TAG, out_dir: str | None = None,
    run_log: str | None = None,
) -> DataFrame:
    """Rank tagged runs, write the leaderboard as one ordered header CSV, read it back."""
    return write_leaderboard(run_records(spark, data_dir, run_log), out_dir or f"{workspace(spark)}/leaderboard", tag)


def write_leaderboard(runs: DataFrame, out_dir: str, tag: str | None = R.DEFAULT_TAG) -> DataFrame:
    spark = runs.sparkSession
    board = R.leaderboard(runs, tag)
    folder = output_folder(out_dir, None)
    write_csv(board, folder, order=[F.col("rank")])
    return read_csv_folder(spark, folder, R.LEADERBOARD_SCHEMA)


def top_runs(spark: SparkSession, data_dir: str, tag: str | None = R.DEFAULT_TAG, k: int = 10) -> DataFrame:
    return R.top_runs(run_records(spark, data_dir), tag, k)


def best_trial_per_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.best_trial_per_sweep(run_records(spark, data_dir), search_space(spark, data_dir))


def sweep_progress(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    return R.sweep_progress(run_records(spark, data_dir, run_log), search_space(spark, data_dir))


def param_effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.param_effect_summary(run_records(spark, data_dir))


def search_space_trials(spark: SparkSession, data_dir: str, n: int = 8, seed: int = 42) -> DataFrame:
    return S.search_space_trials(search_space(spark, data_dir), n, seed)


def grid_search_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.grid_search_trials(search_space(spark, data_dir))


def resume_grid_sweep(spark: SparkSession, data_dir: str, run_log: str | None = None) -> DataFrame:
    return S.resume_grid_sweep(search_space(spark, data_dir), run_records(spark, data_dir, run_log))
