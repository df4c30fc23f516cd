"""Model jobs over the tables of a data folder: train, score, sweep, evaluate.

Outputs (model, metrics, predictions, run log) live under the session's
shared workspace (see ``clickwise.session.workspace``), one sub-folder per
data folder, so jobs on different data never overwrite each other's model.

Training always reads the tables as they are now. The saved model is the only
one that scoring uses, also in a later session.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import published
from clickwise.operators.events_view import impressions_from_events
from clickwise.operators.runs import latest_run_records
from clickwise.operators.search import grid_search_trials
from clickwise.plans import backtest, halving, history_jobs, jobs, published_jobs
from clickwise.plans.log_reports import impressions, unscored
from clickwise.plans.model import DEFAULT_SETTINGS, ModelSettings, labelled_rows
from clickwise.plans.run_reports import run_records, search_space, write_leaderboard
from clickwise.session import new_run_folder, table_path, workspace
from clickwise.sources.runlog import path_exists, read_logged_runs
from clickwise.spec import SETTING_NAMES


def data_workspace(spark: SparkSession, data_dir: str) -> str:
    """Workspace sub-folder of one data folder."""
    tag = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{workspace(spark)}/data-{tag}"


def model_path(spark: SparkSession, data_dir: str) -> str:
    return f"{data_workspace(spark, data_dir)}/model"


def _training_run(spark: SparkSession, data_dir: str, settings: ModelSettings, source: str = "log") -> jobs.TrainingRun:
    if source == "log":
        return jobs.train(impressions(spark, data_dir), settings)
    return jobs.train(impressions_from_events(spark.read.parquet(table_path(data_dir, "events"))), settings)


def train_ctr_model(spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Train, save the model (overwriting) and write the metrics row; returns the metrics."""
    run = _training_run(spark, data_dir, settings)
    jobs.save_model(run.model, model_path(spark, data_dir))
    metrics = run.metrics(spark)
    path = f"{data_workspace(spark, data_dir)}/metrics"
    metrics.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, side, label, weight and probability of every sampled training-job row."""
    return jobs.training_scores(_training_run(spark, data_dir, DEFAULT_SETTINGS))


def scoring_model(spark: SparkSession, data_dir: str):
    """The click model saved last for a data folder; trained and saved now if there is none."""
    path = model_path(spark, data_dir)
    if not path_exists(spark, path):
        train_ctr_model(spark, data_dir)
    return jobs.load_model(path)


def score_unscored_impressions(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Score every unscored impression with the click model; one header CSV per run folder."""
    model = scoring_model(spark, data_dir)
    predictions, _ = jobs.score_and_write(
        model, unscored(spark, data_dir), f"{data_workspace(spark, data_dir)}/predictions", run_id
    )
    return predictions


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default job: train and save the model, write metrics, score and write predictions."""
    train_ctr_model(spark, data_dir)
    return score_unscored_impressions(spark, data_dir)


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _training_run(spark, data_dir, DEFAULT_SETTINGS)
    return jobs.save_load_scores(run.model, model_path(spark, data_dir), unscored(spark, data_dir))


def validation_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.validation_auc_by_segment(_training_run(spark, data_dir, DEFAULT_SETTINGS))


def validation_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed click rate per probability bin of the trained model."""
    return jobs.validation_calibration(_training_run(spark, data_dir, DEFAULT_SETTINGS))


def events_holdout_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities for the validation side of the impressions derived from events."""
    settings = DEFAULT_SETTINGS.with_values(sample_fraction=None, seed=42, hash_bins=262144)
    return jobs.holdout_scores(_training_run(spark, data_dir, settings, source="events"))


# Elastic-net settings compared by default: light ridge, an even mix, and a
# penalty strong enough to zero every coefficient.
ELASTIC_NET_GRID = (
    (0.001, 0.0),
    (0.01, 0.5),
    (10.0, 1.0),
)


def train_elastic_net(
    spark: SparkSession, data_dir: str, grid=ELASTIC_NET_GRID, max_iter: int = 20, hash_bins: int = 65536
) -> DataFrame:
    settings = [
        DEFAULT_SETTINGS.with_values(reg_param=r, elastic_net=a, max_iter=max_iter, hash_bins=hash_bins)
        for r, a in grid
    ]
    return jobs.train_elastic_net(impressions(spark, data_dir), settings)


def _first_logged_run(spark: SparkSession, data_dir: str):
    """The logged run with the smallest run id (latest record), as (run_id, config)."""
    latest = latest_run_records(run_records(spark, data_dir))
    row = latest.orderBy("run_id").select("run_id", "config").first()
    config = None if row["config"] is None else row["config"].asDict()
    return row["run_id"], config


def run_sweep_trial(spark: SparkSession, data_dir: str, run_id: str | None = None, config: dict | None = None) -> DataFrame:
    """Re-run a logged trial (by default the first logged run) with its resolved settings."""
    if run_id is None:
        run_id, config = _first_logged_run(spark, data_dir)
    ws = data_workspace(spark, data_dir)
    return jobs.run_sweep_trial(
        impressions(spark, data_dir), unscored(spark, data_dir), run_id, config,
        f"{ws}/run-log", f"{ws}/predictions",
    )


def hyperparameter_sweep(
    spark: SparkSession, data_dir: str, sweep_id: str | None = None, n_trials: int = 3, seed: int = 42,
    parallelism: int = 3,
) -> DataFrame:
    """Run ``n_trials`` drawn trials of a sweep (by default the first sweep by id), several at once."""
    space = search_space(spark, data_dir)
    if sweep_id is None:
        sweep_id = space.agg(F.min("sweep_id")).first()[0]
    ws = data_workspace(spark, data_dir)
    return jobs.hyperparameter_sweep(
        space, impressions(spark, data_dir), unscored(spark, data_dir), sweep_id, n_trials,
        f"{ws}/run-log", f"{ws}/predictions", seed, parallelism,
    )


def _smallest_grid(space: DataFrame, sweep_id: str | None = None) -> tuple[str, int]:
    """The sweep with the fewest grid combinations, or the one named, and their number."""
    sizes = grid_search_trials(space).groupBy("sweep_id").count()
    if sweep_id is not None:
        sizes = sizes.where(F.col("sweep_id") == sweep_id)
    return tuple(sizes.orderBy("count", "sweep_id").first())


def run_grid_sweep(spark: SparkSession, data_dir: str, sweep_id: str | None = None, parallelism: int = 3) -> DataFrame:
    """Run a sweep's whole grid in two sittings and rank its trials.

    The second sitting finds the finished trials in the run log and runs the
    rest. By default the sweep with the smallest grid is run.
    """
    space = search_space(spark, data_dir)
    sweep_id, size = _smallest_grid(space, sweep_id)
    folder = new_run_folder(spark, "grid-sweep")
    log = f"{folder}/run-log"
    for most in (size // 2, None):
        jobs.run_grid_sweep(
            space, impressions(spark, data_dir), unscored(spark, data_dir), sweep_id,
            log, f"{folder}/predictions", most, parallelism,
        )
    runs = read_logged_runs(spark, log)
    board = write_leaderboard(runs, f"{folder}/leaderboard").select("rank", "run_id")
    return board.join(latest_run_records(runs), "run_id").select(
        "rank", "run_id", "sweep_id", *[F.col(f"config.{s}").alias(s) for s in SETTING_NAMES], "summary.*"
    )


def successive_halving_sweep(spark: SparkSession, data_dir: str, sweep_id: str | None = None, parallelism: int = 3) -> DataFrame:
    """Find a sweep's best settings on growing samples; by default in the sweep with the smallest grid."""
    space = search_space(spark, data_dir)
    sweep_id, _ = _smallest_grid(space, sweep_id)
    ws = data_workspace(spark, data_dir)
    return halving.successive_halving(
        space, impressions(spark, data_dir), unscored(spark, data_dir), sweep_id, f"{ws}/run-log", f"{ws}/predictions", parallelism=parallelism
    )


# The model in use, and judging models.

def published_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published click model's coefficients by slot."""
    return spark.read.parquet(table_path(data_dir, "click_model"))


def score_unscored_impressions_fixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every waiting impression with the published coefficients."""
    return published.score_with_coefficients(unscored(spark, data_dir), published_model(spark, data_dir))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three inputs that move each waiting impression's click probability most."""
    return published.explain_predictions(unscored(spark, data_dir), published_model(spark, data_dir))


def monitor_published_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking and calibration of the published model per event date, as labels arrive."""
    return published_jobs.monitor_model(impressions(spark, data_dir), published_model(spark, data_dir))


def promote_better_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the better of the published and a newly trained model."""
    return published_jobs.promote_better_model(
        impressions(spark, data_dir), published_model(spark, data_dir), unscored(spark, data_dir), f"{data_workspace(spark, data_dir)}/promotion"
    )


def score_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score waiting impressions with probabilities that match observed click rates."""
    model = scoring_model(spark, data_dir)
    path = f"{model_path(spark, data_dir)}-calibration"
    calibration = published_jobs.fit_calibration(model, impressions(spark, data_dir))
    calibration.write().overwrite().save(path)
    return published_jobs.score_calibrated(model, calibration, unscored(spark, data_dir), f"{data_workspace(spark, data_dir)}/calibrated")


def score_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score waiting impressions with a model that also knows what each device, site and app did before."""
    ws = f"{data_workspace(spark, data_dir)}/with-history"
    return history_jobs.score_with_history(
        impressions(spark, data_dir), unscored(spark, data_dir), f"{ws}/model", f"{ws}/metrics", f"{ws}/predictions"
    )


def retrain_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the whole log with the best logged run's settings and publish its predictions."""
    ws = f"{data_workspace(spark, data_dir)}/best-run"
    return published_jobs.retrain_best_run(
        run_records(spark, data_dir), impressions(spark, data_dir), unscored(spark, data_dir), f"{ws}/model", f"{ws}/metrics", f"{ws}/predictions"
    )


def backtest_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all earlier days and judge each next day's predictions."""
    return backtest.backtest_by_day(impressions(spark, data_dir))


def model_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far validation AUC falls when one input of the saved click model is shuffled."""
    rows = labelled_rows(impressions(spark, data_dir), DEFAULT_SETTINGS.sample_fraction, DEFAULT_SETTINGS.seed)
    return backtest.input_importance(scoring_model(spark, data_dir), rows.where("side = 'validation'"))


def training_side_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives and negatives on the training side for three sample fractions."""
    return backtest.training_side_metrics(impressions(spark, data_dir))
