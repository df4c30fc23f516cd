"""Training, scoring and sweep jobs built from the model module.

Every job takes DataFrames and output folders; nothing here knows where the
data lives. Outputs that must survive the job (models, metrics, predictions,
the run log) go to folders the caller names, normally under the shared
workspace of the session.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.operators.auc import roc_auc
from clickwise.operators.prepare import prepare_impressions, require_columns
from clickwise.operators.runs import DEFAULT_TAG
from clickwise.operators.search import resume_grid_sweep, search_space_trials
from clickwise.plans.model import (
    DEFAULT_SETTINGS,
    FittedClickModel,
    ModelSettings,
    OneClassError,
    apply_model,
    class_counts,
    fit_click_model,
    nonzero_coefficients,
    score_impressions,
    stage_labelled_rows,
    stage_scored_validation,
    stage_vectors,
    validation_auc,
    with_weights,
)
from clickwise.sources.impressions import stage_impressions
from clickwise.sources.runlog import append_run_record, path_exists, read_logged_runs
from clickwise.sources.sinks import output_folder, read_csv_folder, write_csv
from clickwise.spec import RUN_METRICS_SCHEMA, SETTING_NAMES, UNSCORED_SCHEMA

METRICS_SCHEMA = T.StructType([
    T.StructField("val_auc", T.DoubleType()),
    T.StructField("train_pos", T.LongType()),
    T.StructField("train_neg", T.LongType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("click", T.DoubleType()),
])


@dataclass
class TrainingRun:
    """A fitted model with its staged rows and validation metrics."""

    fitted: FittedClickModel
    rows: DataFrame
    scored_validation: DataFrame
    val_auc: float | None

    @property
    def model(self) -> PipelineModel:
        return self.fitted.model

    def metrics(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.val_auc, self.fitted.train_pos, self.fitted.train_neg)], METRICS_SCHEMA
        )


def save_model(model: PipelineModel, path: str) -> str:
    """Save the fitted pipeline, overwriting; a failed save raises."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def train(
    impressions: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    rows: DataFrame | None = None,
) -> TrainingRun:
    """Prepare, sample, split, weight, fit and evaluate.

    ``rows`` reuses staged labelled rows of the same fraction and seed (as
    sweeps do) instead of rescanning the log.
    """
    require_columns(impressions)
    if rows is None:
        rows = stage_labelled_rows(impressions, settings.sample_fraction, settings.seed, settings.week_start)
    fitted = fit_click_model(rows, settings)
    scored = stage_scored_validation(fitted.model, rows)
    return TrainingRun(fitted, rows, scored, validation_auc(scored))


def train_ctr_model(
    impressions: DataFrame,
    model_path: str,
    metrics_path: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> TrainingRun:
    """Train the click model, save it (overwriting) and write the metrics row."""
    run = train(impressions, settings)
    save_model(run.model, model_path)
    if metrics_path:
        run.metrics(impressions.sparkSession).write.mode("overwrite").parquet(metrics_path)
    return run


def training_scores(run: TrainingRun) -> DataFrame:
    """id, side, label, weight and probability of every staged training-job row."""
    weighted = with_weights(run.rows, run.fitted.ratio)
    scored = apply_model(run.model, weighted)
    return scored.select("id", "side", "label", "weight", F.col("probability_1").alias("probability"))


def score_and_write(
    model: PipelineModel,
    unscored: DataFrame,
    predictions_base: str,
    run_id: str | None = None,
    single_file: bool = True,
) -> tuple[DataFrame, str]:
    """Score every row, write one header CSV under a run-id or UTC-time folder.

    Returns the predictions as read back from the folder, and the folder.
    """
    folder = output_folder(predictions_base, run_id)
    write_csv(score_impressions(model, unscored), folder, single_file=single_file)
    return read_csv_folder(unscored.sparkSession, folder, PREDICTIONS_SCHEMA), folder


def model_or_saved(model: PipelineModel | None, model_path: str) -> PipelineModel:
    """The model in memory, else the one saved at ``model_path``."""
    if model is not None:
        return model
    if not path_exists(_active_spark(), model_path):
        raise FileNotFoundError(f"no model in memory and none saved at {model_path}")
    return load_model(model_path)


def _active_spark() -> SparkSession:
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    return spark


def train_and_score(
    impressions: DataFrame | None,
    unscored: DataFrame | None,
    model_path: str,
    metrics_path: str,
    predictions_base: str,
    do_train: bool = True,
    do_score: bool = True,
    settings: ModelSettings = DEFAULT_SETTINGS,
    model: PipelineModel | None = None,
) -> DataFrame | None:
    """Train and save, then score and write predictions; either half may be skipped."""
    if do_train:
        model = train_ctr_model(impressions, model_path, metrics_path, settings).model
    if not do_score:
        return None
    predictions, _ = score_and_write(model_or_saved(model, model_path), unscored, predictions_base)
    return predictions


def train_and_score_csv(
    spark: SparkSession,
    labelled: str | None,
    waiting: str | None,
    out: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    line_breaks: bool = True,
) -> DataFrame | None:
    """Stage raw CSV logs once, train on the labelled ones and score the ones that wait.

    Without ``labelled``, the model saved under ``out`` scores; without
    ``waiting``, nothing is scored. Staged tables, model, metrics and predictions
    go under ``out``. Without ``line_breaks`` inside values, large plain files are
    read by many tasks.
    """
    return train_and_score(
        stage_impressions(spark, labelled, f"{out}/staged/labelled", line_breaks=line_breaks) if labelled else None,
        stage_impressions(spark, waiting, f"{out}/staged/waiting", UNSCORED_SCHEMA, line_breaks=line_breaks) if waiting else None,
        model_path=f"{out}/model",
        metrics_path=f"{out}/metrics",
        predictions_base=f"{out}/predictions",
        do_train=labelled is not None,
        do_score=waiting is not None,
        settings=settings,
    )


def trial_run_id(sweep_id: str, seed: int, trial: int) -> str:
    """Stable 16-hex-digit run id of a sweep trial."""
    return hashlib.md5(f"{sweep_id}:{seed}:{trial}".encode()).hexdigest()[:16]


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def log_trial(
    spark: SparkSession, run_id: str, sweep_id: str | None, settings: ModelSettings, summary: tuple, started: datetime, run_log_path: str
) -> tuple:
    """Append a finished trial's full record to the run log; returns its six settings in order."""
    resolved = settings.as_config()
    values = tuple(resolved[s] for s in SETTING_NAMES)
    record = (run_id, sweep_id, f"trial-{run_id}", [DEFAULT_TAG], "finished", values, summary, started, utc_now())
    append_run_record(spark, record, run_log_path)
    return values


def run_sweep_trial(
    impressions: DataFrame,
    unscored: DataFrame,
    run_id: str,
    config: dict | None,
    run_log_path: str,
    predictions_base: str,
    rows: DataFrame | None = None,
    sweep_id: str | None = None,
) -> DataFrame:
    """Resolve settings, train, evaluate, write predictions under the run id and log the run.

    Returns one row: run_id, val_auc, train_pos, train_neg and the six
    resolved settings. When the training side has one class there is no model:
    the run is logged with a null val_auc and writes no predictions. The record is
    appended last, so a finished run always has its predictions.
    """
    spark = impressions.sparkSession
    started = utc_now()
    settings = ModelSettings.for_trial(config)
    if rows is None:
        rows = stage_labelled_rows(impressions, settings.sample_fraction, settings.seed, settings.week_start)
    try:
        run = train(impressions, settings, rows)
        summary = (run.val_auc, run.fitted.train_pos, run.fitted.train_neg)
        score_and_write(run.model, unscored, predictions_base, run_id)
    except OneClassError:
        summary = (None, *class_counts(rows))
    values = log_trial(spark, run_id, sweep_id, settings, summary, started, run_log_path)
    return spark.createDataFrame([(run_id, *summary, *values)], RUN_METRICS_SCHEMA)


def _run_trials(
    impressions: DataFrame, unscored: DataFrame, sweep_id: str, trials: list[tuple[str, dict]],
    run_log_path: str, predictions_base: str, parallelism: int,
) -> list[Row]:
    """Run (run id, settings) trials, several at once.

    Those with the same sample share its staged rows, and those that also have the same
    width share their vectors. Vectors of ``unscored`` are shared likewise.
    """
    resolved = [ModelSettings.for_trial(config) for _, config in trials]
    sample = lambda s: (s.sample_fraction, s.seed, s.week_start)
    alike = Counter((*sample(s), s.hash_bins) for s in resolved)
    widths = Counter(s.hash_bins for s in resolved)
    staged: dict[tuple, DataFrame] = {}
    waiting: dict[int, DataFrame] = {}
    plans = []
    for (run_id, config), s in zip(trials, resolved):
        key = sample(s)
        if key not in staged:
            staged[key] = stage_labelled_rows(impressions, *key)
        wide = (*key, s.hash_bins)
        if alike[wide] > 1 and wide not in staged:
            staged[wide] = stage_vectors(staged[key], s)
        if s.hash_bins not in waiting:
            waiting[s.hash_bins] = stage_vectors(prepare_impressions(unscored), s) if widths[s.hash_bins] > 1 else unscored
        plans.append((run_id, config, staged.get(wide, staged[key]), waiting[s.hash_bins]))

    def run_one(plan):
        run_id, config, rows, to_score = plan
        return run_sweep_trial(
            impressions, to_score, run_id, config, run_log_path, predictions_base, rows, sweep_id
        ).first()

    with ThreadPoolExecutor(max_workers=max(1, int(parallelism))) as pool:
        return list(pool.map(run_one, plans))


def run_grid_sweep(
    space: DataFrame, impressions: DataFrame, unscored: DataFrame, sweep_id: str,
    run_log_path: str, predictions_base: str, max_trials: int | None = None, parallelism: int = 1,
) -> int:
    """Run the combinations of a sweep's grid that its run log does not show as finished.

    After a stop, the same call goes on where the log ends. ``max_trials`` ends a
    sitting early. Returns the number of trials run.
    """
    spark = impressions.sparkSession
    own = space.where(F.col("sweep_id") == sweep_id)
    todo = resume_grid_sweep(own, read_logged_runs(spark, run_log_path)).orderBy(*SETTING_NAMES)
    if max_trials is not None:
        todo = todo.limit(max_trials)
    trials = []
    for row in todo.collect():
        config = {s: row[s] for s in SETTING_NAMES}
        trials.append((hashlib.md5(f"{sweep_id}:{config}".encode()).hexdigest()[:16], config))
    return len(_run_trials(impressions, unscored, sweep_id, trials, run_log_path, predictions_base, parallelism))


SWEEP_RESULT_SCHEMA = T.StructType([
    T.StructField("trial", T.IntegerType()),
    T.StructField("hash_bins", T.IntegerType()),
    T.StructField("regParam", T.DoubleType()),
    T.StructField("elasticNetParam", T.DoubleType()),
    T.StructField("maxIter", T.IntegerType()),
    T.StructField("sample_fraction", T.DoubleType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("val_auc", T.DoubleType()),
    T.StructField("train_pos", T.LongType()),
    T.StructField("train_neg", T.LongType()),
    T.StructField("is_best", T.BooleanType()),
])


def hyperparameter_sweep(
    space: DataFrame,
    impressions: DataFrame,
    unscored: DataFrame,
    sweep_id: str,
    n_trials: int,
    run_log_path: str,
    predictions_base: str,
    seed: int = 42,
    parallelism: int = 1,
) -> DataFrame:
    """Draw ``n_trials`` settings from a sweep's space and run each as a sweep trial.

    Each trial is a distributed fit; trials sharing a sample fraction and
    seed share one staged copy of their training rows. With ``parallelism``
    above 1, that many trials are submitted at once from driver threads, so
    small fits share the cluster instead of running one after another. Only
    the n drawn settings and n metric rows pass through the driver.
    """
    spark = impressions.sparkSession
    drawn = search_space_trials(space, n_trials, seed, sweep_id).orderBy("trial").collect()
    trials = [(trial_run_id(sweep_id, seed, int(t["trial"])), {s: t[s] for s in SETTING_NAMES}) for t in drawn]
    metrics = _run_trials(impressions, unscored, sweep_id, trials, run_log_path, predictions_base, parallelism)
    results = [(int(t["trial"]), m) for t, m in zip(drawn, metrics)]
    scored = [(trial, m["val_auc"]) for trial, m in results if m["val_auc"] is not None]
    best = min(scored, key=lambda p: (-p[1], p[0]))[0] if scored else None
    rows = [
        (trial, m["hash_bins"], m["regParam"], m["elasticNetParam"], m["maxIter"], m["sample_fraction"],
         m["seed"], m["val_auc"], m["train_pos"], m["train_neg"], trial == best)
        for trial, m in results
    ]
    return spark.createDataFrame(rows, SWEEP_RESULT_SCHEMA)


ELASTIC_NET_SCHEMA = T.StructType([
    T.StructField("hash_bins", T.IntegerType()),
    T.StructField("regParam", T.DoubleType()),
    T.StructField("elasticNetParam", T.DoubleType()),
    T.StructField("maxIter", T.IntegerType()),
    T.StructField("sample_fraction", T.DoubleType()),
    T.StructField("nonzero", T.LongType()),
    T.StructField("val_auc", T.DoubleType()),
])


def train_elastic_net(impressions: DataFrame, settings_list: list[ModelSettings]) -> DataFrame:
    """Fit each setting (sharing staged rows per fraction and seed); report sparsity and AUC."""
    spark = impressions.sparkSession
    staged: dict[tuple, DataFrame] = {}
    out = []
    for s in settings_list:
        key = (s.sample_fraction, s.seed, s.week_start)
        if key not in staged:
            staged[key] = stage_labelled_rows(impressions, s.sample_fraction, s.seed, s.week_start)
        run = train(impressions, s, staged[key])
        out.append((int(s.hash_bins), float(s.reg_param), float(s.elastic_net), int(s.max_iter),
                    None if s.sample_fraction is None else float(s.sample_fraction),
                    nonzero_coefficients(run.model), run.val_auc))
    return spark.createDataFrame(out, ELASTIC_NET_SCHEMA)


SEGMENT_COLS = ("banner_pos", "device_type")


def validation_auc_by_segment(run: TrainingRun, segment_cols=SEGMENT_COLS) -> DataFrame:
    """Exact validation AUC per (segment column, prepared value)."""
    val = run.scored_validation
    pairs = F.array(*[
        F.struct(F.lit(c).alias("segment_column"), F.col(c).cast("string").alias("segment_value")) for c in segment_cols
    ])
    long = val.select("margin", "label", F.inline(pairs))
    auc = roc_auc(long, "margin", "label", ["segment_column", "segment_value"])
    return auc.select(
        "segment_column", "segment_value",
        (F.col("positives") + F.col("negatives")).alias("rows"),
        "positives", "negatives", "auc",
    )


def save_load_scores(model: PipelineModel, model_path: str, unscored: DataFrame) -> DataFrame:
    """Save, reload, and score every row with both models in one pass.

    id, click_before (model in memory) and click_after (loaded model).
    """
    save_model(model, model_path)
    loaded = load_model(model_path)
    keep = unscored.columns
    first = apply_model(model, unscored).select(*keep, F.col("probability_1").alias("click_before"))
    second = apply_model(loaded, first)
    return second.select(
        F.col("id").cast("string").alias("id"), "click_before", F.col("probability_1").alias("click_after")
    )


def holdout_scores(run: TrainingRun) -> DataFrame:
    """id and click probability of every validation-side row."""
    return run.scored_validation.select(F.col("id").cast("string").alias("id"), F.col("probability_1").alias("click"))


def validation_calibration(run: TrainingRun, bins: int = 10) -> DataFrame:
    """Predicted against observed click rate on the validation side, per probability bin.

    Bins are fixed-width ([0, 0.1), ..., [0.9, 1]), so the table is a plain
    grouped aggregate. Because positives are up-weighted during training,
    predicted rates run above observed ones; this table shows by how much.
    """
    p = F.col("probability_1")
    b = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    return run.scored_validation.where(p.isNotNull()).groupBy(b.alias("bin")).agg(
        (F.col("bin") / F.lit(float(bins))).alias("lower"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(p).alias("mean_predicted"),
        F.avg("label").alias("observed_ctr"),
    )
