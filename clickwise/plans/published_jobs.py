"""Jobs around the model in use: monitor it, calibrate it, and replace it by a better one."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions import parse_hour_stamp
from clickwise.operators.auc import roc_auc, roc_auc_with_error
from clickwise.operators.published import coefficient_table, probability, score_with_coefficients, with_margin
from clickwise.operators.runs import DEFAULT_TAG, resolve_trial_config, top_runs
from clickwise.operators.sampling import sample_condition, side_column
from clickwise.plans.jobs import PREDICTIONS_SCHEMA, save_model, score_and_write, train
from clickwise.plans.model import (
    DEFAULT_SETTINGS,
    ModelSettings,
    OneClassError,
    apply_model,
    fit_click_model,
    labelled_rows,
)
from clickwise.session import stage_table
from clickwise.sources.sinks import output_folder, read_csv_folder, write_csv
from clickwise.spec import RUN_METRICS_SCHEMA, SETTING_NAMES


def _dated(log: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every row that a model may train on, unsampled, with its event date."""
    rows = labelled_rows(log, None, settings.seed, settings.week_start)
    return rows.withColumn("event_date", F.to_date(parse_hour_stamp("hour")))


def monitor_model(log: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Per event date, how well a published model ranks clicks and how far its probabilities are off."""
    scored = with_margin(_dated(log), coefficients).select("event_date", "label", "margin")
    scored = stage_table(scored.withColumn("ranked", F.round("margin", 9)), "monitored")
    # -ln of the probability of what happened, also where that probability rounds to 0
    against = F.when(F.col("label") == 1, -F.col("margin")).otherwise(F.col("margin"))
    loss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))
    days = scored.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("clicks"), F.avg("label").alias("ctr"),
        F.avg(probability("margin")).alias("predicted_ctr"), F.avg(loss).alias("log_loss"),
    )
    return days.join(roc_auc_with_error(scored, "ranked", "label", ["event_date"]).select("event_date", "auc", "auc_se"), "event_date", "left")


def fit_calibration(model: PipelineModel, log: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> IsotonicRegressionModel:
    """A rising map from the model's probability to the click rate, from all rows the model did not learn from.

    Of all maps that never fall it has the least squared error. Rows with equal
    probabilities are added up first.
    """
    learned = sample_condition(settings.sample_fraction, settings.seed) & (side_column(settings.seed) == "train")
    rows = labelled_rows(log.where(~learned), None, settings.seed, settings.week_start)
    scored = apply_model(model, rows).groupBy(F.col("probability_1").alias("p")).agg(F.avg("label").alias("ctr"), F.count(F.lit(1)).cast("double").alias("n"))
    return IsotonicRegression(featuresCol="p", labelCol="ctr", weightCol="n", predictionCol="calibrated").fit(scored)


def score_calibrated(
    model: PipelineModel, calibration: IsotonicRegressionModel, unscored: DataFrame, predictions_base: str, run_id: str | None = None
) -> DataFrame:
    """id, ``model_click`` and ``click``, the calibrated probability; id and click are written as one CSV."""
    scored = apply_model(model, unscored).select(F.col("id").cast("string").alias("id"), F.col("probability_1").alias("model_click"))
    known = calibration.transform(scored.withColumn("p", F.coalesce("model_click", F.lit(0.0))))
    click = F.when(F.col("model_click").isNotNull(), F.col("calibrated")).alias("click")
    out = stage_table(known.select("id", "model_click", click), "calibrated-scores")
    write_csv(out.select("id", "click"), output_folder(predictions_base, run_id))
    return out


def retrain_best_run(
    runs: DataFrame, log: DataFrame, unscored: DataFrame, model_path: str, metrics_path: str, predictions_base: str,
    tag: str | None = DEFAULT_TAG,
) -> DataFrame:
    """Train on the whole log with the settings of the leaderboard's first run, and publish under its id.

    Stops if no run has the tag or the best has no AUC. Returns run_id, id and click.
    """
    best = top_runs(runs, tag, 1).first()
    if best is None or best["val_auc"] is None:
        raise ValueError(f"no run with tag {tag!r} has a validation AUC")
    run_id = best["run_id"]
    config = resolve_trial_config(runs).where(F.col("run_id") == run_id).first().asDict()
    settings = ModelSettings.for_trial(config).with_values(sample_fraction=None)
    run = train(log, settings)
    save_model(run.model, model_path)
    used = settings.as_config()
    metrics = (run_id, run.val_auc, run.fitted.train_pos, run.fitted.train_neg, *(used[s] for s in SETTING_NAMES))
    log.sparkSession.createDataFrame([metrics], RUN_METRICS_SCHEMA).write.mode("overwrite").parquet(metrics_path)
    predictions, _ = score_and_write(run.model, unscored, predictions_base, run_id)
    return predictions.select(F.lit(run_id).alias("run_id"), "id", "click")


def promote_better_model(
    log: DataFrame, published: DataFrame, unscored: DataFrame, out: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test a newly trained model against the published one on the newest day; the better one scores.

    The challenger learns from all earlier days and wins only with the greater exact AUC
    on the whole test day. A comparison row, the winner's coefficients in the layout of
    ``published`` and the predictions are written under ``out``. Returns id, winner and click.
    """
    spark = log.sparkSession
    rows = stage_table(_dated(log, settings), "dated-rows")
    day = rows.agg(F.max("event_date")).first()[0]
    test = rows.where(F.col("event_date") == F.lit(day))
    area = lambda scored: (roc_auc(stage_table(scored.select("label", "margin"), "tested"), "margin").first() or {"auc": None})["auc"]
    champion_auc, challenger_auc, winner, coefficients = area(with_margin(test, published)), None, "champion", published
    try:
        fitted = fit_click_model(rows.where(F.col("event_date") < F.lit(day)).withColumn("side", F.lit("train")), settings)
        challenger_auc = area(apply_model(fitted.model, test))
    except OneClassError:
        pass  # without both classes there is no challenger
    if champion_auc is not None and challenger_auc is not None and challenger_auc > champion_auc:
        winner, coefficients = "challenger", coefficient_table(fitted.model)
    compared = [(day, test.count(), champion_auc, challenger_auc, winner)]
    schema = "test_date date, test_rows long, champion_auc double, challenger_auc double, winner string"
    spark.createDataFrame(compared, schema).write.mode("overwrite").parquet(f"{out}/comparison")
    bins = settings.hash_bins if winner == "challenger" else DEFAULT_SETTINGS.hash_bins
    coefficients.write.mode("overwrite").parquet(f"{out}/coefficients")
    coefficients = spark.read.parquet(f"{out}/coefficients")
    folder = output_folder(f"{out}/predictions")
    write_csv(score_with_coefficients(unscored, coefficients, bins), folder)
    return read_csv_folder(spark, folder, PREDICTIONS_SCHEMA).select("id", F.lit(winner).alias("winner"), "click")
