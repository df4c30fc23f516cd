"""A click model that also knows what each device, site and app did before.

Counts come from the whole log, also when the model trains on a sample. They
enter as the logarithm of the impressions and as a click rate drawn towards the
log's own, so that a value seen twice does not look certain. No history counts
as zero impressions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions import parse_hour_stamp
from clickwise.operators.dedupe import latest_per_key
from clickwise.operators.features import FEATURES_COL, assembler, compact_features, hasher
from clickwise.operators.history import HISTORY_COLS, HISTORY_KEYS, counted_impressions, with_history
from clickwise.operators.prepare import PrepareImpressions
from clickwise.operators.sampling import sample_rows
from clickwise.plans.jobs import save_model
from clickwise.plans.model import (
    DEFAULT_SETTINGS,
    ModelSettings,
    apply_model,
    class_counts,
    fit_click_model,
    fit_regression,
    labelled_rows,
    stage_scored_validation,
    validation_auc,
)
from clickwise.session import stage_table
from clickwise.sources.sinks import output_folder, write_csv

PRIOR_IMPRESSIONS = 20.0  # how many impressions at the log's click rate each value starts with
HISTORY_INPUTS = [f"{name}_{form}" for name in HISTORY_KEYS for form in ("volume", "rate")]


def history_inputs(click_rate: float) -> SQLTransformer:
    """Stage that turns the six counts into model inputs."""
    forms = []
    for name in HISTORY_KEYS:
        seen, clicked = (f"coalesce({name}_{count}, 0)" for count in ("impressions", "clicks"))
        forms.append(f"ln(1 + {seen}) AS {name}_volume")
        forms.append(f"({clicked} + {PRIOR_IMPRESSIONS * click_rate!r}D) / ({seen} + {PRIOR_IMPRESSIONS}D) AS {name}_rate")
    return SQLTransformer(statement=f"SELECT *, {', '.join(forms)} FROM __THIS__")


def counted_history(log: DataFrame) -> DataFrame:
    """The rows that count as history, with what counting needs, written once."""
    return stage_table(counted_impressions(log).select("event_hour", "click", *HISTORY_KEYS.values()), "counted-impressions")


def add_history(impressions: DataFrame, counted: DataFrame) -> DataFrame:
    """All rows of ``impressions`` with the six counts before their hour."""
    return with_history(impressions.withColumn("event_hour", parse_hour_stamp("hour")), counted).drop("event_hour")


def rows_with_history(log: DataFrame, counted: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The rows that the click model trains on and is judged by, each with its counts, written once."""
    latest = latest_per_key(sample_rows(log, settings.sample_fraction, settings.seed)).drop("ingest_ts")
    return stage_table(labelled_rows(add_history(latest, counted), None, settings.seed, settings.week_start), "rows-with-history")


def fit_with_history(rows: DataFrame, click_rate: float, settings: ModelSettings = DEFAULT_SETTINGS) -> PipelineModel:
    """The click model with the history as further inputs, from raw rows with counts to probabilities."""
    prepare = PrepareImpressions(weekStart=settings.week_start)
    inputs = [history_inputs(click_rate), hasher(settings.hash_bins), assembler(HISTORY_INPUTS), compact_features(settings.hash_bins, HISTORY_INPUTS)]
    train = PipelineModel(stages=inputs).transform(rows.where("side = 'train'")).select("label", FEATURES_COL)
    regression, _ = fit_regression(train, settings, *class_counts(rows))
    return PipelineModel(stages=[prepare, *inputs, regression])


def score_with_history(
    log: DataFrame, unscored: DataFrame, model_path: str, metrics_path: str, predictions_base: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train with history, compare with a model that has none, and score the waiting impressions.

    Both models learn from the same rows and are judged on the same validation rows;
    the metrics row holds both AUCs. Returns id, the six counts and the click
    probability of every waiting impression; the probability is null where a numeric
    or time feature is. Predictions go into one CSV in a folder named by UTC time.
    """
    spark = log.sparkSession
    counted = counted_history(log)
    click_rate = counted.agg(F.avg("click")).first()[0] or 0.0
    rows = rows_with_history(log, counted, settings)
    model = fit_with_history(rows, click_rate, settings)
    save_model(model, model_path)
    plain = fit_click_model(rows, settings)
    with_it, without = (validation_auc(stage_scored_validation(m, rows)) for m in (model, plain.model))
    metrics = [(with_it, without, plain.train_pos, plain.train_neg)]
    schema = "val_auc double, val_auc_without_history double, train_pos long, train_neg long"
    spark.createDataFrame(metrics, schema).write.mode("overwrite").parquet(metrics_path)

    waiting = apply_model(model, add_history(unscored, counted))
    scored = stage_table(waiting.select(F.col("id").cast("string").alias("id"), *HISTORY_COLS, F.col("probability_1").alias("click")), "scored-with-history")
    write_csv(scored.select("id", "click"), output_folder(predictions_base))
    return scored
