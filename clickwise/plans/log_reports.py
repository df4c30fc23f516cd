"""Reports and preparation steps over the impression tables of a data folder.

Each function takes a Spark session and the folder holding the Parquet
tables (``ad_impressions``, ``unscored_impressions``, ``events``), reads what
it needs with the declared schema, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import ctr, features, history, prepare, profile, published
from clickwise.operators.auc import roc_auc as _roc_auc
from clickwise.operators.auc import roc_auc_binned as _roc_auc_binned
from clickwise.operators.balance import class_balance as _class_balance
from clickwise.operators.balance import class_weights as _class_weights
from clickwise.operators.dedupe import dedupe_impressions as _dedupe
from clickwise.operators.events_view import impressions_from_events
from clickwise.operators.quality import split_quarantine
from clickwise.operators.sampling import sample_rows as _sample_rows
from clickwise.operators.sampling import side_column
from clickwise.session import new_run_folder, table_path
from clickwise.sources.impressions import read_impressions, read_unscored
from clickwise.spec import CATEGORICAL_COLS, DEFAULT_HASH_BINS, DEFAULT_SEED, NUMERIC_COLS

LOG = "ad_impressions"
UNSCORED = "unscored_impressions"


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_impressions(spark, table_path(data_dir, LOG))


def unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_unscored(spark, table_path(data_dir, UNSCORED))


# Click-rate reports.

def ctr_by_event_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.ctr_by_event_hour(impressions(spark, data_dir))


def ctr_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.ctr_by_hour_and_weekday(impressions(spark, data_dir))


def ctr_by_category_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.ctr_by_category_value(impressions(spark, data_dir))


def ctr_by_ad_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.ctr_by_ad_size(impressions(spark, data_dir))


def ctr_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.ctr_by_device(impressions(spark, data_dir))


def approx_frequent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.approx_frequent_devices(impressions(spark, data_dir))


def top_sites_by_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.top_sites_by_impressions(impressions(spark, data_dir))


def class_balance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.class_balance_by_day(impressions(spark, data_dir))


def sampled_ctr_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.sampled_ctr_estimate(impressions(spark, data_dir))


def unseen_category_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.unseen_category_rate(impressions(spark, data_dir), unscored(spark, data_dir))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.category_drift(impressions(spark, data_dir), unscored(spark, data_dir))


# Profiles.

def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_overview(spark.read.parquet(table_path(data_dir, LOG)))  # columns as they are


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.label_distribution(impressions(spark, data_dir))


def column_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_quality_report(spark.read.parquet(table_path(data_dir, LOG)))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.late_arrival_report(impressions(spark, data_dir))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_cardinality(impressions(spark, data_dir))


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_category_cardinality(impressions(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_profile(impressions(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_numeric_quantiles(impressions(spark, data_dir))


# Preparation.

def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of every required column in both impression tables."""
    log = spark.read.parquet(table_path(data_dir, LOG))
    todo = spark.read.parquet(table_path(data_dir, UNSCORED))
    return prepare.column_presence(log, LOG).unionByName(prepare.column_presence(todo, UNSCORED))


def cast_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.cast_numerics(impressions(spark, data_dir)).select("id", *NUMERIC_COLS)


def fill_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.fill_categoricals(impressions(spark, data_dir)).select("id", *CATEGORICAL_COLS)


def prepare_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_impressions(impressions(spark, data_dir))


def filter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.filter_label(impressions(spark, data_dir)).select("id", "ingest_ts", "label")


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.time_features(impressions(spark, data_dir))


def scoring_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.scoring_time_features(unscored(spark, data_dir))


def dedupe_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dedupe(impressions(spark, data_dir))


def quarantine_bad_impressions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the log into passed and quarantined rows; return the quarantined ones.

    id, ingest_ts and reason of every row training cannot use, read back from
    the table written under ``out_dir`` (a fresh workspace folder by default),
    next to the counts per outcome.
    """
    folder = out_dir or new_run_folder(spark, "quarantine")
    rows = split_quarantine(impressions(spark, data_dir), f"{folder}/rows")
    counts = rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
    counts.write.mode("overwrite").parquet(f"{folder}/counts")
    return rows.where("outcome != 'passed'").select("id", "ingest_ts", F.col("outcome").alias("reason"))


# Sampling, balance, evaluation.

def sample_rows(spark: SparkSession, data_dir: str, fraction: float | None = 0.05, seed: int = DEFAULT_SEED) -> DataFrame:
    return _sample_rows(impressions(spark, data_dir), fraction, seed)


def train_val_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return impressions(spark, data_dir).select("id", "ingest_ts", side_column(seed).alias("side"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _class_balance(impressions(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = prepare.filter_label(impressions(spark, data_dir))
    return _class_weights(labelled).select("id", "ingest_ts", "label", "weight")


def roc_auc(spark: SparkSession, data_dir: str, score_col: str = "C14") -> DataFrame:
    return _roc_auc(impressions(spark, data_dir), score_col, "click")


def roc_auc_binned(spark: SparkSession, data_dir: str, score_col: str = "C14") -> DataFrame:
    return _roc_auc_binned(impressions(spark, data_dir), score_col, "click")


# Features.

def hash_categoricals(spark: SparkSession, data_dir: str, hash_bins: int = DEFAULT_HASH_BINS) -> DataFrame:
    return features.hash_categoricals(impressions(spark, data_dir), hash_bins)


def hash_bin_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.hash_bin_collisions(impressions(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str, hash_bins: int = DEFAULT_HASH_BINS) -> DataFrame:
    return features.feature_vectors(impressions(spark, data_dir), hash_bins)


def hash_categoricals_oracle(spark: SparkSession, data_dir: str, hash_bins: int = DEFAULT_HASH_BINS) -> DataFrame:
    """Hash and slot of every distinct categorical feature, after checking every hashed vector against them."""
    log = impressions(spark, data_dir)
    slots = published.feature_hashes(log, hash_bins)
    published.check_hashed_vectors(log, slots, hash_bins)
    return slots


def impression_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each impression's device, site and app did in earlier hours."""
    return history.impression_history(impressions(spark, data_dir))


def build_impressions_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return impressions_from_events(spark.read.parquet(table_path(data_dir, "events")))
