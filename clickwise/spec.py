"""Column roles and declared schemas of the impression log and the run log.

One feature spec drives preparation, hashing, assembly, training and scoring,
so training and scoring can never disagree on what a column means.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 categorical columns, in the order the hasher reads them.
CATEGORICAL_COLS = [
    "C1", "banner_pos", "site_id", "site_domain", "site_category",
    "app_id", "app_domain", "app_category", "device_id", "device_ip",
    "device_model", "device_type", "device_conn_type",
]

# Categoricals delivered as integer codes in the log.
CODED_CATEGORICAL_COLS = ["C1", "banner_pos", "device_type", "device_conn_type"]

# The eight numeric attributes fed to the model as doubles.
NUMERIC_COLS = ["C14", "C15", "C16", "C17", "C18", "C19", "C20", "C21"]

# Time features derived from the hour stamp.
TIME_FEATURE_COLS = ["hour_of_day", "day_of_week"]

# Every column training and scoring need from an impressions table.
REQUIRED_COLS = ["hour"] + CATEGORICAL_COLS + NUMERIC_COLS

# Token placed in a categorical that is null.
MISSING_TOKEN = "missing"

# Columns of the delivered labelled log, in table order.
IMPRESSION_COLS = [
    "id", "click", "hour", "C1", "banner_pos", "site_id", "site_domain",
    "site_category", "app_id", "app_domain", "app_category", "device_id",
    "device_ip", "device_model", "device_type", "device_conn_type",
    "C14", "C15", "C16", "C17", "C18", "C19", "C20", "C21", "ingest_ts",
]

_INT_COLS = set(CODED_CATEGORICAL_COLS) | set(NUMERIC_COLS) | {"click"}


def _impression_type(name: str) -> T.DataType:
    if name in _INT_COLS:
        return T.IntegerType()
    if name == "ingest_ts":
        return T.TimestampNTZType()
    return T.StringType()


# Declared schema of the labelled log: ids, hour and tokens stay text.
IMPRESSION_SCHEMA = T.StructType(
    [T.StructField(c, _impression_type(c), True) for c in IMPRESSION_COLS]
)

# Declared schema of impressions waiting to be scored.
UNSCORED_COLS = [c for c in IMPRESSION_COLS if c not in ("click", "ingest_ts")]
UNSCORED_SCHEMA = T.StructType(
    [T.StructField(c, _impression_type(c), True) for c in UNSCORED_COLS]
)

# Settings a training run may log, with the values a run uses when its
# config lacks one.
TRIAL_DEFAULTS = {
    "hash_bins": 262144,
    "regParam": 0.1,
    "elasticNetParam": 0.0,
    "maxIter": 20,
    "sample_fraction": 0.05,
    "seed": 42,
}

SETTING_TYPES = {
    "hash_bins": "int",
    "regParam": "double",
    "elasticNetParam": "double",
    "maxIter": "int",
    "sample_fraction": "double",
    "seed": "int",
}

SETTING_NAMES = list(SETTING_TYPES)

CONFIG_TYPE = T.StructType([
    T.StructField("hash_bins", T.IntegerType(), True),
    T.StructField("regParam", T.DoubleType(), True),
    T.StructField("elasticNetParam", T.DoubleType(), True),
    T.StructField("maxIter", T.IntegerType(), True),
    T.StructField("sample_fraction", T.DoubleType(), True),
    T.StructField("seed", T.IntegerType(), True),
])

SUMMARY_TYPE = T.StructType([
    T.StructField("val_auc", T.DoubleType(), True),
    T.StructField("train_pos", T.LongType(), True),
    T.StructField("train_neg", T.LongType(), True),
])

# Declared schema of a run record as synced from the tracking service.
RUN_RECORD_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("sweep_id", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("tags", T.ArrayType(T.StringType(), True), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("config", CONFIG_TYPE, True),
    T.StructField("summary", SUMMARY_TYPE, True),
    T.StructField("created_at", T.TimestampNTZType(), True),
    T.StructField("updated_at", T.TimestampNTZType(), True),
])

# Schema of one row of the run metrics log.
RUN_METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("val_auc", T.DoubleType(), True),
    T.StructField("train_pos", T.LongType(), True),
    T.StructField("train_neg", T.LongType(), True),
    T.StructField("hash_bins", T.IntegerType(), True),
    T.StructField("regParam", T.DoubleType(), True),
    T.StructField("elasticNetParam", T.DoubleType(), True),
    T.StructField("maxIter", T.IntegerType(), True),
    T.StructField("sample_fraction", T.DoubleType(), True),
    T.StructField("seed", T.IntegerType(), True),
])

# Model settings of the default training job.
DEFAULT_HASH_BINS = 262144
DEFAULT_SAMPLE_FRACTION = 0.05
DEFAULT_SEED = 42
DEFAULT_REG_PARAM = 0.001
DEFAULT_MAX_ITER = 50
VALIDATION_SHARE = 0.1
