"""Validation of incoming impressions: rows training cannot use go to quarantine.

Rules, checked in order, the first failure giving the reason:

- ``bad_label``: click is null or not 0 or 1;
- ``bad_hour``: the hour stamp does not parse (no trimming);
- ``null_numeric``: any of C14..C21 is null.

The reason is one projection, so validation adds no shuffle; passing and
failing rows are written in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions import parse_hour_stamp
from clickwise.spec import NUMERIC_COLS

REASONS = ("bad_label", "bad_hour", "null_numeric")


def quarantine_reason() -> Column:
    """The first failed rule of a row, or null when the row passes."""
    any_null_numeric = F.lit(False)
    for c in NUMERIC_COLS:
        any_null_numeric = any_null_numeric | F.col(c).isNull()
    bad_label = F.coalesce(~F.col("click").isin(0, 1), F.lit(True))
    return (
        F.when(bad_label, F.lit("bad_label"))
        .when(parse_hour_stamp("hour").isNull(), F.lit("bad_hour"))
        .when(any_null_numeric, F.lit("null_numeric"))
    )


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """Every row with a ``reason`` column (null for rows that pass)."""
    return df.withColumn("reason", quarantine_reason())


def split_quarantine(df: DataFrame, folder: str) -> DataFrame:
    """Write every row once, under its ``outcome``: ``passed`` or the first failed rule.

    Returns the table read back. It is partitioned by outcome, so readers of the
    passed or the quarantined rows skip the others' files.
    """
    checked = df.withColumn("outcome", F.coalesce(quarantine_reason(), F.lit("passed")))
    checked.write.mode("overwrite").partitionBy("outcome").parquet(folder)
    return df.sparkSession.read.schema(checked.schema).parquet(folder)
