"""Reproducible keyed sampling and train/validation splitting.

Decisions depend only on a hash draw of the row's key, never on partition
layout, so every row sharing an id gets the same decision and the same seed
gives the same rows on any cluster. Because the filter is a pure function of
the key it commutes with dedupe: jobs sample before shuffling, which moves
only the sampled fraction of the log through the dedupe shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.draws import SAMPLE_SALT, SPLIT_SALT, keyed_uniform
from clickwise.spec import DEFAULT_SEED, VALIDATION_SHARE


def keeps_every_row(fraction: float | None) -> bool:
    """A missing, zero or at-least-one fraction keeps the whole table."""
    return fraction is None or fraction <= 0 or fraction >= 1


def sample_condition(fraction: float | None, seed: int = DEFAULT_SEED, key: str = "id") -> Column:
    if keeps_every_row(fraction):
        return F.lit(True)
    return keyed_uniform(key, seed, SAMPLE_SALT) < F.lit(float(fraction))


def sample_rows(
    df: DataFrame, fraction: float | None = 0.05, seed: int = DEFAULT_SEED, key: str = "id"
) -> DataFrame:
    """Bernoulli sample without replacement at ``fraction``, decided per key."""
    if keeps_every_row(fraction):
        return df
    return df.where(sample_condition(fraction, seed, key))


def side_column(seed: int = DEFAULT_SEED, key: str = "id", validation_share: float = VALIDATION_SHARE) -> Column:
    """'validation' for about ``validation_share`` of keys, else 'train'."""
    training = keyed_uniform(key, seed, SPLIT_SALT) < F.lit(1 - float(validation_share))
    return F.when(training, F.lit("train")).otherwise(F.lit("validation"))


def train_val_split(
    df: DataFrame, seed: int = DEFAULT_SEED, key: str = "id", validation_share: float = VALIDATION_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and validation sides; equal keys fall on one side."""
    tagged = df.withColumn("side", side_column(seed, key, validation_share))
    return (
        tagged.where(F.col("side") == "train").drop("side"),
        tagged.where(F.col("side") == "validation").drop("side"),
    )
