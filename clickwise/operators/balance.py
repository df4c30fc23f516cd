"""Class balance and class weights.

Positives weigh ``neg / max(pos, 1)`` and every other row 1.0, so both classes
carry equal total weight. The counts are one aggregate (map-side partial
counts, a single-row result) used as a scalar subquery, so no count travels
back through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class OneClassError(ValueError):
    """Raised when training data holds fewer than two classes."""


def balance_aggs(label_col: str = "label"):
    pos = F.count_if(F.col(label_col) == 1).alias("pos")
    neg = F.count_if(F.col(label_col) == 0).alias("neg")
    return pos, neg


def ratio_column(pos: str = "pos", neg: str = "neg"):
    return (F.col(neg).cast("double") / F.greatest(F.col(pos), F.lit(1)).cast("double")).alias("ratio")


def class_balance(df: DataFrame, label_col: str = "click") -> DataFrame:
    """One row: pos, neg and ratio = neg / max(pos, 1); other codes count in neither."""
    return df.agg(*balance_aggs(label_col)).select("pos", "neg", ratio_column())




def class_weights(df: DataFrame, label_col: str = "label", weight_col: str = "weight") -> DataFrame:
    """Attach ``weight``: the ratio for label 1, 1.0 for every other row.

    The ratio is a scalar subquery: Spark runs the one-row aggregate once and
    plugs its value into the projection, with no join.
    """
    ratio = df.agg(*balance_aggs(label_col)).select(ratio_column()).scalar()
    return df.withColumn(
        weight_col, F.when(F.col(label_col) == 1, ratio).otherwise(F.lit(1.0))
    )
