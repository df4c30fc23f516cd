"""Apply a click model that is published as a table of coefficients.

The table has a row per non-zero coefficient: ``slot``, a position in the model's
input vector (hashed categoricals, then the numerics, hour of day and day of week;
-1 is the intercept), and ``weight``. The vector's width is fixed, so the table can
become one array of known size that every task looks its slots up in. Scoring is
then a projection: no row is expanded, joined or shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.murmur import murmur3
from clickwise.operators.features import (
    HASHED_COL,
    distinct_features,
    feature_width,
    hasher,
    with_categorical_text,
    with_vector_entries,
)
from clickwise.operators.prepare import complete_features, prepare_impressions
from clickwise.session import stage_table
from clickwise.spec import CATEGORICAL_COLS, DEFAULT_HASH_BINS, NUMERIC_COLS, TIME_FEATURE_COLS

INTERCEPT_SLOT = -1
NUMBER_INPUTS = [*NUMERIC_COLS, *TIME_FEATURE_COLS]
MODEL_INPUTS = [*CATEGORICAL_COLS, *NUMBER_INPUTS]


def weight_array(coefficients: DataFrame, hash_bins: int = DEFAULT_HASH_BINS) -> Column:
    """All weights by position as one value: the intercept, then slot 0, 1 and so on; 0 where there is no row."""
    slots = coefficients.sparkSession.range(INTERCEPT_SLOT, feature_width(hash_bins)).withColumnRenamed("id", "slot")
    full = slots.join(coefficients.select("slot", "weight"), "slot", "left")
    listed = F.array_sort(F.collect_list(F.struct("slot", F.coalesce("weight", F.lit(0.0)).alias("weight"))))
    return full.agg(F.transform(listed, lambda r: r["weight"]).alias("weights")).scalar()


def with_slots(prepared: DataFrame, hash_bins: int = DEFAULT_HASH_BINS) -> DataFrame:
    """Add ``slots``: the hashed slot of each categorical, in their order, also where two share one."""
    out = prepared
    for c in CATEGORICAL_COLS:
        out = hasher(hash_bins, [c]).setOutputCol(f"_{c}_slot").transform(out)
    slots = F.array(*(F.unwrap_udt(f"_{c}_slot")["indices"][0] for c in CATEGORICAL_COLS))
    return out.select(*prepared.columns, slots.alias("slots"))


def with_contributions(impressions: DataFrame, coefficients: DataFrame, hash_bins: int = DEFAULT_HASH_BINS) -> DataFrame:
    """Prepared impressions with ``added``, what each of the 23 inputs adds to the margin, and ``margin``.

    ``added`` follows the order of MODEL_INPUTS. ``margin`` is null where a number is.
    """
    weights = weight_array(coefficients, hash_bins)
    hashed = with_slots(prepare_impressions(impressions), hash_bins)
    at = lambda slot: F.get(weights, slot + 1)
    numbers = [at(F.lit(hash_bins + i)) * F.col(c) for i, c in enumerate(NUMBER_INPUTS)]
    added = hashed.withColumn("added", F.array(*(at(F.col("slots")[i]) for i in range(len(CATEGORICAL_COLS))), *numbers))
    total = reduce(add, (F.col("added")[i] for i in range(len(MODEL_INPUTS))), at(F.lit(INTERCEPT_SLOT)))
    return added.withColumn("margin", F.when(complete_features(), total)).drop("slots")


def with_margin(impressions: DataFrame, coefficients: DataFrame, hash_bins: int = DEFAULT_HASH_BINS) -> DataFrame:
    """Prepared impressions with ``margin``, null where a number is.

    All categoricals are hashed at once, as for training: the sum needs the weights of a
    row's slots, not what each input adds (see :func:`with_contributions`).
    """
    weights = weight_array(coefficients, hash_bins)
    prepared = prepare_impressions(impressions)
    hashed = hasher(hash_bins).transform(prepared).withColumn("_entries", F.unwrap_udt(HASHED_COL))
    at = lambda slot: F.get(weights, slot + 1)
    entry = lambda i: at(F.get("_entries.indices", F.lit(i))) * F.get("_entries.values", F.lit(i))
    hashed_sum = [F.coalesce(entry(i), F.lit(0.0)) for i in range(len(CATEGORICAL_COLS))]  # fewer entries where some share a slot
    numbers = [at(F.lit(hash_bins + i)) * F.col(c) for i, c in enumerate(NUMBER_INPUTS)]
    # Added up as an array: for one long sum, Spark generates a method that is too large for the JVM to compile.
    terms = hashed.withColumn("_terms", F.array(at(F.lit(INTERCEPT_SLOT)), *hashed_sum, *numbers))
    total = F.aggregate("_terms", F.lit(0.0), add)
    return terms.select(*prepared.columns, F.when(complete_features(), total).alias("margin"))


def probability(margin: str | Column) -> Column:
    """Click probability of a margin."""
    return 1 / (1 + F.exp(-(F.col(margin) if isinstance(margin, str) else margin)))


def score_with_coefficients(impressions: DataFrame, coefficients: DataFrame, hash_bins: int = DEFAULT_HASH_BINS) -> DataFrame:
    """id and click probability of every impression; null where a numeric or time feature is null."""
    return with_margin(impressions, coefficients, hash_bins).select("id", probability("margin").alias("click"))


def explain_predictions(
    impressions: DataFrame, coefficients: DataFrame, top: int = 3, hash_bins: int = DEFAULT_HASH_BINS
) -> DataFrame:
    """The ``top`` inputs of each impression by how far they move its margin from the mean.

    An input's effect is what it adds less what it adds on average over all scored
    impressions, so one that is the same everywhere has none. Impressions without a
    score are left out. The inputs of a row are ranked inside the row.
    """
    scored = with_contributions(impressions, coefficients, hash_bins).where("margin IS NOT NULL").select("id", "added")
    scored = stage_table(scored, "contributions")
    each = range(len(MODEL_INPUTS))
    # Effects near 0 are rounding: an input that is the same everywhere must not rank by it.
    means = scored.agg(F.array(*(F.avg(F.col("added")[i]) for i in each))).scalar()
    effects = F.array(*(
        F.struct(F.round(F.col("added")[i] - means[i], 12).alias("effect"), F.lit(MODEL_INPUTS[i]).alias("column_name")) for i in each
    ))
    scored = scored.select("id", effects.alias("effects"))
    ordered = F.array_sort(F.transform("effects", lambda e: F.struct((-F.abs(e["effect"])).alias("far"), e["column_name"].alias("column_name"), e["effect"].alias("effect"))))
    ranked = scored.select("id", F.posexplode(F.slice(ordered, 1, top)).alias("at", "input"))
    return ranked.select("id", (F.col("at") + 1).cast("int").alias("rank"), "input.column_name", "input.effect")


def coefficient_table(model: PipelineModel) -> DataFrame:
    """The coefficients of a fitted click model as a table of slots and weights.

    The array comes from the driver, where the optimiser left it; its size is fixed.
    """
    regression = model.stages[-1]
    weights = np.concatenate([[regression.intercept], regression.coefficients.toArray()])
    some = np.flatnonzero(weights)
    table = pa.table({"slot": some + INTERCEPT_SLOT, "weight": weights[some]})
    return SparkSession.active().createDataFrame(table)


class SlotMismatchError(ValueError):
    """Raised when hashed vectors differ from the slots computed on their own."""


def feature_hashes(impressions: DataFrame, hash_bins: int = DEFAULT_HASH_BINS) -> DataFrame:
    """Every distinct categorical feature with its hash and slot, computed without the hasher."""
    named = F.concat("column_name", F.lit("="), "value")
    hashed = distinct_features(impressions).withColumn("hash", murmur3(named))
    return stage_table(hashed.withColumn("slot", F.pmod("hash", F.lit(hash_bins)).cast("int")), "feature-hashes")


FEW_VALUES = 100_000  # a column with no more values has a table of slots small enough for every task


def compared_slots(impressions: DataFrame, features: DataFrame, hash_bins: int = DEFAULT_HASH_BINS) -> DataFrame:
    """For every row, the slots ``found`` in its hashed vector and those ``expected`` from its features, in order.

    A slot that several features share comes as often as they do. A row stays one row:
    each column's slots are joined to it in turn. Only columns with many values need a
    shuffle for that, and they come last, when the other columns are numbers.
    """
    counts = {r["column_name"]: r["count"] for r in features.groupBy("column_name").count().collect()}
    hashed = hasher(hash_bins).transform(with_categorical_text(impressions.select(*CATEGORICAL_COLS)))
    rows = with_vector_entries(hashed, HASHED_COL, CATEGORICAL_COLS)
    each = F.transform(F.arrays_zip("slots", "values"), lambda e: F.array_repeat(e["slots"], F.ceil(e["values"]).cast("int")))
    rows = rows.select(*CATEGORICAL_COLS, F.array_sort(F.flatten(each)).alias("found"))
    for c in sorted(CATEGORICAL_COLS, key=lambda c: counts.get(c, 0)):
        slots = features.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("slot").alias(f"_{c}_slot"))
        rows = rows.join(F.broadcast(slots) if counts.get(c, 0) <= FEW_VALUES else slots, c, "left").drop(c)
    return rows.select("found", F.array_sort(F.array(*(f"_{c}_slot" for c in CATEGORICAL_COLS))).alias("expected"))


def check_hashed_vectors(impressions: DataFrame, features: DataFrame, hash_bins: int = DEFAULT_HASH_BINS) -> None:
    """Compare every row's hashed vector with the sum of its features' slots; raise if one differs."""
    wrong = compared_slots(impressions, features, hash_bins).where(~F.col("found").eqNullSafe(F.col("expected")))
    example = wrong.agg(F.min(F.struct("found", "expected"))).first()[0]  # all tasks at once, unlike a first row
    if example is not None:
        raise SlotMismatchError(f"a hashed vector has slots {example['found']}, its features have {example['expected']}")
