"""Preparation of impressions for modelling, shared by training and scoring.

All steps are single projections (one ``select``/``withColumns``), so Catalyst
folds them into the scan's whole-stage-codegen span and prunes unused columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions import (
    categorical_text,
    day_of_week_sunday_first,
    hour_of_day,
    hour_of_day_modulo,
    iso_day_of_week,
    numeric_double,
    parse_hour_stamp,
    strict_int,
)
from clickwise.spec import (
    CATEGORICAL_COLS,
    CODED_CATEGORICAL_COLS,
    NUMERIC_COLS,
    REQUIRED_COLS,
    TIME_FEATURE_COLS,
)


class MissingColumnsError(ValueError):
    """Raised when an impressions table lacks columns a job needs."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = missing
        super().__init__(
            f"{table} lacks required column(s): {', '.join(missing)}"
        )


def missing_columns(df: DataFrame, required: Iterable[str] = REQUIRED_COLS) -> list[str]:
    """Required names absent from ``df`` (exact, case-sensitive match)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(
    df: DataFrame, table: str = "impressions", required: Iterable[str] = REQUIRED_COLS
) -> DataFrame:
    """Return ``df`` unchanged, or raise listing every absent required column."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(table, missing)
    return df


def column_presence(df: DataFrame, table: str, required: Iterable[str] = REQUIRED_COLS) -> DataFrame:
    """One row per required name: table_name, column_name, present."""
    present = set(df.columns)
    rows = [(table, c, c in present) for c in required]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, present boolean"
    )


def cast_numerics(df: DataFrame, cols: Iterable[str] = NUMERIC_COLS) -> DataFrame:
    """The numeric attributes as double; nulls stay null, nothing is dropped."""
    return df.withColumns({c: numeric_double(c) for c in cols})


def fill_categoricals(df: DataFrame, cols: Iterable[str] = CATEGORICAL_COLS) -> DataFrame:
    """Categoricals as text with null replaced by "missing"."""
    return df.withColumns({c: categorical_text(c) for c in cols})




WEEK_STARTS = ("sunday", "monday")


def day_of_week(ts, week_start: str = "sunday") -> Column:
    """Weekday number 1-7 counted from the given first day of the week."""
    if week_start not in WEEK_STARTS:
        raise ValueError(f"week_start must be one of {WEEK_STARTS}, not {week_start!r}")
    return day_of_week_sunday_first(ts) if week_start == "sunday" else iso_day_of_week(ts)


def derive_time_if_absent(df: DataFrame, hour_col: str = "hour", week_start: str = "sunday") -> DataFrame:
    """Keep supplied time features; derive each absent one from the hour stamp."""
    absent = [c for c in TIME_FEATURE_COLS if c not in df.columns]
    if not absent:
        return df
    ts = parse_hour_stamp(hour_col)
    derived = {
        "hour_of_day": hour_of_day(ts),
        "day_of_week": day_of_week(ts, week_start),
    }
    return df.withColumns({c: derived[c] for c in absent})


def prepare_impressions(df: DataFrame, week_start: str = "sunday") -> DataFrame:
    """Categoricals as filled text, numerics as double, time features from the stamp.

    Supplied time features are kept; absent ones are derived (weekdays count
    from ``week_start``). Every other column passes through unchanged.
    Applying it to prepared rows changes nothing.
    """
    require_columns(df)
    out = df.withColumns(
        {**{c: categorical_text(c) for c in CATEGORICAL_COLS},
         **{c: numeric_double(c) for c in NUMERIC_COLS}}
    )
    out = derive_time_if_absent(out, week_start=week_start)
    return out.withColumns({c: F.col(c).cast("int") for c in TIME_FEATURE_COLS})


class PrepareImpressions(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """``prepare_impressions`` as a pipeline stage, so a saved model carries its preparation.

    The weekday convention is a parameter of the stage and is saved with
    the model; scoring with a loaded model prepares rows exactly as training did.
    """

    weekStart = Param(Params._dummy(), "weekStart", "first day of the week: sunday or monday",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, weekStart: str = "sunday"):
        super().__init__()
        self._setDefault(weekStart="sunday")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return prepare_impressions(dataset, self.getOrDefault(self.weekStart))


def filter_label(df: DataFrame, click_col: str = "click") -> DataFrame:
    """Add ``label`` (click as double) and keep rows labelled 0 or 1 only."""
    return df.where(F.col(click_col).isin(0, 1)).withColumn(
        "label", F.col(click_col).cast("double")
    )


def complete_features() -> Column:
    """True when all numerics and both time features are non-null."""
    cond = F.lit(True)
    for c in NUMERIC_COLS + TIME_FEATURE_COLS:
        cond = cond & F.col(c).isNotNull()
    return cond


def conform_scoring_types(df: DataFrame) -> DataFrame:
    """Give all-text scoring input its numeric types; unreadable values become null.

    Coded categoricals and C14..C21 become int by a strict whole-number rule,
    ``id`` becomes text; every other column is unchanged.
    """
    int_cols = [c for c in CODED_CATEGORICAL_COLS + NUMERIC_COLS if c in df.columns]
    mapping = {c: strict_int(c) for c in int_cols}
    if "id" in df.columns:
        mapping["id"] = F.col("id").cast("string")
    return df.withColumns(mapping)


def ensure_row_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Give a table without ids a unique text id per row; other values unchanged.

    Ids come from ``monotonically_increasing_id``: unique and computed inside
    each task with no shuffle, but neither consecutive nor stable across runs.
    """
    if id_col in df.columns:
        return df
    return df.select(
        F.monotonically_increasing_id().cast("string").alias(id_col), *df.columns
    )


def time_features(df: DataFrame) -> DataFrame:
    """id, hour, event_hour, hour_of_day and day_of_week (Sunday 1)."""
    ts = parse_hour_stamp("hour")
    return df.select(
        "id",
        "hour",
        ts.alias("event_hour"),
        hour_of_day(ts).alias("hour_of_day"),
        day_of_week_sunday_first(ts).alias("day_of_week"),
    )


def scoring_time_features(df: DataFrame) -> DataFrame:
    """Time features as the scoring side derives them.

    hour_of_day_mod is the stamp modulo 100 (unchecked); iso_day_of_week runs
    Monday 1 to Sunday 7.
    """
    return df.select(
        "id",
        "hour",
        hour_of_day_modulo("hour").alias("hour_of_day_mod"),
        iso_day_of_week(parse_hour_stamp("hour")).alias("iso_day_of_week"),
    )
