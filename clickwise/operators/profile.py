"""Profiles of the impression log: schema, counts, nulls, distincts, ranges.

Exact distinct counts over many columns are computed in long format, one row
per (input row, column), so a single aggregation on (column, value) serves
every column; partial aggregation collapses repeated values map-side. The
approximate variants use HyperLogLog++ and GK sketches: one pass, no shuffle
beyond per-task sketches, memory bounded by the requested error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions import categorical_text, parse_hour_stamp
from clickwise.spec import CATEGORICAL_COLS, NUMERIC_COLS


def table_overview(df: DataFrame) -> DataFrame:
    """position, column_name, data_type and the exact row_count of the table."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")
    return schema.withColumn("row_count", df.agg(F.count(F.lit(1))).scalar())


def label_distribution(df: DataFrame, click_col: str = "click") -> DataFrame:
    """Rows per click value, null as its own group."""
    return df.groupBy(click_col).agg(F.count(F.lit(1)).alias("n"))


def _long_text(df: DataFrame, cols: Sequence[str], prepare) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), prepare(c).alias("value")) for c in cols])
    return df.select(F.inline(pairs))


def column_quality_report(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls and exact distinct non-null values.

    Values are compared as their text form, which is exact for text, integers
    and timestamps (byte for byte; case and white space count).
    """
    long = _long_text(df, df.columns, lambda c: F.col(c).cast("string"))
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    return per_value.groupBy("column_name").agg(
        F.sum("cnt").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).cast("long").alias("nulls"),
        F.count_if(F.col("value").isNotNull()).alias("distinct_values"),
    )


def category_cardinality(df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLS) -> DataFrame:
    """Exact distinct prepared values ("missing" included) per categorical column."""
    long = _long_text(df, cols, categorical_text)
    return long.groupBy("column_name", "value").agg(F.lit(1).alias("_")).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values")
    )


def approx_category_cardinality(
    df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLS, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct prepared values per categorical column.

    One sketch aggregate grouped by column over the long (column, value)
    form: a sketch at 1% relative error is about 1,700 buffer words, and
    thirteen of them side by side in one aggregate would defeat code
    generation. Each task keeps at most one sketch per column.
    """
    long = _long_text(df, cols, categorical_text)
    return long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))


def _unpivot(wide: DataFrame, cols: Sequence[str], value_name: str) -> DataFrame:
    return wide.unpivot([], list(cols), "column_name", value_name)


def numeric_profile(df: DataFrame, cols: Sequence[str] = NUMERIC_COLS) -> DataFrame:
    """Per numeric column: non_null, nulls, min, max, mean and distinct values."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
    per_value = df.select(F.inline(pairs)).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))
    nn = F.col("v").isNotNull()
    agg = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(nn, F.col("cnt"))), F.lit(0)).cast("long").alias("non_null"),
        F.coalesce(F.sum(F.when(~nn, F.col("cnt"))), F.lit(0)).cast("long").alias("nulls"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.sum(F.col("v") * F.col("cnt")).alias("_sum"),
        F.count_if(nn).alias("distinct_values"),
    )
    return agg.select(
        "column_name", "non_null", "nulls", "min_value", "max_value",
        F.when(F.col("non_null") > 0, F.col("_sum") / F.col("non_null")).alias("mean"),
        "distinct_values",
    )


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
QUANTILE_NAMES = ("q01", "q25", "q50", "q75", "q99")


def approx_numeric_quantiles(
    df: DataFrame, cols: Sequence[str] = NUMERIC_COLS, accuracy: int = 10000
) -> DataFrame:
    """q01..q99 of each numeric column; rank error at most n / accuracy.

    ``percentile_approx`` keeps a bounded GK summary per task and merges them,
    and always returns values present in the column.
    """
    aggs = [F.percentile_approx(F.col(c).cast("double"), list(QUANTILES), accuracy).alias(c) for c in cols]
    wide = df.agg(*aggs)
    long = _unpivot(wide, cols, "qs")
    return long.select(
        "column_name", *[F.col("qs")[i].alias(name) for i, name in enumerate(QUANTILE_NAMES)]
    )


def late_arrival_report(df: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event date: rows, late rows and the largest delay past the hour's end.

    delay = ingest_ts - (event hour start + 1 hour), floored to whole seconds.
    """
    ts = parse_hour_stamp("hour")
    micros = F.timestamp_diff("MICROSECOND", ts + F.expr("INTERVAL 1 HOUR"), F.col("ingest_ts"))
    delay = F.floor(micros / F.lit(1000000)).cast("long")
    rows = df.select(F.to_date(ts).alias("event_date"), delay.alias("delay")).where(
        F.col("event_date").isNotNull()
    )
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late_rows"),
        F.max("delay").alias("max_delay_seconds"),
    )
