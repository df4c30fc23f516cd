"""Run-log operators: latest records, flattening, tags, resolved settings, ranking.

A run may be logged more than once; its truth is the record written last
(greatest ``updated_at``). Every report here starts from that reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.operators.dedupe import latest_per_key
from clickwise.operators.ranking import consecutive_rank
from clickwise.spec import SETTING_NAMES, SETTING_TYPES, TRIAL_DEFAULTS

LEADERBOARD_SETTINGS = ["hash_bins", "regParam", "elasticNetParam", "maxIter", "sample_fraction"]
LEADERBOARD_COLS = ["run_id", "name", "val_auc", *LEADERBOARD_SETTINGS, "created_at"]
DEFAULT_TAG = "ctr_sweep"

LEADERBOARD_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("val_auc", T.DoubleType()),
    T.StructField("hash_bins", T.IntegerType()),
    T.StructField("regParam", T.DoubleType()),
    T.StructField("elasticNetParam", T.DoubleType()),
    T.StructField("maxIter", T.IntegerType()),
    T.StructField("sample_fraction", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
])


def clean_auc(c: Column) -> Column:
    """val_auc with NaN turned into null, so it sorts and averages as absent."""
    return F.when(~F.isnan(c), c)


def latest_run_records(runs: DataFrame) -> DataFrame:
    """One record per run_id: the one with the greatest updated_at.

    Among different records sharing that time, the greater non-NaN val_auc
    wins (nulls and NaN last); the JSON form of the record orders any
    remaining tie so the pick is deterministic.
    """
    return latest_per_key(
        runs,
        "run_id",
        "updated_at",
        tiebreak=[
            clean_auc(F.col("summary.val_auc")).desc_nulls_last(),
            F.to_json(F.struct(*[F.col(c) for c in runs.columns])).asc(),
        ],
    )


def filter_runs_by_tag(runs: DataFrame, tag: str | None = DEFAULT_TAG) -> DataFrame:
    """Records whose tags contain ``tag`` exactly; an empty tag keeps all."""
    if not tag:
        return runs
    return runs.where(F.coalesce(F.array_contains("tags", tag), F.lit(False)))


def flatten_runs(runs: DataFrame) -> DataFrame:
    """The nine leaderboard columns; NaN or absent AUC is null, settings as logged."""
    return runs.select(
        "run_id",
        "name",
        clean_auc(F.col("summary.val_auc")).alias("val_auc"),
        *[F.col(f"config.{s}").alias(s) for s in LEADERBOARD_SETTINGS],
        "created_at",
    )


def resolved_settings(config: Column | None = None) -> dict[str, Column]:
    """Each setting from the logged config, or the trial default when absent."""
    config = F.col("config") if config is None else config
    return {
        s: F.coalesce(config.getField(s), F.lit(TRIAL_DEFAULTS[s]).cast(SETTING_TYPES[s]))
        for s in SETTING_NAMES
    }


def resolve_trial_config(runs: DataFrame) -> DataFrame:
    """Per run (latest record): the six settings it trained with and how many were defaulted."""
    latest = latest_run_records(runs)
    settings = resolved_settings()
    defaulted = sum(
        (F.when(F.col(f"config.{s}").isNull(), 1).otherwise(0) for s in SETTING_NAMES), F.lit(0)
    )
    return latest.select(
        "run_id", *[settings[s].alias(s) for s in SETTING_NAMES], defaulted.cast("int").alias("defaulted")
    )


def _leaderboard_order() -> list[Column]:
    return [F.col("val_auc").desc_nulls_last(), F.col("created_at").asc_nulls_last(), F.col("run_id").asc()]


def leaderboard(runs: DataFrame, tag: str | None = DEFAULT_TAG) -> DataFrame:
    """Tagged runs (latest record each) ranked 1..n by AUC, created_at, run_id.

    The rank is computed by a distributed sort plus per-partition offsets, so
    no single task holds the whole run log.
    """
    kept = flatten_runs(filter_runs_by_tag(latest_run_records(runs), tag))
    return consecutive_rank(kept, _leaderboard_order(), "rank").select("rank", *LEADERBOARD_COLS)


def top_runs(runs: DataFrame, tag: str | None = DEFAULT_TAG, k: int = 10) -> DataFrame:
    """The first k leaderboard rows (a top-k: sort-limit, then rank the k rows)."""
    kept = flatten_runs(filter_runs_by_tag(latest_run_records(runs), tag))
    top = kept.orderBy(*_leaderboard_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*_leaderboard_order())).cast("int")
    return top.select(rank.alias("rank"), *LEADERBOARD_COLS)


def best_trial_per_sweep(runs: DataFrame, space: DataFrame) -> DataFrame:
    """Per sweep: distinct runs and the best scored run (AUC, created_at, run_id)."""
    latest = latest_run_records(runs).where(F.col("sweep_id").isNotNull())
    auc = clean_auc(F.col("summary.val_auc"))
    per_sweep = latest.groupBy("sweep_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min_by(
            F.struct(F.col("run_id"), auc.alias("val_auc")),
            F.when(
                auc.isNotNull(),
                F.struct((-auc).alias("a"), F.col("created_at").alias("c"), F.col("run_id").alias("r")),
            ),
        ).alias("best"),
    )
    sweeps = space.select("sweep_id", "sweep_name").distinct()
    joined = sweeps.join(per_sweep, "sweep_id", "left")
    return joined.select(
        "sweep_id",
        "sweep_name",
        F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs"),
        F.when(F.col("best.val_auc").isNotNull(), F.col("best.run_id")).alias("run_id"),
        F.col("best.val_auc").alias("val_auc"),
    )


def sweep_progress(runs: DataFrame, space: DataFrame) -> DataFrame:
    """Per sweep: runs, finished, scored, first_created and last_updated."""
    latest = latest_run_records(runs).where(F.col("sweep_id").isNotNull())
    per_sweep = latest.groupBy("sweep_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("state") == "finished").alias("finished"),
        F.count_if(clean_auc(F.col("summary.val_auc")).isNotNull()).alias("scored"),
        F.min("created_at").alias("first_created"),
    )
    last = runs.where(F.col("sweep_id").isNotNull()).groupBy("sweep_id").agg(
        F.max("updated_at").alias("last_updated")
    )
    sweeps = space.select("sweep_id").distinct()
    out = sweeps.join(per_sweep, "sweep_id", "left").join(last, "sweep_id", "left")
    return out.select(
        "sweep_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("runs", "finished", "scored")],
        "first_created",
        "last_updated",
    )


def param_effect_summary(runs: DataFrame, params=("hash_bins", "maxIter", "sample_fraction")) -> DataFrame:
    """Per (param, value): scored runs, mean and max validation AUC (resolved settings)."""
    latest = latest_run_records(runs)
    settings = resolved_settings()
    auc = clean_auc(F.col("summary.val_auc"))
    scored = latest.select(auc.alias("auc"), *[settings[p].alias(p) for p in params]).where(
        F.col("auc").isNotNull()
    )
    pairs = F.array(*[F.struct(F.lit(p).alias("param"), F.col(p).cast("double").alias("value")) for p in params])
    long = scored.select("auc", F.inline(pairs))
    return long.groupBy("param", "value").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("auc").alias("mean_auc"), F.max("auc").alias("max_auc")
    )
