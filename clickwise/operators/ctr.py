"""Click-rate reports over the labelled impression log.

Most reports first reduce the log to one row per id (its latest delivery) and
keep clicks of 0 or 1. That dedupe is one shuffle on the near-unique id; the
reports then group by their own keys with partial (map-side) aggregation, so
a hot key such as the anonymous device collapses to one row per map task
before the second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions import (
    categorical_text,
    day_of_week_sunday_first,
    hour_of_day,
    parse_hour_stamp,
)
from clickwise.functions.draws import SAMPLE_SALT, keyed_uniform
from clickwise.operators.dedupe import latest_per_key
from clickwise.spec import CATEGORICAL_COLS, DEFAULT_SEED


def eligible_labelled(df: DataFrame, latest: bool = False) -> DataFrame:
    """Latest row per id, kept when its click is 0 or 1.

    ``latest=True`` declares that ``df`` already holds one row per id (such
    as the table kept by ``merge_batch``), which skips the dedupe shuffle.
    """
    rows = df if latest else latest_per_key(df, "id", "ingest_ts")
    return rows.where(F.col("click").isin(0, 1))


def _ctr_aggs():
    return (
        F.count(F.lit(1)).alias("impressions"),
        F.sum("click").cast("long").alias("clicks"),
    )


def _with_ctr(df: DataFrame) -> DataFrame:
    return df.withColumn("ctr", F.col("clicks") / F.col("impressions"))


def ctr_by_event_hour(log: DataFrame, latest: bool = False) -> DataFrame:
    """impressions, clicks and ctr per parsed event hour; unparsable stamps left out."""
    rows = eligible_labelled(log, latest).select(parse_hour_stamp("hour").alias("event_hour"), "click")
    agg = rows.where(F.col("event_hour").isNotNull()).groupBy("event_hour").agg(*_ctr_aggs())
    return _with_ctr(agg)


def ctr_by_hour_and_weekday(log: DataFrame, latest: bool = False) -> DataFrame:
    """Click rate per (hour_of_day, day_of_week Sunday 1), the model's time features."""
    ts = parse_hour_stamp("hour")
    rows = eligible_labelled(log, latest).select(
        hour_of_day(ts).alias("hour_of_day"), day_of_week_sunday_first(ts).alias("day_of_week"), "click"
    )
    agg = rows.where(F.col("hour_of_day").isNotNull()).groupBy("hour_of_day", "day_of_week").agg(*_ctr_aggs())
    return _with_ctr(agg)


def categorical_long(df: DataFrame, cols=CATEGORICAL_COLS, keep=("click",)) -> DataFrame:
    """One row per (input row, categorical column): column_name and prepared value.

    The expansion happens inside the scan's task, so it feeds partial
    aggregation without an extra shuffle.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), categorical_text(c).alias("value")) for c in cols
    ])
    return df.select(*keep, F.inline(pairs))


def ctr_by_category_value(log: DataFrame, latest: bool = False) -> DataFrame:
    """Click rate of every value of every categorical column (prepared text)."""
    long = categorical_long(eligible_labelled(log, latest))
    return _with_ctr(long.groupBy("column_name", "value").agg(*_ctr_aggs()))


def ctr_by_device(log: DataFrame, latest: bool = False) -> DataFrame:
    """impressions, clicks, ctr and share of eligible rows per device_id (null is a group)."""
    per_device = eligible_labelled(log, latest).groupBy("device_id").agg(*_ctr_aggs())
    total = per_device.agg(F.sum("impressions")).scalar()
    return _with_ctr(per_device).withColumn("share", F.col("impressions") / total)


def top_sites_by_impressions(log: DataFrame, k: int = 20, latest: bool = False) -> DataFrame:
    """The k sites with most impressions, ties by site_id, ranked 1..k."""
    per_site = (
        eligible_labelled(log, latest)
        .where(F.col("site_id").isNotNull())
        .groupBy("site_id")
        .agg(*_ctr_aggs())
    )
    top = per_site.orderBy(F.col("impressions").desc(), F.col("site_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("impressions").desc(), F.col("site_id").asc()))
    return _with_ctr(top).select(rank.cast("int").alias("rank"), "site_id", "impressions", "clicks", "ctr")


def class_balance_by_day(log: DataFrame, latest: bool = False) -> DataFrame:
    """pos, neg and ratio per event date of the latest labelled row per id."""
    rows = eligible_labelled(log, latest).select(
        F.to_date(parse_hour_stamp("hour")).alias("event_date"), "click"
    ).where(F.col("event_date").isNotNull())
    agg = rows.groupBy("event_date").agg(
        F.count_if(F.col("click") == 1).alias("pos"), F.count_if(F.col("click") == 0).alias("neg")
    )
    return agg.withColumn(
        "ratio", F.col("neg").cast("double") / F.greatest(F.col("pos"), F.lit(1)).cast("double")
    )


def sampled_ctr_estimate(log: DataFrame, fraction: float = 0.05, seed: int = DEFAULT_SEED) -> DataFrame:
    """Click rate per banner_pos estimated from a keyed sample of labelled rows.

    One pass: every banner_pos of the input appears, and the sample enters
    only through conditional counts.
    """
    rows = log.where(F.col("click").isin(0, 1)).select(
        "banner_pos", "click", (keyed_uniform("id", seed, SAMPLE_SALT) < F.lit(float(fraction))).alias("_in")
    )
    agg = rows.groupBy("banner_pos").agg(
        F.count_if("_in").alias("sampled"),
        F.sum(F.when(F.col("_in"), F.col("click"))).cast("long").alias("_clicks"),
    )
    return agg.select(
        "banner_pos",
        "sampled",
        F.when(F.col("sampled") > 0, F.col("_clicks") / F.col("sampled")).alias("est_ctr"),
    )


def unseen_category_rate(log: DataFrame, unscored: DataFrame) -> DataFrame:
    """Per categorical column, how many rows to score carry a value the log never had.

    Both sides are reduced to distinct (column, value) pairs before the join
    (the rows to score keep a count per pair), so a hot value such as the
    anonymous device is one join row, not a tenth of the table. The seen set
    grows with the log, so the join is left to the planner: a sort-merge join
    by default, a broadcast only when Spark measures the seen side under its
    broadcast threshold.
    """
    seen = categorical_long(log, keep=()).distinct().withColumn("_seen", F.lit(True))
    todo = categorical_long(unscored, keep=()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    joined = todo.join(seen, ["column_name", "value"], "left")
    unseen = F.col("_seen").isNull()
    agg = joined.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(unseen, F.col("_n"))), F.lit(0)).cast("long").alias("unseen_rows"),
        F.count_if(unseen).alias("unseen_values"),
    )
    return agg.withColumn("unseen_share", F.col("unseen_rows") / F.col("rows"))


def approx_frequent_devices(log: DataFrame, support: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Devices holding at least ``support`` of all rows, in bounded memory.

    Pass 1: a frequent-items sketch (at most 1 / (support - slack) entries
    per task) proposes every device at or above ``support - slack``; only
    that bounded candidate list reaches the driver. Pass 2: one grouped
    count over the rows with key "candidate device" or "other" yields the
    exact count of each candidate and, summed, the row count n. Devices at or
    above ``support * n`` are reported with their exact counts.
    """
    found = log.select("device_id").freqItems(["device_id"], support - slack).first()
    candidates = list(found[0] or []) if found else []
    named = [c for c in candidates if c is not None]
    is_candidate = F.col("device_id").isin(named) if named else F.lit(False)
    if None in candidates:
        is_candidate = is_candidate | F.col("device_id").isNull()
    grouped = log.groupBy(
        F.coalesce(is_candidate, F.lit(False)).alias("_cand"),
        F.when(is_candidate, F.col("device_id")).alias("device_id"),
    ).agg(F.count(F.lit(1)).alias("est_rows"))
    total = F.sum("est_rows").over(Window.partitionBy())
    return grouped.withColumn("_n", total).where(
        F.col("_cand") & (F.col("est_rows") >= F.lit(float(support)) * F.col("_n"))
    ).select("device_id", "est_rows")


def ctr_by_ad_size(log: DataFrame, latest: bool = False) -> DataFrame:
    """Click rate per ad size (C15 x C16) of the latest labelled row per id; null sizes are a group."""
    per_size = eligible_labelled(log, latest).groupBy("C15", "C16").agg(*_ctr_aggs())
    return _with_ctr(per_size)


# Count added to every value on both sides, so that the index stays finite at any table size.
DRIFT_PRIOR = 0.5


def category_drift(log: DataFrame, unscored: DataFrame, prior: float = DRIFT_PRIOR) -> DataFrame:
    """Population stability index of each categorical column, log against rows to score.

    Per column: values, distinct prepared values on either side, and
    psi = sum over values of (q - p) * ln(q / p), with p and q the value's
    share of the log's and of the scoring rows, (count + prior) / (rows +
    prior * values). Each row contributes one value per column, so the shares
    divide by the tables' row counts (scalar subqueries); values are counted
    with partial aggregation and joined as (column, value) pairs.
    """
    n_log = log.agg(F.count(F.lit(1))).scalar()
    n_new = unscored.agg(F.count(F.lit(1))).scalar()
    a = categorical_long(log, keep=()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_a"))
    b = categorical_long(unscored, keep=()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_b"))
    both = a.join(b, ["column_name", "value"], "full")
    both = both.join(both.groupBy("column_name").agg(F.count(F.lit(1)).alias("_k")), "column_name")
    p = (F.coalesce(F.col("_a"), F.lit(0)) + prior) / (n_log + prior * F.col("_k"))
    q = (F.coalesce(F.col("_b"), F.lit(0)) + prior) / (n_new + prior * F.col("_k"))
    return both.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("values"),
        F.sum((q - p) * F.log(q / p)).alias("psi"),
    )
