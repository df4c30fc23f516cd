"""Area under the ROC curve, exact and binned, optionally per group.

The exact AUC is the probability that a random positive scores above a random
negative, a tie counting one half:

    AUC = sum over positives of (negatives scored lower + 0.5 * negatives tied)
          / (positives * negatives)

Computing "negatives scored lower" needs a prefix sum over the score order.
A global window would put every row in one task, so the order is cut into
score buckets first:

1. ``approxQuantile`` picks bucket boundaries (a bounded list of doubles, the
   only thing that reaches the driver) and ``Bucketizer`` assigns each score a
   bucket by binary search inside the JVM.
2. Rows collapse to one row per (group, bucket, score) with positive and
   negative counts (partial aggregation before the shuffle, so ties cost one
   row whatever their count).
3. A per-(group, bucket) total table (at most groups x buckets rows) gives the
   negatives in all lower buckets.
4. A window partitioned by (group, bucket) gives the negatives lower inside
   the bucket; each window partition holds about 1/buckets of the distinct
   scores, so no task holds a hot group whole.

The binned AUC stops after step 3: every score in a bucket counts as tied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXACT_BUCKETS = 512
DEFAULT_BINS = 1000


def _score_buckets(base: DataFrame, buckets: int) -> DataFrame:
    """Add ``bucket`` to rows holding a double column ``s`` (no NaN, no null)."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = base.approxQuantile("s", probs, 1.0 / (4 * buckets)) if probs else []
    inner = sorted({float(c) for c in cuts if c not in (float("inf"), float("-inf"))})
    splits = [float("-inf")] + inner + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    return Bucketizer(splits=splits, inputCol="s", outputCol="_b").transform(base).withColumn(
        "bucket", F.col("_b").cast("int")
    ).drop("_b")


def _prepare(df: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str]) -> DataFrame:
    return df.select(
        *group_cols,
        F.col(score_col).cast("double").alias("s"),
        F.col(label_col).cast("double").alias("y"),
    ).where(F.col("s").isNotNull() & ~F.isnan("s") & F.col("y").isin(0.0, 1.0))


def _finish(per_group: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return per_group.select(
        *group_cols,
        F.when(both, F.col("num") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))).alias("auc"),
        "positives",
        "negatives",
    )


def _bucket_offsets(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    totals = counts.groupBy(*group_cols, "bucket").agg(
        F.sum("pos").alias("pos_b"), F.sum("neg").alias("neg_b")
    )
    w = Window.partitionBy(*group_cols).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(w), F.lit(0))
    return totals.withColumns({"neg_before": before("neg_b"), "pos_before": before("pos_b")})


def _ranked_scores(
    df: DataFrame, score_col: str, label_col: str, group_cols: list[str], buckets: int
) -> DataFrame:
    """Positives and negatives at each distinct score of a group, and those below it in and before its bucket."""
    base = _prepare(df, score_col, label_col, group_cols)
    counts = _score_buckets(base, buckets).groupBy(*group_cols, "bucket", "s").agg(
        F.sum("y").cast("long").alias("pos"), F.sum(F.lit(1.0) - F.col("y")).cast("long").alias("neg")
    )
    offsets = _bucket_offsets(counts, group_cols).select(*group_cols, "bucket", "neg_before", "pos_before")
    w = Window.partitionBy(*group_cols, "bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    below = lambda c: F.coalesce(F.sum(c).over(w), F.lit(0))
    within = counts.withColumns({"neg_below": below("neg"), "pos_below": below("pos")})
    same = within["bucket"] == offsets["bucket"]
    for c in group_cols:  # a null group is a group
        same &= within[c].eqNullSafe(offsets[c])
    return within.join(offsets, same).select(*(within[c] for c in within.columns), offsets["neg_before"], offsets["pos_before"])


def roc_auc(
    df: DataFrame,
    score_col: str,
    label_col: str = "label",
    group_cols: Sequence[str] = (),
    buckets: int = EXACT_BUCKETS,
) -> DataFrame:
    """Exact ROC AUC per group: group columns, auc, positives, negatives.

    Rows need a label of 0 or 1 and a non-null, non-NaN score; others are
    ignored. auc is null when a group lacks a class.
    """
    group_cols = list(group_cols)
    scored = _ranked_scores(df, score_col, label_col, group_cols, buckets)
    contrib = F.col("pos") * (
        F.col("neg_before") + F.col("neg_below") + F.lit(0.5) * F.col("neg")
    )
    per_group = scored.groupBy(*group_cols).agg(
        F.sum(contrib.cast("double")).alias("num"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
    )
    return _finish(per_group, group_cols)


def roc_auc_with_error(
    df: DataFrame, score_col: str, label_col: str = "label", group_cols: Sequence[str] = (), buckets: int = EXACT_BUCKETS
) -> DataFrame:
    """Exact ROC AUC per group and ``auc_se``, its standard error.

    A positive's placement is the share of negatives scored lower, a tie counting half,
    and a negative's the share of positives scored higher. The AUC is the mean
    placement, and its error follows from how far placements spread in both classes.
    Sums per distinct score suffice, so this costs no more than the AUC itself.
    """
    group_cols = list(group_cols)
    scored = _ranked_scores(df, score_col, label_col, group_cols, buckets)
    of_group = [F.col(c).alias(f"_of_{c}") for c in group_cols]
    totals = scored.groupBy(*of_group).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    same = F.lit(True)
    for c in group_cols:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    placed = scored.join(totals, same).select(
        *group_cols, "positives", "negatives", "pos", "neg",
        ((F.col("neg_before") + F.col("neg_below") + 0.5 * F.col("neg")) / F.nullif("negatives", F.lit(0))).alias("v"),
        (1 - (F.col("pos_before") + F.col("pos_below") + 0.5 * F.col("pos")) / F.nullif("positives", F.lit(0))).alias("w"),
    )
    mean = lambda n, x: F.sum(F.col(n) * x) / F.nullif(F.sum(n), F.lit(0))
    v, w = F.col("v"), F.col("w")
    sums = placed.groupBy(*group_cols, "positives", "negatives").agg(
        mean("pos", v).alias("auc"), mean("pos", v * v).alias("vv"), mean("neg", w).alias("mean_w"), mean("neg", w * w).alias("ww")
    )
    spread = lambda squares, m: F.greatest(F.col(squares) - F.col(m) * F.col(m), F.lit(0.0))
    error = F.sqrt(spread("vv", "auc") / F.col("positives") + spread("ww", "mean_w") / F.col("negatives"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return sums.select(*group_cols, F.when(both, F.col("auc")).alias("auc"), F.when(both, error).alias("auc_se"), "positives", "negatives")


def roc_auc_binned(
    df: DataFrame,
    score_col: str,
    label_col: str = "label",
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """ROC AUC from scores grouped into about ``bins`` quantile bins.

    Scores sharing a bin count as tied; positives and negatives stay exact.
    """
    base = _prepare(df, score_col, label_col, [])
    counts = _score_buckets(base, bins).groupBy("bucket").agg(
        F.sum("y").cast("long").alias("pos"), F.sum(F.lit(1.0) - F.col("y")).cast("long").alias("neg")
    )
    offsets = _bucket_offsets(counts, [])
    contrib = F.col("pos_b") * (F.col("neg_before") + F.lit(0.5) * F.col("neg_b"))
    per_all = offsets.agg(
        F.sum(contrib.cast("double")).alias("num"),
        F.coalesce(F.sum("pos_b"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg_b"), F.lit(0)).cast("long").alias("negatives"),
    )
    return _finish(per_all, [])
