"""Keep one row per key: the latest (or first) delivered version.

Plan shape: one hash shuffle on the key, with ``row_number() = 1`` over a
window. Spark turns that filter into a ``WindowGroupLimit`` that already keeps
only the best row per key inside each map task, before the shuffle, so
exact repeats and corrections do not cross the network twice. Keys here are
impression or run ids, which are near-unique, so the shuffle is not skewed.
Only the columns a caller reads survive column pruning into the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rank_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str] = "id",
    ts: str = "ingest_ts",
    tiebreak: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: the one with the greatest ``ts``.

    Rows equal in key and ``ts`` must be copies, or ``tiebreak`` must order
    them; the result is then deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return _rank_first(df, keys, [F.col(ts).desc_nulls_last(), *tiebreak])




def dedupe_impressions(df: DataFrame) -> DataFrame:
    """One row per impression id, its latest delivered version (corrections win)."""
    return latest_per_key(df, "id", "ingest_ts")
