"""Distributed consecutive ranking (1..n in a total order) without a global window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order, written to the
shared checkpoint folder (which fixes partition contents and order, and
survives executor loss), and each row's rank is its partition's offset (a
prefix sum over per-partition counts, one row per partition) plus its
position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import cut_lineage


def consecutive_rank(
    df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    ordered = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    located = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    prefix = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(prefix), F.lit(0)).alias("_off"))
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    ranked = located.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + within + 1).cast("int")
    )
    return ranked.drop("_pid", "_mid", "_off")
