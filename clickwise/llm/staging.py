"""Intermediate tables of corpus jobs, kept where every executor can read them."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from clickwise.session import checkpoint_dir


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared checkpoint folder; it goes when the program ends."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    atexit.register(_remove, spark, folder)
    return folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    This cuts lineage: later readers neither repeat the work above it nor lose
    it with an executor.
    """
    folder = scratch_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _remove(spark: SparkSession, folder: str) -> None:
    context = spark.sparkContext
    if context._jsc is None:  # the session has ended already
        return
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
