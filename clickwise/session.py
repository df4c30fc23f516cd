"""Session helpers: where jobs keep checkpoints, models, logs and outputs.

Jobs never invent machine-local folders on a cluster. The shared folder comes
from the session's ``spark.checkpoint.dir``; only a local session without one
gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_WORKSPACE_KEY = "spark.clickwise.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one up for local runs only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder"
        )
    local = tempfile.mkdtemp(prefix="clickwise-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set(_CHECKPOINT_KEY, local)
    return sc.getCheckpointDir() or local


def workspace(spark: SparkSession) -> str:
    """Root folder for models, run logs and outputs, the same in every session with these settings."""
    root = spark.conf.get(_WORKSPACE_KEY, None)
    if root:
        return root
    own = checkpoint_dir(spark)  # Spark adds a folder per session to the one that is set
    base = spark.conf.get(_CHECKPOINT_KEY, None) or own
    root = os.path.join(_strip_scheme(base), "clickwise-workspace") if base.startswith("file:") else f"{base.rstrip('/')}/clickwise-workspace"
    spark.conf.set(_WORKSPACE_KEY, root)
    return root


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the workspace, unique to this call."""
    return f"{workspace(spark).rstrip('/')}/{kind}/{utc_stamp()}-{uuid.uuid4().hex[:8]}"


def utc_stamp() -> str:
    """UTC time as used to name output folders, e.g. 20250313_140501."""
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to the shared checkpoint folder, keeping its partitions.

    The rows are cached first so the checkpoint write does not recompute the
    plan; the reliable checkpoint then survives executor loss, and the cache
    is released. Partition contents and in-partition order are preserved,
    which positional logic (such as consecutive ranks) relies on.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared workspace and read it back.

    Used to cut lineage before a table is read many times (model fitting,
    several counts): one pass computes it, later passes read columnar files
    with column pruning, and the files survive executor loss.
    """
    path = new_run_folder(df.sparkSession, f"stage/{label}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
