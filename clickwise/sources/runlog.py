"""Run records and the append-only run log.

The run log is a Parquet folder with one sub-folder per appended batch
(``batch=<id>``). Appending a batch overwrites exactly its own folder, so
appending the same batch again (a retried task, a restarted job) leaves the
log unchanged, and a crash half-way through an append is repaired by the
retry. A batch is visible once its folder holds the ``_SUCCESS`` marker that
the Parquet writer adds at job commit; readers skip other folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.sources.csv_format import READ_OPTIONS, WRITE_OPTIONS
from clickwise.spec import RUN_METRICS_SCHEMA, RUN_RECORD_SCHEMA

BATCH_COLUMN = "batch"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the file or folder exists on the (possibly remote) file system."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def batch_path(log_path: str, batch_id: str) -> str:
    return f"{log_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def batch_committed(spark: SparkSession, log_path: str, batch_id: str) -> bool:
    return path_exists(spark, f"{batch_path(log_path, batch_id)}/_SUCCESS")


def committed_batches(spark: SparkSession, log_path: str) -> list[str]:
    """Ids of the committed batches of a batch-folder table (driver-side listing)."""
    if not path_exists(spark, log_path):
        return []
    fs, jpath = _hadoop_fs(spark, log_path)
    out = []
    prefix = f"{BATCH_COLUMN}="
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        ):
            out.append(name[len(prefix):])
    return sorted(out)


def append_batch(df: DataFrame, log_path: str, batch_id: str | int) -> bool:
    """Append ``df`` as batch ``batch_id``; a batch already committed is skipped.

    Returns True when rows were written.
    """
    spark = df.sparkSession
    bid = str(batch_id)
    if batch_committed(spark, log_path, bid):
        return False
    df.write.mode("overwrite").parquet(batch_path(log_path, bid))
    return True


def read_batches(spark: SparkSession, log_path: str, schema: T.StructType) -> DataFrame:
    """All committed batches of a batch-folder table with a declared schema."""
    batches = committed_batches(spark, log_path)
    if not batches:
        return spark.createDataFrame([], schema)
    paths = [batch_path(log_path, b) for b in batches]
    return spark.read.schema(schema).parquet(*paths)


def append_run_metrics(metrics: DataFrame, log_path: str, batch_id: str | int) -> bool:
    """Append metrics rows (run_id, metrics, six resolved settings) to the run log."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RUN_METRICS_SCHEMA.fields]
    return append_batch(metrics.select(*cols), log_path, batch_id)


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Every row of the run log, each appended batch once."""
    return read_batches(spark, log_path, RUN_METRICS_SCHEMA)


def append_run_record(spark: SparkSession, record: tuple, log_path: str) -> None:
    """Append one full run record; a run that is repeated gets a later record, not a new value in the old one."""
    append_batch(spark.createDataFrame([record], RUN_RECORD_SCHEMA), log_path, uuid.uuid4().hex)


def read_logged_runs(spark: SparkSession, log_path: str) -> DataFrame:
    """Every full run record of a log written by ``append_run_record``."""
    return read_batches(spark, log_path, RUN_RECORD_SCHEMA)


def write_run_records_json(runs: DataFrame, path: str) -> None:
    """Write run records as JSON lines (timestamps with microseconds, NaN kept)."""
    runs.write.mode("overwrite").option("timestampNTZFormat", WRITE_OPTIONS["timestampNTZFormat"]).json(path)


def read_run_records(spark: SparkSession, path: str) -> DataFrame:
    """Run records from JSON lines with the declared schema."""
    return (
        spark.read.schema(RUN_RECORD_SCHEMA)
        .option("timestampNTZFormat", READ_OPTIONS["timestampNTZFormat"])
        .option("allowNonNumericNumbers", True)
        .json(path)
    )
