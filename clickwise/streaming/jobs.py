"""Structured Streaming jobs over impression files as they land.

All jobs read a folder of landing files with a declared schema, keep their
progress in a checkpoint folder and can be stopped and restarted at any
time: a restart resumes after the last committed micro-batch, and replaying
an uncommitted batch writes the same output again instead of adding to it.

Exactly-once output comes from one of two Spark mechanisms:

- the Parquet file sink, whose ``_spark_metadata`` log lists the files of
  committed batches (readers of the sink folder see nothing else);
- ``foreachBatch`` writing batch ``N`` to its own folder ``batch=N`` with
  overwrite, so a replayed batch replaces its own earlier attempt.

State (ids already passed, running counts) lives in Spark's state store
under the checkpoint, partitioned by key across executors; per-id state is
Spark's own streaming deduplication, which keeps the key only.
``run_available`` processes everything present and stops (``availableNow``),
which is how these jobs are scheduled as periodic incremental runs; pass
``trigger_seconds`` to keep a job running instead.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.functions import parse_hour_stamp
from clickwise.plans.model import score_impressions
from clickwise.sources.impressions import csv_header, read_csv_declared
from clickwise.sources.runlog import batch_path, committed_batches, read_batches
from clickwise.spec import IMPRESSION_SCHEMA, UNSCORED_SCHEMA

LATE_AFTER = "3 hours"


def read_landing(
    spark: SparkSession, landing_glob: str, schema: T.StructType = IMPRESSION_SCHEMA, files_per_batch: int = 1
) -> DataFrame:
    """Streaming read of landing Parquet files, oldest first, a bounded number per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", int(files_per_batch))
        .parquet(landing_glob)
    )


def run_available(writer, checkpoint: str, trigger_seconds: int | None = None):
    """Start a stream writer with its checkpoint and process what is available."""
    w = writer.option("checkpointLocation", checkpoint)
    if trigger_seconds:
        return w.trigger(processingTime=f"{int(trigger_seconds)} seconds").start()
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# Ingest: landing files into the staged table, exactly once.

REJECTED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("file_schema", T.StringType()),
])


def schema_matches(found: T.StructType, declared: T.StructType) -> bool:
    """Same column names in the same order with the same types."""
    return [(f.name, f.dataType) for f in found.fields] == [(f.name, f.dataType) for f in declared.fields]


# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def landing_files(spark: SparkSession, landing_glob: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming list of landing files (path and length only; file contents are not read)."""
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", int(files_per_batch))
        .load(landing_glob)
        .select("path", "length")
    )


def ingest_impressions(
    spark: SparkSession,
    landing_glob: str,
    staged_path: str,
    checkpoint: str,
    schema: T.StructType = IMPRESSION_SCHEMA,
    files_per_batch: int = 1,
    trigger_seconds: int | None = None,
    file_format: str = "parquet",
):
    """Append landing files to the staged table; files with other columns are rejected.

    The stream tracks file names only. Each micro-batch takes its own files
    (at most ``files_per_batch``) and checks each against the declared
    schema: a Parquet file by its footer (names and types), a header CSV
    file (plain or gzip) by its header line (names in order). Matching files
    are read with the declared types and written over the batch's own folder
    of the staged table, so a replayed batch replaces its earlier attempt.
    Rejected files are recorded under ``<staged_path>_rejected``.
    """
    rejected_path = f"{staged_path.rstrip('/')}_rejected"
    names = [f.name for f in schema.fields]

    def check(f: str) -> tuple[bool, str]:
        if file_format == "csv":
            header = csv_header(spark, f)
            return list(header) == names, ",".join(header)
        found = spark.read.parquet(f).schema
        return schema_matches(found, schema), found.simpleString()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        files = sorted(r["path"] for r in batch.collect())
        good, bad = [], []
        for f in files:
            ok, found = check(f)
            (good if ok else bad).append((f, found))
        paths = [f for f, _ in good]
        if not paths:
            rows = spark.createDataFrame([], schema)
        elif file_format == "csv":
            rows = read_csv_declared(spark, paths, schema)
        else:
            rows = spark.read.schema(schema).parquet(*paths)
        rows.write.mode("overwrite").parquet(batch_path(staged_path, str(batch_id)))
        if bad:
            rej = spark.createDataFrame([(int(batch_id), f, found) for f, found in bad], REJECTED_SCHEMA)
            rej.write.mode("overwrite").parquet(batch_path(rejected_path, str(batch_id)))

    files = landing_files(spark, landing_glob, files_per_batch)
    return run_available(files.writeStream.foreachBatch(write_batch), checkpoint, trigger_seconds)


def read_staged(spark: SparkSession, staged_path: str, schema: T.StructType = IMPRESSION_SCHEMA) -> DataFrame:
    """Rows of every committed batch of a staged table."""
    return read_batches(spark, staged_path, schema)


def read_rejected(spark: SparkSession, staged_path: str) -> DataFrame:
    return read_batches(spark, f"{staged_path.rstrip('/')}_rejected", REJECTED_SCHEMA)


# Running label counts.

LABEL_COUNTS_SCHEMA = T.StructType([T.StructField("click", T.IntegerType()), T.StructField("n", T.LongType())])


def label_counts(
    spark: SparkSession, landing_glob: str, out_path: str, checkpoint: str,
    files_per_batch: int = 1, trigger_seconds: int | None = None,
):
    """Keep counts of rows per click value (null is a group) across restarts.

    The counts are streaming aggregation state; every batch writes the full
    current table (a handful of rows) to its own batch folder.
    """
    counts = read_landing(spark, landing_glob, IMPRESSION_SCHEMA, files_per_batch).groupBy("click").agg(
        F.count(F.lit(1)).alias("n")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out_path, str(batch_id)))

    return run_available(
        counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint, trigger_seconds
    )


def read_latest_batch(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    """The newest committed batch folder of a table that rewrites its full state each batch."""
    batches = committed_batches(spark, out_path)
    if not batches:
        return spark.createDataFrame([], schema)
    latest = max(batches, key=int)
    return spark.read.schema(schema).parquet(batch_path(out_path, latest))


# First arrival per id.


def with_new_ids(stream: DataFrame, asked: Column | str = "true") -> DataFrame:
    """Add to the stream one row for each id not seen before in the ``asked`` rows: ``id``, ``is_new`` true, the rest null.

    Spark's streaming deduplication keeps the ids seen so far (the key only).
    """
    new = stream.where(asked).select("id").dropDuplicates(["id"]).withColumn("is_new", F.lit(True))
    return stream.withColumn("is_new", F.lit(False)).unionByName(new, allowMissingColumns=True)


def earliest(row: Column) -> Column:
    """Aggregate: ``row`` of the smallest ingest_ts, the rows of ``with_new_ids`` aside."""
    arrival = F.struct(F.col("ingest_ts").isNull(), F.col("ingest_ts"))
    return F.min_by(row, F.when(~F.col("is_new"), arrival))


def dedupe_first_arrival(
    spark: SparkSession, landing_glob: str, out_path: str, checkpoint: str,
    files_per_batch: int = 1, trigger_seconds: int | None = None,
):
    """Pass the first arrival of each id only; later deliveries are dropped.

    The state store knows which ids of a micro-batch are new, and one aggregation by id
    finds the earliest row of each; it spills where a batch is larger than memory.
    Passing rows go to the batch's own folder.
    """
    stream = read_landing(spark, landing_glob, IMPRESSION_SCHEMA, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("id").agg(F.bool_or("is_new").alias("is_new"), earliest(F.struct(*stream.columns)).alias("first"))
        first.where("is_new").select("first.*").write.mode("overwrite").parquet(batch_path(out_path, str(batch_id)))

    return run_available(with_new_ids(stream).writeStream.foreachBatch(write_batch), checkpoint, trigger_seconds)


def read_sink(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    """Committed rows of a stream's output: of its batch folders, or of a Parquet file sink.

    The metadata log of a file sink filters stray files.
    """
    if committed_batches(spark, out_path):
        return read_batches(spark, out_path, schema)
    return spark.read.schema(schema).parquet(out_path)


# Hourly counts with a late cutoff.

HOURLY_SCHEMA = T.StructType([
    T.StructField("event_hour", T.TimestampNTZType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("dropped", T.LongType()),
    T.StructField("seen_until", T.TimestampNTZType()),
])


def hourly_ctr_late_cutoff(
    spark: SparkSession, landing_glob: str, out_path: str, checkpoint: str,
    files_per_batch: int = 1, trigger_seconds: int | None = None,
):
    """Hourly impressions and clicks; rows arriving over 3 hours after their hour starts are dropped.

    A row is on time when ``ingest_ts <= event_hour + 3 hours`` (an hour
    closes two hours after it ends). Each id counts once, by its earliest
    on-time row: the streaming deduplication knows the ids already counted, and an
    aggregation by id picks the row; late rows count as dropped, repeats
    included. Each batch appends its per-hour increments to its own batch
    folder; ``read_hourly`` adds them up. The outcome is independent of
    batch sizes and restarts.
    """
    hour = parse_hour_stamp("hour")
    stream = read_landing(spark, landing_glob, IMPRESSION_SCHEMA, files_per_batch).select(
        "id", "ingest_ts", F.col("click"), hour.alias("event_hour")
    ).where(F.col("click").isin(0, 1) & F.col("event_hour").isNotNull())
    on_time = F.col("ingest_ts") <= F.col("event_hour") + F.expr(f"INTERVAL {LATE_AFTER}")
    stream = stream.withColumn("late", ~on_time)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Late rows are added up per hour, the others per id; rows of new ids have no value in "late".
        late = F.coalesce("late", F.lit(False))
        groups = batch.groupBy(late.alias("late"), F.when(~late, F.col("id")).alias("id"), F.when(late, F.col("event_hour")).alias("late_hour")).agg(
            F.count(F.lit(1)).alias("n"), F.bool_or("is_new").alias("is_new"), F.max("ingest_ts").alias("last"),
            earliest(F.struct("event_hour", "click", "ingest_ts")).alias("first"),
        ).where("late OR is_new")
        inc = groups.groupBy(F.when(F.col("late"), F.col("late_hour")).otherwise(F.col("first.event_hour")).alias("event_hour")).agg(
            F.count_if(~F.col("late")).alias("impressions"),
            F.coalesce(F.sum(F.when(~F.col("late"), F.col("first.click"))), F.lit(0)).cast("long").alias("clicks"),
            F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0)).cast("long").alias("dropped"),
            F.max(F.when(F.col("late"), F.col("last")).otherwise(F.col("first.ingest_ts"))).alias("seen_until"),
        )
        inc.write.mode("overwrite").parquet(batch_path(out_path, str(batch_id)))

    return run_available(with_new_ids(stream, ~F.col("late")).writeStream.foreachBatch(write_batch), checkpoint, trigger_seconds)


def read_hourly(spark: SparkSession, out_path: str, closed_only: bool = False) -> DataFrame:
    """Hourly table: hours with on-time rows, counts summed over all batches.

    With ``closed_only`` only hours already closed are returned: those whose
    cutoff (start plus 3 hours) is at or before the latest arrival processed,
    so later input can no longer change them.
    """
    inc = read_batches(spark, out_path, HOURLY_SCHEMA)
    total = inc.groupBy("event_hour").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("dropped").cast("long").alias("dropped"),
    ).where(F.col("impressions") > 0)
    if closed_only:
        seen = inc.agg(F.max("seen_until")).scalar()
        total = total.where(F.col("event_hour") + F.expr(f"INTERVAL {LATE_AFTER}") <= seen)
    return total.select(
        "event_hour", "impressions", "clicks", (F.col("clicks") / F.col("impressions")).alias("ctr"), "dropped"
    )


# Continuous scoring.

PREDICTIONS_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("click", T.DoubleType())])


def score_stream(
    spark: SparkSession, model: PipelineModel, landing_glob: str, out_path: str, checkpoint: str,
    files_per_batch: int = 1, trigger_seconds: int | None = None,
):
    """Score impressions as their files land; predictions go to a Parquet file sink."""
    stream = read_landing(spark, landing_glob, UNSCORED_SCHEMA, files_per_batch)
    scored = score_impressions(model, stream)
    return run_available(scored.writeStream.format("parquet").option("path", out_path), checkpoint, trigger_seconds)

