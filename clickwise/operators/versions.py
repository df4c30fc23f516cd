"""An impressions table that grows by batches and can be read as it stood after any of them.

Every merge writes the rows of its batch and nothing else. A key's current row is
found when the table is read: the latest delivery among the batches up to then. A
compaction rewrites small batches into one folder and notes for each row which
batches it came with, so every past state stays readable.

Layout: ``log/batch=<number>`` holds one merge each, with its name in ``names``, and
``compact/batch=<number>`` the rows of all merges up to that number. Folders count
once their writer has finished, so a stop in between leaves the table as it was
and the same call carries on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.functions import parse_hour_stamp
from clickwise.operators.dedupe import latest_per_key
from clickwise.sources.runlog import batch_path, committed_batches

MERGE = "merge_number"
_NAMES = T.StructType([T.StructField("number", T.IntegerType()), T.StructField("name", T.StringType())])


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(b) for b in committed_batches(spark, folder))


def merged_batches(spark: SparkSession, path: str) -> dict[str, int]:
    """Names of the merged batches with their numbers, in the order they were merged."""
    numbers = _numbers(spark, f"{path}/names")
    if not numbers:
        return {}
    names = spark.read.schema(_NAMES).parquet(*(batch_path(f"{path}/names", str(n)) for n in numbers))
    return {r["name"]: r["number"] for r in names.orderBy("number").collect()}


def merge(path: str, batch: DataFrame, name: str, key: str = "id", ts: str = "ingest_ts") -> bool:
    """Merge a batch under its name; False if one of this name was merged before.

    Only the batch is read and written: its latest row per key.
    """
    spark = batch.sparkSession
    done = merged_batches(spark, path)
    if name in done:
        return False
    number = len(done)
    latest_per_key(batch, key, ts).write.mode("overwrite").parquet(batch_path(f"{path}/log", str(number)))
    record = spark.createDataFrame([(number, name)], _NAMES)
    record.coalesce(1).write.mode("overwrite").parquet(batch_path(f"{path}/names", str(number)))  # from here on it counts
    return True


def read_deliveries(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every merged row with ``merge_number``, the merge it came with."""
    merged = len(merged_batches(spark, path))
    compacted = _numbers(spark, f"{path}/compact")
    start = compacted[-1] + 1 if compacted else 0
    parts = []
    if compacted:
        numbered = T.StructType([*schema.fields, T.StructField(MERGE, T.IntegerType())])
        parts.append(spark.read.schema(numbered).parquet(batch_path(f"{path}/compact", str(compacted[-1]))))
    if start < merged:
        folders = [batch_path(f"{path}/log", str(n)) for n in range(start, merged)]
        rows = spark.read.schema(schema).parquet(*folders)
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/log/batch=([0-9]+)/[^/]*$", 1).cast("int")
        parts.append(rows.select(*schema.names, number.alias(MERGE)))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema).withColumn(MERGE, F.lit(0))


def read_state(
    spark: SparkSession, path: str, schema: T.StructType, after: str | None = None, key: str = "id", ts: str = "ingest_ts"
) -> DataFrame:
    """The table as it stands, or as it stood after the batch named ``after``."""
    rows = read_deliveries(spark, path, schema)
    if after is not None:
        rows = rows.where(F.col(MERGE) <= merged_batches(spark, path)[after])
    return latest_per_key(rows, key, ts, tiebreak=[F.col(MERGE).asc()]).drop(MERGE)


def compact(spark: SparkSession, path: str, schema: T.StructType, key: str = "id") -> None:
    """Bring all merges so far together in one folder, rows of a key side by side; no state changes."""
    merged = len(merged_batches(spark, path))
    if not merged or merged - 1 in _numbers(spark, f"{path}/compact"):
        return
    read_deliveries(spark, path, schema).repartition(key).write.mode("overwrite").parquet(batch_path(f"{path}/compact", str(merged - 1)))


def restated_ctr(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Click rate per event date in the state after every merge: ``merge_number``, event_date, impressions, clicks, ctr.

    States are not rebuilt. A delivery that becomes current adds itself to its date from
    that merge on and takes its predecessor out of the predecessor's date; these
    changes are few per merge and date, and their running sums are the states.
    """
    rows = read_deliveries(spark, path, schema)
    dated = rows.select("id", "ingest_ts", MERGE, "click", F.to_date(parse_hour_stamp("hour")).alias("event_date"))
    so_far = Window.partitionBy("id").orderBy(MERGE).rowsBetween(Window.unboundedPreceding, -1)
    newer = dated.withColumn("_best", F.max("ingest_ts").over(so_far)).where("_best IS NULL OR ingest_ts > _best")
    before = Window.partitionBy("id").orderBy(MERGE)
    newer = newer.withColumns({"_click": F.lag("click").over(before), "_date": F.lag("event_date").over(before)})
    change = lambda n, click, date: F.struct(F.lit(n).alias("n"), click.alias("click"), date.alias("event_date"))
    changes = newer.select(MERGE, F.inline(F.array(
        change(1, F.col("click"), F.col("event_date")),
        change(-1, F.col("_click"), F.col("_date")),
    ))).where("click IN (0, 1) AND event_date IS NOT NULL")
    daily = changes.groupBy("event_date", MERGE).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("click")).alias("clicked"))
    last = F.lit(len(merged_batches(spark, path)) - 1)
    since = daily.groupBy("event_date").agg(F.min(MERGE).alias("first"))
    every = since.select("event_date", F.explode(F.sequence("first", last)).alias(MERGE))
    filled = every.join(daily, ["event_date", MERGE], "left")
    run = Window.partitionBy("event_date").orderBy(MERGE)
    total = lambda c: F.coalesce(F.sum(c).over(run), F.lit(0)).cast("long")
    states = filled.select(MERGE, "event_date", total("n").alias("impressions"), total("clicked").alias("clicks"))
    return states.where("impressions > 0").withColumn("ctr", F.col("clicks") / F.col("impressions"))
