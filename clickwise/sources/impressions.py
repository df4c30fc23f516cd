"""Reading and staging impression files.

Raw impressions arrive as header CSV, often gzip-compressed. Gzip is not
splittable, so each file is one scan task; the codec is picked from the file
extension and files are never unpacked first. Staging writes them once as
Parquet with the declared schema, after which every job reads columnar files
with filter pushdown and column pruning.

Ids are up to 20-digit unsigned numbers and tokens can look like numbers
(``01234567``, ``1e345678``), so the declared schema keeps them text; type
inference is offered only to reproduce how an untyped reader sees the files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.operators.prepare import MissingColumnsError, require_columns
from clickwise.sources.csv_format import READ_OPTIONS, WRITE_OPTIONS
from clickwise.spec import IMPRESSION_SCHEMA, REQUIRED_COLS, UNSCORED_SCHEMA


def read_impressions(spark: SparkSession, path: str, schema: T.StructType = IMPRESSION_SCHEMA) -> DataFrame:
    """Parquet impressions read with the declared schema; required columns checked."""
    require_columns(spark.read.parquet(path), table=path)  # the declared schema would show absent columns as nulls
    return spark.read.schema(schema).parquet(path)


def read_unscored(spark: SparkSession, path: str) -> DataFrame:
    """Parquet impressions to score, read with the declared schema."""
    return read_impressions(spark, path, UNSCORED_SCHEMA)


def csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names of one CSV file, plain or compressed; an empty file has none."""
    return tuple(spark.read.options(**READ_OPTIONS).csv(path).columns)


def read_csv_declared(
    spark: SparkSession, path, schema: T.StructType = IMPRESSION_SCHEMA, line_breaks: bool = True
) -> DataFrame:
    """Header CSV (plain or compressed) read with a declared schema, columns matched by name.

    ``path`` is one path or glob, or a list of them; files may order their
    columns differently. A file that lacks the label or a column that the model
    needs is an error; other absent columns are null, and unknown ones are left
    out. Empty fields become null, and so do values that do not fit their declared
    type. Values may hold line breaks; ``line_breaks=False`` rules them out and
    lets several tasks share one uncompressed file.
    """
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda f: csv_header(spark, f), files))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        if header:  # an empty file has none
            by_header.setdefault(header, []).append(file)
    needed = [c for c in ("click", *REQUIRED_COLS) if c in schema.names]
    missing = [c for c in needed if any(c not in header for header in by_header)]
    if missing:
        raise MissingColumnsError(str(path), missing)

    def read(header: tuple[str, ...], group: list[str]) -> DataFrame:
        found = T.StructType([schema[c] if c in schema.names else T.StructField(c, T.StringType()) for c in header])
        rows = spark.read.options(**READ_OPTIONS, multiLine=line_breaks).schema(found).csv(group)
        return rows.select(*(F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in schema))

    parts = [read(header, group) for header, group in by_header.items()]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def read_csv_strings(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Header CSV with every column as text, exactly as written."""
    return spark.read.options(**READ_OPTIONS, multiLine=line_breaks).csv(path)


def read_csv_inferred(
    spark: SparkSession, path: str, sampling_ratio: float = 1.0, line_breaks: bool = True
) -> DataFrame:
    """Header CSV with types inferred by the reader.

    Inference takes an extra pass over the files (or over ``sampling_ratio``
    of their rows) and can turn id-like text into numbers (leading zeros
    lost, 20-digit ids widened to decimals); it exists to reproduce an
    untyped reader, not for production staging.
    """
    reader = spark.read.options(**READ_OPTIONS, multiLine=line_breaks)
    return reader.options(inferSchema=True, samplingRatio=float(sampling_ratio)).csv(path)


def write_impressions_csv(df: DataFrame, path: str, compression: str | None = "gzip") -> None:
    """Write impressions as header CSV files (nulls as empty fields, white space kept)."""
    w = df.write.mode("overwrite").options(**WRITE_OPTIONS)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def stage_impressions(
    spark: SparkSession,
    source: str,
    staged_path: str,
    schema: T.StructType = IMPRESSION_SCHEMA,
    partitions: int | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Stage header CSV files (gzip or plain) into Parquet, overwriting the folder.

    ``partitions`` spreads the rows of few large unsplittable files over
    more write tasks (one shuffle); by default each file stays one task. Without
    ``line_breaks`` inside values, large uncompressed files are read by many tasks.
    Returns the staged table as read back from the Parquet folder.
    """
    raw = read_csv_declared(spark, source, schema, line_breaks)
    if partitions:
        raw = raw.repartition(int(partitions))
    raw.write.mode("overwrite").parquet(staged_path)
    return spark.read.schema(schema).parquet(staged_path)
