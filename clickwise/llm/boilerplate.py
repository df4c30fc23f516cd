"""Remove lines that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.staging import staged
from clickwise.session import table_path

MIN_SITES = 3
MIN_WORDS = 5  # shorter lines repeat by chance
PASSAGE_WORDS = 50  # lines of so many words repeat only by copying, on whatever sites they stand
SKETCH_BITS = 12
MARGIN = 0.1  # estimates this close to the threshold are settled by an exact count; the error is about 0.02


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _has_words(line: Column, n: int) -> Column:
    return line.rlike(r"^\S++(?:\s++\S++){%d}" % (n - 1))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines that stand on ``min_sites`` sites or more, and passages of two documents or more, with the document that keeps them.

    ``lines`` has key, site, doc_id and whether the line is a passage. One sketch of
    sites per line is built where the rows are and then merged, so a line that every
    document holds moves as a few sketches. Lines whose estimate is close to the
    threshold are counted exactly. A passage's lowest and highest document tell
    whether it repeats.
    """
    repeats = F.coalesce(F.first("passage") & (F.min("doc_id") < F.max("doc_id")), F.lit(False))
    spread = staged(
        lines.groupBy("key").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("doc_id").alias("keeper"), repeats.alias("repeats")
        ).where(F.col("repeats") | (F.col("sites") >= min_sites * (1 - MARGIN) - 1)),
        "line-spread",
    )
    close = ~F.col("repeats") & (F.col("sites") <= min_sites * (1 + MARGIN) + 1)
    exact = lines.join(spread.where(close).select("key", "keeper"), "key").groupBy("key", "keeper", "site").count()
    exact = exact.groupBy("key", "keeper").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites)
    return spread.where(~close).select("key", "keeper").unionByName(exact.select("key", "keeper"))


def remove_boilerplate(
    documents: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS, site_column: str = "source", passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Remove lines that ``min_sites`` sites or more share from all documents but the first that has them.

    Lines of ``passage_words`` words or more go as soon as two documents have them,
    be it on one site. Lines are compared without white space at their ends; those of
    fewer than ``min_words`` words always stay. Returns all columns of ``documents`` with the
    shortened ``text``, and ``removed_lines``, their number. A null text stays null;
    a null site counts as one site; the document with the lowest ``doc_id``, which
    must be unique, keeps its copy of a line, so no content is lost.
    """
    every = documents.select(
        "doc_id", F.coalesce(F.xxhash64(site_column), F.lit(0)).alias("site"), F.posexplode(_lines(F.col("text"))).alias("at", "line")
    ).withColumn("line", F.regexp_replace("line", r"^[ \t\r]+|[ \t\r]+$", ""))
    counted = every.where(_has_words(F.col("line"), min_words))
    passage = _has_words(F.col("line"), passage_words).alias("passage")
    lines = staged(counted.select("doc_id", "site", "at", F.xxhash64("line").alias("key"), passage), "lines")
    shared = staged(shared_lines(lines, min_sites), "shared-lines")
    removed = lines.join(shared, "key").where(F.col("doc_id") != F.col("keeper"))
    removed = removed.groupBy(F.col("doc_id").alias("__doc")).agg(F.sort_array(F.collect_set("at")).alias("__removed"))
    joined = documents.join(removed, documents["doc_id"] == removed["__doc"], "left")
    # What stays are the stretches between removed lines, so a long list is gone through once.
    parts = _lines(documents["text"])
    first = F.concat(F.array(F.lit(0)), F.transform("__removed", lambda at: at + 1))
    last = F.concat("__removed", F.array(F.size(parts)))
    kept = F.flatten(F.transform(F.arrays_zip(first.alias("first"), last.alias("last")), lambda s: F.slice("__lines", s["first"] + 1, s["last"] - s["first"])))
    joined = joined.withColumn("__lines", F.when(F.col("__removed").isNotNull(), parts))
    text = F.when(F.col("__removed").isNull(), documents["text"]).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias("text") if c == "text" else documents[c] for c in documents.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce(F.size("__removed"), F.lit(0)).cast("long").alias("removed_lines"))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that other sites share and the passages that other documents have."""
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    return remove_boilerplate(documents).select("doc_id", "text", "removed_lines")
