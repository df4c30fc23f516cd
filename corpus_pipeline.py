"""Prepare a corpus of documents for training: filter, deduplicate, decontaminate and pack it.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.boilerplate import remove_boilerplate
from clickwise.llm.contamination import find_contamination
from clickwise.llm.near_copies import group_near_copies
from clickwise.llm.packing import pack_documents
from clickwise.llm.quality import judge_quality
from clickwise.llm.staging import staged
from clickwise.llm.tokens import tokenizer_file
from clickwise.session import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and are not unusual."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return _only(docs, judge_quality(docs, labels).where("kept"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sites share; documents of nothing else go."""
    shorter = remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
    return shorter.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return _only(docs, group_near_copies(docs).where("doc_id = class_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold much of a benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    # Written first: a filter pushed into the search would repeat the search for every condition.
    return _only(docs, staged(find_contamination(docs, benchmark), "contamination").where("not contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training windows."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", remove_shared_lines),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
