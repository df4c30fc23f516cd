"""Find documents that hold passages of benchmark items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.staging import staged
from clickwise.session import table_path

WINDOW = 13  # words
SHARE = 20  # contaminated from one word in so many

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case; null has none."""
    plain = F.length(text) == F.octet_length(text)  # for ASCII, lower() does the same and is faster
    folded = F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), BETWEEN_WORDS), "")


def _run(expected: Column, actual: Column) -> Column:
    """How many leading words of ``expected`` stand in ``actual`` too."""
    equal = F.zip_with(expected, actual, lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(equal, F.lit(False)).cast("int")
    return F.when(differs > 0, F.least(differs - 1, F.size(expected))).otherwise(F.size(expected))


def item_anchors(items: DataFrame, frequencies: DataFrame, window: int = WINDOW) -> DataFrame:
    """The one word by which each window of an item is looked for: its rarest, the first of equals.

    A text holds a whole window only if it holds that word, so one prefix token is
    enough. Neighbouring windows mostly share it. One row per item and anchor:
    the word, the item's words ``before`` it (backwards) and ``after`` it as far
    as windows with this anchor reach, and the words that make a window, ``needed``.
    """
    numbered = items.select("item_id", "item_words", F.posexplode("item_words").alias("position", "word"))
    counted = numbered.join(frequencies, "word", "left").select(
        "item_id", "item_words", "position", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "position", "word").alias("rarity")
    )
    ahead = Window.partitionBy("item_id", "item_words").orderBy("position").rowsBetween(0, window - 1)
    needed = F.least(F.size("item_words"), F.lit(window))
    starts = counted.withColumn("rarest", F.min("rarity").over(ahead)).where(F.col("position") + needed <= F.size("item_words"))
    anchors = starts.groupBy("item_id", "item_words", "rarest").agg(
        F.min("position").alias("first"), (F.max("position") + F.first(needed)).alias("end")
    )
    at = F.col("rarest.position")
    return anchors.select(
        F.col("rarest.word").alias("word"),
        "item_id",
        F.reverse(F.slice("item_words", F.col("first") + 1, at - F.col("first"))).alias("before"),
        F.slice("item_words", at + 2, F.col("end") - at - 1).alias("after"),
        needed.alias("needed"),
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Mark the words of every whole document that stand in a passage of a benchmark item.

    A passage is ``window`` successive words of an item, or all words of a shorter
    one. One row per document: ``n_words``; ``n_hit``, its words in any such
    passage; ``item_ids``, the items found, in order as text; and ``contaminated``,
    at one hit word in 20 or more. Null and empty texts have no words and hit
    nothing; repeated items count once; extra columns are ignored; ``doc_id`` must
    be unique.

    Item words are ordered by how rare they are in the documents, so few places
    in the documents need a closer look.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0).distinct()
    items = staged(items, "benchmark-items")
    wanted = staged(items.select(F.explode("item_words").alias("word")).distinct(), "benchmark-words")
    tokens = documents.select(F.explode(words(F.col("text"))).alias("word"))
    frequencies = tokens.join(wanted, "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    anchors = staged(item_anchors(items, frequencies, window), "benchmark-anchors")

    places = documents.select("doc_id", F.posexplode(words(F.col("text"))).alias("at", "word")).join(anchors, "word")
    places = places.groupBy("doc_id").agg(F.collect_list(F.struct("at", "item_id", "before", "after", "needed")).alias("places"))
    found = documents.select("doc_id", "text").join(places, "doc_id", "left").select("doc_id", "places", words(F.col("text")).alias("words"))

    def passage(place: Column) -> Column:
        start = F.greatest(place["at"] - F.size(place["before"]), F.lit(0))
        left = _run(place["before"], F.reverse(F.slice("words", start + 1, place["at"] - start)))
        right = _run(place["after"], F.slice("words", place["at"] + 2, F.size(place["after"])))
        whole = left + right + 1 >= place["needed"]
        covered = F.sequence(place["at"] - left, place["at"] + right)
        return F.when(whole, F.struct(place["item_id"].cast("string").alias("item_id"), covered.alias("covered")))

    passages = F.filter(F.transform("places", passage), lambda p: p.isNotNull())
    found = found.select("doc_id", F.size("words").cast("long").alias("n_words"), passages.alias("passages"))
    counted = found.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size(F.array_distinct(F.flatten("passages.covered"))), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct("passages.item_id")), F.array().cast("array<string>")).alias("item_ids"),
    )
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words")))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    documents, benchmark = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "benchmark"))
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
