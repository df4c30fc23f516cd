"""Find the phrases of each language whose words stand together far more often than apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.arrays import LOWER, runs, slices, span_hashes, text_bytes, window_hashes
from clickwise.llm.staging import staged
from clickwise.session import table_path

LONGEST = 3  # words
LEAST = 10  # occurrences of a phrase
ABSORBED = 50  # percent of a phrase's occurrences that lie in one longer phrase
TOP = 2000  # phrases of each language
TILE = 256  # word ranks on each side of a tile
DENSE = TILE * TILE // 8  # pairs from which a tile is counted cell by cell
FILTER_BITS = 27  # 16 MB; known phrases are marked here, whatever their number
NO_LANGUAGE = "und"

_BYTES = np.arange(256)
_BREAK = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_WORD = ~_BREAK & (_BYTES != 32) & (_BYTES != 9)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct key and how often it occurs; keys in a small range are counted directly."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    if keys.max() < 8 * len(keys):
        counts = np.bincount(keys)
        place = np.zeros(len(counts), np.int64)
        place[keys] = np.arange(len(keys))
        return place[counts > 0], counts[counts > 0]
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return order[first], np.diff(first, append=len(keys))


def ranked(keys: np.ndarray) -> np.ndarray:
    """Each key's rank by frequency, from 0."""
    if len(keys) and keys.max() >= 8 * len(keys):
        keys = np.unique(keys, return_inverse=True)[1]
    counts = np.bincount(keys)
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(-counts)] = np.arange(len(counts))
    return ranks[keys]


def tile_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct pair of ranks stands in the arrays (one place each), and how often it does.

    The ranks span a square that is cut into tiles. Frequent words have low ranks, so
    few tiles hold most pairs: those are counted directly, one cell per pair. What
    stands in other tiles is sorted and counted as runs.
    """
    width = int(right.max(initial=0)) + 1
    tile = left // TILE * (width // TILE + 1) + right // TILE
    at, sizes = distinct(tile)
    rest = np.arange(len(left))
    found = []
    for dense in tile[at[sizes >= DENSE]]:
        inside = tile[rest] == dense
        own, rest = rest[inside], rest[~inside]
        place, counts = distinct(left[own] % TILE * TILE + right[own] % TILE)
        found.append((own[place], counts))
    place, counts = distinct(left[rest] * width + right[rest])
    found.append((rest[place], counts))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _marks(known: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Whether the filter marks the phrase of ``size`` words that begins at each word."""
    places = (window_hashes(hashes, size) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    marked = np.zeros(len(hashes), bool)
    marked[: len(places)] = known[places >> 3] >> (places & 7).astype(np.uint8) & 1
    return marked


def slice_phrases(texts: pa.Array, langs: pa.Array, size: int, known: np.ndarray, named: bool) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases in some texts whose shorter parts the filter ``known`` marks.

    At each length, the phrases that are marked get ranks of their own and meet the
    next word in tiles. Unless ``named``, only phrases of ``size`` words are counted,
    by hash. With names come language and words, for all lengths up to ``size``, and
    all words of a language under the empty phrase.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    is_word = _WORD[data]
    starts, ends = runs(is_word, offsets)
    if not len(starts):
        return
    text_of = np.searchsorted(offsets, starts, "right") - 1
    piece = np.cumsum(_BREAK[data], dtype=np.int32)[starts] + text_of
    letters, cuts = data[is_word], np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(letters)]).dictionary_encode()
    codes, names = words.indices.to_numpy(), words.dictionary
    own, own_cuts = text_bytes(names)
    hashes = span_hashes(own, own_cuts[:-1], own_cuts[1:])[codes]
    spoken = pc.fill_null(langs.cast(pa.string()), NO_LANGUAGE).dictionary_encode()
    lang = spoken.indices.to_numpy()[text_of]
    del data, is_word, starts, ends, text_of, words

    def batch(first: np.ndarray, counts: np.ndarray, length: int) -> pa.RecordBatch:
        counts = pa.array(counts.astype(np.int64))
        if not named:
            return pa.RecordBatch.from_arrays([pa.array(window_hashes(hashes, length)[first].view(np.int64)), counts], ["hash", "n"])
        parts = [names.take(pa.array(codes[first + i])) for i in range(length)]
        phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if length else pa.repeat("", len(first))
        columns = [spoken.dictionary.take(pa.array(lang[first])), phrase.cast(pa.string()), pa.array(np.full(len(first), length, np.int32)), counts]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

    if named:
        yield batch(*distinct(lang), 0)
    keys = codes.astype(np.int64) * len(spoken.dictionary) + lang
    at = np.arange(len(keys))  # words that begin a phrase that is still looked at
    if size > 1:
        at = at[_marks(known, hashes, 1)]
    if size == 1 or named:
        first, counts = distinct(keys[at])
        yield batch(at[first], counts, 1)
    ids = np.full(len(keys), -1)
    ids[at] = ranked(keys[at])
    left = ids.copy()  # the rank of the phrase that begins at each word, -1 if it is not marked
    for length in range(2, size + 1):
        at = at[at + length <= len(ids)]
        at = at[(left[at + 1] >= 0) & (ids[at + length - 1] >= 0) & (piece[at] == piece[at + length - 1])]
        if length < size:
            at = at[_marks(known, hashes, length)[at]]
        if length == size or named:
            first, counts = tile_counts(left[at], ids[at + length - 1])
            yield batch(at[first], counts, length)
        pairs = left[at] * (int(ids.max()) + 1) + ids[at + length - 1]
        left = np.full(len(ids), -1)
        left[at] = ranked(pairs)


def _counted(documents: DataFrame, size: int, known: np.ndarray, named: bool) -> DataFrame:
    """Phrases, or their hashes, that occur often enough, with their counts over all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield from slice_phrases(batch.column("text"), batch.column("lang"), size, shared.value, named)

    keys = "lang string, phrase string, size int" if named else "hash long"
    found = documents.select("lang", "text").mapInArrow(count, f"{keys}, n long")
    often = F.sum("n") >= LEAST
    if named:
        found = found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"), (often | (F.col("size") == 0)).alias("often"))
    else:
        found = found.groupBy("hash").agg(F.sum("n").alias("n"), often.alias("often"))
    return staged(found.where("often").drop("often"), f"phrases-of-{size}")


def _mark(known: np.ndarray, frequent: DataFrame) -> None:
    """Mark the places of hashes in a filter."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    bits = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    for row in bits.collect():  # at most 4096 rows of 4 KB
        part = np.frombuffer(row["bits"], np.uint8)
        at = (row["part"] - 1) * len(part)
        known[at : at + len(part)] |= part


def count_phrases(documents: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and ``n`` of all phrases of up to three words with ten occurrences.

    The empty phrase of a language counts its words. Most phrases are rare, so hashes
    are counted first, length by length, and the frequent ones marked in a filter of
    fixed size. Words are moved only for phrases whose parts it marks; what it lets
    through by mistake is counted and dropped.
    """
    known = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for size in range(1, LONGEST):
        _mark(known, _counted(documents, size, known, named=False))
    return _counted(documents, LONGEST, known, named=True)


def _quotient(a: str, left: str, right: str):
    """floor(1000000 * a * a / (left * right)) in decimals of 38 digits."""
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    return F.call_function("div", exact(a) * exact(a) * F.lit(1000000).cast("decimal(7,0)"), exact(left) * exact(right))


def mine_collocations(documents: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words of each language by how much they hold together.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at
    spaces and tabs, A-Z in lower case. A phrase that occurs ``a`` times, its parts
    ``l`` and ``r`` times, scores a * a / (l * r) in millionths; of a longer phrase's cuts
    the lowest counts. Phrases go if half of their occurrences lie in one longer
    phrase. ``n`` counts the language's words. A null language is "und"; null
    and empty texts have no words; repeated documents count each time; an empty
    table gives no rows; other columns are ignored.
    """
    counts = count_phrases(documents)
    parts = counts.where("size > 0").select("lang", "phrase", "n")
    longer = counts.where("size > 1").withColumnRenamed("n", "a")

    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({
        "first": F.call_function("substring_index", "phrase", F.lit(" "), "k"),
        "rest": F.call_function("substring_index", "phrase", F.lit(" "), F.col("k") - F.col("size")),
    })
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(_quotient("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.array(*(F.call_function("substring_index", "phrase", F.lit(" "), F.lit(k)) for k in (2, -2)))
    around = longer.where("size = 3").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("most"))
    around = around.groupBy("lang", "phrase").agg(F.max("most").alias("most"))
    alone = scored.join(around, ["lang", "phrase"], "left").where(F.col("most").isNull() | (100 * F.col("most") < ABSORBED * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_by_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language that hold together most."""
    return mine_collocations(spark.read.parquet(table_path(sf_dir, "documents")))
