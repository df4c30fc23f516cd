"""Group documents that are copies or near copies of one another."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.arrays import LOWER, SPACE, mixed, runs, slices, span_hashes, text_bytes, window_hashes
from clickwise.llm.staging import staged
from clickwise.session import table_path

SHINGLE = 5  # words
SIMILARITY = 0.8
SKETCHES = 16  # a pair at the threshold agrees in none of them about once in ten million
BROADCAST_IDS = 1_000_000  # ids sent to every executor instead of moving texts; more meet in a shuffle
MINIMA = 2  # shingles in each sketch, in the order of the text
PARITY_WORDS = 16  # of 64 bits each
BLOCK = 1000  # members of a bucket that one group of rows compares with the others

_SEEDS = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def labelled_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of five words with their occurrence number, and the bounds of each text's.

    Words are runs of characters other than ASCII white space, A-Z in lower case.
    A shorter text with a word is one shingle. Equal shingles of a text differ by
    their number, so each stands once.
    """
    data, at = text_bytes(texts)
    data = LOWER[data]
    starts, ends = runs(~SPACE[data], at)
    words, word_bounds = span_hashes(data, starts, ends), np.searchsorted(starts, at)
    n_words = np.diff(word_bounds)
    padded = np.concatenate([words, np.zeros(SHINGLE - 1, np.uint64)])
    windows = window_hashes(padded, SHINGLE)
    counts = np.where(n_words > 0, np.maximum(n_words - SHINGLE + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    text_of = np.repeat(np.arange(len(counts)), counts)
    shingles = windows[word_bounds[:-1][text_of] + np.arange(bounds[-1]) - bounds[text_of]]
    for i in np.flatnonzero((n_words > 0) & (n_words < SHINGLE)):
        own = np.zeros(SHINGLE, np.uint64)
        own[: n_words[i]] = words[word_bounds[i] : word_bounds[i + 1]]
        shingles[bounds[i]] = window_hashes(own, SHINGLE)[0]
    keys = mixed(shingles + text_of.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    order = np.argsort(keys, kind="stable")
    first = np.ones(len(keys), bool)
    first[1:] = keys[order][1:] != keys[order][:-1]
    place = np.arange(len(keys))
    number = np.zeros(len(keys), np.uint64)
    number[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return mixed(shingles + number * np.uint64(0x8CB92BA72F3D8DD7)), bounds


def order_sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Order MinHash of each text with a shingle: per sketch, its least shingles, hashed in text order."""
    begin, sizes = bounds[:-1], np.diff(bounds)
    place = np.arange(len(shingles))
    keys = np.zeros((len(sizes), SKETCHES), np.uint64)
    for i, seed in enumerate(_SEEDS):
        values = (shingles ^ (seed >> np.uint64(7))) * seed
        found = []
        for _ in range(MINIMA):
            least = np.minimum.reduceat(values, begin)
            at = np.minimum.reduceat(np.where(values == np.repeat(least, sizes), place, len(place)), begin)
            found.append(np.where(sizes > len(found), at, at if not found else found[0]))
            values[at] = np.iinfo(np.uint64).max
        total = np.full(len(sizes), i + 1, np.uint64)
        for at in np.sort(found, axis=0):
            total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + shingles[at])
        keys[:, i] = total
    return keys


def parities(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits of each text: whether an odd number of its shingles falls on the bit.

    Shingles that two texts share cancel out, so their bits differ in at most as
    many places as their shingles do.
    """
    bits = np.zeros((len(bounds) - 1) * PARITY_WORDS, np.uint64)
    word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * PARITY_WORDS + (shingles >> np.uint64(60)).astype(np.int64)
    np.bitwise_xor.at(bits, word, np.uint64(1) << (shingles >> np.uint64(54) & np.uint64(63)))
    return bits


def _sketched(documents: DataFrame) -> DataFrame:
    """Sketch keys and parities of each document and a fingerprint that only exact copies share."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, bounds = labelled_shingles(batch.column("text"))
            some = np.diff(bounds) > 0
            offsets = np.concatenate([[0], np.cumsum(some)]).astype(np.int32) * SKETCHES
            keys = order_sketches(shingles, np.append(bounds[:-1][some], bounds[-1])) if some.any() else np.zeros(0, np.uint64)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.reshape(-1).view(np.int64)))
            places = pa.array(np.arange(len(bounds)) * PARITY_WORDS, pa.int32())
            bits = pa.ListArray.from_arrays(places, pa.array(parities(shingles, bounds).view(np.int64)))
            columns = [batch.column("doc_id"), batch.column("copy"), lists, pa.array(np.diff(bounds)), bits]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "keys", "shingles", "bits"])

    text = F.coalesce("text", F.lit(""))
    chosen = documents.select(F.col("doc_id").cast("long"), F.md5(text).alias("copy"), text.alias("text"))
    return chosen.mapInArrow(sketch, "doc_id long, copy string, keys array<long>, shingles long, bits array<long>")


def bucket_reach(sketches: DataFrame) -> DataFrame:
    """Documents that share a bucket, with the number of members over all their buckets."""
    keys = sketches.select("doc_id", F.explode("keys").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return keys.join(sizes, "key").groupBy("doc_id").agg(F.sum("size").alias("reach"))


def candidate_pairs(sketches: DataFrame, reach: DataFrame) -> DataFrame:
    """Pairs to compare first: each document with four leaders of every bucket it is in.

    ``sketches`` has doc_id, keys and shingles, their number. The first leader has
    the widest ``reach``, see :func:`bucket_reach`: the original
    whose copies changed in different places shares more buckets with them than they
    do with each other. One more is first in a random order of all documents, so the
    buckets of a large group mostly agree on both; two come first and last in an
    order of the bucket's own, so that members meet many others across buckets.
    Aggregation finds them: a bucket of any size gives at most four pairs per member.
    ``shared`` counts how often a pair met. Texts whose numbers of shingles differ too
    much for the threshold are no pair.
    """
    members = sketches.join(reach, "doc_id").select("doc_id", "shingles", "reach", F.explode("keys").alias("key"))
    order = lambda *by: F.struct(*by, "doc_id", "shingles")
    every, own = F.xxhash64("doc_id"), F.xxhash64("key", "doc_id")
    ends = [F.max(order("reach", every)), F.min(order(every)), F.min(order(own)), F.max(order(own))]
    leaders = F.array(*[F.struct(end["doc_id"].alias("doc_id"), end["shingles"].alias("shingles")) for end in ends])
    buckets = members.groupBy("key").agg(leaders.alias("leaders"), F.count("*").alias("size")).where("size > 1")
    met = members.join(buckets, "key").select("doc_id", "shingles", F.explode("leaders").alias("other"))
    least, most = (f("shingles", "other.shingles") for f in (F.least, F.greatest))
    met = met.where((F.col("doc_id") != F.col("other.doc_id")) & (least >= SIMILARITY * most)).select("doc_id", F.col("other.doc_id").alias("leader"))
    return met.groupBy("doc_id", "leader").agg(F.count("*").alias("shared"))


def remaining_pairs(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs of a bucket that are in different classes and may be close enough.

    ``sketches`` has doc_id, keys, shingles and bits; ``classes`` the class of each
    linked document. Two texts at the threshold differ in at most a ninth of their
    shingles together, and their parities in no more places, so no such pair is lost.
    Every pair between classes has a member outside the bucket's largest class; only
    these members are compared with all, in blocks, so a large class costs no pairs
    of its own and a large bucket is spread over many tasks.
    """
    classed = sketches.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    classed = staged(classed.select("doc_id", "class_id", "shingles", "bits", "keys"), "classed")
    keys = classed.select("class_id", F.explode("keys").alias("key"))
    sizes = keys.groupBy("key", "class_id").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("key").agg(
        F.max_by("class_id", F.struct("size", "class_id")).alias("main"), F.sum("size").alias("members"), F.max("size").alias("most")
    ).where("members > 2 and members > most")  # leaders have met all of a pair
    mixed = staged(mixed.select("key", "main", F.ceil((F.col("members") - F.col("most")) / BLOCK).cast("int").alias("blocks")), "mixed-buckets")
    bits = [F.col("bits")[i].alias(f"b{i}") for i in range(PARITY_WORDS)]
    members = classed.select("doc_id", "class_id", "shingles", *bits, F.explode("keys").alias("key")).join(mixed, "key")
    every = members.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("a")
    others = members.where("class_id != main").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).alias("b")
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    once = (a("class_id") == a("main")) | (a("doc_id") < b("doc_id"))
    sized = F.least(a("shingles"), b("shingles")) >= SIMILARITY * F.greatest(a("shingles"), b("shingles"))
    apart = sum((F.bit_count(a(f"b{i}").bitwiseXOR(b(f"b{i}"))) for i in range(1, PARITY_WORDS)), F.bit_count(a("b0").bitwiseXOR(b("b0"))))
    close = apart <= (1 - SIMILARITY) / (1 + SIMILARITY) * (a("shingles") + b("shingles")) + 1e-6
    met = every.join(others, (a("key") == b("key")) & (a("block") == b("block")) & (a("class_id") != b("class_id")) & once & sized & close)
    return met.select(F.least(a("doc_id"), b("doc_id")).alias("doc_id"), F.greatest(a("doc_id"), b("doc_id")).alias("leader")).distinct()


def aligned_share(a: np.ndarray, b: np.ndarray) -> float:
    """Share of shingles that two texts have in common, in the same order.

    Each shingle of ``a`` can stand at one place of ``b``. Within the band of shifts
    that the threshold allows, the longest chain of such places is the alignment.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    union = len(a) + len(b)
    band = (1 - SIMILARITY) * max(len(a), len(b))
    near = np.abs(i - j) <= band
    if near.sum() < SIMILARITY * (union - near.sum()):
        return 0.0  # even all of them in order are too few
    places = j[near][np.argsort(i[near])]
    chain = len(places)
    if chain and (np.diff(places) < 0).any():
        ends: list[int] = []
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        chain = len(ends)
    return chain / max(union - chain, 1)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts align well enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            (a, at), (b, to) = (labelled_shingles(batch.column(c)) for c in ("text", "leader_text"))
            close = [
                aligned_share(a[at[i] : at[i + 1]], b[to[i] : to[i + 1]]) >= SIMILARITY for i in range(batch.num_rows)
            ]
            yield batch.select(["doc_id", "leader"]).filter(pa.array(close, pa.bool_()))

    other = texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("leader_text"))
    both = pairs.select("doc_id", "leader").join(texts, "doc_id").join(other, "leader")
    return both.select("doc_id", "leader", "text", "leader_text").mapInArrow(compare, "doc_id long, leader long")


def connected(links: DataFrame) -> DataFrame:
    """The least id that each linked document can reach, as ``class_id``.

    Every round takes the least class among neighbours and then that class's own
    class, so long chains shorten by half. Tables are written between rounds.
    """
    both = links.unionByName(links.select(F.col("leader").alias("doc_id"), F.col("doc_id").alias("leader")))
    both = staged(both.distinct(), "links")
    classes = staged(both.groupBy("doc_id").agg(F.least("doc_id", F.min("leader")).alias("class_id")), "classes")
    while True:
        near = both.join(classes.select(F.col("doc_id").alias("leader"), F.col("class_id").alias("near")), "leader")
        least = near.groupBy("doc_id").agg(F.min("near").alias("near"))
        moved = classes.join(least, "doc_id").select("doc_id", F.col("class_id").alias("was"), F.least("class_id", "near").alias("class_id"))
        above = classes.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("above"))
        moved = staged(moved.join(above, "class_id").select("doc_id", "was", F.least("class_id", "above").alias("class_id")), "classes")
        classes = moved.select("doc_id", "class_id")
        if moved.where("was != class_id").isEmpty():
            return classes


def group_near_copies(documents: DataFrame) -> DataFrame:
    """Class of every document: the least ``doc_id`` among its copies and near copies.

    Two texts are near copies if, in order, they share at least 0.8 of their
    five-word shingles. Exact copies are one text from the start. Candidates come
    from Order MinHash; each text is first compared with the leader it met most
    often, then with every other leader that is not yet in its class, and last with
    all others of its buckets in another class, so no candidate link between classes
    is left out. Null and empty texts are copies of
    each other; ``doc_id`` must be unique and not null; other columns are ignored.
    """
    sketches = staged(_sketched(documents), "sketches")
    copies = sketches.groupBy("copy").agg(F.min("doc_id").alias("original"), F.min_by(F.struct("keys", "shingles", "bits"), "doc_id").alias("sketch"))
    copies = staged(copies, "originals")
    originals = copies.select(F.col("original").alias("doc_id"), "sketch.*")
    reach = staged(bucket_reach(originals), "reach")
    pairs = staged(candidate_pairs(originals, reach), "pairs")
    involved = reach.select("doc_id")
    if involved.count() <= BROADCAST_IDS:
        involved = F.broadcast(involved)
    texts = staged(documents.select(F.col("doc_id").cast("long"), "text").join(involved, "doc_id", "left_semi"), "texts")

    best = pairs.groupBy("doc_id").agg(F.max_by("leader", F.struct("shared", "leader")).alias("leader"))
    links = staged(_verified(best, texts), "first-links")
    classes = connected(links)
    own = lambda c: classes.select(F.col("doc_id").alias(c), F.col("class_id").alias(f"{c}_class"))
    open_pairs = pairs.join(own("doc_id"), "doc_id", "left").join(own("leader"), "leader", "left")
    open_pairs = open_pairs.where(F.coalesce("doc_id_class", "doc_id") != F.coalesce("leader_class", "leader"))
    more = staged(_verified(open_pairs.join(best, ["doc_id", "leader"], "left_anti"), texts), "second-links")
    links = links.unionByName(more)
    if not more.isEmpty():
        classes = connected(links)
    met = pairs.select(F.least("doc_id", "leader").alias("doc_id"), F.greatest("doc_id", "leader").alias("leader"))
    rest = remaining_pairs(originals.join(reach, "doc_id", "left_semi"), classes).join(met, ["doc_id", "leader"], "left_anti")
    last = staged(_verified(rest, texts), "last-links")
    if not last.isEmpty():
        classes = connected(links.unionByName(last))

    named = copies.join(classes.withColumnRenamed("doc_id", "original"), "original", "left")
    named = named.select("copy", F.coalesce("class_id", "original").alias("class_id"))
    return sketches.select("doc_id", "copy").join(named, "copy").select("doc_id", "class_id")


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of copies and near copies that each document belongs to."""
    return group_near_copies(spark.read.parquet(table_path(sf_dir, "documents")))
