"""Group documents whose SimHash fingerprints differ in few bits."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickwise.llm.arrays import LOWER, SPACE, slices
from clickwise.llm.near_copies import connected
from clickwise.llm.staging import staged
from clickwise.session import table_path

SHINGLE = 3  # words
SEED = 42
RADIUS = 2  # bits in which linked fingerprints may differ
PARTS = 4  # of 16 bits; fingerprints within the radius agree on two of them
BLOCK = 512  # fingerprints compared with one another at a time
BUCKET = 2048  # members of the largest bucket that is compared; larger ones go through shared neighbours
HASHES = 1 << 18  # shingles held at a time

_PLAIN = bytes(np.where(SPACE, 32, LOWER).astype(np.uint8))
_ONE = np.uint64(1)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None) -> int:
    """SimHash of a text: a bit is set if it is set in over half the hashes of the text's shingles.

    Words are runs of characters other than ASCII white space, A-Z in lower case. A
    text of fewer than three words is one shingle; one without words gives 0.
    """
    plain = re.sub(rb"  +", b" ", (text or "").encode().translate(_PLAIN)).strip(b" ")
    if not plain:
        return 0
    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    size = min(SHINGLE, len(spaces) + 1)
    starts = np.concatenate([[0], spaces + 1])[: len(spaces) + 2 - size]
    ends = np.append(spaces, len(plain))[size - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES):
        spans = zip(starts[at : at + HASHES].tolist(), ends[at : at + HASHES].tolist())
        hashes = np.array([xxh64_intdigest(plain[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(sum(1 << bit for bit in np.flatnonzero(2 * ones > len(starts)).tolist()))


def fingerprinted(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint of the text as a signed number."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "print"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, print long")


def near_matches(values: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions, the first one lower, whose 64-bit values differ in at most ``radius`` bits.

    The values stand upright: plane b holds bit b of all of them, 64 to a word. A
    value is compared with all others plane by plane; carry-save counters of two
    bits add up the differences of 64 values at once, and a third marks those
    beyond the radius. A value that is beyond it from all others is given up.
    """
    count = len(values)
    width = -(-count // 64)
    bits = np.zeros((width * 64, 64), np.uint8)
    bits[:count] = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)

    rows = np.arange(count)
    later = np.arange(width * 64) > rows[:, None]  # each pair once, and no value with itself
    later[:, count:] = False
    beyond = ~np.packbits(later, axis=1, bitorder="little").view(np.uint64)
    ones, twos = np.zeros_like(beyond), np.zeros_like(beyond)
    for plane in range(64):
        own = np.where(values[rows] >> np.uint64(plane) & _ONE, _ALL, np.uint64(0))
        differs = planes[plane] ^ own[:, None]
        carry = ones & differs
        ones ^= differs
        beyond |= twos & carry  # a fourth difference
        twos ^= carry
        if radius < 3:
            beyond |= (twos & ones) if radius == 2 else twos if radius == 1 else (twos | ones)
        if plane % 8 == 7:
            open_ = (beyond != _ALL).any(axis=1)
            if not open_.all():
                rows, beyond, ones, twos = rows[open_], beyond[open_], ones[open_], twos[open_]
                if not len(rows):
                    break
    near = np.unpackbits((~beyond).view(np.uint8), axis=1, bitorder="little")
    first, second = np.nonzero(near)
    return rows[first], second


def _least_linked(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The least position that each of ``count`` positions reaches over the pairs."""
    least = np.arange(count)
    while True:
        before = least.copy()
        np.minimum.at(least, first, least[second])
        np.minimum.at(least, second, least[first])
        least = least[least]
        if (least == before).all():
            return least


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints of whole buckets, which stand together; one link at most per member."""

    def linked(prints: np.ndarray) -> pa.RecordBatch:
        least = _least_linked(len(prints), *near_matches(prints.view(np.uint64)))
        some = np.flatnonzero(least != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays([pa.array(prints[some]), pa.array(prints[least[some]])], ["doc_id", "leader"])

    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column("key").to_numpy()])
        prints = np.concatenate([prints, batch.column("print").to_numpy()])
        ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1  # where whole buckets end
        start = 0
        while len(ends) and ends[-1] - start >= BLOCK:
            end = ends[np.searchsorted(ends, start + BLOCK)]
            yield linked(prints[start:end])
            start = end
        keys, prints = keys[start:], prints[start:]
    if len(prints):
        yield linked(prints)


def _part_keys(value: Column) -> Column:
    """A key for every pair of parts, from their bits and their places."""
    part = [F.shiftrightunsigned(value, 16 * i).bitwiseAND(0xFFFF) for i in range(PARTS)]
    pairs = enumerate(combinations(range(PARTS), PARTS - RADIUS))
    return F.array(*(F.shiftleft(F.lit(n).cast("long"), 32) + F.shiftleft(part[i], 16) + part[j] for n, (i, j) in pairs))


def print_links(prints: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Links that connect all fingerprints (``print``, distinct) with at most two differing bits.

    Such fingerprints agree on two of four parts, so they meet in a bucket. Buckets of
    up to ``bucket`` members are compared bit plane by bit plane. For larger ones each
    member names itself and the 64 values one bit away: members within two bits
    have such a value in common, and at most 65 can, so no bucket is too large.
    """
    keys = prints.select("print", F.explode(_part_keys(F.col("print"))).alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = staged(keys.join(sizes, "key"), "fingerprint-buckets")
    small = shared.where(F.col("size") <= bucket).select("key", "print")
    compared = small.repartition("key").sortWithinPartitions("key").mapInArrow(_link_buckets, "doc_id long, leader long")

    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)))
    large = shared.where(F.col("size") > bucket).select("print").distinct()
    near = large.select("print", F.explode(F.transform(flips, lambda f: F.col("print").bitwiseXOR(f))).alias("near"))
    met = near.groupBy("near").agg(F.min("print").alias("leader"), F.collect_list("print").alias("prints"))
    joined = met.select(F.explode("prints").alias("doc_id"), "leader").where("doc_id != leader")
    return compared.unionByName(joined).distinct()


def group_by_fingerprint(documents: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """``doc_id``, ``fingerprint`` as 16 hex digits and ``component_id`` of every document.

    Fingerprints that differ in at most two bits are linked, and a component is what
    links connect; its id is its least ``doc_id``. Equal texts share a fingerprint and
    are one point from the start. Null and empty texts have fingerprint zero and are
    linked like any other; an empty table gives no rows; other columns are ignored.
    ``doc_id`` must be unique and not null.
    """
    signed = staged(fingerprinted(documents), "fingerprints")
    prints = staged(signed.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    classes = connected(print_links(prints.select("print"), bucket)).withColumnRenamed("doc_id", "print")
    classed = prints.join(classes, "print", "left").withColumn("class_id", F.coalesce("class_id", "print"))
    named = classed.groupBy("class_id").agg(F.min("first").alias("component_id"))
    named = classed.join(named, "class_id").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return signed.join(named, "print").select("doc_id", digits.alias("fingerprint"), "component_id")


def fingerprint_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the component that near fingerprints form."""
    return group_by_fingerprint(spark.read.parquet(table_path(sf_dir, "documents")))
