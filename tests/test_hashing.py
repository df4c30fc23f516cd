"""Hashed categoricals against an independent MurmurHash3 and the vector layout."""

import struct

from clickwise.operators import features
from clickwise.operators.prepare import prepare_impressions
from clickwise.spec import CATEGORICAL_COLS


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, signed result."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, i * 4)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4:]
    k = 0
    if len(tail) >= 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if len(tail) >= 1:
        k ^= tail[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def expected_vector(row: dict, bins: int) -> dict:
    out: dict[int, float] = {}
    for c in CATEGORICAL_COLS:
        v = row[c]
        text = "missing" if v is None else str(v)
        slot = murmur3_32(f"{c}={text}".encode("utf-8")) % bins
        out[slot] = out.get(slot, 0.0) + 1.0
    return out


def test_hash_categoricals_matches_reference_murmur(spark, odd):
    log = spark.read.parquet(f"{odd}/ad_impressions.parquet").limit(300)
    rows = {r["id"]: r.asDict() for r in log.collect()}
    got = features.hash_categoricals(spark.createDataFrame(list(rows.values()), log.schema), 262144).collect()
    for r in got:
        exp = expected_vector(rows[r["id"]], 262144)
        assert list(r["slots"]) == sorted(exp)
        assert list(r["values"]) == [exp[s] for s in sorted(exp)]
        assert sum(r["values"]) == 13.0


def test_one_bin_collects_every_feature(spark):
    df = spark.createDataFrame([("x", "a", "b")], "id string, p string, q string")
    hashed = features.hasher(1, ["p", "q"]).transform(df)
    e = features.with_vector_entries(hashed, features.HASHED_COL, ["id"]).first()
    assert (e["size"], list(e["slots"]), list(e["values"])) == (1, [0], [2.0])


def test_feature_vector_layout(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/ad_impressions.parquet")
    fv = features.feature_vectors(log, 4096).limit(50).collect()
    prepared = {r["id"]: r for r in prepare_impressions(log).collect()}
    tail = ["C14", "C15", "C16", "C17", "C18", "C19", "C20", "C21", "hour_of_day", "day_of_week"]
    for r in fv:
        assert r["size"] == 4106
        assert list(r["slots"]) == sorted(set(r["slots"]))
        assert all(v != 0 for v in r["values"])
        pairs = dict(zip(r["slots"], r["values"]))
        assert sum(v for s, v in pairs.items() if s < 4096) == 13.0
        src = prepared[r["id"]]
        for i, c in enumerate(tail):
            assert pairs.get(4096 + i, 0.0) == float(src[c])


def test_collision_counts_are_ordered(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/ad_impressions.parquet")
    rows = features.hash_bin_collisions(log).collect()
    assert len({r["features"] for r in rows}) == 1
    assert all(r["features"] >= r["occupied"] >= r["shared"] for r in rows)
    exact = features.distinct_features(log).count()
    assert rows[0]["features"] == exact
    by_width = {r["hash_bins"]: r for r in rows}
    feats = features.distinct_features(log).collect()
    slots = {}
    for f in feats:
        s = murmur3_32(f"{f['column_name']}={f['value']}".encode("utf-8")) % 4096
        slots[s] = slots.get(s, 0) + 1
    assert by_width[4096]["occupied"] == len(slots)
    assert by_width[4096]["shared"] == sum(1 for n in slots.values() if n >= 2)


def test_feature_vectors_equal_assembled_model_input(spark, odd):
    log = spark.read.parquet(f"{odd}/ad_impressions.parquet").limit(400)
    log = log.cache()
    a = sorted((r["id"], r["size"], tuple(r["slots"]), tuple(r["values"])) for r in features.feature_vectors(log, 4096).collect())
    b = sorted((r["id"], r["size"], tuple(r["slots"]), tuple(r["values"])) for r in features.assembled_vectors(log, 4096).collect())
    assert a == b and a
