"""Exact and binned ROC AUC against hand computations and invariants."""

import math

import pytest
from pyspark.sql import functions as F

from clickwise.operators.auc import roc_auc, roc_auc_binned


def auc_of(spark, rows, groups=()):
    df = spark.createDataFrame(rows, "s double, label double" + "".join(f", {g} string" for g in groups))
    return roc_auc(df, "s", "label", list(groups)).collect()


def test_small_case(spark):
    r = auc_of(spark, [(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (0.1, 0.0)])[0]
    assert r["auc"] == pytest.approx(0.875)
    assert (r["positives"], r["negatives"]) == (2, 2)


def test_one_class_is_null(spark):
    assert auc_of(spark, [(0.9, 1.0), (0.5, 1.0)])[0]["auc"] is None


def brute(rows):
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_matches_pairwise_count_with_many_ties(spark):
    rows = [(float((i * 7) % 13 // 3), float((i * 5) % 3 == 0)) for i in range(400)]
    r = auc_of(spark, rows)[0]
    assert r["auc"] == pytest.approx(brute(rows), abs=1e-12)


def test_monotone_transform_and_negation(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_impressions.parquet")
    base = roc_auc(log, "C14", "click").first()["auc"]
    mono = roc_auc(log.withColumn("t", F.exp(F.col("C14") / 10000.0)), "t", "click").first()["auc"]
    neg = roc_auc(log.withColumn("t", -F.col("C14")), "t", "click").first()["auc"]
    assert mono == pytest.approx(base, abs=1e-12)
    assert neg == pytest.approx(1 - base, abs=1e-12)


def test_binned_close_to_exact(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_impressions.parquet")
    exact = roc_auc(log, "C14", "click").first()
    binned = roc_auc_binned(log, "C14", "click").first()
    assert abs(binned["auc"] - exact["auc"]) <= 0.01
    assert (binned["positives"], binned["negatives"]) == (exact["positives"], exact["negatives"])


def test_grouped_equals_separate(spark):
    rows = [(float(i % 11), float(i % 4 == 0), "a" if i % 3 else "b") for i in range(300)]
    got = {r["g"]: r["auc"] for r in auc_of(spark, rows, ["g"])}
    for g in ("a", "b"):
        sub = [(s, y) for s, y, gg in rows if gg == g]
        assert got[g] == pytest.approx(brute(sub), abs=1e-12)
    assert not any(math.isnan(v) for v in got.values())
