"""Approximate queries held to their stated error bounds against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from clickwise.operators import ctr, profile
from clickwise.operators.ctr import categorical_long


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(spark, request):
    import os
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], request.param, "ad_impressions.parquet"))


def test_category_cardinality_within_five_percent(log):
    exact = {r["column_name"]: r["distinct_values"] for r in profile.category_cardinality(log).collect()}
    for r in profile.approx_category_cardinality(log).collect():
        e = exact[r["column_name"]]
        assert abs(r["approx_distinct"] - e) <= (2 if e < 40 else 0.05 * e)


def test_quantiles_within_rank_error(log):
    for r in profile.approx_numeric_quantiles(log).collect():
        c = r["column_name"]
        values = sorted(x[0] for x in log.where(F.col(c).isNotNull()).select(F.col(c).cast("double")).collect())
        n = len(values)
        qs = [r["q01"], r["q25"], r["q50"], r["q75"], r["q99"]]
        assert qs == sorted(qs)
        for p, q in zip((0.01, 0.25, 0.5, 0.75, 0.99), qs):
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            assert q in values
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_frequent_devices_are_complete_and_exact(log):
    n = log.count()
    counts = {r["device_id"]: r["count"] for r in log.groupBy("device_id").count().collect()}
    got = {r["device_id"]: r["est_rows"] for r in ctr.approx_frequent_devices(log).collect()}
    for d, c in counts.items():
        if c >= 0.01 * n:
            assert d in got
    for d, est in got.items():
        assert counts[d] >= 0.009 * n
        assert abs(est - counts[d]) <= 0.001 * n


def test_sampled_ctr_estimate_within_bound(log):
    labelled = log.where(F.col("click").isin(0, 1))
    truth = {r["banner_pos"]: r["p"] for r in labelled.groupBy("banner_pos").agg(F.avg("click").alias("p")).collect()}
    for r in ctr.sampled_ctr_estimate(log).collect():
        p, m = truth[r["banner_pos"]], r["sampled"]
        if m == 0:
            assert r["est_ctr"] is None
            continue
        assert abs(r["est_ctr"] - p) <= 4 * math.sqrt(p * (1 - p) / m) + 1 / m


def test_categorical_long_keeps_every_pair(log):
    assert categorical_long(log, keep=()).count() == 13 * log.count()


def test_reports_on_a_one_row_per_id_table_skip_the_dedupe(spark, log, tmp_path):
    from collections import Counter

    from clickwise.operators.dedupe import dedupe_impressions

    path = str(tmp_path / "latest")
    dedupe_impressions(log).write.parquet(path)
    deduped = spark.read.parquet(path)
    for report in (ctr.ctr_by_event_hour, ctr.ctr_by_device, ctr.ctr_by_category_value, ctr.class_balance_by_day):
        a = Counter(tuple(r) for r in report(log).collect())
        b = Counter(tuple(r) for r in report(deduped, latest=True).collect())
        assert a == b
    ctr.ctr_by_event_hour(deduped, latest=True).createOrReplaceTempView("hourly_from_latest")
    plan = "\n".join(r[0] for r in spark.sql("EXPLAIN SELECT * FROM hourly_from_latest").collect())
    assert "WindowGroupLimit" not in plan and "HashAggregate" in plan
