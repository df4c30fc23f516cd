"""Hard negatives against a plain comparison of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from clickwise.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def plain_negatives(rows, is_anchor):
    usable = [
        (i, label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, label, vector in rows
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = []
    for anchor, label, vector in usable:
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v in usable if i != anchor)
        for low, positive, _ in [s for s in scores if s[2] == label][:5]:
            good = [(i, -s) for s, i, own in scores if own != label and 30 * -low <= 100 * -s <= 90 * -low][:10]
            found += [(anchor, positive, rank, i, -low, s) for rank, (i, s) in enumerate(good, 1)]
    return sorted(found)


def found_negatives(spark, rows, step=3):
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % step == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(tuple(r) for r in found.collect())


def made_up_rows():
    draw = random.Random(4)
    rows = [(i, draw.randrange(4), [draw.gauss(0, 1) for _ in range(20)]) for i in range(150)]
    common = rows[5][2]
    rows += [(200 + i, i % 3, common) for i in range(40)]  # one very common vector: ties
    rows += [(300, None, common), (301, 1, None), (302, 1, [None, 1.0]), (303, 1, [math.nan]), (306, 2, [math.inf])]
    return rows + [(309, 1, []), (312, 1, [0.5]), (315, 77, common), (318, 2, [-x for x in common]), (321, 2, [3000.0] * 20)]


def test_negatives_equal_those_of_all_pairs(spark):
    rows = made_up_rows()
    expected = plain_negatives(rows, lambda i: i % 3 == 0)
    assert len(expected) > 500
    assert found_negatives(spark, rows) == expected


def test_negatives_do_not_depend_on_the_number_of_partitions(spark):
    rows = made_up_rows()
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        assert found_negatives(spark, rows) == plain_negatives(rows, lambda i: i % 3 == 0)
    finally:
        spark.conf.set(setting, before)


def test_segments_leave_out_only_rows_beyond_the_range():
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 300, (8, 32)).repeat(8, 1)[:, :64]
    anchors, rows = (np.floor(centres.repeat(n, 0) + draw.normal(0, 20, (8 * n, 64))) for n in (2, 200))
    scores = anchors @ rows.T
    least = np.sort(scores, 1)[:, -20]
    left_out = 0
    for run, left, exact in hard_negatives.bounded_scores(anchors, rows, least, np.full(len(anchors), np.inf)):
        assert (exact == scores[run][:, left]).all()
        others = np.setdiff1d(np.arange(len(rows)), left)
        assert (scores[run][:, others] < least[run, None]).all()
        left_out += len(others)
    assert left_out > 0


def test_empty_table_has_no_negatives(spark):
    assert found_negatives(spark, []) == []
