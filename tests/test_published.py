"""The published coefficients, and models judged on rows they did not learn from."""

import math

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from clickwise.functions.murmur import murmur3
from clickwise.operators import published as P
from clickwise.operators.auc import roc_auc_with_error
from clickwise.operators.prepare import prepare_impressions
from clickwise.plans import jobs, published_jobs
from clickwise.plans.model import ModelSettings, apply_model, labelled_rows, score_impressions
from clickwise.spec import CATEGORICAL_COLS
from test_hashing import murmur3_32

SMALL = ModelSettings(hash_bins=1024, max_iter=5, sample_fraction=0.5)


@pytest.fixture(scope="module")
def log(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/ad_impressions.parquet")


@pytest.fixture(scope="module")
def todo(spark, odd):
    return spark.read.parquet(f"{odd}/unscored_impressions.parquet").limit(400)


@pytest.fixture(scope="module")
def trained(log):
    return jobs.train(log, SMALL)


def coefficients(spark, bins):
    """Made-up weights at most positions, the intercept included."""
    return spark.range(-1, bins + 10).where("id % 5 != 3").select(F.col("id").alias("slot"), (F.sin("id") / 50).alias("weight"))


def margin(row, weights, bins):
    numbers = [row[c] for c in P.NUMBER_INPUTS]
    if None in numbers:
        return None
    slots = [murmur3_32(f"{c}={row[c]}".encode(), 42) % bins for c in CATEGORICAL_COLS]
    return weights.get(-1, 0) + sum(weights.get(s, 0) for s in slots) + sum(weights.get(bins + i, 0) * x for i, x in enumerate(numbers))


def test_hash_of_texts_of_any_length(spark):
    texts = ["", "a", "ab", "abc", "abcd", "C1=1005", "site_id=missing", "é漢😀", "x" * 4001, "\x00\xff"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", murmur3(F.col("t")).alias("h")).collect()
    assert {r["t"]: r["h"] % 2**32 for r in rows} == {t: murmur3_32(t.encode(), 42) % 2**32 for t in texts}
    assert {r["t"]: r["h"] for r in rows}["C1=1005"] == 2027744489


def test_scores_equal_sums_by_hand(spark, todo):
    bins = 16  # most rows have categoricals that share a slot
    table = coefficients(spark, bins)
    weights = {r["slot"]: r["weight"] for r in table.collect()}
    expected = {r["id"]: margin(r, weights, bins) for r in prepare_impressions(todo).collect()}
    found = {r["id"]: r["click"] for r in P.score_with_coefficients(todo, table, bins).collect()}
    assert found.keys() == expected.keys() and any(m is None for m in expected.values())
    for i, m in expected.items():
        assert found[i] == (None if m is None else pytest.approx(1 / (1 + math.exp(-m))))


def test_a_published_model_is_monitored_with_one_hashing(spark, log, hashings):
    published_jobs.monitor_model(log, coefficients(spark, 262144)).collect()
    assert hashings == [262144]


def test_effects_of_all_inputs_sum_to_the_margin(spark, todo):
    table = coefficients(spark, 16)
    one_site = todo.withColumn("C1", F.lit(7))
    effects = P.explain_predictions(one_site, table, top=23, hash_bins=16)
    assert effects.where("column_name = 'C1' and effect != 0").isEmpty()
    margins = {r["id"]: r["margin"] for r in P.with_contributions(one_site, table, 16).where("margin is not null").collect()}
    mean = sum(margins.values()) / len(margins)
    sums = {r["id"]: r["s"] for r in effects.groupBy("id").agg(F.sum("effect").alias("s")).collect()}
    assert sums == {i: pytest.approx(m - mean, abs=1e-9) for i, m in margins.items()}
    by_id = {}
    for r in sorted(effects.collect(), key=lambda r: (r["id"], r["rank"])):
        by_id.setdefault(r["id"], []).append((-abs(r["effect"]), r["column_name"]))
    assert all(order == sorted(order) and len(order) == 23 for order in by_id.values())


def test_hashed_vectors_are_checked(log):
    slots = P.feature_hashes(log, 512)
    P.check_hashed_vectors(log, slots, 512)
    with pytest.raises(P.SlotMismatchError):
        P.check_hashed_vectors(log, slots.withColumn("slot", F.when(F.col("column_name") == "C1", 3).otherwise(F.col("slot"))), 512)


@pytest.mark.parametrize("few", [0, P.FEW_VALUES])
def test_rows_are_checked_whole(log, monkeypatch, capsys, few):
    monkeypatch.setattr(P, "FEW_VALUES", few)
    compared = P.compared_slots(log, P.feature_hashes(log, 16), 16)  # most rows have features that share a slot
    rows = compared.agg(F.count("*"), F.count_if(F.expr("found <=> expected AND size(found) = 13"))).first()
    assert tuple(rows) == (log.count(), log.count())
    compared.explain()
    assert few == 0 or "Exchange hashpartitioning" not in capsys.readouterr().out


def test_coefficients_of_a_model_score_like_the_model(trained, todo):
    table = P.coefficient_table(trained.model)
    assert isinstance(trained.model.stages[-1], LogisticRegressionModel)
    own = {r["id"]: r["click"] for r in score_impressions(trained.model, todo).collect()}
    found = {r["id"]: r["click"] for r in P.score_with_coefficients(todo, table, SMALL.hash_bins).collect()}
    assert found == {i: None if p is None else pytest.approx(p, abs=1e-9) for i, p in own.items()}


def test_error_of_the_auc(spark):
    rows = [(g, (i * 37 % 11) / 2 + y * g, float(y)) for g in (1, 2) for i in range(60) for y in (0, 1) if i % (y + 1) == 0]
    found = {r["g"]: r for r in roc_auc_with_error(spark.createDataFrame(rows, "g int, s double, label double"), "s", "label", ["g"], 4).collect()}
    for g in (1, 2):
        pos, neg = ([s for h, s, y in rows if h == g and y == own] for own in (1, 0))
        v = [sum((n < p) + (n == p) / 2 for n in neg) / len(neg) for p in pos]
        w = [sum((p > n) + (n == p) / 2 for p in pos) / len(pos) for n in neg]
        spread = lambda x: sum(a * a for a in x) / len(x) - (sum(x) / len(x)) ** 2
        assert found[g]["auc"] == pytest.approx(sum(v) / len(v))
        assert found[g]["auc_se"] == pytest.approx(math.sqrt(spread(v) / len(pos) + spread(w) / len(neg)))


def test_calibrated_scores_rise_and_average_to_the_click_rate(spark, trained, log, todo, tmp_path):
    calibration = published_jobs.fit_calibration(trained.model, log, SMALL)
    out = published_jobs.score_calibrated(trained.model, calibration, todo, str(tmp_path)).collect()
    assert len(out) == todo.count()
    known = sorted((r["model_click"], r["click"]) for r in out if r["model_click"] is not None)
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(known, known[1:]))
    assert {r["click"] is None for r in out} == {True, False}
    unseen = labelled_rows(log, None, SMALL.seed).join(trained.rows.where("side = 'train'"), "id", "left_anti")
    mapped = calibration.transform(apply_model(trained.model, unseen).withColumnRenamed("probability_1", "p"))
    means = mapped.agg(F.avg("calibrated"), F.avg("label")).first()
    assert means[0] == pytest.approx(means[1])


def test_the_published_model_stays_unless_beaten(spark, trained, log, todo, tmp_path):
    settings = SMALL.with_values(hash_bins=262144)
    one_class = log.withColumn("click", F.lit(0))
    table = coefficients(spark, 262144)
    kept = published_jobs.promote_better_model(one_class, table, todo, str(tmp_path), settings)
    own = {r["id"]: r["click"] for r in P.score_with_coefficients(todo, table).collect()}
    assert {(r["id"], r["winner"]) for r in kept.collect()} == {(i, "champion") for i in own}
    assert {r["id"]: r["click"] for r in kept.collect()} == {i: None if p is None else pytest.approx(p) for i, p in own.items()}
