"""Keyed sampling and splitting: reproducible under any partitioning, whole ids together."""


from clickwise.operators.sampling import sample_rows, train_val_split


def ids(df):
    return sorted(r[0] for r in df.select("id").collect())


def test_sample_independent_of_partitioning(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_impressions.parquet")
    a = ids(sample_rows(log.repartition(3), 0.05, 42))
    b = ids(sample_rows(log.repartition(11, "C14"), 0.05, 42))
    assert a == b and a


def test_sample_size_and_seed(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_impressions.parquet")
    n = log.select("id").distinct().count()
    kept = sample_rows(log, 0.05, 42).select("id").distinct().count()
    sd = (n * 0.05 * 0.95) ** 0.5
    assert abs(kept - 0.05 * n) <= 4 * sd
    assert ids(sample_rows(log, 0.05, 7)) != ids(sample_rows(log, 0.05, 42))


def test_degenerate_fractions_keep_everything(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/ad_impressions.parquet")
    n = log.count()
    for f in (None, 0, 1.0, 1.5):
        assert sample_rows(log, f, 42).count() == n


def test_rows_of_an_id_share_a_decision(spark, odd):
    log = spark.read.parquet(f"{odd}/ad_impressions.parquet")
    kept = sample_rows(log, 0.3, 42).groupBy("id").count()
    allc = log.groupBy("id").count()
    assert kept.join(allc, "id").where(kept["count"] != allc["count"]).count() == 0


def test_split_is_disjoint_complete_and_keyed(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_impressions.parquet")
    train, val = train_val_split(log, 42)
    assert train.count() + val.count() == log.count()
    assert train.select("id").intersect(val.select("id")).count() == 0
    n = log.select("id").distinct().count()
    v = val.select("id").distinct().count()
    sd = (n * 0.1 * 0.9) ** 0.5
    assert abs(v - 0.1 * n) <= 4 * sd
    train2, _ = train_val_split(log.repartition(5), 42)
    assert ids(train2.select("id").distinct()) == ids(train.select("id").distinct())
