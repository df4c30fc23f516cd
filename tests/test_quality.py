"""Quarantine split: every row ends up passed or quarantined, with the first failed rule."""


from clickwise.operators.quality import quarantine_reasons, split_quarantine


def test_split_accounts_for_every_row(spark, odd, tmp_path):
    log = spark.read.parquet(f"{odd}/ad_impressions.parquet")
    table = split_quarantine(log, str(tmp_path / "rows"))
    reasons = quarantine_reasons(log)
    passed = table.where("outcome = 'passed'").drop("outcome")
    assert passed.columns == log.columns
    assert passed.exceptAll(reasons.where("reason is null").drop("reason")).isEmpty()
    assert table.count() == log.count()
    counts = lambda rows, name: {r[name] or "passed": r["count"] for r in rows.groupBy(name).count().collect()}
    assert counts(table, "outcome") == counts(reasons, "reason")
    assert [p.name for p in tmp_path.iterdir()] == ["rows"]  # no copies stay behind


def test_rules_apply_in_order(spark):
    cols = "id string, click int, hour string, " + ", ".join(f"C{i} int" for i in range(14, 22))
    full = [1] * 8
    rows = [
        ("a", None, "bad", *full),
        ("b", 1, "bad", *([None] * 8)),
        ("c", 0, "25030310", None, *full[1:]),
        ("d", 1, "2025030310", *full),
    ]
    got = {r["id"]: r["reason"] for r in quarantine_reasons(spark.createDataFrame(rows, cols)).collect()}
    assert got == {"a": "bad_label", "b": "bad_hour", "c": "null_numeric", "d": None}
