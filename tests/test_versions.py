"""A table merged from batches: past states, repeats, restarts, compaction and what a merge writes."""

from pathlib import Path

from clickwise.operators import versions


def batch(spark, *rows):
    """Rows made up for the test: id, click, day of the event and minute of arrival."""
    listed = [(i, click, f"2503{day:02d}10", minute) for i, click, day, minute in rows]
    return spark.createDataFrame(listed, "id string, click int, hour string, m int").selectExpr(
        "id", "click", "hour", "timestamp_ntz'2025-03-04 00:00:00' + make_dt_interval(0, 0, m) AS ingest_ts"
    )


def state(spark, path, schema, after=None):
    return sorted((r["id"], r["click"]) for r in versions.read_state(spark, path, schema, after).collect())


def test_states_survive_repeats_restarts_and_compaction(spark, tmp_path):
    path = str(tmp_path / "table")
    first = batch(spark, ("a", 0, 3, 1), ("a", 1, 3, 2), ("b", 0, 3, 1), ("x", None, 3, 1))
    second = batch(spark, ("a", 0, 3, 1), ("b", 1, 4, 9), ("c", 1, 4, 9))
    third = batch(spark, ("b", None, 4, 20), ("c", 0, 4, 9))  # a correction takes b out; c's is no later
    schema = first.schema
    assert versions.read_state(spark, path, schema).isEmpty()
    assert versions.merge(path, first, "one") and versions.merge(path, second, "two")
    assert not versions.merge(path, third, "two")
    expected = {"one": [("a", 1), ("b", 0), ("x", None)], "two": [("a", 1), ("b", 1), ("c", 1), ("x", None)]}
    # A merge that stopped before its name was written leaves rows that do not count.
    third.write.parquet(str(tmp_path / "table" / "log" / "batch=2"))
    for after_compaction in (False, True):
        if after_compaction:
            versions.compact(spark, path, schema)
            versions.compact(spark, path, schema)
        assert {n: state(spark, path, schema, n) for n in expected} == expected
        assert state(spark, path, schema) == expected["two"]
    assert versions.merge(path, third, "three")
    assert state(spark, path, schema) == [("a", 1), ("b", None), ("c", 1), ("x", None)]
    ctr = {(r["merge_number"], r["event_date"].day): (r["impressions"], r["clicks"]) for r in versions.restated_ctr(spark, path, schema).collect()}
    assert ctr == {(0, 3): (2, 1), (1, 3): (1, 1), (1, 4): (2, 2), (2, 3): (1, 1), (2, 4): (1, 1)}


def test_a_merge_writes_its_own_batch_only(spark, tmp_path):
    path = tmp_path / "table"
    size = lambda: sum(f.stat().st_size for f in Path(path).rglob("*.parquet"))
    versions.merge(str(path), batch(spark, *((f"{i * 7919:020d}", i % 2, 3, i) for i in range(20_000))), "large")
    before = size()
    versions.merge(str(path), batch(spark, ("new", 1, 3, 99_999)), "small")
    assert size() - before < before / 10
