"""Streaming jobs on hand-made landing files: exactly-once output across restarts."""

import datetime as dt


from clickwise.spec import IMPRESSION_SCHEMA
from clickwise.streaming import jobs as S

T0 = dt.datetime(2025, 3, 3, 10, 0, 0)


def impression(id_, click, hour, minutes_after):
    row = {f.name: None for f in IMPRESSION_SCHEMA.fields}
    row.update(id=id_, click=click, hour=hour, C14=1, ingest_ts=T0 + dt.timedelta(minutes=minutes_after))
    return tuple(row[f.name] for f in IMPRESSION_SCHEMA.fields)


def land(spark, folder, i, rows):
    spark.createDataFrame(rows, IMPRESSION_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/chunk-{i:04d}")


def test_ingest_rejects_other_schemas_and_restarts_cleanly(spark, tmp_path):
    landing, staged, ckpt = str(tmp_path / "landing"), str(tmp_path / "staged"), str(tmp_path / "ckpt")
    land(spark, landing, 0, [impression("a", 0, "25030310", 5), impression("a", 0, "25030310", 5)])
    spark.range(3).coalesce(1).write.parquet(f"{landing}/chunk-0001")
    glob = f"{landing}/chunk-*/*.parquet"
    S.ingest_impressions(spark, glob, staged, ckpt)
    land(spark, landing, 2, [impression("b", 1, "25030311", 70)])
    S.ingest_impressions(spark, glob, staged, ckpt)
    S.ingest_impressions(spark, glob, staged, ckpt)
    got = sorted(r["id"] for r in S.read_staged(spark, staged).collect())
    assert got == ["a", "a", "b"]
    assert S.read_rejected(spark, staged).count() == 1


def test_first_arrival_passes_once(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, landing, 0, [impression("a", 0, "25030310", 5), impression("a", 1, "25030310", 9)])
    glob = f"{landing}/chunk-*/*.parquet"
    S.dedupe_first_arrival(spark, glob, out, ckpt)
    land(spark, landing, 1, [impression("a", 1, "25030310", 600), impression("b", 1, "25030310", 601)])
    S.dedupe_first_arrival(spark, glob, out, ckpt)
    rows = {r["id"]: r["click"] for r in S.read_sink(spark, out, IMPRESSION_SCHEMA).collect()}
    assert rows == {"a": 0, "b": 1}


def test_hourly_counts_with_late_cutoff(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, landing, 0, [
        impression("a", 1, "25030310", 30),
        impression("a", 0, "25030310", 40),
        impression("b", 0, "2025030310", 50),
        impression("c", 1, "25030310", 179),
    ])
    glob = f"{landing}/chunk-*/*.parquet"
    S.hourly_ctr_late_cutoff(spark, glob, out, ckpt)
    land(spark, landing, 1, [
        impression("d", 1, "25030310", 181),
        impression("d", 1, "25030310", 181),
        impression("e", 0, "25030312", 181),
        impression("f", 0, "bad", 5),
    ])
    S.hourly_ctr_late_cutoff(spark, glob, out, ckpt)
    rows = {r["event_hour"]: r for r in S.read_hourly(spark, out).collect()}
    h10 = rows[dt.datetime(2025, 3, 3, 10)]
    assert (h10["impressions"], h10["clicks"], h10["dropped"]) == (3, 2, 2)
    assert rows[dt.datetime(2025, 3, 3, 12)]["impressions"] == 1
    closed = {r["event_hour"] for r in S.read_hourly(spark, out, closed_only=True).collect()}
    assert closed == {dt.datetime(2025, 3, 3, 10)}


def test_label_counts_survive_restart(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, landing, 0, [impression("a", 0, "x", 1), impression("b", None, "x", 2)])
    glob = f"{landing}/chunk-*/*.parquet"
    S.label_counts(spark, glob, out, ckpt)
    land(spark, landing, 1, [impression("c", 0, "x", 3)])
    S.label_counts(spark, glob, out, ckpt)
    S.label_counts(spark, glob, out, ckpt)
    got = {r["click"]: r["n"] for r in S.read_latest_batch(spark, out, S.LABEL_COUNTS_SCHEMA).collect()}
    assert got == {0: 2, None: 1}


def test_ingest_gzip_csv_files(spark, tmp_path):
    from clickwise.sources.impressions import write_impressions_csv

    landing, staged, ckpt = str(tmp_path / "landing"), str(tmp_path / "staged"), str(tmp_path / "ckpt")
    rows = [impression("a", 0, "25030310", 5), impression("b", 1, " 25030311", 70)]
    write_impressions_csv(spark.createDataFrame(rows, IMPRESSION_SCHEMA).coalesce(1), f"{landing}/d1")
    write_impressions_csv(spark.createDataFrame([(1, "x")], "id int, other string").coalesce(1), f"{landing}/d2")
    glob = f"{landing}/*/*.csv.gz"
    S.ingest_impressions(spark, glob, staged, ckpt, file_format="csv")
    S.ingest_impressions(spark, glob, staged, ckpt, file_format="csv")
    got = sorted((r["id"], r["hour"], r["ingest_ts"]) for r in S.read_staged(spark, staged).collect())
    assert got == sorted((r[0], r[2], r[-1]) for r in rows)
    assert S.read_rejected(spark, staged).count() == 1


def test_first_arrivals_are_found_without_python_workers(spark, tmp_path, capsys):
    land(spark, str(tmp_path / "landing"), 0, [impression("a", 0, "25030310", 5), impression("a", 1, "25030310", 9)])
    for job in (S.dedupe_first_arrival, S.hourly_ctr_late_cutoff):
        query = job(spark, f"{tmp_path}/landing/chunk-*/*.parquet", f"{tmp_path}/{job.__name__}", f"{tmp_path}/{job.__name__}-ckpt")
        query.explain()
        plan = capsys.readouterr().out
        assert "StreamingDeduplicate" in plan and "Pandas" not in plan
