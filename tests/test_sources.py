"""CSV scans, gzip staging and single-file sinks."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from clickwise.operators.prepare import MissingColumnsError
from clickwise.plans import log_reports
from clickwise.sources import impressions as src
from clickwise.spec import IMPRESSION_SCHEMA


def test_ids_and_number_like_tokens_stay_text(spark, sf0001, tmp_path):
    # The id, tokens and user-agent string below are made up for the test.
    log = spark.read.parquet(f"{sf0001}/ad_impressions.parquet").limit(50)
    odd_tokens = log.withColumn(
        "id", F.when(F.monotonically_increasing_id() == 0, F.lit("10000169349117863715")).otherwise(F.col("id"))
    ).withColumn("site_id", F.lit("01234567")).withColumn("app_id", F.lit("1e345678")).withColumn(
        "device_model", F.lit(' Mozilla/5.0, (X11) "quoted" ')
    )
    raw = str(tmp_path / "raw")
    src.write_impressions_csv(odd_tokens.repartition(2), raw, compression="gzip")
    assert glob.glob(os.path.join(raw, "*.csv.gz"))
    staged = src.stage_impressions(spark, raw, str(tmp_path / "staged"))
    assert staged.schema == src.read_impressions(spark, str(tmp_path / "staged")).schema
    a = sorted(tuple(r) for r in odd_tokens.collect())
    b = sorted(tuple(r) for r in staged.collect())
    assert a == b
    inferred = src.read_csv_inferred(spark, raw)
    assert dict(inferred.dtypes)["site_id"] != "string"


def test_csv_columns_are_matched_by_name(spark, sf0001, tmp_path):
    # The device model below is made up for the test.
    log = spark.read.parquet(f"{sf0001}/ad_impressions.parquet").withColumn("device_model", F.lit("two\nlines, quoted"))
    src.write_impressions_csv(log.where("click = 1"), str(tmp_path / "csv" / "a"))
    src.write_impressions_csv(log.where("click = 0").select(*reversed(log.columns)), str(tmp_path / "csv" / "b"))
    back = src.read_csv_declared(spark, str(tmp_path / "csv" / "*"))
    wanted = log.where("click in (0, 1)").select(*back.columns).replace("", None)
    assert back.count() == wanted.count()
    assert back.exceptAll(wanted).isEmpty()


def test_absent_columns_stop_every_reader(spark, sf0001, tmp_path):
    short = spark.read.parquet(f"{sf0001}/ad_impressions.parquet").drop("site_id", "C1")
    short.write.parquet(str(tmp_path / "table"))
    src.write_impressions_csv(short, str(tmp_path / "csv"))
    for read, name in ((src.read_impressions, "table"), (src.read_csv_declared, "csv")):
        with pytest.raises(MissingColumnsError, match="(?s)(C1.*site_id|site_id.*C1)"):
            read(spark, str(tmp_path / name))


# Values made up for the test, with everything that CSV has to quote.
TRICKY = ['say "hi", ok', '"', 'a\\', 'a\\"b', "two\nlines", ' padded, "x" ', '""', "\\n", "é, 漢"]


def test_standard_csv_is_read_unchanged(spark, sf0001, tmp_path):
    log = [tuple(r) for r in spark.read.parquet(f"{sf0001}/ad_impressions.parquet").limit(len(TRICKY)).collect()]
    names = IMPRESSION_SCHEMA.names
    at = names.index("site_id")
    rows = [(*r[:at], value, *r[at + 1 :]) for r, value in zip(log, TRICKY)]
    (tmp_path / "in").mkdir()
    with open(tmp_path / "in" / "log.csv", "w", newline="") as f:
        out = csv.writer(f)
        out.writerow(names)
        out.writerows([v.isoformat() if hasattr(v, "isoformat") else v for v in r] for r in rows)
    path = str(tmp_path / "in")
    expected = sorted((r[0], r[at], str(r[-2])) for r in rows)
    for back in (src.stage_impressions(spark, path, str(tmp_path / "staged")), src.read_csv_strings(spark, path), src.read_csv_inferred(spark, path)):
        assert sorted((str(r["id"]), r["site_id"], str(r["C21"])) for r in back.collect()) == expected


def test_profiles_show_added_columns(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/ad_impressions.parquet").withColumn("campaign", F.lit("x"))
    log.write.parquet(str(tmp_path / "ad_impressions.parquet"))
    for report in (log_reports.table_overview, log_reports.column_quality_report):
        assert "campaign" in {r["column_name"] for r in report(spark, str(tmp_path)).collect()}
