"""Hour-stamp parsing, time features and the shared preparation path on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from clickwise.functions import (
    day_of_week_sunday_first,
    hour_of_day,
    hour_of_day_modulo,
    iso_day_of_week,
    parse_hour_stamp,
)
from clickwise.operators import prepare

STAMPS = [
    ("14102100", 0, 3, 2),
    ("2014102100", 0, 3, 2),
    ("14102623", 23, 1, 7),
    ("24031002", 2, 1, 7),
    ("14132100", None, None, None),
    ("abc", None, None, None),
    (" 14102100", None, None, None),
    ("141021001", None, None, None),
    ("14022900", None, None, None),
    ("14102124", None, None, None),
    (None, None, None, None),
]


@pytest.mark.parametrize("stamp,hour,dow,iso", STAMPS)
def test_stamp_parsing(spark, stamp, hour, dow, iso):
    df = spark.createDataFrame([(stamp,)], "hour string")
    ts = parse_hour_stamp("hour")
    r = df.select(hour_of_day(ts).alias("h"), day_of_week_sunday_first(ts).alias("d"),
                  iso_day_of_week(ts).alias("i")).first()
    assert (r["h"], r["d"], r["i"]) == (hour, dow, iso)


def test_daylight_saving_gap_keeps_the_hour(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = spark.createDataFrame([("24031002",)], "hour string").select(hour_of_day(parse_hour_stamp("hour"))).first()
        assert r[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_hour_modulo_is_unchecked(spark):
    df = spark.createDataFrame([("14102199",), (" 14102105 ",), ("1.5",), ("",), (None,)], "hour string")
    got = [r[0] for r in df.select(hour_of_day_modulo("hour")).collect()]
    assert got == [99, 5, None, None, None]


def test_iso_weekday_relation(spark):
    df = spark.createDataFrame([(f"250303{h:02d}",) for h in range(0, 24, 5)] + [("25030900",)], "hour string")
    ts = parse_hour_stamp("hour")
    for r in df.select(day_of_week_sunday_first(ts).alias("d"), iso_day_of_week(ts).alias("i")).collect():
        assert r["i"] == (r["d"] + 5) % 7 + 1


def test_categoricals_from_int_and_text_agree(spark):
    a = spark.createDataFrame([(1005, None)], "C1 int, banner_pos int")
    b = spark.createDataFrame([("1005", None)], "C1 string, banner_pos string")
    ra = prepare.fill_categoricals(a, ["C1", "banner_pos"]).first()
    rb = prepare.fill_categoricals(b, ["C1", "banner_pos"]).first()
    assert tuple(ra) == tuple(rb) == ("1005", "missing")


def test_require_columns_lists_every_absent_name(spark):
    df = spark.createDataFrame([(1,)], "C14 int")
    with pytest.raises(prepare.MissingColumnsError) as e:
        prepare.require_columns(df, "t")
    assert "hour" in e.value.missing and "C21" in e.value.missing and "device_model" in e.value.missing
    assert len(e.value.missing) == 21


def test_conform_scoring_types_never_fails(spark):
    df = spark.createDataFrame([("1", " 42 ", "1.5", "", "abc", "99999999999")], "id string, C1 string, C14 string, C15 string, C16 string, C17 string")
    r = prepare.conform_scoring_types(df).first()
    assert (r["C1"], r["C14"], r["C15"], r["C16"], r["C17"]) == (42, None, None, None, None)


def test_ensure_row_id_only_when_absent(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",)], "x string")
    out = prepare.ensure_row_id(df)
    assert out.select("id").distinct().count() == 3
    assert prepare.ensure_row_id(out.select("id", "x")).columns == ["id", "x"]


def test_derive_time_keeps_supplied_columns(spark):
    df = spark.createDataFrame([("14102100", 7, None)], "hour string, hour_of_day int, day_of_week int")
    r = prepare.derive_time_if_absent(df).first()
    assert (r["hour_of_day"], r["day_of_week"]) == (7, None)
    r2 = prepare.derive_time_if_absent(df.drop("hour_of_day", "day_of_week")).first()
    assert (r2["hour_of_day"], r2["day_of_week"]) == (0, 3)


def test_filter_label_drops_other_codes(spark):
    df = spark.createDataFrame([(1,), (0,), (-1,), (2,), (None,)], "click int")
    assert sorted(r["label"] for r in prepare.filter_label(df).collect()) == [0.0, 1.0]


def test_ansi_mode_is_left_alone(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([("2503031",), ("x",)], "hour string")
    assert df.select(parse_hour_stamp("hour")).where(F.col("hour").isNotNull()).count() == 2


@pytest.mark.parametrize("stamp,expected", [("9" * 21 + "07", 7), (" 14102124 ", 24), ("5", 5), ("-1203", -3), ("1.5", None), ("", None)])
def test_last_two_digits_of_a_stamp_of_any_length(spark, stamp, expected):
    df = spark.createDataFrame([(stamp,)], "hour string")
    assert df.select(hour_of_day_modulo("hour")).first()[0] == expected
