"""Property test: hour-stamp parsing agrees with a plain Python reading of the rule."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from clickwise.functions import day_of_week_sunday_first, hour_of_day, iso_day_of_week, parse_hour_stamp


def reference(stamp):
    if stamp is None or not (len(stamp) in (8, 10) and all(c in "0123456789" for c in stamp)):
        return None
    year = 2000 + int(stamp[:2]) if len(stamp) == 8 else int(stamp[:4])
    rest = stamp[2:] if len(stamp) == 8 else stamp[4:]
    try:
        return dt.datetime(year, int(rest[0:2]), int(rest[2:4]), int(rest[4:6]))
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=8, max_size=8) | st.text(alphabet="0123456789", min_size=10, max_size=10)
near_valid = st.builds(
    lambda y, m, d, h, long: (f"{y:04d}" if long else f"{y % 100:02d}") + f"{m:02d}{d:02d}{h:02d}",
    st.integers(2000, 2099), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.booleans(),
)
junk = st.text(alphabet="0123456789 -:ab", max_size=12)
stamps = st.lists(st.one_of(digits, near_valid, junk, st.none()), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(stamps)
def test_parser_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "hour string")
    ts = parse_hour_stamp("hour")
    rows = df.select(
        "hour", ts.alias("ts"), hour_of_day(ts).alias("h"),
        day_of_week_sunday_first(ts).alias("d"), iso_day_of_week(ts).alias("i"),
    ).collect()
    for r in rows:
        exp = reference(r["hour"])
        assert r["ts"] == exp
        if exp is None:
            assert (r["h"], r["d"], r["i"]) == (None, None, None)
        else:
            assert r["h"] == exp.hour
            assert r["i"] == exp.isoweekday()
            assert r["d"] == exp.isoweekday() % 7 + 1
