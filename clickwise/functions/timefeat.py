"""Hour-stamp parsing and the time features derived from it.

An hour stamp is valid when it is exactly 8 digits ``yyMMddHH`` (year 2000+yy)
or exactly 10 digits ``yyyyMMddHH`` naming a real date and an hour 00-23. It is
read as wall-clock time (``timestamp_ntz``), so no session time zone can shift
an hour inside a daylight-saving gap. Anything else yields null, never an
error, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_hour_stamp(c) -> Column:
    """Start of the event hour as ``timestamp_ntz``; null when the stamp is invalid."""
    s = _as_col(c).cast("string")
    digits_only = F.translate(s, "0123456789", "") == F.lit("")
    is8 = (F.length(s) == 8) & digits_only
    is10 = (F.length(s) == 10) & digits_only

    def part(pos8: int, pos10: int, n: int) -> Column:
        return (
            F.when(is8, F.substring(s, pos8, n))
            .when(is10, F.substring(s, pos10, n))
            .cast("int")
        )

    year = F.when(is8, F.substring(s, 1, 2).cast("int") + 2000).when(
        is10, F.substring(s, 1, 4).cast("int")
    )
    return F.try_make_timestamp_ntz(
        year, part(3, 5, 2), part(5, 7, 2), part(7, 9, 2), F.lit(0), F.lit(0)
    )


def hour_of_day(event_hour) -> Column:
    """Hour 0-23 of a parsed event hour."""
    return F.hour(_as_col(event_hour)).cast("int")


def day_of_week_sunday_first(event_hour) -> Column:
    """Weekday with Sunday 1 through Saturday 7 (the training convention)."""
    return F.dayofweek(_as_col(event_hour)).cast("int")


def iso_day_of_week(event_hour) -> Column:
    """Weekday with Monday 1 through Sunday 7."""
    return (F.weekday(_as_col(event_hour)) + 1).cast("int")


def hour_of_day_modulo(stamp) -> Column:
    """The stamp read as a whole number modulo 100, unchecked (99 is possible).

    Surrounding white space is ignored; anything that is not a whole number
    gives null. The last two digits decide, so numbers may be of any length.
    """
    t = F.regexp_replace(_as_col(stamp).cast("string"), r"^\s+|\s+$", "")
    whole = t.rlike(r"^[+-]?[0-9]+$")
    last = F.regexp_extract(t, "[0-9]{1,2}$", 0)
    return F.when(whole, F.when(t.startswith("-"), F.concat(F.lit("-"), last)).otherwise(last)).try_cast("int")
