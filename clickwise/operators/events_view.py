"""A labelled impressions table in the log layout, derived from a generic events table.

Lets the click model and reports run on any ``events`` table
(event_id, ts, user_id, event_type, value, props): the integer in ``props``
and the user id stand in for site, app and device attributes. One projection,
no shuffle; any null input makes what is computed from it null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _txt(c: Column) -> Column:
    return c.cast("string")


def _dbl(c: Column) -> Column:
    return c.cast("double")


def impressions_from_events(events: DataFrame) -> DataFrame:
    """One impression row per events row, repeats included."""
    e = F.col("event_id")
    u = F.col("user_id")
    k = F.regexp_extract(F.col("props"), r"([0-9]+)", 1).try_cast("bigint")
    v = F.col("value")
    return events.select(
        _txt(e).alias("id"),
        F.when(F.col("event_type").isNotNull(), F.when(F.col("event_type") == "click", 1).otherwise(0))
        .cast("int").alias("click"),
        F.regexp_replace(F.substring(F.col("ts").cast("string"), 3, 11), "[- ]", "").alias("hour"),
        _txt(F.lit(1000) + F.pmod(k, F.lit(7))).alias("C1"),
        _txt(F.pmod(k, F.lit(3))).alias("banner_pos"),
        F.concat(F.lit("s"), _txt(k)).alias("site_id"),
        F.concat(F.lit("sd"), _txt(F.pmod(k, F.lit(20)))).alias("site_domain"),
        F.when(F.pmod(e, F.lit(17)) != 0, F.concat(F.lit("sc"), _txt(F.pmod(k, F.lit(5))))).alias("site_category"),
        F.concat(F.lit("a"), _txt(F.pmod(u, F.lit(40)))).alias("app_id"),
        F.concat(F.lit("ad"), _txt(F.pmod(u, F.lit(10)))).alias("app_domain"),
        F.concat(F.lit("ac"), _txt(F.pmod(u, F.lit(5)))).alias("app_category"),
        F.concat(F.lit("d"), _txt(u)).alias("device_id"),
        F.concat(F.lit("ip"), _txt(u), F.lit("-"), _txt(F.pmod(k, F.lit(4)))).alias("device_ip"),
        F.concat(F.lit("m"), _txt(F.pmod(u, F.lit(25)))).alias("device_model"),
        F.when(F.pmod(e, F.lit(23)) != 0, _txt(F.pmod(u, F.lit(4)))).alias("device_type"),
        _txt(F.pmod(k, F.lit(4))).alias("device_conn_type"),
        _dbl(v).alias("C14"),
        _dbl(F.lit(300) + F.lit(20) * F.pmod(k, F.lit(2))).alias("C15"),
        _dbl(F.lit(50) + F.lit(100) * F.pmod(k, F.lit(3))).alias("C16"),
        _dbl(k).alias("C17"),
        _dbl(F.pmod(u, F.lit(4))).alias("C18"),
        _dbl(F.pmod(u, F.lit(64))).alias("C19"),
        _dbl(F.pmod(k, F.lit(10)) - F.lit(1)).alias("C20"),
        _dbl(F.floor(v)).alias("C21"),
    )
