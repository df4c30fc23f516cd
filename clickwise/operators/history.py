"""What a device, site or app did before: impressions and clicks in earlier hours.

A running count over rows would put every row of a busy value in one task. Here
rows are first added up per value and hour, so a value has one row for each hour it
was seen in, and only these short lists are summed up in order. The sums then meet
the impressions again by value and hour, which spreads even a value with a third of
all rows over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions import parse_hour_stamp
from clickwise.operators.dedupe import dedupe_impressions
from clickwise.operators.prepare import filter_label
from clickwise.session import stage_table

HISTORY_KEYS = {"device": "device_id", "site": "site_id", "app": "app_id"}
HISTORY_COLS = [f"{name}_{count}" for name in HISTORY_KEYS for count in ("impressions", "clicks")]


def counted_impressions(log: DataFrame) -> DataFrame:
    """Rows that count as history: the latest per id, clicked or not, in an hour that parses."""
    latest = filter_label(dedupe_impressions(log))
    return latest.withColumn("event_hour", parse_hour_stamp("hour")).where("event_hour IS NOT NULL")


def _earlier(counted: DataFrame, asked: DataFrame, key: str) -> DataFrame:
    """Impressions and clicks before each hour that a value is asked for or seen in."""
    seen = counted.groupBy(key, "event_hour").agg(F.count(F.lit(1)).alias("n"), F.sum("click").alias("clicked"))
    hours = asked.select(key, "event_hour").distinct().select("*", F.lit(0).alias("n"), F.lit(0).alias("clicked"))
    hourly = seen.unionByName(hours).where(F.col(key).isNotNull() & F.col("event_hour").isNotNull())
    hourly = hourly.groupBy(key, "event_hour").agg(F.sum("n").alias("n"), F.sum("clicked").alias("clicked"))
    before = Window.partitionBy(key).orderBy("event_hour").rowsBetween(Window.unboundedPreceding, -1)
    return hourly.select(key, "event_hour", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("n", "clicked")))


def with_history(impressions: DataFrame, counted: DataFrame) -> DataFrame:
    """Add to each impression what ``counted`` rows with the same device, site and app did in earlier hours.

    ``impressions`` has the keys and ``event_hour``. Counts are 0 without history and
    null where the value or the hour is null.
    """
    out = impressions
    for name, key in HISTORY_KEYS.items():
        earlier = _earlier(counted, impressions, key).select(
            key, "event_hour", F.col("n").cast("long").alias(f"{name}_impressions"), F.col("clicked").cast("long").alias(f"{name}_clicks")
        )
        out = out.join(earlier, [key, "event_hour"], "left")
    return out


def impression_history(log: DataFrame) -> DataFrame:
    """id, event_hour and the six counts of every row that counts as history itself.

    These rows are found once and written, since each of the three counts reads them.
    """
    counted = stage_table(counted_impressions(log).select("id", "event_hour", "click", *HISTORY_KEYS.values()), "counted")
    return with_history(counted, counted).select("id", "event_hour", *HISTORY_COLS)
