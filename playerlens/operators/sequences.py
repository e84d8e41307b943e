"""Match sequences: each start paired with the next end, and gaps between starts.

Both are forward as-of lookups: for a time t in one set, the earliest time in another set
that is strictly later, within the same account, business day and mode. Written as an
all-pairs join they are quadratic per group. Here they are windows instead, and the window
partitions are split by business hour so that one very busy account cannot put a whole
day of its events into one task:

1. inside each (group, hour) a descending running minimum finds the next later time in
   the same hour;
2. a small per-(group, hour) table gives, through a window over at most 24 rows per group,
   the earliest time in any later hour of the same group;
3. rows with no later time in their own hour take that value through an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.functions.text import match_mode
from playerlens.functions.time import business_day, business_hour, epoch_micros
from playerlens.schema import MATCH_ENDS, MATCH_STARTS

GROUP = ("account_id", "real_date", "mode")


def later_times(rows: DataFrame, keys: Sequence[str], time_col: str, bucket_col: str,
                is_left: Column, rights: dict[str, Column]) -> DataFrame:
    """For each distinct (keys, time) of the left rows, the earliest strictly later time of each right set.

    `rows` holds all sets, told apart by `is_left` and the conditions in `rights` (a row may be
    in several). The bucket is a coarse, non-decreasing function of time within a key group
    (such as the hour). Output: keys, bucket, time, its microseconds `us`, and for each name in
    `rights` those of the later time, null if there is none.

    Both window steps and the join read the same shuffle on (keys, bucket), so the input
    is scanned and shuffled once.
    """
    keys, names = list(keys), list(rights)
    rows = rows.select(*keys, bucket_col, time_col, is_left.alias("_left"), epoch_micros(time_col).alias("us"),
                       *[F.when(right, epoch_micros(time_col)).alias(f"_{name}") for name, right in rights.items()])
    part = Window.partitionBy(*keys, bucket_col)
    in_bucket = part.orderBy(F.col("us").desc()).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", *[F.min(f"_{name}").over(in_bucket).alias(f"_{name}_next") for name in names],
                       *[F.min(f"_{name}").over(part).alias(f"_{name}_first") for name in names])

    later = (Window.partitionBy(*keys).orderBy(F.col(bucket_col).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    buckets = rows.groupBy(*keys, bucket_col).agg(*[F.min(f"_{name}_first").alias(f"_{name}_first") for name in names])
    buckets = buckets.select(*keys, bucket_col, *[F.min(f"_{name}_first").over(later).alias(f"_{name}_later") for name in names])

    starts = rows.filter("_left").select(*keys, bucket_col, time_col, "us", *[f"_{name}_next" for name in names]).distinct()
    return starts.join(buckets, [*keys, bucket_col], "left").select(
        *keys, bucket_col, time_col, "us", *[F.coalesce(f"_{name}_next", f"_{name}_later").alias(name) for name in names])


def seconds_to(name: str) -> Column:
    """Whole seconds from a row of `later_times` to its later time `name`."""
    return F.floor((F.col(name) - F.col("us")) / F.lit(1_000_000)).cast("bigint")


def _pairs(found: DataFrame, name: str) -> DataFrame:
    """Match starts that have a later time, with both times and the seconds between."""
    later = F.timestamp_add("MICROSECOND", F.col(name) - F.col("us"), F.col("event_time"))
    return found.filter(F.col(name).isNotNull()).select(
        "account_id", "real_date", "mode", F.col("event_time").alias("start_time"), later.alias(f"{name}_time"),
        seconds_to(name).alias("seconds"))


def match_events(events: DataFrame) -> DataFrame:
    """Match starts and ends of known players with business day, hour and mode.

    Copies need no dedupe here: equal starts collapse to one, and a copied end cannot
    change an earliest time.
    """
    names = list(MATCH_STARTS + MATCH_ENDS)
    return (events.filter(F.col("event_name").isin(names) & F.col("account_id").isNotNull())
            .select("account_id", "event_time", "event_name",
                    business_day("event_time").alias("real_date"),
                    business_hour("event_time").alias("bucket"),
                    match_mode("event_name").alias("mode"),
                    F.col("event_name").isin(list(MATCH_STARTS)).alias("is_start")))


def match_durations(events: DataFrame) -> DataFrame:
    """Each distinct start with the first later end of the same account, day and mode."""
    return _pairs(later_times(match_events(events), GROUP, "event_time", "bucket", F.col("is_start"), {"end": ~F.col("is_start")}), "end")


def match_start_gaps(events: DataFrame) -> DataFrame:
    """Each distinct start with the next distinct start of the same account, day and mode."""
    starts = match_events(events).filter("is_start")
    return _pairs(later_times(starts, GROUP, "event_time", "bucket", F.lit(True), {"next_start": F.lit(True)}), "next_start")


def match_seconds(events: DataFrame) -> DataFrame:
    """Each distinct start with the seconds to its end and to the next start, from one scan; null without one."""
    found = later_times(match_events(events), GROUP, "event_time", "bucket", F.col("is_start"),
                        {"end": ~F.col("is_start"), "next_start": F.col("is_start")})
    return found.select("account_id", "real_date", "mode", seconds_to("end").alias("to_end"),
                        seconds_to("next_start").alias("to_next_start")).filter("to_end is not null or to_next_start is not null")


def per_mode_daily(rows: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """Sum seconds per account and day, one column per mode, null where a mode is absent."""
    return rows.groupBy("account_id", "real_date").agg(
        *[F.sum(F.when(F.col("mode") == m, F.col("seconds"))).cast("bigint").alias(f"{prefix}{m}{suffix}")
          for m in ("ranked", "unranked")])
