"""Event-log cleaning and per-event tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.functions.time import business_day, business_hour, epoch_micros
from playerlens.schema import LOGOUT, SESSION_CAP_MINUTES

SHARES = 200    # of a log whose copies are looked for one share at a time: the most that Spark writes without sorting them in memory


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id.

    Resent copies are equal in every column, so comparing all selected columns, event_id
    among them, keeps one of each and needs no sort. Callers filter and
    project before this step: the filters are row-wise, so they commute with the dedupe and
    shrink the shuffle, which is keyed by event_id and so spreads evenly even when a single
    account sends a large share of the log.

    Rows are dealt out before they are compared. Few events are resent, so a task that looked for
    copies in its part of the files first would hold nearly all of it in memory. Fractions are no
    key here: Spark compares them in a normal form and would deal the rows out again.
    """
    keys = [name for name, kind in events.dtypes if kind not in ("double", "float")]
    return events.repartition(SHARES, *keys).distinct()


def player_events(events: DataFrame) -> DataFrame:
    """Distinct events of known players (guest events have no account)."""
    return distinct_events(events.filter(F.col("account_id").isNotNull()))


def with_business_time(events: DataFrame) -> DataFrame:
    """Add real_date (business day) and business_hour."""
    return (events.withColumn("real_date", business_day("event_time"))
            .withColumn("business_hour", business_hour("event_time")))


def business_day_events(events: DataFrame) -> DataFrame:
    """Each distinct player event with its business day and hour."""
    tagged = player_events(events.select("event_id", "account_id", "event_name", "event_time"))
    return tagged.select(
        "event_id", "account_id", "event_name", "event_time",
        business_day("event_time").alias("business_day"),
        business_hour("event_time").alias("business_hour"),
    )


def valid_session(col: str = "online_time"):
    """A logout whose session length is known and not negative."""
    return (F.col("event_name") == LOGOUT) & F.col(col).isNotNull() & (F.col(col) >= 0)


def session_minutes(col: str = "online_time", cap: float = SESSION_CAP_MINUTES):
    """Session length in minutes, capped; only meaningful where valid_session holds."""
    return F.least(F.col(col) / F.lit(60.0), F.lit(float(cap)))


def capped_session_minutes(events: DataFrame, cap: float = SESSION_CAP_MINUTES) -> DataFrame:
    """Each valid logout as capped minutes, with its business day."""
    logouts = events.filter(valid_session() & F.col("account_id").isNotNull())
    logouts = distinct_events(logouts.select("event_id", "account_id", "event_time", "event_name",
                                             "online_time"))
    return logouts.select(
        "event_id", "account_id", business_day("event_time").alias("business_day"),
        session_minutes(cap=cap).alias("minutes"),
    )


def events_in_window(events: DataFrame) -> DataFrame:
    """Distinct events of a pre-filtered scan, all columns unchanged (guest rows kept)."""
    return distinct_events(events)


def active_accounts(events: DataFrame) -> DataFrame:
    """Distinct players with a valid logout among the given events."""
    return (events.filter(valid_session() & F.col("account_id").isNotNull())
            .select("account_id").distinct())


def daily_active_accounts_approx(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct players per business day with a mergeable HLL sketch.

    lgConfigK 14 gives a relative standard error near 0.8%; small days stay in the
    sketch's exact list and set modes. Copies and repeats do not change a sketch, so the
    log needs no dedupe, and the per-day partial sketches merge map-side before the shuffle.
    """
    rows = events.filter(F.col("account_id").isNotNull()).select(
        business_day("event_time").alias("business_day"), "account_id")
    return (rows.groupBy("business_day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_config_k)).alias("active_accounts"))
            .select("business_day", F.col("active_accounts").cast("bigint")))


def event_quality_audit(events: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per business day and event name: copies, guest rows, late and early arrivals, broken sessions.

    A first aggregate per event_id counts copies; the second rolls events up per day and
    name with map-side partial aggregation, so no group is ever collected whole.
    """
    late_micros = late_hours * 3600 * 1_000_000
    lag = epoch_micros("ingest_time") - epoch_micros("event_time")
    per_event = (events
                 .select("event_id", "event_name", business_day("event_time").alias("business_day"),
                         F.col("account_id").isNull().alias("guest"),
                         (lag > late_micros).alias("late"), (lag < 0).alias("early"),
                         ((F.col("event_name") == LOGOUT)
                          & (F.col("online_time").isNull() | (F.col("online_time") < 0))).alias("bad_online"))
                 .groupBy("business_day", "event_name", "event_id")
                 .agg(F.count(F.lit(1)).alias("copies"), F.max("guest").alias("guest"),
                      F.max("late").alias("late"), F.max("early").alias("early"),
                      F.max("bad_online").alias("bad_online")))
    def flag(c: str):
        return F.sum(F.when(F.col(c), 1).otherwise(0)).cast("bigint")

    return (per_event.groupBy("business_day", "event_name")
            .agg(F.sum("copies").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).cast("bigint").alias("event_count"),
                 flag("guest").alias("guest_events"), flag("late").alias("late_events"),
                 flag("early").alias("early_events"), flag("bad_online").alias("bad_online"))
            .withColumn("resent_rows", F.col("row_count") - F.col("event_count"))
            .select("business_day", "event_name", "row_count", "event_count", "resent_rows",
                    "guest_events", "late_events", "early_events", "bad_online"))
