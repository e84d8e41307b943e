"""Churn snapshot jobs: lookback expansion, lags, weekly summaries, labels and eligibility.

Snapshot dates default to the last quarter of the shipped history whose churn windows are
complete (2024-04-01 to 2024-06-25). The event scan is limited to the business days the
dates can see: 21 days before the first date and 5 after the last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.functions.time import date_lit
from playerlens.operators import daily, profiles, snapshots
from playerlens.operators.churn import churn_probabilities
from playerlens.operators.events import active_accounts as distinct_active
from playerlens.operators.events import events_in_window as distinct_window
from playerlens.operators.ranking import row_numbers
from playerlens.schema import SNAPSHOT_EVENT_NAMES
from playerlens.session import output_path
from playerlens.sources.tables import read_table, scan_events

FIRST = dt.date(2024, 4, 1)
LAST = dt.date(2024, 6, 25)


def _window_events(spark: SparkSession, data_dir: str, first, last) -> DataFrame:
    return scan_events(spark, data_dir, first, last, lookback_days=snapshots.LOOKBACK_DAYS,
                       lookahead_days=snapshots.CHURN_DAYS)


def _online(spark, data_dir, first, last) -> DataFrame:
    return daily.daily_metrics(_window_events(spark, data_dir, first, last), ["online_time"])


def _latest_profiles(spark, data_dir) -> DataFrame:
    return profiles.latest_player_profile(read_table(spark, data_dir, "player_profiles"))


def snapshot_day_index(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """Each online day attached to every snapshot date whose 21-day lookback holds it."""
    return snapshots.snapshot_day_index(_online(spark, data_dir, first, last), first, last)


def churn_labels(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """lost = 1 for players active in the lookback but not online in the five following days."""
    return snapshots.churn_labels(_online(spark, data_dir, first, last), first, last)


def online_time_lags(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """Daily online minutes over the 21 lookback days as 21 columns, oldest first."""
    return snapshots.online_time_lags(_online(spark, data_dir, first, last), first, last)


def weekly_activity_summary(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """Weekly counts and sums of daily metrics over the three weeks before each date."""
    activity = daily.daily_activity_metrics(_window_events(spark, data_dir, first, last))
    return snapshots.weekly_activity_summary(activity, first, last)


def match_gap_lags_filled(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """Daily match-start gaps over the lookback, missing days filled with the date's column maximum."""
    activity = daily.daily_activity_metrics(_window_events(spark, data_dir, first, last))
    return snapshots.match_gap_lags_filled(activity, first, last)


def account_age_by_date(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """Age in days of every player on every snapshot date since its role-creation day."""
    return profiles.account_age_by_date(_latest_profiles(spark, data_dir), first, last)


def eligible_snapshot_accounts(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """Players at least 14 days old that were online the day before the snapshot date."""
    candidates = snapshots.snapshot_candidates(_online(spark, data_dir, first, last), first, last)
    eligible = snapshots.eligible_accounts(candidates, _latest_profiles(spark, data_dir))
    return eligible.select("account_id", "date", "create_days")


def churn_rate_by_channel(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """Share of eligible players who churn, per snapshot date and Apple-channel flag."""
    candidates = snapshots.snapshot_candidates(_online(spark, data_dir, first, last), first, last)
    eligible = snapshots.eligible_accounts(candidates, _latest_profiles(spark, data_dir))
    return snapshots.churn_rate_by_channel(eligible)


def churn_snapshot_table(spark: SparkSession, data_dir: str, first=FIRST, last=LAST,
                         out_dir: str | None = None) -> DataFrame:
    """Build the 260-column snapshot table and write it partitioned by snapshot date.

    Rewriting a date range replaces exactly its date partitions: each also gets one row without
    account_id, so a date that has lost all its players is overwritten too. Returns the
    written rows of players.
    """
    activity = daily.daily_activity_metrics(_window_events(spark, data_dir, first, last))
    table = snapshots.churn_snapshot_table(activity, _latest_profiles(spark, data_dir), first, last)
    target = out_dir or output_path(spark, "churn_snapshots")
    dates = spark.range(1).select(F.explode(F.sequence(date_lit(first), date_lit(last))).alias("date"))
    (table.unionByName(dates, allowMissingColumns=True).hint("rebalance", "date")    # splits dates too large for one file
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(target))
    written = spark.read.schema(table.schema).parquet(target).where("account_id is not null")
    return written.filter(F.col("date").between(date_lit(first), date_lit(last))).select(*table.columns)


def churn_risk_forecast(spark: SparkSession, data_dir: str, train_start=dt.date(2024, 3, 1), first=dt.date(2024, 6, 1),
                        last=dt.date(2024, 6, 30), last_day=dt.date(2024, 6, 30), out_dir: str | None = None) -> DataFrame:
    """Players active on each date, ranked by their risk of staying away for the next five days.

    The model learns from snapshots whose labels were known before `first`. Snapshots are
    stored apart from the churn snapshot table, as the latest dates have no complete label.
    `lost` is null where the five days go beyond `last_day`.
    """
    table = churn_snapshot_table(spark, data_dir, train_start, last, out_dir or output_path(spark, "churn_forecast"))
    labelled = F.col("date") < F.date_sub(date_lit(first), snapshots.CHURN_DAYS)
    scored = churn_probabilities(table.filter(labelled), table.filter(F.col("date") >= date_lit(first)))
    ranked = row_numbers(scored.withColumn("_falling", -F.col("churn_probability")), ["_falling", "account_id"], ["date"], "risk_rank")
    complete = F.date_add("date", snapshots.CHURN_DAYS) <= date_lit(last_day)
    return ranked.select("account_id", "date", "churn_probability", F.col("risk_rank").cast("int").alias("risk_rank"),
                         F.when(complete, F.col("lost")).alias("lost"))


def active_accounts(spark: SparkSession, data_dir: str, first=dt.date(2023, 1, 1),
                    last=dt.date(2024, 6, 30)) -> DataFrame:
    """Distinct players with a recorded online session in a business-day range."""
    return distinct_active(scan_events(spark, data_dir, first, last, names=["logout"]))


def events_in_window(spark: SparkSession, data_dir: str, first=dt.date(2024, 1, 22),
                     last=dt.date(2024, 6, 23), names=None) -> DataFrame:
    """Distinct events with the given names in [first - 21, last + 6] business days."""
    scan = scan_events(spark, data_dir, first, last, names=names or SNAPSHOT_EVENT_NAMES,
                       lookback_days=21, lookahead_days=6)
    return distinct_window(scan)


def latest_player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest profile version per player with role-creation day and Apple flag."""
    return _latest_profiles(spark, data_dir)


def numeric_account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows of real players: ids made of digits and dots."""
    return profiles.numeric_account_profiles(read_table(spark, data_dir, "player_profiles"))
