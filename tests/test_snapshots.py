"""Snapshot, profile and window jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from playerlens.functions.text import numeric_id
from playerlens.operators.events import events_in_window
from playerlens.plans import daily, snapshots

SNAP_KEY = ["account_id", "date"]

CASES = [
    (snapshots.snapshot_day_index, "snapshot_day_index", ["account_id", "date", "real_date"]),
    (snapshots.churn_labels, "churn_labels", SNAP_KEY),
    (snapshots.online_time_lags, "online_time_lags", SNAP_KEY),
    (snapshots.weekly_activity_summary, "weekly_activity_summary", SNAP_KEY),
    (snapshots.match_gap_lags_filled, "match_gap_lags_filled", SNAP_KEY),
    (snapshots.account_age_by_date, "account_age_by_date", SNAP_KEY),
    (snapshots.eligible_snapshot_accounts, "eligible_snapshot_accounts", SNAP_KEY),
    (snapshots.churn_rate_by_channel, "churn_rate_by_channel", ["date", "apple_flag"]),
    (snapshots.latest_player_profile, "latest_player_profile", ["account_id"]),
    (snapshots.numeric_account_profiles, "numeric_account_profiles", ["row_seq"]),
    (snapshots.active_accounts, "active_accounts", ["account_id"]),
    (snapshots.events_in_window, "events_in_window", ["event_id"]),
    (daily.daily_activity_metrics, "daily_activity_metrics", ["account_id", "real_date"]),
]


def test_numeric_id_rejects_a_final_line_feed(spark):
    ids = spark.createDataFrame([("123",), ("1.5",), ("123\n",), ("qa_1",), ("",), (None,)], "account_id string")
    assert [row["account_id"] for row in ids.where(numeric_id()).collect()] == ["123", "1.5"]


def test_snapshot_dates_that_lost_their_players_are_emptied(spark, sf001, scratch):
    target, day = os.path.join(scratch, "snapshots"), dt.date(2024, 4, 1)
    first = snapshots.churn_snapshot_table(spark, sf001, day, day, target)
    assert first.count() > 0
    empty = os.path.join(scratch, "no-events")
    for name in ("game_events", "player_profiles"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        (table.limit(0) if name == "game_events" else table).write.parquet(f"{empty}/{name}.parquet")
    again = snapshots.churn_snapshot_table(spark, empty, day, day, target)
    assert again.count() == 0 and again.columns == first.columns


def test_copies_are_looked_for_after_events_are_dealt_out(spark):
    """No task holds its whole part of the log, and rows without an id are told apart by their other values."""
    row = "event_id bigint, account_id string, amount double"
    events = spark.createDataFrame([(1, "a", 0.5), (1, "a", 0.5), (None, "a", 0.5), (None, "b", None), (None, "b", None)], row)
    found = events_in_window(events)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a", 0.5), (None, "a", 0.5), (None, "b", None)]
