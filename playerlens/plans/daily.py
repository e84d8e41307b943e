"""Daily activity jobs over the whole event log: one row per player and business day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playerlens.operators import daily, events as ev, sequences
from playerlens.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_events")


def daily_online_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online minutes per player and day from valid logouts, each session capped at 3 hours."""
    return daily.daily_metrics(_log(spark, data_dir), ["online_time"])


def daily_first_login_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest business hour, from 05:00 on, at which the player logged in."""
    return daily.daily_metrics(_log(spark, data_dir), ["first_hour"])


def daily_login_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 on each business day with a login."""
    return daily.daily_metrics(_log(spark, data_dir), ["login_counts"])


def daily_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished ranked and unranked matches per day, counted from end events."""
    return daily.daily_metrics(_log(spark, data_dir), ["game_ranked_counts", "game_unranked_counts"])


def daily_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won ranked and unranked matches per day."""
    return daily.daily_metrics(_log(spark, data_dir), ["game_ranked_wins", "game_unranked_wins"])


def daily_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest player and training level reported at logout per day."""
    return daily.daily_metrics(_log(spark, data_dir), ["level", "level_training"])


def daily_talent_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 on each business day with a talent development."""
    return daily.daily_metrics(_log(spark, data_dir), ["development_talent"])


def daily_quest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quests completed per day."""
    return daily.daily_metrics(_log(spark, data_dir), ["quest"])


def daily_rewarded_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest value of the rewarded-ad counter over successful rewarded ads of the day."""
    return daily.daily_metrics(_log(spark, data_dir), ["iaa_daily_count"])


def daily_diamond_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diamonds spent per day, positive amounts only."""
    return daily.daily_metrics(_log(spark, data_dir), ["diamond_consume"])


def match_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match start paired with the first later end of the same player, day and mode."""
    return sequences.match_durations(_log(spark, data_dir))


def match_start_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each match start to the next start of the same player, day and mode."""
    return sequences.match_start_gaps(_log(spark, data_dir))


def daily_match_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds in ranked and unranked matches per day, from paired starts and ends."""
    return daily.daily_match_time(_log(spark, data_dir))


def daily_match_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total seconds between consecutive match starts per day and mode."""
    return daily.daily_match_gap(_log(spark, data_dir))


def daily_activity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All daily metrics in one wide table; a metric with no data that day is null."""
    return daily.daily_activity_metrics(_log(spark, data_dir))


def business_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct player event with its business day and hour."""
    return ev.business_day_events(_log(spark, data_dir))


def capped_session_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid logout's session length in minutes, capped at 180."""
    return ev.capped_session_minutes(_log(spark, data_dir))


def daily_active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active players per business day, from mergeable sketches."""
    return ev.daily_active_accounts_approx(_log(spark, data_dir))


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies, guest rows, late and early arrivals and broken sessions per day and event name."""
    return ev.event_quality_audit(_log(spark, data_dir))
