"""First-week cohort jobs: registration fields, early behaviour features and revenue labels.

Registration range defaults to the whole shipped history (2023-01-01 to 2024-06-30). The
event scan covers the business days the cohort can reach: from the first registration day
to 180 days after the last. Each job reads only the event names its columns need.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.functions.time import ntz_lit, week_monday
from playerlens.operators import cohort, cohort_reviews
from playerlens.schema import (
    AD_END, DAILY_QUEST, DIAMOND_SPEND, FEATURE_COLUMNS, LOGIN, LOGOUT, MATCH_ENDS, PAYMENT,
    REVENUE_LABELS, SAPPHIRE_SPEND, SPEND_CATEGORIES, TALENT,
)
from playerlens.sources.cohort_store import current_versions
from playerlens.sources.tables import read_table, scan_events

FIRST = dt.date(2023, 1, 1)
LAST = dt.date(2024, 6, 30)
HORIZON = 180


def _cohort(spark, data_dir, first, last) -> DataFrame:
    return cohort.cohort_base(read_table(spark, data_dir, "player_profiles"), first, last)


def _features(spark: SparkSession, data_dir: str, first, last, names: Iterable[str] | None,
              horizon: int = 7, accounts: DataFrame | None = None) -> DataFrame:
    players = _cohort(spark, data_dir, first, last)
    if accounts is not None:
        players = players.join(accounts, "account_id", "left_semi")
    events = cohort.within_reach(scan_events(spark, data_dir, first, last, names=names, lookahead_days=horizon - 1), players, horizon)
    return cohort.cohort_features(players, cohort.cohort_daily(events), horizon)


def cohort_base(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """Registered players with registration days and the fields the revenue model encodes."""
    return _cohort(spark, data_dir, first, last)


def revenue_horizons(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """Money paid within 60, 90, 120 and 180 days of registration; refunds included."""
    return _features(spark, data_dir, first, last, [PAYMENT], HORIZON).select(
        "account_id", "register_date", *REVENUE_LABELS)


def early_payments(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """First-week payment count, total, average, and the first payment's amount and day."""
    return _features(spark, data_dir, first, last, [PAYMENT]).select(
        "account_id", "pay_count_7days", "pay_amount_7days", "pay_amount_avg", "first_pay_amount", "first_pay_day")


def early_ads(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """First-week successful ads: count, income, first day and ads per ad day."""
    return _features(spark, data_dir, first, last, [AD_END]).select(
        "account_id", "iaa_count_7days", "iaa_income_7days", "iaa_first_day", "iaa_click_avg")


def retention_flags(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """Whether the player logged in on each of days 2 to 7."""
    return _features(spark, data_dir, first, last, [LOGIN]).select(
        "account_id", *[f"login_day{k}" for k in range(2, 8)])


def early_online_time(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """Online minutes on each of the first seven days."""
    return _features(spark, data_dir, first, last, [LOGOUT]).select(
        "account_id", *[f"online_time_day{k}" for k in range(1, 8)])


def trend_slopes(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """Least-squares trend over days 1-7 of six daily behaviour series."""
    names = [LOGIN, LOGOUT, *MATCH_ENDS, DAILY_QUEST, AD_END]
    return _features(spark, data_dir, first, last, names).select(
        "account_id", *[f"{s}_slope" for s in cohort.TREND_SERIES])


def trend_counts(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """Day-on-day rises over days 1-7 of eight daily behaviour series."""
    names = [LOGIN, LOGOUT, *MATCH_ENDS, DAILY_QUEST, AD_END, DIAMOND_SPEND, SAPPHIRE_SPEND]
    return _features(spark, data_dir, first, last, names).select(
        "account_id", *[f"{s}_slope_count" for s in cohort.RISE_SERIES])


def battle_stats(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """First-week matches, win ratio, strength gap, latency and rank, overall and against humans."""
    return _features(spark, data_dir, first, last, list(MATCH_ENDS)).select(
        "account_id", "battle", "battle_win_ratio", "battle_power_diff", "battle_ping", "battle_rank_class",
        "battle_real", "battle_real_count", "battle_real_win_ratio", "battle_real_power_diff")


def spend_by_category(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """First-week diamond spend in each listed shop category."""
    return _features(spark, data_dir, first, last, [DIAMOND_SPEND]).select(
        "account_id", *[f"diamond_{c}" for c in SPEND_CATEGORIES])


def currency_totals(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """First-week diamond, sticker and sapphire spend, in total and per active day."""
    return _features(spark, data_dir, first, last, None).select(
        "account_id", "diamond_consume", "diamond_consume_avg", "diamond_sticker", "diamond_sticker_avg",
        "sapphire_consume_avg")


def early_progress(spark: SparkSession, data_dir: str, first=FIRST, last=LAST) -> DataFrame:
    """First-week quests, talents, training level, busiest talent day and active days."""
    return _features(spark, data_dir, first, last, None).select(
        "account_id", "quest", "talent_sum", "level_training", "talent_max_count", "day")


def cohort_feature_table(spark: SparkSession, data_dir: str, first=FIRST, last=LAST,
                         computed_at: dt.datetime = dt.datetime(2024, 7, 1), accounts: DataFrame | None = None) -> DataFrame:
    """One row per registered player in the stored cohort layout: registration fields, the 71
    first-week features as doubles, the four revenue labels and the computation time. With
    `accounts` (account_id), only those players."""
    feats = _features(spark, data_dir, first, last, None, HORIZON, accounts)
    return feats.select(
        "account_id", "register_date", "register_date_utc8", "channel", "first_player", "country",
        *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS],
        *REVENUE_LABELS, ntz_lit(computed_at).alias("updated_at"))


def weekly_cohort_revenue(spark: SparkSession, data_dir: str, first=FIRST, last=LAST,
                          last_day: dt.date = LAST) -> DataFrame:
    """Per weekly registration cohort: players, first-week payers and revenue, 180-day revenue
    and whether the 180 days are complete by the last observed business day."""
    feats = _features(spark, data_dir, first, last, [PAYMENT], HORIZON)
    weekly = (feats.groupBy(week_monday("register_date").alias("week_start"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("accounts"),
                   F.count(F.when(F.col("pay_count_7days") > 0, 1)).cast("bigint").alias("payers_7d"),
                   F.sum("pay_amount_7days").alias("revenue_7d"),
                   F.sum("revenue_180").alias("revenue_180")))
    complete = F.date_add("week_start", 6 + HORIZON - 1) <= F.lit(last_day)
    return weekly.withColumn("complete", complete)


def cohort_life_curve(spark: SparkSession, data_dir: str, last_day: dt.date = LAST) -> DataFrame:
    """How long each week's new players stay and how their spending builds up, by day since registration."""
    players = _cohort(spark, data_dir, dt.date(1970, 1, 1), last_day)
    return cohort_reviews.life_curve(players, scan_events(spark, data_dir, names=[LOGIN, PAYMENT]), last_day, HORIZON)


def strategy_change_effect(spark: SparkSession, data_dir: str, change_date: dt.date = dt.date(2024, 1, 1), days: int = 28) -> DataFrame:
    """First-week spending and engagement of players who registered before and after a change in operations.

    Both groups span `days` registration days; the earlier one ends a week before the change, so
    that its first weeks are not touched by it.
    """
    first, last = change_date - dt.timedelta(days=days + 6), change_date + dt.timedelta(days=days - 1)
    players = _features(spark, data_dir, first, last, [PAYMENT, LOGIN, LOGOUT]).filter(
        ~F.col("register_date").between(F.lit(change_date - dt.timedelta(days=6)), F.lit(change_date - dt.timedelta(days=1))))
    online = sum((F.col(f"online_time_day{k}") for k in cohort.DAYS), F.lit(0.0))
    measured = players.select("register_date", F.when(F.col("pay_count_7days") > 0, 1).otherwise(0).alias("payer_7d"),
                              "pay_amount_7days", "login_day7", online.alias("online_minutes_7d"))
    return cohort_reviews.before_and_after(measured, measured.columns[1:], change_date)


def cohort_store_reconciliation(spark: SparkSession, data_dir: str, first_day: dt.date = FIRST, last_day: dt.date = LAST) -> DataFrame:
    """Players whose stored revenue labels are missing or no longer match their payments.

    Covers players whose 180 days lie within the event log.
    """
    last = last_day - dt.timedelta(days=HORIZON - 1)
    stored = current_versions(read_table(spark, data_dir, "ltv_cohorts"))
    return cohort_reviews.label_reconciliation(revenue_horizons(spark, data_dir, first_day, last), stored,
                                               read_table(spark, data_dir, "player_profiles"), first_day, last)
