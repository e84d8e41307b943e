"""Daily activity metrics per account and business day.

Each metric is a spec: which events qualify, what value they carry, and how the day's
values combine. One spec list drives both the single-metric tables (a row wherever the
metric has a qualifying event) and the wide daily table, where every metric runs in the
same aggregate over one scan and one dedupe, and a metric without data that day is null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.operators.events import distinct_events, session_minutes, valid_session, with_business_time
from playerlens.operators.sequences import match_durations, match_seconds, match_start_gaps, per_mode_daily
from playerlens.schema import (
    AD_END, AD_REWARD_TYPE, AD_SUCCESS, DAILY_QUEST, DIAMOND_SPEND, LOGIN, LOGOUT, MATCH_MODES,
    RANKED_END, TALENT, UNRANKED_END, WIN_RESULT,
)

@dataclass(frozen=True)
class DailyMetric:
    """One daily column: qualifying events, their value, and the day's combination."""

    name: str
    events: tuple[str, ...]
    qualifies: Callable[[], Column]
    value: Callable[[], Column]
    combine: Callable[[Column], Column]
    dtype: str


def _name(n: str) -> Callable[[], Column]:
    return lambda: F.col("event_name") == n


def _one() -> Column:
    return F.lit(1)


def _count(c: Column) -> Column:
    return F.sum(c)


DAILY_METRICS: dict[str, DailyMetric] = {m.name: m for m in [
    DailyMetric("online_time", (LOGOUT,), valid_session, session_minutes, F.sum, "double"),
    DailyMetric("first_hour", (LOGIN,), lambda: (F.col("event_name") == LOGIN) & (F.col("business_hour") >= 5),
                lambda: F.col("business_hour"), F.min, "int"),
    DailyMetric("login_counts", (LOGIN,), _name(LOGIN), _one, F.max, "int"),
    DailyMetric("game_ranked_counts", (RANKED_END,), _name(RANKED_END), _one, _count, "bigint"),
    DailyMetric("game_unranked_counts", (UNRANKED_END,), _name(UNRANKED_END), _one, _count, "bigint"),
    DailyMetric("game_ranked_wins", (RANKED_END,),
                lambda: (F.col("event_name") == RANKED_END) & (F.col("game_result") == WIN_RESULT),
                _one, _count, "bigint"),
    DailyMetric("game_unranked_wins", (UNRANKED_END,),
                lambda: (F.col("event_name") == UNRANKED_END) & (F.col("game_result") == WIN_RESULT),
                _one, _count, "bigint"),
    DailyMetric("level", (LOGOUT,), _name(LOGOUT), lambda: F.col("level"), F.max, "bigint"),
    DailyMetric("level_training", (LOGOUT,), _name(LOGOUT), lambda: F.col("level_training"), F.max, "bigint"),
    DailyMetric("development_talent", (TALENT,), _name(TALENT), _one, F.max, "int"),
    DailyMetric("quest", (DAILY_QUEST,), _name(DAILY_QUEST), _one, _count, "bigint"),
    DailyMetric("iaa_daily_count", (AD_END,),
                lambda: ((F.col("event_name") == AD_END) & (F.col("iaa_result") == AD_SUCCESS)
                         & (F.col("iaa_type") == AD_REWARD_TYPE)),
                lambda: F.col("iaa_daily_count"), F.max, "bigint"),
    DailyMetric("diamond_consume", (DIAMOND_SPEND,),
                lambda: (F.col("event_name") == DIAMOND_SPEND) & (F.col("diamond_consume_amount") > 0),
                lambda: F.col("diamond_consume_amount"), F.sum, "bigint"),
]}

# Metrics whose rows come from paired match events rather than from single events.
SEQUENCE_METRICS = ("game_ranked_time", "game_unranked_time", "game_ranked_next_time",
                    "game_unranked_next_time")

# Column order of the wide daily table.
ACTIVITY_COLUMNS = ("online_time", "first_hour", "login_counts", "game_ranked_time", "game_unranked_time",
                    "game_ranked_next_time", "game_unranked_next_time", "game_ranked_counts",
                    "game_unranked_counts", "level", "level_training", "development_talent", "quest",
                    "iaa_daily_count", "diamond_consume")


def _qualifying_values(events: DataFrame, metrics: Sequence[DailyMetric]) -> DataFrame:
    """Distinct player events that qualify for at least one metric, one value column per metric.

    The name list is pushed to the scan; the finer conditions and the value columns are
    computed before the dedupe, which therefore shuffles only the few columns needed.
    """
    names = sorted({n for m in metrics for n in m.events})
    keep = None
    for m in metrics:
        keep = m.qualifies() if keep is None else keep | m.qualifies()
    tagged = with_business_time(
        events.filter(F.col("event_name").isin(names) & F.col("account_id").isNotNull()))
    values = tagged.filter(keep).select(
        "event_id", "account_id", "real_date", *[F.when(m.qualifies(), m.value()).alias(m.name) for m in metrics])
    return distinct_events(values).drop("event_id")


def daily_metrics(events: DataFrame, names: Sequence[str]) -> DataFrame:
    """A row per account and day with a qualifying event for any of the named metrics."""
    metrics = [DAILY_METRICS[n] for n in names]
    values = _qualifying_values(events, metrics)
    return values.groupBy("account_id", "real_date").agg(
        *[m.combine(F.col(m.name)).cast(m.dtype).alias(m.name) for m in metrics])


def daily_match_time(events: DataFrame) -> DataFrame:
    return per_mode_daily(match_durations(events), "game_", "_time")


def daily_match_gap(events: DataFrame) -> DataFrame:
    return per_mode_daily(match_start_gaps(events), "game_", "_next_time")


def daily_activity_metrics(events: DataFrame) -> DataFrame:
    """Every daily metric per account and day in one wide table; absent metrics are null.

    Single-event values and paired match seconds are stacked into one frame and reduced by
    a single aggregate, so the wide table costs one shuffle on (account, day) after the
    event dedupe and the match windows, with map-side partial aggregation throughout.
    """
    simple = [m for n, m in DAILY_METRICS.items() if n in ACTIVITY_COLUMNS]
    values = _qualifying_values(events, simple)
    paired = match_seconds(events).select("account_id", "real_date", *[
        F.when(F.col("mode") == mode, F.col(seconds)).alias(f"game_{mode}{suffix}")
        for seconds, suffix in (("to_end", "_time"), ("to_next_start", "_next_time")) for mode in MATCH_MODES])
    stacked = values.unionByName(paired, allowMissingColumns=True)
    aggs = {m.name: m.combine(F.col(m.name)).cast(m.dtype) for m in simple}
    for name in SEQUENCE_METRICS:
        aggs[name] = F.sum(name).cast("bigint")
    return stacked.groupBy("account_id", "real_date").agg(
        *[aggs[c].alias(c) for c in ACTIVITY_COLUMNS])

