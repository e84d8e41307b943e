"""First-week cohort features and revenue labels per registered player.

The cohort is the latest profile of each account whose registration business day lies in a
range. Day d of a player is its business day minus the registration day plus one, so d = 1
is the registration day; features read d = 1..7 and labels d = 1..180.

The plan has four steps. Events are first limited to the players' own first days, before
anything is deduplicated; most of a log is older players' events. They are reduced to
one row per account and business day, with every per-day quantity as a conditional
aggregate; partial aggregation before the shuffle means a very busy account costs no more
than one row per day after it. The daily rows are then joined to the cohort on account,
keeping only days 1..horizon, and one aggregate per account builds all features; the join
is already partitioned by account, so that aggregate adds no shuffle. Unused columns are
pruned by the optimizer, so a job asking for a few features computes only those.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.functions.stats import (
    carried_forward, dense_rises, dense_slope, ratio_or_zero, sparse_rises, sparse_slope,
)
from playerlens.functions.time import business_day, date_lit
from playerlens.operators.events import distinct_events, session_minutes, valid_session, with_business_time
from playerlens.operators.profiles import latest_versions
from playerlens.schema import (
    AD_END, AD_SUCCESS, DAILY_QUEST, DIAMOND_SPEND, LOGIN, LOGOUT, MATCH_ENDS, PAYMENT,
    REVENUE_HORIZONS, SAPPHIRE_SPEND, SPEND_CATEGORIES, TALENT, WIN_RESULT,
)

DAYS = range(1, 8)
TREND_SERIES = ("online_time", "first_online", "battle", "quest", "max_level", "iaa_click")
RISE_SERIES = TREND_SERIES + ("diamond_consume", "sapphire_consume")


def cohort_base(profiles: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Latest profile per exact account id whose registration business day is in [first, last]."""
    latest = latest_versions(profiles.select("account_id", "row_seq", "register_time", "initial_channel",
                                             "country", "first_player"), "account_id", "row_seq")
    return (latest.select(
        "account_id",
        business_day("register_time").alias("register_date"),
        F.to_date("register_time").alias("register_date_utc8"),
        F.col("initial_channel").alias("channel"), "country", "first_player")
        .filter(F.col("register_date").between(date_lit(first), date_lit(last))))


def within_reach(events: DataFrame, cohort: DataFrame, horizon: int) -> DataFrame:
    """Events of cohort players on their first seven days, and payments on the first `horizon` days.

    Adaptive execution broadcasts the players while they are few.
    """
    players = cohort.select(F.col("account_id").alias("_player"), "register_date")
    day = F.datediff(business_day("event_time"), "register_date")
    reach = F.when(_name(PAYMENT), horizon).otherwise(len(DAYS))
    return (events.join(players, F.col("account_id") == F.col("_player")).filter((day >= 0) & (day < reach))
            .select(events.columns))


def _name(n: str) -> Column:
    return F.col("event_name") == n


def _count(cond: Column) -> Column:
    return F.sum(F.when(cond, 1))


def cohort_daily(events: DataFrame) -> DataFrame:
    """Per account and business day, every quantity the first-week features and labels need."""
    pay = _name(PAYMENT) & F.col("amount").isNotNull()
    ad = _name(AD_END) & (F.col("iaa_result") == AD_SUCCESS)
    end = F.col("event_name").isin(list(MATCH_ENDS))
    win = F.col("game_result") == WIN_RESULT
    human = end & F.coalesce(F.col("vs_human"), F.lit(False))
    spend = _name(DIAMOND_SPEND) & (F.col("diamond_consume_amount") > 0)
    amount = F.col("diamond_consume_amount")
    used = ["event_id", "account_id", "event_time", "event_name", "amount", "iaa_result", "iaa_income",
            "online_time", "game_result", "vs_human", "power_diff", "ping", "rank_class", "level",
            "level_training", "diamond_consume_amount", "category"]
    rows = with_business_time(distinct_events(events.filter(F.col("account_id").isNotNull()).select(*used)))
    return rows.groupBy("account_id", "real_date").agg(
        _count(pay).alias("pay_n"),
        F.sum(F.when(pay, F.col("amount"))).alias("pay_sum"),
        F.min(F.when(pay, F.struct("event_time", "event_id", "amount"))).alias("pay_first"),
        _count(ad).alias("ad_n"),
        F.sum(F.when(ad, F.col("iaa_income"))).alias("ad_income"),
        F.max(F.when(_name(LOGIN), 1)).alias("login"),
        F.sum(F.when(valid_session(), session_minutes())).alias("online"),
        F.min(F.when(_name(LOGIN) & (F.col("business_hour") >= 5), F.col("business_hour"))).alias("first_hour"),
        _count(end).alias("battle_n"),
        _count(end & win).alias("win_n"),
        F.sum(F.when(end, F.col("power_diff"))).alias("pd_sum"),
        F.count(F.when(end, F.col("power_diff"))).alias("pd_n"),
        F.sum(F.when(end, F.col("ping"))).alias("ping_sum"),
        F.count(F.when(end, F.col("ping"))).alias("ping_n"),
        F.max(F.when(end, F.col("rank_class"))).alias("rank_max"),
        _count(human).alias("human_n"),
        _count(human & win).alias("human_win_n"),
        F.sum(F.when(human, F.col("power_diff"))).alias("human_pd_sum"),
        F.count(F.when(human, F.col("power_diff"))).alias("human_pd_n"),
        _count(_name(DAILY_QUEST)).alias("quest_n"),
        _count(_name(TALENT)).alias("talent_n"),
        F.max(F.when(_name(LOGOUT), F.col("level"))).alias("level_max"),
        F.max(F.when(_name(LOGOUT), F.col("level_training"))).alias("training_max"),
        F.sum(F.when(spend, amount)).alias("diamond"),
        *[F.sum(F.when(spend & (F.col("category") == c), amount)).alias(f"cat_{c}") for c in SPEND_CATEGORIES],
        F.sum(F.when(_name(SAPPHIRE_SPEND), F.col("amount"))).alias("sapphire"),
    )


def _zero(c: Column, dtype: str) -> Column:
    return F.coalesce(c.cast(dtype), F.lit(0).cast(dtype))


def cohort_features(cohort: DataFrame, daily: DataFrame, horizon: int = max(REVENUE_HORIZONS)) -> DataFrame:
    """All first-week features and revenue labels: one row per cohort account."""
    joined = cohort.join(
        daily.withColumnRenamed("account_id", "_acc"),
        (F.col("account_id") == F.col("_acc"))
        & (F.col("real_date") >= F.col("register_date"))
        & (F.col("real_date") <= F.date_add("register_date", horizon - 1)),
        "left")
    d = (F.datediff("real_date", "register_date") + 1).cast("int")
    joined = joined.withColumn("d", d)
    wk = F.col("d").between(1, 7)

    def week_sum(c: str) -> Column:
        return F.sum(F.when(wk, F.col(c)))

    def on_day(c: str, k: int) -> Column:
        return F.max(F.when(F.col("d") == k, F.col(c)))

    aggs = [
        *[F.sum(F.when(F.col("d") <= n, F.col("pay_sum"))).alias(f"_rev_{n}") for n in REVENUE_HORIZONS],
        week_sum("pay_n").alias("_pay_n"), week_sum("pay_sum").alias("_pay_sum"),
        F.min(F.when(wk & F.col("pay_first").isNotNull(),
                     F.struct(F.col("pay_first.event_time").alias("t"), F.col("pay_first.event_id").alias("id"),
                              F.col("pay_first.amount").alias("amount"), F.col("d").alias("d")))).alias("_first_pay"),
        week_sum("ad_n").alias("_ad_n"), week_sum("ad_income").alias("_ad_income"),
        F.min(F.when(wk & (F.col("ad_n") > 0), F.col("d"))).alias("_ad_first"),
        F.count(F.when(wk & (F.col("ad_n") > 0), 1)).alias("_ad_days"),
        week_sum("battle_n").alias("_battle"), week_sum("win_n").alias("_wins"),
        week_sum("pd_sum").alias("_pd_sum"), week_sum("pd_n").alias("_pd_n"),
        week_sum("ping_sum").alias("_ping_sum"), week_sum("ping_n").alias("_ping_n"),
        F.max(F.when(wk, F.col("rank_max"))).alias("_rank"),
        week_sum("human_n").alias("_human"), week_sum("human_win_n").alias("_human_wins"),
        week_sum("human_pd_sum").alias("_human_pd_sum"), week_sum("human_pd_n").alias("_human_pd_n"),
        week_sum("quest_n").alias("_quest"), week_sum("talent_n").alias("_talent"),
        F.max(F.when(wk, F.col("training_max"))).alias("_training"),
        F.max(F.when(wk, F.col("talent_n"))).alias("_talent_max"),
        F.count(F.when(wk, 1)).alias("_days"),
        week_sum("diamond").alias("_diamond"), week_sum("sapphire").alias("_sapphire"),
        *[week_sum(f"cat_{c}").alias(f"_cat_{c}") for c in SPEND_CATEGORIES],
    ]
    series = {"online_time": "online", "first_online": "first_hour", "battle": "battle_n", "quest": "quest_n",
              "max_level": "level_max", "iaa_click": "ad_n", "diamond_consume": "diamond",
              "sapphire_consume": "sapphire"}
    for name, src in series.items():
        aggs += [on_day(src, k).alias(f"_{name}_{k}") for k in DAYS]
    aggs += [on_day("login", k).alias(f"_login_{k}") for k in range(2, 8)]
    keys = cohort.columns
    per_account = joined.groupBy(*keys).agg(*aggs)
    return per_account.select(*keys, *_finals())


def _series(name: str) -> list[Column]:
    raw = [F.col(f"_{name}_{k}") for k in DAYS]
    if name == "first_online":
        return raw
    if name == "max_level":
        return carried_forward(raw)
    return [F.coalesce(c.cast("double"), F.lit(0.0)) for c in raw]


def _finals() -> list[Column]:
    pay_n = _zero(F.col("_pay_n"), "bigint")
    pay_sum = _zero(F.col("_pay_sum"), "double")
    battle = _zero(F.col("_battle"), "bigint")
    human = _zero(F.col("_human"), "bigint")
    days = _zero(F.col("_days"), "int")
    diamond = _zero(F.col("_diamond"), "bigint")
    sticker = _zero(F.col("_cat_sticker"), "bigint")
    out = [
        *[_zero(F.col(f"_rev_{n}"), "double").alias(f"revenue_{n}") for n in REVENUE_HORIZONS],
        pay_n.alias("pay_count_7days"),
        pay_sum.alias("pay_amount_7days"),
        ratio_or_zero(pay_sum, pay_n).alias("pay_amount_avg"),
        _zero(F.col("_first_pay.amount"), "double").alias("first_pay_amount"),
        _zero(F.col("_first_pay.d"), "int").alias("first_pay_day"),
        _zero(F.col("_ad_n"), "bigint").alias("iaa_count_7days"),
        _zero(F.col("_ad_income"), "double").alias("iaa_income_7days"),
        _zero(F.col("_ad_first"), "int").alias("iaa_first_day"),
        ratio_or_zero(F.col("_ad_n"), F.col("_ad_days")).alias("iaa_click_avg"),
        *[_zero(F.col(f"_login_{k}"), "int").alias(f"login_day{k}") for k in range(2, 8)],
        *[_zero(F.col(f"_online_time_{k}"), "double").alias(f"online_time_day{k}") for k in DAYS],
        battle.alias("battle"),
        ratio_or_zero(F.col("_wins"), battle).alias("battle_win_ratio"),
        ratio_or_zero(F.col("_pd_sum"), F.col("_pd_n")).alias("battle_power_diff"),
        ratio_or_zero(F.col("_ping_sum"), F.col("_ping_n")).alias("battle_ping"),
        _zero(F.col("_rank"), "bigint").alias("battle_rank_class"),
        F.when(human > 0, 1).otherwise(0).cast("int").alias("battle_real"),
        human.alias("battle_real_count"),
        ratio_or_zero(F.col("_human_wins"), human).alias("battle_real_win_ratio"),
        ratio_or_zero(F.col("_human_pd_sum"), F.col("_human_pd_n")).alias("battle_real_power_diff"),
        _zero(F.col("_quest"), "bigint").alias("quest"),
        _zero(F.col("_talent"), "bigint").alias("talent_sum"),
        _zero(F.col("_training"), "bigint").alias("level_training"),
        _zero(F.col("_talent_max"), "bigint").alias("talent_max_count"),
        days.alias("day"),
        diamond.alias("diamond_consume"),
        ratio_or_zero(diamond, days).alias("diamond_consume_avg"),
        ratio_or_zero(sticker, days).alias("diamond_sticker_avg"),
        ratio_or_zero(_zero(F.col("_sapphire"), "double"), days).alias("sapphire_consume_avg"),
        *[_zero(F.col(f"_cat_{c}"), "bigint").alias(f"diamond_{c}") for c in SPEND_CATEGORIES],
    ]
    for name in TREND_SERIES:
        values = _series(name)
        slope = sparse_slope(values) if name == "first_online" else dense_slope(values)
        out.append(slope.alias(f"{name}_slope"))
    for name in RISE_SERIES:
        values = _series(name)
        rises = sparse_rises(values) if name == "first_online" else dense_rises(values)
        out.append(rises.alias(f"{name}_slope_count"))
    return out


def with_names(events: DataFrame, names: Iterable[str] | None) -> DataFrame:
    return events if names is None else events.filter(F.col("event_name").isin(list(names)))
