"""21-day behaviour snapshots with a five-day churn label.

For a snapshot date T the lookback is the 21 business days T-21 .. T-1, indexed 1 (oldest)
to 21 (yesterday) and grouped in weeks of seven; the churn window is T+1 .. T+5. Day T is in
neither.

The daily table is gathered once into one row per account, with its days in an array; even the
busiest account has one entry per day. A snapshot is a slice of that array, and its columns are
read from the slice by position. So snapshots need one shuffle, by account, and no aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.functions.time import as_date, date_lit

LOOKBACK_DAYS = 21
CHURN_DAYS = 5
WEEKS = (1, 2, 3)

# Metrics spread over the 21 lookback days, and the fill used for a day without a value.
LAG_ZERO_FILLED = ("online_time", "quest", "game_ranked_time", "game_unranked_time",
                   "game_ranked_counts", "game_unranked_counts")
LAG_MAX_FILLED = ("game_ranked_next_time", "game_unranked_next_time")
LAG_UNFILLED = ("first_hour", "level", "level_training")

# Weekly columns: days flagged, days with non-zero online time, and sums.
WEEK_FLAG_DAYS = ("login_counts", "development_talent")
WEEK_SUMS = ("iaa_daily_count", "diamond_consume", "online_time", "game_ranked_next_time",
             "game_unranked_next_time")


def snapshot_day_index(online: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Each online day once for every snapshot date whose lookback contains it, with its day index and week."""
    lo, hi = date_lit(first), date_lit(last)
    dates = F.sequence(F.greatest(F.date_add("real_date", 1), lo), F.least(F.date_add("real_date", LOOKBACK_DAYS), hi))
    rows = online.filter((F.col("real_date") >= F.date_sub(lo, LOOKBACK_DAYS)) & (F.col("real_date") < hi))
    idx = F.lit(LOOKBACK_DAYS + 1) - F.datediff("date", "real_date")
    return (rows.withColumn("date", F.explode(dates)).withColumn("idx", idx.cast("int"))
            .select("account_id", "date", "real_date", "idx", F.ceil(F.col("idx") / 7).cast("int").alias("week"), "online_time"))


def account_days(daily: DataFrame, first: str | dt.date, last: str | dt.date, churn_days: int = 0) -> DataFrame:
    """One row per account: `days`, its daily rows from 21 days before `first` on, null where it has none.

    `from_day` and `to_day` are the places of its first and last row.
    """
    start = date_lit(as_date(first) - dt.timedelta(days=LOOKBACK_DAYS))
    size = (as_date(last) - as_date(first)).days + 1 + LOOKBACK_DAYS + churn_days
    values = F.struct(*[c for c in daily.columns if c not in ("account_id", "real_date")])
    placed = (daily.withColumn("day", F.datediff("real_date", start)).filter(F.col("day").between(0, size - 1))
              .groupBy("account_id").agg(
                  F.map_from_entries(F.collect_list(F.struct("day", values))).alias("by_day"),
                  F.min("day").alias("from_day"), F.max("day").alias("to_day")))
    days = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda day: F.try_element_at("by_day", day))
    return placed.select("account_id", days.alias("days"), "from_day", "to_day")


def snapshot_windows(accounts: DataFrame, first: str | dt.date, last: str | dt.date, churn_days: int = 0) -> DataFrame:
    """(account_id, date, window) for every snapshot date T with a row in the lookback.

    `window` holds the days T-21 .. T+churn_days of `account_days`.
    """
    dates = (as_date(last) - as_date(first)).days + 1
    seen_by = F.sequence(F.greatest(F.col("from_day") - (LOOKBACK_DAYS - 1), F.lit(0)), F.least("to_day", F.lit(dates - 1)))
    # The array around `days` makes it a variable of the lambda, so it is built once per account.
    windows = F.flatten(F.transform(F.array("days"), lambda days: F.transform(seen_by, lambda date: F.struct(
        F.date_add(date_lit(first), date).alias("date"), F.slice(days, date + 1, LOOKBACK_DAYS + 1 + churn_days).alias("window")))))
    return (accounts.filter(F.col("from_day") - (LOOKBACK_DAYS - 1) <= dates - 1).select("account_id", F.explode(windows).alias("s"))
            .select("account_id", "s.date", "s.window").filter(F.exists(_lookback(), lambda day: day.isNotNull())))


def _lookback() -> Column:
    return F.slice("window", 1, LOOKBACK_DAYS)


def _day(idx: int, col: str) -> Column:
    """A daily value of lookback day `idx`, from 1 (oldest) to 21 (yesterday)."""
    return F.get("window", F.lit(idx - 1))[col]


def lag_columns(col: str, cast: str = "double") -> list[Column]:
    return [_day(i, col).cast(cast).alias(f"{col}_{i}") for i in range(1, LOOKBACK_DAYS + 1)]


def has_online_lookback() -> Column:
    """The account has a valid-logout day in the lookback."""
    return F.exists(_lookback(), lambda day: day["online_time"].isNotNull())


def churn_lost(churn_days: int = CHURN_DAYS) -> Column:
    """0 when the account has a valid-logout day in the churn window, else 1."""
    after = F.slice("window", LOOKBACK_DAYS + 2, churn_days)
    return F.when(F.exists(after, lambda day: day["online_time"].isNotNull()), 0).otherwise(1).cast("int")


def churn_labels(online: DataFrame, first, last, churn_days: int = CHURN_DAYS) -> DataFrame:
    """lost = 1 unless the account is online within churn_days after T; rows need online lookback."""
    rows = snapshot_windows(account_days(online, first, last, churn_days), first, last, churn_days)
    return rows.filter(has_online_lookback()).select("account_id", "date", churn_lost(churn_days).alias("lost"))


def online_time_lags(online: DataFrame, first, last) -> DataFrame:
    """online_time_1 .. online_time_21 per account and snapshot date; null on days without a row."""
    return snapshot_windows(account_days(online, first, last), first, last).select("account_id", "date", *lag_columns("online_time"))


def weekly_columns() -> list[Column]:
    """Weekly counts and sums over the lookback, 0 when nothing qualifies."""
    out: list[Column] = []
    for w in WEEKS:
        days = range(7 * w - 6, 7 * w + 1)
        count = lambda condition: reduce(add, [F.when(condition(i), 1).otherwise(0) for i in days]).cast("bigint")
        for c in WEEK_FLAG_DAYS:
            out.append(count(lambda i: _day(i, c) == 1).alias(f"{c}_week_{w}"))
        out.append(count(lambda i: _day(i, "online_time") != 0).alias(f"login_days_week_{w}"))
        for c in WEEK_SUMS:
            out.append(reduce(add, [F.coalesce(_day(i, c), F.lit(0)) for i in days]).cast("double").alias(f"{c}_week_{w}"))
    return out


def weekly_activity_summary(activity: DataFrame, first, last) -> DataFrame:
    """Weekly counts and sums per account and snapshot date, for accounts with any daily row."""
    activity = activity.select("account_id", "real_date", *WEEK_FLAG_DAYS, *WEEK_SUMS)
    return snapshot_windows(account_days(activity, first, last), first, last).select("account_id", "date", *weekly_columns())


def fill_with_date_max(df: DataFrame, cols: Sequence[str], by: str = "date") -> DataFrame:
    """Replace nulls of each column by its maximum over the rows of the same snapshot date.

    The maxima form one row per snapshot date, a table bounded by the requested date range,
    so it is broadcast to the rows instead of shuffling the wide table by date.
    """
    maxima = df.groupBy(by).agg(*[F.max(c).alias(f"_max_{c}") for c in cols])
    joined = df.join(F.broadcast(maxima), by, "left")
    filled = [F.coalesce(F.col(c), F.col(f"_max_{c}")).alias(c) if c in cols else F.col(c)
              for c in df.columns]
    return joined.select(*filled)


def match_gap_lags_filled(activity: DataFrame, first, last) -> DataFrame:
    """Daily match-start gaps over the 21 lookback days, for accounts with online lookback.

    The maxima and the rows they fill are both read from the accounts' days, which are kept.
    """
    accounts = account_days(activity.select("account_id", "real_date", "online_time", *LAG_MAX_FILLED), first, last).cache()
    gaps = [c for m in LAG_MAX_FILLED for c in lag_columns(m)]
    lagged = snapshot_windows(accounts, first, last).filter(has_online_lookback()).select("account_id", "date", *gaps)
    return fill_with_date_max(lagged, lagged.columns[2:])


def eligible_accounts(candidates: DataFrame, latest_profiles: DataFrame, min_age: int = 14) -> DataFrame:
    """Candidates (account, date, online_time_21) that are old enough and were online yesterday.

    Age is T minus the role-creation business day, 0 without a profile or before creation.
    """
    ages = latest_profiles.select("account_id", "create_date", "apple_flag")
    joined = candidates.join(ages, "account_id", "left")
    age = F.datediff("date", "create_date")
    create_days = F.when(age >= 0, age).otherwise(F.lit(0)).cast("int")
    return (joined.withColumn("create_days", F.coalesce(create_days, F.lit(0)))
            .withColumn("apple_flag", F.coalesce("apple_flag", F.lit(0)).cast("int"))
            .filter((F.col("create_days") >= min_age) & (F.col("online_time_21") > 0)))


def snapshot_candidates(online: DataFrame, first, last) -> DataFrame:
    """Accounts with online lookback per date, with yesterday's online minutes and the churn label."""
    rows = snapshot_windows(account_days(online, first, last, CHURN_DAYS), first, last, CHURN_DAYS).filter(has_online_lookback())
    return rows.select("account_id", "date", _day(LOOKBACK_DAYS, "online_time").alias("online_time_21"), churn_lost().alias("lost"))


def churn_rate_by_channel(eligible: DataFrame) -> DataFrame:
    """Players, churned players and churn rate per snapshot date and Apple flag."""
    return (eligible.groupBy("date", "apple_flag")
            .agg(F.count(F.lit(1)).cast("bigint").alias("players"),
                 F.sum(F.when(F.col("lost") == 1, 1).otherwise(0)).cast("bigint").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("players"))
            .select("date", "apple_flag", "players", "churned", "churn_rate"))


def churn_snapshot_table(activity: DataFrame, latest_profiles: DataFrame, first, last,
                         min_age: int = 14) -> DataFrame:
    """The full snapshot: lags, weekly columns, age, channel flag and churn label per account and date.

    Order of the fills follows the stored table: zero-filled columns and the label first,
    then the per-date maxima for the gap columns (taken before the eligibility filter),
    then the filter on age and yesterday's online time.
    """
    accounts = account_days(activity, first, last, CHURN_DAYS).cache()
    lag = []
    for c in LAG_ZERO_FILLED:
        lag += [F.coalesce(x, F.lit(0.0)).alias(f"{c}_{i}") for i, x in enumerate(lag_columns(c), start=1)]
    gaps = [x for c in LAG_MAX_FILLED for x in lag_columns(c)]
    raw = [x for c in LAG_UNFILLED for x in lag_columns(c)]
    wide = snapshot_windows(accounts, first, last, CHURN_DAYS).filter(has_online_lookback()).select(
        "account_id", "date", churn_lost().alias("lost"), *lag, *gaps, *raw, *weekly_columns())
    gap_cols = [f"{c}_{i}" for c in LAG_MAX_FILLED for i in range(1, LOOKBACK_DAYS + 1)]
    filled = fill_with_date_max(wide, gap_cols)
    eligible = eligible_accounts(filled, latest_profiles, min_age)
    front = ["account_id", "date", "create_days"]
    lag_names = [f"{c}_{i}" for c in LAG_ZERO_FILLED + LAG_MAX_FILLED + LAG_UNFILLED
                 for i in range(1, LOOKBACK_DAYS + 1)]
    week_names = [f"{c}_week_{w}" for w in WEEKS for c in (*WEEK_FLAG_DAYS, "login_days", *WEEK_SUMS)]
    return eligible.select(*front, *lag_names, *week_names, "lost",
                           F.col("apple_flag").alias("initial_channel"))
