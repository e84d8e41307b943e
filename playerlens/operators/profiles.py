"""Player profiles: latest version per account, real-player filter and account age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.functions.text import numeric_id
from playerlens.functions.time import business_day, date_lit
from playerlens.schema import APPLE_CHANNEL

PROFILE_FIELDS = ("account_id", "register_time", "create_role_time", "initial_channel", "country",
                  "first_player")


def numeric_account_profiles(profiles: DataFrame) -> DataFrame:
    """Profile rows whose account id is made only of digits and dots."""
    return profiles.filter(numeric_id("account_id"))


def latest_versions(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the greatest `order` per `key`, all columns kept.

    max_by runs as a partial aggregate on each map task before the shuffle, so an account
    with many versions never piles up in one task.
    """
    cols = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def latest_player_profile(profiles: DataFrame) -> DataFrame:
    """Latest profile per exact account id, with its role-creation business day and Apple flag."""
    latest = latest_versions(profiles.select("row_seq", *PROFILE_FIELDS), "account_id", "row_seq")
    return latest.select(
        *PROFILE_FIELDS,
        business_day(F.coalesce("create_role_time", "register_time")).alias("create_date"),
        F.when(F.col("initial_channel") == APPLE_CHANNEL, 1).otherwise(0).cast("int").alias("apple_flag"),
    )


def account_age_by_date(latest: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Age in days of each account on each date of [first, last] on which it existed.

    Each profile expands only to its own dates, so the output grows with accounts times
    dates and needs no join against a calendar.
    """
    lo, hi = date_lit(first), date_lit(last)
    ages = latest.filter(F.col("create_date") <= hi).select(
        "account_id", "create_date",
        F.explode(F.sequence(F.greatest(F.col("create_date"), lo), hi)).alias("date"))
    return ages.select("account_id", "date",
                       F.datediff("date", "create_date").cast("int").alias("create_days"))
