"""Reviews of registration cohorts: life curves, effects of a change, and stored labels against payments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlens.functions.time import business_day, date_lit, week_monday
from playerlens.operators.events import distinct_events
from playerlens.schema import LOGIN, PAYMENT, REVENUE_LABELS


def life_curve(players: DataFrame, events: DataFrame, last_day: dt.date, horizon: int = 180) -> DataFrame:
    """Active players and revenue so far per weekly cohort, for each day that all its players can have reached."""
    last_reached = F.datediff(date_lit(last_day), "week_start") - 5
    members = (players.select("account_id", "register_date", week_monday("register_date").alias("week_start"))
               .filter(last_reached >= 1))
    days = members.groupBy("week_start").agg(F.count(F.lit(1)).alias("players")).withColumn(
        "day", F.explode(F.sequence(F.lit(1), F.least(last_reached, F.lit(horizon)))))

    day = F.datediff(business_day("event_time"), "register_date") + 1
    login, payment = F.col("event_name") == LOGIN, (F.col("event_name") == PAYMENT) & F.col("amount").isNotNull()
    own = (events.filter(login | payment).select("event_id", "account_id", "event_time", "event_name", "amount")
           .join(members, "account_id").withColumn("day", day).filter(F.col("day").between(1, horizon)))
    # Players first, so that no set of a cohort's players is held in one task.
    daily = (distinct_events(own).groupBy("week_start", "day", "account_id")
             .agg(F.max(F.when(login, 1)).alias("active"), F.sum(F.when(payment, F.col("amount"))).alias("paid"))
             .groupBy("week_start", "day").agg(F.count("active").alias("active_players"), F.sum("paid").alias("paid")))

    so_far = Window.partitionBy("week_start").orderBy("day")      # at most `horizon` rows a week
    return (days.join(daily, ["week_start", "day"], "left")
            .withColumn("active_players", F.coalesce("active_players", F.lit(0)))
            .withColumn("revenue", F.sum(F.coalesce("paid", F.lit(0.0))).over(so_far))
            .select("week_start", "day", "players", "active_players", (F.col("active_players") / F.col("players")).alias("active_share"),
                    "revenue", (F.col("revenue") / F.col("players")).alias("revenue_per_player")))


def before_and_after(players: DataFrame, measures: Sequence[str], change_date: dt.date) -> DataFrame:
    """Mean of each measure over players registered before and from a date on, and the standard error of the difference.

    Means are null for an empty group, the error also for a group of one.
    """
    later = F.col("register_date") >= date_lit(change_date)
    groups = {"before": ~later, "after": later}
    totals = players.agg(
        *[F.count(F.when(own, 1)).alias(f"{group}_players") for group, own in groups.items()],
        *[how(F.when(own, F.col(m).cast("double"))).alias(f"{m}_{group}_{name}") for group, own in groups.items() for m in measures
          for name, how in (("mean", F.avg), ("variance", F.var_samp))])
    rows = [F.struct(F.lit(m).alias("measure"), "before_players", "after_players",
                     *[F.col(f"{m}_{group}_{name}").alias(f"{group}_{name}") for name in ("mean", "variance") for group in groups])
            for m in measures]
    spread = [F.try_divide(F.col(f"{group}_variance"), F.col(f"{group}_players")) for group in groups]
    return totals.select(F.inline(F.array(*rows))).select(
        "measure", "before_players", "after_players", "before_mean", "after_mean",
        (F.col("after_mean") - F.col("before_mean")).alias("change"), F.sqrt(spread[0] + spread[1]).alias("std_error"))


def label_reconciliation(paid: DataFrame, stored: DataFrame, profiles: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Whether the stored revenue labels of each player equal what was paid, to within half a cent.

    `paid` holds the labels computed from payments, `stored` the current stored rows. Stored
    players registered between `first` and `last` without any profile are listed too.
    """
    kept = stored.filter(F.col("account_id").isNotNull()).select(
        "account_id", F.col("register_date").alias("stored_date"), F.col("updated_at").alias("stored_at"),
        *[F.col(c).alias(f"stored_{c}") for c in REVENUE_LABELS])
    equal = F.lit(True)
    for c in REVENUE_LABELS:
        equal &= F.coalesce(F.abs(F.col(f"stored_{c}") - F.col(c)) < 0.005, F.lit(False))
    status = F.when(F.col("stored_at").isNull(), "missing").when(equal, "match").otherwise("stale")
    known = paid.join(kept, "account_id", "left").withColumn("status", status)
    unknown = (kept.filter(F.col("stored_date").between(date_lit(first), date_lit(last)))
               .join(profiles.select("account_id"), "account_id", "left_anti")
               .withColumn("status", F.lit("no_profile")).withColumn("register_date", F.col("stored_date")))
    return known.unionByName(unknown, allowMissingColumns=True).select(
        "account_id", "register_date", "status", F.col("revenue_180").alias("paid_180"),
        F.col("stored_revenue_180").alias("stored_180"), "stored_at")
