"""Whether marketing cost is earned back by the players it brought in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlens.functions.time import week_monday
from playerlens.operators.profiles import latest_versions


def weekly_payback(players: DataFrame, paid: DataFrame, forecasts: DataFrame, cost_per_player: float, last_day: dt.date,
                   horizon: int = 180) -> DataFrame:
    """Cost, revenue, payback day and expected return per weekly registration cohort.

    `players` has account_id and register_date, `paid` the money paid per account and business
    day, `forecasts` the published forecasts. The payback day is the first on which all payments
    so far cover the cost. A week whose last player has not been seen for `horizon` days expects what its
    players' latest forecasts say, and the money already paid by those without one.
    """
    weeks = players.select("account_id", "register_date", week_monday("register_date").alias("week_start"))
    day = F.datediff("real_date", "register_date") + 1
    daily = weeks.join(paid, "account_id").withColumn("day", day).filter(F.col("day").between(1, horizon))

    own = daily.groupBy("account_id").agg(F.sum("money").alias("money"))
    current = latest_versions(forecasts.select("account_id", "scored_at", "pred_revenue"), "account_id", "scored_at")
    money = F.coalesce("money", F.lit(0.0))
    totals = (weeks.join(own, "account_id", "left").join(current.select("account_id", "pred_revenue"), "account_id", "left")
              .groupBy("week_start").agg(F.count(F.lit(1)).cast("bigint").alias("players"), F.sum(money).alias("revenue"),
                                         F.sum(F.coalesce("pred_revenue", money)).alias("forecast"))
              .withColumn("cost", F.col("players") * F.lit(float(cost_per_player))))

    # At most `horizon` rows a week.
    so_far = Window.partitionBy("week_start").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    reached = daily.groupBy("week_start", "day").agg(F.sum("money").alias("money")).withColumn("money", F.sum("money").over(so_far))
    payback = (reached.join(totals.select("week_start", "cost"), "week_start")
               .filter(F.round(F.col("money") * 100) >= F.round(F.col("cost") * 100))
               .groupBy("week_start").agg(F.min("day").cast("int").alias("payback_day")))
    complete = F.date_add("week_start", horizon + 5) <= F.lit(last_day)
    expected = F.when(complete, F.col("revenue")).otherwise(F.col("forecast"))
    return totals.join(payback, "week_start", "left").select(
        "week_start", "players", "cost", "revenue", "payback_day", complete.alias("complete"), expected.alias("expected_revenue"),
        F.try_divide(expected, F.col("cost")).alias("expected_return"))
