"""Cohort reviews, feature drift and the churn forecast: reference SQL, worked values and laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from playerlens.operators.churn import churn_probabilities
from playerlens.operators.cohort_reviews import before_and_after
from playerlens.operators.drift import feature_drift
from playerlens.plans import cohorts, models, snapshots
from playerlens.plans.reference import reference_sql
from tests.conftest import duckdb_frame, frames_equal

CASES = [
    (cohorts.cohort_life_curve, ["week_start", "day"]),
    (cohorts.strategy_change_effect, ["measure"]),
    (cohorts.cohort_store_reconciliation, ["account_id"]),
    (models.feature_drift_report, ["feature"]),
]


@pytest.mark.parametrize("job,key", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_review_matches_reference(spark, request, folder, job, key):
    data_dir = request.getfixturevalue(folder)
    frames_equal(job(spark, data_dir), duckdb_frame(reference_sql(job.__name__), data_dir), key)


def test_change_between_small_groups(spark):
    change = dt.date(2024, 1, 10)
    players = spark.createDataFrame([(dt.date(2024, 1, 9), 1.0), (dt.date(2024, 1, 9), 3.0), (change, 5.0)], "register_date date, x double")
    assert tuple(before_and_after(players, ["x"], change).first()) == ("x", 2, 1, 2.0, 5.0, 3.0, None)
    assert tuple(before_and_after(players.limit(0), ["x"], change).first()) == ("x", 0, 0, None, None, None, None)


def test_drift_of_small_groups(spark):
    rows = [(False, 1.0, "a"), (False, None, "a"), (False, 3.0, None), (False, float("nan"), "b"), (True, 3.0, "a"), (True, 4.0, "c")]
    players = spark.createDataFrame(rows, "is_new boolean, x double, place string")
    got = {r["feature"]: tuple(r)[1:] for r in feature_drift(players, ["x"], ["place"]).collect()}
    assert got == {"x": (0.5, 0.0, 1.0, 3.5, 0.75), "place": (0.25, 0.0, None, None, 0.5)}
    doubled = feature_drift(players.withColumn("x", F.col("x") * 2), ["x"], ["place"])
    assert {r["feature"]: r["drift"] for r in doubled.collect()} == {"x": 0.75, "place": 0.5}
    alone = {r["feature"]: tuple(r)[1:] for r in feature_drift(players.where("not is_new"), ["x"], ["place"]).collect()}
    assert alone == {"x": (0.5, None, 1.0, None, None), "place": (0.25, None, None, None, None)}
    assert feature_drift(players.limit(0), ["x"], ["place"]).count() == 2


def test_churn_probability_follows_the_deciding_feature(spark):
    days = spark.range(600).select(F.col("id").cast("string").alias("account_id"), F.lit(dt.date(2024, 1, 1)).alias("date"),
                                   (F.col("id") % 3 == 0).cast("int").alias("lost"),
                                   F.when(F.col("id") % 3 != 0, F.col("id") % 7).alias("quest"),
                                   *[F.pmod(F.hash("id", F.lit(i)), F.lit(50)).alias(f"noise_{i}") for i in range(10)])
    got = churn_probabilities(days, days).groupBy("lost").agg(F.min("churn_probability").alias("low"), F.max("churn_probability").alias("high"))
    limits = {r["lost"]: (r["low"], r["high"]) for r in got.collect()}
    assert limits[0][1] < 0.3 and limits[1][0] > 0.7
    assert {r["churn_probability"] for r in churn_probabilities(days.where("lost = 1"), days).collect()} == {1.0}
    assert {r["churn_probability"] for r in churn_probabilities(days.limit(0), days).collect()} == {0.5}


def test_churn_forecast_does_not_look_ahead(spark, sf001, scratch):
    """Events from the last score date on change no probability; every eligible player is ranked."""
    first, last, start = dt.date(2024, 6, 1), dt.date(2024, 6, 3), dt.date(2024, 5, 1)
    cut = os.path.join(scratch, "events-until-june")
    spark.read.parquet(f"{sf001}/game_events.parquet").where("event_time < '2024-06-03 08:00:00'").write.parquet(f"{cut}/game_events.parquet")
    spark.read.parquet(f"{sf001}/player_profiles.parquet").write.parquet(f"{cut}/player_profiles.parquet")
    whole, early = (snapshots.churn_risk_forecast(spark, d, start, first, last, dt.date(2024, 6, 7), os.path.join(scratch, name)).toPandas()
                    .sort_values(["date", "risk_rank"], ignore_index=True) for d, name in ((sf001, "risk-a"), (cut, "risk-b")))
    columns = ["account_id", "date", "churn_probability", "risk_rank"]
    assert whole[columns].equals(early[columns]) and whole["churn_probability"].nunique() > 10
    keys = snapshots.eligible_snapshot_accounts(spark, sf001, first, last).toPandas()
    assert set(zip(keys["account_id"], keys["date"])) == set(zip(whole["account_id"], whole["date"]))
    for _, day in whole.groupby("date"):
        assert list(day["risk_rank"]) == list(range(1, len(day) + 1)) and day["churn_probability"].is_monotonic_decreasing
    assert whole.loc[whole["date"] == last, "lost"].isna().all() and whole.loc[whole["date"] == first, "lost"].notna().all()
