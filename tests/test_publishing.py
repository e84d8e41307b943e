"""Forecast tracking and cohort store jobs: reference SQL, round trips and envelope laws."""

from __future__ import annotations

import datetime as dt
import os

import pandas
import pytest
from pyspark.sql import functions as F

from playerlens.operators.publishing import envelope_json, envelopes
from playerlens.plans import models, publishing
from playerlens.plans.reference import reference_sql
from playerlens.sources import cohort_store
from tests.conftest import duckdb_frame, frames_equal


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_prediction_event_keys_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = publishing.prediction_event_keys(spark, data_dir)
    frames_equal(got, duckdb_frame(reference_sql("prediction_event_keys"), data_dir), ["account_id"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_accuracy_review_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = publishing.forecast_accuracy_review(spark, data_dir)
    frames_equal(got, duckdb_frame(reference_sql("forecast_accuracy_review"), data_dir), ["week_start"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_weekly_marketing_payback_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = publishing.weekly_marketing_payback(spark, data_dir)
    frames_equal(got, duckdb_frame(reference_sql("weekly_marketing_payback"), data_dir), ["week_start"])


def test_event_key_example(spark):
    df = spark.createDataFrame([("123456", dt.date(2025, 1, 4), 1.0, 202501, dt.datetime(2025, 1, 5))],
                               "account_id string, register_date date, pred_revenue double, model_month bigint, "
                               "scored_at timestamp_ntz")
    from playerlens.operators.publishing import prediction_event_keys
    row = prediction_event_keys(df).first()
    assert row["ts_replace"] == 1735999200000
    assert row["event_id"] == "123456_1735999200000"


def test_envelopes_pack_in_event_order(spark):
    rows = [(202401 + (i % 2), f"{i:05d}", 1000 + i, float(i), f"{i:05d}_1") for i in range(2503)]
    recs = spark.createDataFrame(rows, "model_month long, account_id string, ts_replace long, pred double, "
                                       "event_id string")
    env = envelopes(recs, dt.datetime(2024, 7, 1, 12, 0, 0, 900000, tzinfo=dt.timezone.utc), size=1000)
    got = {(r["model_month"], r["batch"]): r for r in env.collect()}
    assert sorted(got) == [(202401, 1), (202401, 2), (202402, 1), (202402, 2)]
    assert [got[k]["records"] for k in sorted(got)] == [1000, 252, 1000, 251]
    first = [r["event_id"] for r in got[(202401, 1)]["result"]]
    assert first == sorted(first) and first[0] == "00000_1"
    assert got[(202401, 2)]["result"][0]["event_id"] == sorted(r[4] for r in rows if r[0] == 202401)[1000]
    assert all(r["ts"] == 1719835200000 for r in got.values())
    line = envelope_json(env.filter("batch = 2 AND model_month = 202402")).first()["value"]
    assert '"#event_name":"ai_pred_180revenue"' in line and '"#type":"track_update"' in line
    assert '"#account_id"' in line and '"#event_id"' in line and '"ts_replace"' in line


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cohort_upsert_replays_to_current_versions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = publishing.cohort_upsert(spark, data_dir)
    want = models.cohort_store_current(spark, data_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_cohort_feature_refresh_replaces_the_refreshed_range(spark, sf001):
    got = publishing.cohort_feature_refresh(spark, sf001).cache()
    assert got.groupBy("account_id").count().filter("count > 1").count() == 0
    refreshed = got.filter(F.col("updated_at") == F.lit(dt.datetime(2024, 6, 30)))
    lo, hi = dt.date(2024, 6, 30) - dt.timedelta(days=181), dt.date(2024, 6, 30) - dt.timedelta(days=8)
    assert refreshed.filter(~F.col("register_date").between(lo, hi)).count() == 0
    kept = models.cohort_store_current(spark, sf001).join(refreshed.select("account_id"), "account_id", "left_anti")
    assert got.join(refreshed.select("account_id"), "account_id", "left_anti").exceptAll(kept).count() == 0


def test_refresh_of_changed_players_equals_a_full_one(spark, sf001, scratch):
    """Events and profile versions that arrive after the first run, some of them months late, are all taken in."""
    early, first, second = os.path.join(scratch, "early-log"), dt.date(2024, 5, 20), dt.date(2024, 6, 30)
    for name in ("game_events", "player_profiles", "ltv_cohorts"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "game_events":
            table = table.where("ingest_time < '2024-05-20'")
        if name == "player_profiles":
            table = table.where(F.col("updated_at") < "2024-05-20")
        table.write.parquet(f"{early}/{name}.parquet")
    store = os.path.join(scratch, "growing-store")
    publishing.cohort_feature_refresh(spark, early, first, store)
    in_steps = publishing.cohort_feature_refresh(spark, sf001, second, store).cache()
    at_once = publishing.cohort_feature_refresh(spark, sf001, second)
    lo, hi = (second - dt.timedelta(days=days) for days in (publishing.REFRESH_FROM_DAYS, publishing.REFRESH_TO_DAYS))
    rows = [frame.where(F.col("register_date").between(lo, hi)).drop("updated_at").toPandas().set_index("account_id").sort_index()
            for frame in (in_steps, at_once)]
    assert len(rows[0]) > 20
    pandas.testing.assert_frame_equal(*rows)
    assert 0 < in_steps.where(F.col("updated_at") == F.lit(dt.datetime(2024, 6, 30))).count() < len(rows[0])


def test_upsert_moves_the_only_account_of_a_month(spark, scratch):
    schema = "account_id string, register_date date, revenue double"
    path = os.path.join(scratch, "moved-store")
    store = [("a", dt.date(2024, 1, 5), 1.0), ("b", dt.date(2024, 2, 5), 2.0)]
    cohort_store.write_store(spark.createDataFrame(store, schema), path)
    moved = spark.createDataFrame([("a", dt.date(2024, 2, 9), 3.0)], schema)
    for _ in range(2):
        cohort_store.upsert(spark, path, moved, scratch)
        rows = cohort_store.read_store(spark, path).select("account_id", "register_date", "revenue").collect()
        assert sorted(map(tuple, rows)) == [("a", dt.date(2024, 2, 9), 3.0), store[1]]
