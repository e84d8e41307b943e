"""Jobs that publish forecasts and keep the cohort store current.

Forecast tracking reads the published forecasts table; scoring reads the saved revenue
model; the store jobs write a partitioned copy of the cohort table under the output root
and merge recomputed rows into it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.functions.time import as_date
from playerlens.operators import publishing
from playerlens.operators.cohort import cohort_base, cohort_daily, within_reach
from playerlens.operators.encoding import design_frame
from playerlens.operators.payback import weekly_payback
from playerlens.operators.profiles import latest_versions
from playerlens.plans import cohorts, models
from playerlens.schema import PAYMENT
from playerlens.session import output_path
from playerlens.sources import cohort_store, reports
from playerlens.sources.tables import read_table, scan_events

LAST_DAY = dt.date(2024, 6, 30)
REFRESH_FROM_DAYS, REFRESH_TO_DAYS = 181, 8


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revenue_forecasts")


def prediction_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current forecast of each account with its stable tracking key."""
    return publishing.prediction_event_keys(_forecasts(spark, data_dir)).drop("model_month")


def forecast_envelopes(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Current forecasts packed per model month into envelopes of at most 1,000 records.

    Each envelope is also written as one JSON line; the returned frame holds the same
    envelopes as the written lines.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    keyed = publishing.prediction_event_keys(_forecasts(spark, data_dir))
    env = publishing.envelopes(keyed, run_time).cache()
    reports.write_json_lines(publishing.envelope_json(env),
                             out_dir or output_path(spark, "envelopes", "forecasts"))
    return env


def forecast_accuracy_review(spark: SparkSession, data_dir: str, last_day=LAST_DAY) -> DataFrame:
    """Per weekly registration cohort, forecast total against revenue paid in 180 days."""
    events = scan_events(spark, data_dir, names=["payment"])
    return publishing.accuracy_review(_forecasts(spark, data_dir), events, last_day)


def revenue_scoring(spark: SparkSession, data_dir: str, first=models.SCORE_FIRST, last=models.SCORE_LAST,
                    model_dir: str | None = None, out_dir: str | None = None,
                    run_time: dt.datetime | None = None) -> DataFrame:
    """Score a registration window with the saved model and publish keyed envelopes.

    Without `model_dir`, the model is first trained and saved by the training job on its
    default window, so the job always scores with a model read back from storage.
    """
    if model_dir is None:
        model_dir = output_path(spark, "models", f"revenue-{uuid.uuid4().hex}")
        models.revenue_model_training(spark, data_dir, out_dir=model_dir)
    model = reports.load_model(spark, model_dir)
    rows = models.cohort_range_rows(spark, data_dir, first, last)
    design = design_frame(rows, model.encoders, label=None, keep=("account_id", "register_date_utc8"))
    scored = publishing.with_event_keys(
        design.select("account_id", "register_date_utc8", model.prediction().alias("pred")), "register_date_utc8")
    scored = scored.cache()
    records = scored.withColumn("model_month", F.lit(models.modeling.month_after(as_date(first), 1)).cast("bigint"))
    env = publishing.envelopes(records, run_time or dt.datetime.now(dt.timezone.utc))
    reports.write_json_lines(publishing.envelope_json(env),
                             out_dir or output_path(spark, "envelopes", f"scores-{uuid.uuid4().hex}"))
    return scored


def weekly_marketing_payback(spark: SparkSession, data_dir: str, last_day: dt.date = LAST_DAY,
                             cost_per_player: float = 3.0) -> DataFrame:
    """Whether each week's marketing cost is earned back: cost, revenue so far, payback day and expected return."""
    players = cohort_base(read_table(spark, data_dir, "player_profiles"), dt.date(1900, 1, 1), dt.date(9999, 12, 31))
    paid = cohort_daily(within_reach(scan_events(spark, data_dir, names=[PAYMENT]), players, cohorts.HORIZON))
    return weekly_payback(players, paid.select("account_id", "real_date", F.col("pay_sum").alias("money")),
                          _forecasts(spark, data_dir), cost_per_player, last_day)


def new_player_forecast_run(spark: SparkSession, data_dir: str, run_date=dt.date(2023, 5, 22), out_dir: str | None = None,
                            repeats: int = models.modeling.REPEATS) -> DataFrame:
    """Weekly production run: forecast the 180-day revenue of the newest players with a full first week.

    Trains and saves the month's model, scores players registered 14 to 8 days before `run_date`
    by their first-week events, adds the forecasts to the stored ones and writes the tracking
    envelopes. A rerun replaces the forecasts of its run date.
    """
    run = as_date(run_date)
    target = out_dir or output_path(spark, "forecast_runs")
    window = models.evaluation.window_bounds(models.evaluation.prediction_month(run))
    model, _, _ = models.modeling.train_model(models.cohort_range_rows(spark, data_dir, *window), repeats=repeats)
    reports.save_model(spark, f"{target}/models/{run:%Y%m}", model)

    players = cohorts.cohort_feature_table(spark, data_dir, run - dt.timedelta(days=14), run - dt.timedelta(days=8))
    design = design_frame(players, model.encoders, label=None, keep=("account_id", "register_date"))
    scored = design.select("account_id", "register_date", model.prediction().alias("pred_revenue"),
                           F.lit(run.year * 100 + run.month).cast("bigint").alias("model_month"),
                           F.lit(dt.datetime(run.year, run.month, run.day)).cast("timestamp_ntz").alias("scored_at"))
    (scored.withColumn("run_date", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(f"{target}/forecasts"))
    stored = spark.read.parquet(f"{target}/forecasts").where(F.col("run_date") == F.lit(run)).select(scored.columns)
    keyed = publishing.with_event_keys(stored.select("account_id", "register_date", "model_month", F.col("pred_revenue").alias("pred")),
                                       "register_date")
    reports.write_json_lines(publishing.envelope_json(publishing.envelopes(keyed, dt.datetime.now(dt.timezone.utc))),
                             f"{target}/envelopes/{run:%Y-%m-%d}")
    return stored


def _store_path(spark: SparkSession) -> str:
    return output_path(spark, "cohort_store", uuid.uuid4().hex)


def cohort_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replay the cohort table's version history through the store's upsert.

    The store starts from the oldest version of every account; the latest versions are
    then merged in as one batch. The result must equal the current versions.
    """
    table = read_table(spark, data_dir, "ltv_cohorts")
    oldest = latest_versions(table.withColumn("_age", -F.unix_micros(F.col("updated_at").cast("timestamp"))),
                             "account_id", "_age").drop("_age").select(*table.columns)
    path = store_dir or _store_path(spark)
    cohort_store.write_store(oldest, path)
    latest = cohort_store.current_versions(table)
    cohort_store.upsert(spark, path, latest, output_path(spark, "_staging"))
    return cohort_store.read_store(spark, path).select(*table.columns)


def cohort_feature_refresh(spark: SparkSession, data_dir: str, run_date=LAST_DAY,
                           store_dir: str | None = None) -> DataFrame:
    """Bring players registered 181 to 8 days before `run_date` up to date in the cohort store.

    A new store starts as the current versions of the cohort table, and all players of the range
    are computed. Each run notes how far the event log and the profile feed had arrived. A later
    run on the same store computes only players with events or profile versions that arrived since,
    however old these are, and players new in the range; no other player can have changed.
    Computed rows carry the run date as updated_at and replace every column.
    """
    run = as_date(run_date)
    first, last = run - dt.timedelta(days=REFRESH_FROM_DAYS), run - dt.timedelta(days=REFRESH_TO_DAYS)
    table = read_table(spark, data_dir, "ltv_cohorts")
    events, profiles = read_table(spark, data_dir, "game_events"), read_table(spark, data_dir, "player_profiles")
    path = store_dir or _store_path(spark)
    runs = f"{path}_runs"
    arrived = cohort_store.Arrived(run, events.agg(F.max("ingest_time")).first()[0], profiles.agg(F.max("row_seq")).first()[0])
    before = cohort_store.last_run(spark, runs)
    changed = None
    if before is None:
        cohort_store.write_store(cohort_store.current_versions(table), path)
    else:
        since = F.lit(before.events).cast("timestamp_ntz")
        joined = cohort_base(profiles, before.run - dt.timedelta(days=REFRESH_TO_DAYS - 1), last)
        changed = (events.filter(F.col("ingest_time") > since).select("account_id")
                   .union(profiles.filter(F.col("row_seq") > before.profiles).select("account_id"))
                   .union(joined.select("account_id")).distinct())
    fresh = cohorts.cohort_feature_table(spark, data_dir, first, last, dt.datetime(run.year, run.month, run.day), changed)
    cohort_store.upsert(spark, path, fresh.select(*table.columns), output_path(spark, "_staging"))
    cohort_store.note_run(spark, runs, arrived)
    return cohort_store.read_store(spark, path).select(*table.columns)
