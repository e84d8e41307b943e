"""Published forecasts: current versions, stable tracking keys, envelopes and accuracy review.

A forecast is tracked under a key made of the account and its registration day at 22:00 in
UTC+8, so rescoring an account updates the same tracked record instead of adding one.
Envelopes carry at most ENVELOPE_SIZE records; their numbering comes from exact row
numbers within each model month, which never sorts a whole month in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.functions.time import business_day, date_lit, week_monday
from playerlens.operators.evaluation import ape
from playerlens.operators.profiles import latest_versions
from playerlens.operators.ranking import row_numbers
from playerlens.schema import ENVELOPE_SIZE, PAYMENT, PREDICTION_EVENT_NAME, PREDICTION_EVENT_TYPE

# 22:00 in UTC+8 is 14:00 UTC: milliseconds after midnight UTC of the registration day.
KEY_TIME_MS = 14 * 3600 * 1000
HORIZON_DAYS = 180


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """The latest scored forecast of each account (rows equal in account and time are copies)."""
    return latest_versions(forecasts, "account_id", "scored_at")


def key_time(date_col: str) -> Column:
    """Epoch milliseconds of the date at 22:00 UTC+8, independent of the session time zone."""
    return (F.unix_date(F.col(date_col)).cast("bigint") * F.lit(86_400_000) + F.lit(KEY_TIME_MS)).cast("bigint")


def with_event_keys(df: DataFrame, date_col: str) -> DataFrame:
    """Add ts_replace and event_id = account_id + '_' + ts_replace."""
    ts = key_time(date_col)
    return df.withColumn("ts_replace", ts).withColumn(
        "event_id", F.concat(F.col("account_id"), F.lit("_"), F.col("ts_replace").cast("string")))


def prediction_event_keys(forecasts: DataFrame) -> DataFrame:
    current = current_forecasts(forecasts)
    keyed = with_event_keys(current.select("account_id", "register_date", F.col("pred_revenue").alias("pred"),
                                           "model_month"), "register_date")
    return keyed


def envelopes(records: DataFrame, run_time: dt.datetime, group: str = "model_month",
              size: int = ENVELOPE_SIZE) -> DataFrame:
    """Records (account_id, ts_replace, pred, event_id, group) packed into numbered envelopes.

    Within a group, records are taken in text order of event_id; envelope b holds records
    size * (b - 1) + 1 .. size * b. Each envelope is one group of at most `size` rows.
    """
    numbered = row_numbers(records.select(group, "account_id", "ts_replace", "pred", "event_id"),
                           ["event_id"], [group], name="_n")
    batched = numbered.withColumn("batch", (F.floor((F.col("_n") - 1) / F.lit(size)) + 1).cast("int"))
    packed = batched.groupBy(group, "batch").agg(
        F.sort_array(F.collect_list(F.struct("_n", "account_id", "ts_replace", "pred", "event_id"))).alias("_recs"))
    result = F.transform("_recs", lambda r: F.struct(r["account_id"].alias("account_id"),
                                                     r["ts_replace"].alias("ts_replace"),
                                                     r["pred"].alias("pred"), r["event_id"].alias("event_id")))
    ts_ms = int(run_time.replace(tzinfo=run_time.tzinfo or dt.timezone.utc).timestamp()) * 1000
    return packed.select(group, "batch", F.size("_recs").cast("int").alias("records"), result.alias("result"),
                         F.lit(PREDICTION_EVENT_NAME).alias("event_name"), F.lit(PREDICTION_EVENT_TYPE).alias("type"),
                         F.lit(ts_ms).cast("bigint").alias("ts"))


def envelope_json(env: DataFrame) -> DataFrame:
    """One JSON text per envelope, with '#' before event_name, type, account_id and event_id."""
    recs = F.transform("result", lambda r: F.struct(r["account_id"].alias("#account_id"),
                                                    r["ts_replace"].alias("ts_replace"), r["pred"].alias("pred"),
                                                    r["event_id"].alias("#event_id")))
    body = F.struct(recs.alias("result"), F.col("event_name").alias("#event_name"), F.col("type").alias("#type"),
                    F.col("ts").alias("ts"))
    return env.select(F.to_json(body).alias("value"))


def accuracy_review(forecasts: DataFrame, events: DataFrame, last_day: str | dt.date) -> DataFrame:
    """Per registration week: accounts, forecast total, paid total in 180 days and the APE.

    Payments are deduplicated on event_id, joined to the accounts on the exact account id,
    and kept when their business day is within the account's first 180 days.
    """
    current = current_forecasts(forecasts).filter(
        F.date_add("register_date", HORIZON_DAYS - 1) <= date_lit(last_day))
    pays = (events.filter(F.col("event_name") == PAYMENT).select("event_id", "account_id", "event_time", "amount")
            .dropDuplicates(["event_id"])
            .select("account_id", business_day("event_time").alias("day"), "amount"))
    acct = current.select("account_id", "register_date")
    paid = (acct.join(pays, "account_id")
            .filter(F.col("day").between(F.col("register_date"), F.date_add("register_date", HORIZON_DAYS - 1)))
            .groupBy("account_id").agg(F.sum("amount").alias("paid")))
    rows = current.join(paid, "account_id", "left").select(
        week_monday("register_date").alias("week_start"), "pred_revenue", F.coalesce("paid", F.lit(0.0)).alias("paid"))
    weekly = rows.groupBy("week_start").agg(F.count(F.lit(1)).cast("bigint").alias("accounts"),
                                            F.sum("pred_revenue").alias("pred_total"),
                                            F.sum("paid").alias("true_total"))
    return weekly.withColumn("ape", ape(F.col("pred_total"), F.col("true_total")))
