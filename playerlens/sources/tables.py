"""Readers for the game's tables, with declared schemas.

Each table is one Parquet dataset under a data folder. Declaring the schema keeps types
stable (zone-less timestamps stay TIMESTAMP_NTZ) and lets the reader skip inference.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlens.functions.time import as_date, business_days_between
from playerlens.schema import FEATURE_COLUMNS, REVENUE_LABELS

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("online_time", T.LongType()),
    T.StructField("level", T.LongType()),
    T.StructField("level_training", T.LongType()),
    T.StructField("game_result", T.StringType()),
    T.StructField("vs_human", T.BooleanType()),
    T.StructField("power_diff", T.LongType()),
    T.StructField("ping", T.LongType()),
    T.StructField("rank_class", T.LongType()),
    T.StructField("iaa_daily_count", T.LongType()),
    T.StructField("iaa_result", T.StringType()),
    T.StructField("iaa_type", T.StringType()),
    T.StructField("iaa_income", T.DoubleType()),
    T.StructField("diamond_consume_amount", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ingest_time", T.TimestampNTZType()),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("register_time", T.TimestampNTZType()),
    T.StructField("create_role_time", T.TimestampNTZType()),
    T.StructField("initial_channel", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("first_player", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

COHORT_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("register_date", T.DateType()),
        T.StructField("register_date_utc8", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("first_player", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in REVENUE_LABELS]
    + [T.StructField("updated_at", T.TimestampNTZType())]
)

EXTRACT_SCHEMA = T.StructType([
    T.StructField("extract_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FORECAST_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("register_date", T.DateType()),
    T.StructField("pred_revenue", T.DoubleType()),
    T.StructField("model_month", T.LongType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "game_events": EVENT_SCHEMA,
    "player_profiles": PROFILE_SCHEMA,
    "ltv_cohorts": COHORT_SCHEMA,
    "event_extracts": EXTRACT_SCHEMA,
    "revenue_forecasts": FORECAST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def scan_events(spark: SparkSession, data_dir: str, first: str | dt.date | None = None,
                last: str | dt.date | None = None, names: Iterable[str] | None = None,
                lookback_days: int = 0, lookahead_days: int = 0) -> DataFrame:
    """Events whose business day lies in [first - lookback, last + lookahead] with the given names.

    The bounds become half-open ranges on the raw event time, so the Parquet reader can
    prune row groups; the name list becomes an IN predicate that is also pushed down.
    """
    events = read_table(spark, data_dir, "game_events")
    if first is not None and last is not None:
        lo = as_date(first) - dt.timedelta(days=lookback_days)
        hi = as_date(last) + dt.timedelta(days=lookahead_days)
        events = events.filter(business_days_between(lo, hi))
    if names is not None:
        events = events.filter(F.col("event_name").isin(list(names)))
    return events
