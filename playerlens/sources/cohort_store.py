"""The stored cohort table: current versions, range reads and upserts.

The store is Parquet partitioned by registration month. An upsert rewrites only the months
it touches: the months of the incoming rows and the months their keys are leaving. The
merged months are first written to a staging folder and then swapped in with a dynamic
partition overwrite, so a path is never overwritten while it is being read. Running the
same upsert twice leaves the same table.

A dynamic overwrite replaces only partitions that it writes rows to. A month that all its
accounts have left is therefore overwritten with one row without account_id, which readers
of the store skip.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlens.functions.time import date_lit
from playerlens.operators.profiles import latest_versions
from playerlens.sources.updatable import path_exists

PARTITION = "register_month"


def current_versions(cohorts: DataFrame, key: str = "account_id", order: str = "updated_at") -> DataFrame:
    """The latest version of each account; versions with the same time are copies."""
    return latest_versions(cohorts, key, order).select(*cohorts.columns)


def cohort_range(cohorts: DataFrame, first: str | dt.date, last: str | dt.date,
                 date_col: str = "register_date_utc8") -> DataFrame:
    """Rows whose registration date column lies in [first, last]."""
    return cohorts.filter(F.col(date_col).between(date_lit(first), date_lit(last)))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Typed nulls instead of NaN in every floating column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(f.name), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, F.date_format("register_date", "yyyy-MM"))


def write_store(df: DataFrame, path: str) -> None:
    """Write a whole store (one row per account), partitioned by registration month."""
    _with_partition(df).write.mode("overwrite").partitionBy(PARTITION).parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return _rows(spark, path).drop(PARTITION)


def _rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where("account_id is not null")


def upsert(spark: SparkSession, path: str, updates: DataFrame, staging_root: str, key: str = "account_id") -> int:
    """Insert new keys and overwrite every column of existing ones; returns the touched months.

    Empty input is a no-op. The result of each touched month is the month's current rows
    without the updated keys, plus the updates that belong to it.
    """
    updates = _with_partition(nan_to_null(updates)).cache()
    try:
        if updates.isEmpty():
            return 0
        target = _rows(spark, path)
        update_months = updates.select(PARTITION).distinct()
        moving = target.join(updates.select(key), key, "left_semi").select(PARTITION).distinct()
        # One value per calendar month; as a filter, the list prunes the scan to these partitions.
        months = [row[PARTITION] for row in update_months.unionByName(moving).distinct().collect()]
        kept = target.where(F.col(PARTITION).isin(months)).join(updates.select(key), key, "left_anti")
        left_empty = moving.join(update_months, PARTITION, "left_anti").join(
            kept.select(PARTITION).distinct(), PARTITION, "left_anti")
        merged = kept.unionByName(updates.select(*target.columns)).unionByName(left_empty, allowMissingColumns=True)
        staging = os.path.join(staging_root, f"upsert-{uuid.uuid4().hex}")
        merged.write.mode("overwrite").partitionBy(PARTITION).parquet(staging)
        (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(path))
        return len(months)
    finally:
        updates.unpersist()


@dataclass(frozen=True)
class Arrived:
    """A refresh and how far its inputs had arrived: the latest ingest time and profile version."""

    run: dt.date
    events: dt.datetime | None
    profiles: int | None


RUNS = "run date, events timestamp_ntz, profiles bigint"


def note_run(spark: SparkSession, path: str, arrived: Arrived) -> None:
    spark.createDataFrame([(arrived.run, arrived.events, arrived.profiles)], RUNS).coalesce(1).write.mode("append").parquet(path)


def last_run(spark: SparkSession, path: str) -> Arrived | None:
    """The refresh with the latest inputs, if there was one."""
    if not path_exists(spark, path):
        return None
    row = spark.read.schema(RUNS).parquet(path).orderBy(F.desc("run"), F.desc("events")).first()
    return Arrived(row["run"], row["events"] or dt.datetime(1, 1, 1), row["profiles"] or -1) if row else None
