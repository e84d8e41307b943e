"""Loading the event log: CSV extracts in batch, and the event table as a stream.

Extract loads append typed events to a log partitioned by business day and keep invalid
lines in a quarantine table. A line already loaded (same extract and line number) is never
appended twice, so a rerun of an extract adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.functions.time import business_day, business_days_between
from playerlens.operators.daily import daily_activity_metrics
from playerlens.session import materialize, output_path
from playerlens.sources.extracts import identified_events, parse_lines, rejected_lines, valid_events
from playerlens.sources.tables import read_table
from playerlens.sources.updatable import path_exists, replace_rows


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def load_extracts(spark: SparkSession, lines: DataFrame, log_dir: str, quarantine_dir: str) -> DataFrame:
    """Parse extract lines, append new valid events to the log and new rejects to quarantine.

    Returns the valid events of the input (repeats included).
    """
    parsed = parse_lines(lines).cache()
    events = valid_events(parsed)
    rejects = rejected_lines(parsed)
    loaded_ids = events.select("extract_id").distinct()
    fresh = events.withColumn("business_day", business_day("event_time"))
    bad = rejects
    if _exists(spark, log_dir):
        seen = spark.read.parquet(log_dir).select("extract_id", "line_no").join(loaded_ids, "extract_id", "left_semi")
        fresh = fresh.join(seen, ["extract_id", "line_no"], "left_anti")
    if _exists(spark, quarantine_dir):
        seen_bad = spark.read.parquet(quarantine_dir).select("extract_id", "line_no")
        bad = bad.join(seen_bad, ["extract_id", "line_no"], "left_anti")
    fresh.write.mode("append").partitionBy("business_day").parquet(log_dir)
    bad.write.mode("append").parquet(quarantine_dir)
    return events


def event_extract_ingest(spark: SparkSession, data_dir: str, log_dir: str | None = None,
                         quarantine_dir: str | None = None) -> DataFrame:
    """Parse every stored extract into typed events and load them into the event log."""
    run = uuid.uuid4().hex
    log_dir = log_dir or output_path(spark, "extract_log", run)
    quarantine_dir = quarantine_dir or output_path(spark, "extract_quarantine", run)
    return load_extracts(spark, read_table(spark, data_dir, "event_extracts"), log_dir, quarantine_dir)


def load_day(spark: SparkSession, lines: DataFrame, events: DataFrame, target: str) -> DataFrame:
    """Load extract lines and bring the daily metrics of every player and day they touch up to date.

    Under `target` it keeps the loaded events (`log`), invalid lines (`quarantine`) and daily
    metrics (`metrics`). All three are updated by key, so loading lines again changes nothing and
    the order of loads does not matter. `events` is the event log from other sources. Returns the
    metrics of the touched players and days.
    """
    def store(name: str, rows: DataFrame, keys: list[str], partition: str) -> str:
        path = f"{target}/{name}"
        if not rows.isEmpty():
            replace_rows(spark, path, rows, keys, partition, f"{target}/staging")
        return path

    parsed = parse_lines(lines).cache()
    store("quarantine", rejected_lines(parsed).distinct(), ["extract_id", "line_no"], "extract_id")
    arrived = identified_events(parsed).withColumn("business_day", business_day("event_time"))
    log = store("log", arrived, ["event_id", "account_id", "event_time"], "business_day")
    loaded = spark.read.parquet(log) if path_exists(spark, log) else arrived

    touched = arrived.select("account_id", "business_day").distinct()
    days = touched.agg(F.min("business_day").alias("first"), F.max("business_day").alias("last")).first()
    known = events.unionByName(loaded.drop("business_day"), allowMissingColumns=True)
    if days["first"]:
        known = known.filter(business_days_between(days["first"], days["last"]))
    # A day's metrics depend on the player's events of that day only.
    own = known.withColumn("business_day", business_day("event_time")).join(touched, ["account_id", "business_day"], "left_semi")
    metrics = materialize(daily_activity_metrics(own.drop("business_day")))
    store("metrics", metrics, ["account_id", "real_date"], "real_date")
    parsed.unpersist()
    return metrics


def daily_load_run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load all stored extracts into the event log and refresh the daily metrics they touch."""
    return load_day(spark, read_table(spark, data_dir, "event_extracts"), read_table(spark, data_dir, "game_events"),
                    target or output_path(spark, "daily_load", uuid.uuid4().hex))
