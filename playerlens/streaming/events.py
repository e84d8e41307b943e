"""Streaming jobs over the event log: a deduplicated copy and running aggregates.

Each job reads event files as a stream (oldest files first, a bounded number per
micro-batch) and keeps its progress in a checkpoint folder under the shared checkpoint
directory, so a stopped job resumes where it left off. Sinks are idempotent: a replayed
micro-batch writes nothing new.

* The deduplicated log keeps no streaming state: copies of an event are equal in every
  column, so they fall into the same business-day partition, and each batch is
  anti-joined against only the partitions it touches.
* The aggregates use Spark's state store: dropDuplicates on event_id, then a grouped
  aggregate in update mode. Every batch emits the full current value of each changed
  key, which replaces that key's row in an updatable Parquet table. The id state grows
  with the number of distinct counted events; large deployments set the RocksDB state
  store provider in the cluster configuration.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.functions.time import business_day
from playerlens.schema import LOGOUT, PAYMENT, SESSION_CAP_MINUTES
from playerlens.session import checkpoint_dir, output_path
from playerlens.sources.tables import EVENT_SCHEMA
from playerlens.sources.updatable import by_folder, path_exists, replace_rows

LATE_LIMIT_HOURS = 72
TOTAL_BUCKETS = 16


def event_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Event files under `source` as a stream, at most `files_per_batch` files per micro-batch."""
    return (spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), "streams", name)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def deduplicated_log(spark: SparkSession, source: str, log_dir: str, checkpoint: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Keep one row per event_id, partitioned by business_day, from the stream of `source`."""
    stream = event_stream(spark, source, files_per_batch).withColumn("business_day", business_day("event_time"))

    def append_new(batch: DataFrame, batch_id: int) -> None:
        # Dealt out by event_id first, rows are sorted once, both to drop copies and to look for stored ones.
        rows = batch.repartition("event_id").dropDuplicates(["event_id"])
        if path_exists(spark, log_dir):
            days = [row["business_day"] for row in batch.select("business_day").distinct().collect()]
            seen = spark.read.parquet(log_dir).where(F.col("business_day").isin(days)).select("event_id")
            rows = rows.join(seen, "event_id", "left_anti")
        by_folder(rows, "business_day").write.mode("append").partitionBy("business_day").parquet(log_dir)

    _run(stream.writeStream.foreachBatch(append_new), checkpoint)
    return spark.read.parquet(log_dir)


def _replace_sink(spark: SparkSession, table_dir: str, keys: list[str], partition: str):
    staging = output_path(spark, "_staging")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()     # read several times, and each time would run the aggregate again
        try:
            replace_rows(spark, table_dir, batch, keys, partition, staging)
        finally:
            batch.unpersist()

    return sink


def daily_online_time(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Online minutes per account and business day, ignoring events ingested over 72 hours late."""
    stream = event_stream(spark, source, files_per_batch)
    on_time = F.col("ingest_time") <= F.timestamp_add("HOUR", F.lit(LATE_LIMIT_HOURS), F.col("event_time"))
    logouts = stream.filter(on_time & (F.col("event_name") == LOGOUT) & F.col("account_id").isNotNull()
                            & F.col("online_time").isNotNull() & (F.col("online_time") >= 0))
    minutes = F.least(F.col("online_time") / F.lit(60.0), F.lit(SESSION_CAP_MINUTES))
    totals = (logouts.select("event_id", "account_id", business_day("event_time").alias("real_date"),
                             minutes.alias("minutes"))
              .dropDuplicates(["event_id"])
              .groupBy("account_id", "real_date").agg(F.sum("minutes").alias("online_time")))
    writer = totals.writeStream.outputMode("update").foreachBatch(
        _replace_sink(spark, table_dir, ["account_id", "real_date"], "real_date"))
    _run(writer, checkpoint)
    return spark.read.parquet(table_dir).select("account_id", "real_date", "online_time")


def payment_totals(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                   files_per_batch: int = 1) -> DataFrame:
    """Running payment count, total, first and last payment time per account."""
    stream = event_stream(spark, source, files_per_batch)
    pays = stream.filter((F.col("event_name") == PAYMENT) & F.col("account_id").isNotNull()
                         & F.col("amount").isNotNull())
    totals = (pays.select("event_id", "account_id", "event_time", "amount").dropDuplicates(["event_id"])
              .groupBy("account_id").agg(F.count(F.lit(1)).cast("bigint").alias("payments"),
                                         F.sum("amount").alias("amount"), F.min("event_time").alias("first_paid"),
                                         F.max("event_time").alias("last_paid"))
              .withColumn("bucket", F.pmod(F.xxhash64("account_id"), F.lit(TOTAL_BUCKETS)).cast("int")))
    writer = totals.writeStream.outputMode("update").foreachBatch(
        _replace_sink(spark, table_dir, ["account_id"], "bucket"))
    _run(writer, checkpoint)
    return spark.read.parquet(table_dir).select("account_id", "payments", "amount", "first_paid", "last_paid")


def new_run(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh output table folder and checkpoint folder for one run of a job."""
    run = uuid.uuid4().hex
    return output_path(spark, "streams", name, run), stream_checkpoint(spark, f"{name}-{run}")
