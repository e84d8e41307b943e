"""Streaming jobs: stop and restart over arriving files, compared with DuckDB over the table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playerlens.sources.tables import read_table
from playerlens.streaming import events
from tests.conftest import duckdb_frame, frames_equal

ONLINE_SQL = """
SELECT account_id, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
       SUM(LEAST(online_time / 60.0, 180.0)) AS online_time
FROM (SELECT DISTINCT ON (event_id) * FROM game_events
      WHERE ingest_time <= event_time + INTERVAL 72 HOUR)
WHERE event_name = 'logout' AND account_id IS NOT NULL AND online_time IS NOT NULL AND online_time >= 0
GROUP BY 1, 2
"""

PAYMENT_SQL = """
SELECT account_id, COUNT(*) AS payments, SUM(amount) AS amount,
       MIN(event_time) AS first_paid, MAX(event_time) AS last_paid
FROM (SELECT DISTINCT ON (event_id) * FROM game_events)
WHERE event_name = 'payment' AND account_id IS NOT NULL AND amount IS NOT NULL
GROUP BY 1
"""


def _arrive(spark, data_dir, folder, first_half: bool):
    """Write one half of the table (split by ingest_time) as two files in the source folder."""
    table = read_table(spark, data_dir, "game_events")
    cut = table.agg(F.percentile_approx("ingest_time", 0.5)).first()[0]
    half = table.filter(F.col("ingest_time") <= cut) if first_half else table.filter(F.col("ingest_time") > cut)
    half.repartitionByRange(2, "ingest_time").write.mode("append").parquet(folder)


@pytest.mark.parametrize("job,sql,key", [
    ("daily_online_time", ONLINE_SQL, ["account_id", "real_date"]),
    ("payment_totals", PAYMENT_SQL, ["account_id"]),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_survives_restart(spark, request, scratch, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    base = os.path.join(scratch, f"stream-{job}-{folder}")
    source, table, checkpoint = (os.path.join(base, p) for p in ("source", "table", "checkpoint"))
    _arrive(spark, data_dir, source, True)
    getattr(events, job)(spark, source, table, checkpoint)
    _arrive(spark, data_dir, source, False)
    got = getattr(events, job)(spark, source, table, checkpoint)
    frames_equal(got, duckdb_frame(sql, data_dir), key)
    # A third run with nothing new leaves the table unchanged.
    again = getattr(events, job)(spark, source, table, checkpoint)
    frames_equal(again, duckdb_frame(sql, data_dir), key)


def test_deduplicated_log_keeps_one_copy(spark, scratch, odd):
    base = os.path.join(scratch, "stream-log")
    source, log, checkpoint = (os.path.join(base, p) for p in ("source", "log", "checkpoint"))
    _arrive(spark, odd, source, True)
    events.deduplicated_log(spark, source, log, checkpoint)
    _arrive(spark, odd, source, False)
    # Resent copies: the whole table arrives once more as a late file.
    read_table(spark, odd, "game_events").coalesce(1).write.mode("append").parquet(source)
    got = events.deduplicated_log(spark, source, log, checkpoint)
    table = read_table(spark, odd, "game_events")
    assert got.count() == table.select("event_id").distinct().count()
    assert got.groupBy("event_id").count().filter("count > 1").count() == 0
    assert "business_day" in got.columns
