"""Extract parsing and loading: hand-written lines with each kind of defect, and reruns."""

from __future__ import annotations

import datetime as dt
import os

from playerlens.plans.ingest import event_extract_ingest, load_extracts
from playerlens.sources.extracts import HEADER, parse_lines

# Made-up export lines for the test: each row is (line_no, text, expected reason).
LINES = [
    (1, "﻿" + HEADER + "\r", "header"),
    (2, "1001,2024-07-01 13:50:22.055,game_ranked_end,,,,\"win, overtime\",,,,", None),
    (3, "1002,2024-07-01 09:00:00.000,logout,-600,+12,3,,,,,\r", None),
    (4, "", "blank"),
    (5, "1003,2024-07-01 09:00:00.000,logout,12 ,1,1,,,,,", "bad online_time"),
    (6, "1004,2024-07-01 09:00:00.000,login,,,,\"open,,,,", "unclosed quote"),
    (7, ",2024-07-01 09:00:00.000,login,,,,,,,,", "empty account_id"),
    (8, "1005,2024-07-01 09:00:00.000,,,,,,,,,", "empty event_name"),
    (9, "1006,2024-07-01 09:00:00,login,,,,,,,,", "bad event_time"),
    (10, "1007,2024-02-30 09:00:00.000,login,,,,,,,,", "bad event_time"),
    (11, "1008,2024-07-01 09:00:00.000,login,,,,,,,,,", "wrong field count or quoting"),
    (12, "1009,2024-07-01 09:00:00.000,iaa_end,,,,,2,ok,reward,\r\r", "bad diamond_consume_amount"),
    (13, "1002,2024-07-01 09:00:00.000,logout,-600,+12,3,,,,,\r", None),
]


def _lines(spark):
    return spark.createDataFrame([(7, n, t) for n, t, _ in LINES], "extract_id long, line_no int, line string")


def test_parse_lines_reasons_and_values(spark):
    got = {r["line_no"]: r for r in parse_lines(_lines(spark)).collect()}
    want = {n: why for n, _, why in LINES if why not in ("header", "blank")}
    assert sorted(got) == sorted(want)
    for n, why in want.items():
        assert got[n]["reason"] == why, (n, got[n]["reason"], why)
    r = got[2]
    assert r["game_result"] == "win, overtime" and r["event_time"] == dt.datetime(2024, 7, 1, 13, 50, 22, 55000)
    assert r["online_time"] is None and r["iaa_result"] is None
    r = got[3]
    assert (r["online_time"], r["level"], r["level_training"]) == (-600, 12, 3)


def test_load_extracts_is_idempotent(spark, scratch):
    base = os.path.join(scratch, "extract-load")
    log, quarantine = os.path.join(base, "log"), os.path.join(base, "quarantine")
    events = load_extracts(spark, _lines(spark), log, quarantine)
    assert events.count() == 3
    load_extracts(spark, _lines(spark), log, quarantine)
    stored = spark.read.parquet(log)
    assert stored.count() == 3 and "business_day" in stored.columns
    assert spark.read.parquet(quarantine).count() == 8


def test_event_extract_ingest_on_tables(spark, odd):
    events = event_extract_ingest(spark, odd)
    assert events.columns[:3] == ["extract_id", "line_no", "account_id"]
    assert events.filter("account_id IS NULL OR event_name IS NULL OR event_time IS NULL").count() == 0


def test_line_with_thousands_of_quotes_is_set_aside(spark):
    # Made-up corrupt line for the test.
    lines = spark.createDataFrame([(1, 2, '1001,"",' + '""' * 2000 + "x" * 4000)], "extract_id long, line_no int, line string")
    assert [row["reason"] for row in parse_lines(lines).collect()] == ["wrong field count or quoting"]
