"""The daily load: metrics equal those over all events together, whatever the order and number of loads."""

from __future__ import annotations

import os

import pandas
import pytest
from pyspark.sql import functions as F

from playerlens.functions.time import business_day
from playerlens.operators.daily import daily_activity_metrics
from playerlens.plans.ingest import daily_load_run, load_day
from playerlens.sources.extracts import identified_events, parse_lines
from playerlens.sources.tables import read_table


def _sorted(frame):
    return frame.toPandas().sort_values(["account_id", "real_date"], ignore_index=True)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_loads_in_any_order_equal_metrics_over_all_events(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    lines, events = read_table(spark, data_dir, "event_extracts"), read_table(spark, data_dir, "game_events")
    arrived = identified_events(parse_lines(lines))
    touched = arrived.select("account_id", business_day("event_time").alias("real_date")).distinct()
    every = daily_activity_metrics(events.unionByName(arrived, allowMissingColumns=True))
    want = _sorted(every.join(touched, ["account_id", "real_date"], "left_semi").select(every.columns))
    target = os.path.join(scratch, f"daily-load-{folder}")
    got = daily_load_run(spark, data_dir, f"{target}-whole")
    assert len(want) > 0 and got.columns == every.columns
    pandas.testing.assert_frame_equal(_sorted(got), want)

    odd_lines = F.col("line_no") % 2 == 1
    for part in (lines.where(odd_lines), lines.where(~odd_lines), lines.where(odd_lines)):
        load_day(spark, part, events, target)
    pandas.testing.assert_frame_equal(_sorted(spark.read.parquet(f"{target}/metrics").select(every.columns)), want)
    assert spark.read.parquet(f"{target}/log").count() == arrived.count()


def test_load_without_lines(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "event_extracts").limit(0)
    assert load_day(spark, lines, read_table(spark, sf0001, "game_events"), os.path.join(scratch, "no-lines")).count() == 0
