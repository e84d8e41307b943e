"""playerlens: player-behaviour analytics and lifetime-value forecasting on Spark.

The library turns a raw game event log and player profiles into daily activity metrics,
21-day churn snapshots and first-week cohort features; keeps a cohort feature store current
with upserts; trains and backtests 180-day revenue models; and scores players in bulk.
Every job is a Spark DataFrame plan, so it runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
