"""Runnable jobs: each reads the game's tables from a data folder and returns a DataFrame.

Every job takes (spark, data_dir) plus keyword parameters whose defaults suit the shipped
history (business days 2023-01-01 to 2024-06-30); the reference SQL beside some jobs
states the same result for DuckDB and is used by the tests.
"""
