"""Shared fixtures: a local session, the test-data folders and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("game_events", "player_profiles", "ltv_cohorts", "event_extracts", "revenue_forecasts")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="playerlens-test-")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = (SparkSession.builder.master("local[*]")
               .appName("playerlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duckdb_frame(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    return v


def frames_equal(spark_df, duck_pdf, key: list[str], rel: float = 1e-6) -> None:
    """Assert a Spark result equals a DuckDB result: same columns, same rows by key."""
    import datetime as dt

    import pandas as pd

    from pyspark.sql import types as T

    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(duck_pdf.columns), (cols, list(duck_pdf.columns))
    date_cols = [f.name for f in spark_df.schema.fields if isinstance(f.dataType, T.DateType)]
    left = spark_df.toPandas()
    right = duck_pdf[cols].copy()
    for c in date_cols:
        for pdf in (left, right):
            pdf[c] = [None if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))
                      else str(pd.Timestamp(v).date()) for v in pdf[c]]

    def rows(pdf):
        out = {}
        for rec in pdf.to_dict("records"):
            clean = {}
            for c, v in rec.items():
                if v is pd.NaT:
                    v = None
                elif isinstance(v, pd.Timestamp):
                    v = v.to_pydatetime().replace(tzinfo=None)
                elif isinstance(v, dt.datetime):
                    v = v.replace(tzinfo=None)
                elif v is not None and not isinstance(v, (str, bytes, list, dict, dt.date)):
                    try:
                        if pd.isna(v):
                            v = None
                    except (TypeError, ValueError):
                        pass
                clean[c] = v
            k = tuple(str(clean[c]) if isinstance(clean[c], dt.date) else clean[c] for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = clean
        return out

    a, b = rows(left), rows(right)
    assert set(a) == set(b), (f"keys differ: only spark {sorted(set(a) - set(b))[:5]}, "
                              f"only duckdb {sorted(set(b) - set(a))[:5]}")
    for k in a:
        for c in cols:
            x, y = a[k][c], b[k][c]
            if x is None or y is None:
                assert x is None and y is None, (k, c, x, y)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (k, c, x, y)
            elif isinstance(x, dt.datetime) or isinstance(y, dt.datetime):
                assert pd.Timestamp(x) == pd.Timestamp(y), (k, c, x, y)
            elif isinstance(x, dt.date) or isinstance(y, dt.date):
                assert str(pd.Timestamp(x).date()) == str(pd.Timestamp(y).date()), (k, c, x, y)
            else:
                assert x == y, (k, c, x, y)
