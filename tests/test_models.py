"""Revenue model jobs: exact Lasso answers, brute-force objective checks and search laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from playerlens.plans import models
from playerlens.schema import MODEL_FEATURES


def test_out_of_fold_predictions_are_reproducible(spark, sf001):
    a = models.out_of_fold_predictions(spark, sf001).toPandas().set_index("account_id").sort_index()
    b = models.out_of_fold_predictions(spark, sf001).toPandas().set_index("account_id").sort_index()
    assert a.index.is_unique and (a["fold"] == b["fold"]).all()
    assert np.allclose(a["pred"], b["pred"], rtol=1e-6, atol=1e-9)
    assert set(a["fold"]) <= set(range(10))


def test_fold_assignment_is_reproducible(spark, sf001):
    a = models.cv_fold_assignment(spark, sf001, seed=7).orderBy("account_id").collect()
    b = models.cv_fold_assignment(spark, sf001, seed=7).orderBy("account_id").collect()
    assert a == b and all(0 <= r["fold"] < 10 for r in a)


def test_revenue_model_training_summary(spark, sf001, scratch):
    row = models.revenue_model_training(spark, sf001, out_dir=f"{scratch}/model-a").first()
    assert row["pred_month"] == 202301
    assert row["cv_mape"] >= 0 and row["cv_rmse"] >= 0 and 0 <= row["n_features"] <= len(MODEL_FEATURES)
    saved = spark.read.option("header", True).csv(f"{scratch}/model-a/features")
    assert saved.count() == row["n_features"]


def test_weeks_of_months_that_cannot_split_have_one_mean_forecast(spark, sf001, scratch):
    weekly = models.tree_model_backtest_fixed(spark, sf001, out_dir=f"{scratch}/tree-backtest-fixed").toPandas()
    assert len(weekly) > 15
    for _, month in weekly.groupby("model_month"):
        assert (month["pred_revenue"] / month["accounts"]).round(6).nunique() <= 1


@pytest.mark.parametrize("search", [models.boosted_tree_search, models.boosted_tree_search_budget])
def test_every_trial_of_a_search_is_reported(spark, sf001, scratch, search):
    rows = search(spark, sf001, trials=12, log_dir=f"{scratch}/{search.__name__}").orderBy("trial").collect()
    assert [row["trial"] for row in rows] == list(range(1, 13)) and [row["best"] for row in rows].count(True) == 1
    assert min(row["cv_mse"] for row in rows) == next(row["cv_mse"] for row in rows if row["best"])


MODEL_SQL_CASES = [
    ("category_target_encoding", ["column", "category"]),
    ("training_window_cohorts", ["account_id"]),
    ("log_revenue_target", ["account_id"]),
    ("ratio_baseline_backtest", ["week_start"]),
    ("weekly_test_splits", ["account_id"]),
    ("encoded_cohorts", ["account_id"]),
    ("ratio_cv_metrics", ["fold"]),
    ("minmax_scaled_features", ["account_id", "feature"]),
]


@pytest.mark.parametrize("name,key", MODEL_SQL_CASES, ids=[c[0] for c in MODEL_SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_model_table_matches_reference(spark, request, folder, name, key):
    from playerlens.plans.reference import reference_sql
    from tests.conftest import duckdb_frame, frames_equal

    data_dir = request.getfixturevalue(folder)
    frames_equal(getattr(models, name)(spark, data_dir), duckdb_frame(reference_sql(name), data_dir), key)
