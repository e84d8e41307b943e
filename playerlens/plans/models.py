"""Revenue model jobs over the stored cohort table: windows, encoders, folds, Lasso and backtests.

Defaults fit the shipped store, which holds registrations from 2022-01 to 2023-02: models
train on 2022-03-01 .. 2022-06-30 (the window of prediction month 2023-01) and the weekly
backtests cover the Mondays of 2023-01-02 .. 2023-02-27.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import astuple, dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlens.functions.time import as_date, date_lit, train_window_end, train_window_start, yyyymm
from playerlens.operators import boosting, evaluation, growth_search, lasso, modeling, trees
from playerlens.operators.encoding import (
    apply_encoders, design_frame, fit_minmax, fit_target_encoders, log_target, minmax_scaled,
)
from playerlens.operators.drift import feature_drift
from playerlens.operators.folds import assign_folds
from playerlens.operators.ranking import row_numbers
from playerlens.schema import CATEGORY_COLUMNS, FEATURE_COLUMNS, MODEL_FEATURES
from playerlens.session import output_path
from playerlens.sources import reports
from playerlens.sources.cohort_store import cohort_range, current_versions
from playerlens.sources.tables import read_table

TRAIN_FIRST = dt.date(2022, 3, 1)
TRAIN_LAST = dt.date(2022, 6, 30)
SCORE_FIRST = dt.date(2023, 1, 1)
SCORE_LAST = dt.date(2023, 2, 28)
FIRST_MONDAY = dt.date(2023, 1, 2)
LAST_MONDAY = dt.date(2023, 2, 27)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_versions(read_table(spark, data_dir, "ltv_cohorts"))


def _train(spark, data_dir, first, last) -> DataFrame:
    return cohort_range(_current(spark, data_dir), first, last)


def cohort_store_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current (latest computed) version of every player in the cohort store."""
    return _current(spark, data_dir)


def cohort_range_rows(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST,
                      date_col: str = "register_date_utc8") -> DataFrame:
    """Current cohort rows whose registration date column lies in an inclusive range."""
    return cohort_range(_current(spark, data_dir), first, last, date_col)


def training_window_cohorts(spark: SparkSession, data_dir: str, as_of=dt.date(2023, 1, 12)) -> DataFrame:
    """Accounts of the window a model run on `as_of` trains on, tagged with the predicted month."""
    return evaluation.training_window(_current(spark, data_dir), as_of)


def weekly_test_splits(spark: SparkSession, data_dir: str, first=FIRST_MONDAY, last=LAST_MONDAY) -> DataFrame:
    """Accounts of each Monday-to-Sunday test week with the training window of its month."""
    return evaluation.weekly_splits(_current(spark, data_dir), first, last)


def ratio_baseline_backtest(spark: SparkSession, data_dir: str, first=FIRST_MONDAY, last=LAST_MONDAY) -> DataFrame:
    """Weekly cohorts forecast as a trained ratio times first-week revenue, with the error."""
    return evaluation.ratio_baseline(_current(spark, data_dir), first, last)


def ratio_cv_metrics(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST, k: int = 10) -> DataFrame:
    """Ten-fold error of the ratio baseline; folds follow the text order of account ids."""
    train = _train(spark, data_dir, first, last)
    ranked = row_numbers(train.select("account_id"), ["account_id"])
    folds = ranked.select("account_id", F.pmod(F.col("row_number") - 1, F.lit(k)).cast("int").alias("fold"))
    return evaluation.ratio_cv_metrics(train, folds)


def category_target_encoding(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST) -> DataFrame:
    """Encoders fitted on a training window: mean label per channel and first position, smoothed per country."""
    return fit_target_encoders(_train(spark, data_dir, first, last))


def encoded_cohorts(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST,
                    score_first=SCORE_FIRST, score_last=SCORE_LAST) -> DataFrame:
    """A scoring window's categories replaced by the values fitted on a training window."""
    enc = fit_target_encoders(_train(spark, data_dir, first, last))
    scored = apply_encoders(cohort_range(_current(spark, data_dir), score_first, score_last), enc)
    return scored.select("account_id", *[f"{c}_enc" for c in CATEGORY_COLUMNS])


def minmax_scaled_features(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST,
                           score_first=SCORE_FIRST, score_last=SCORE_LAST) -> DataFrame:
    """Every feature of a test window scaled to the training window's range, unclipped."""
    ranges = fit_minmax(_train(spark, data_dir, first, last))
    return minmax_scaled(cohort_range(_current(spark, data_dir), score_first, score_last), ranges)


def cv_fold_assignment(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST,
                       k: int = 10, seed: int = 42) -> DataFrame:
    """Reproducible shuffled folds for the accounts of a training window."""
    return assign_folds(_train(spark, data_dir, first, last).select("account_id"), k, seed)


def log_revenue_target(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST) -> DataFrame:
    """The 180-day label and its log(y + 1) transform."""
    return log_target(_train(spark, data_dir, first, last))


def _design(spark, data_dir, first, last):
    train = _train(spark, data_dir, first, last)
    return modeling.prepared(train)


def lasso_fit(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST,
              alpha: float = modeling.DEFAULT_ALPHA) -> DataFrame:
    """Intercept and weights of the Lasso model for a given penalty."""
    _, design = _design(spark, data_dir, first, last)
    coef = modeling.fit_lasso(design, alpha)
    rows = [("intercept", coef["intercept"])] + [(f, coef[f]) for f in MODEL_FEATURES]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def lasso_alpha_search(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST,
                       repeats: int = modeling.REPEATS, k: int = modeling.FOLDS, seed: int = modeling.SEED) -> DataFrame:
    """Best penalty and its cross-validated error for each repeat of the shuffled k-fold search."""
    _, design = _design(spark, data_dir, first, last)
    return modeling.search_penalty(design, (), repeats, k, seed).select("repeat", "best_alpha", "cv_mse")


def out_of_fold_predictions(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST,
                            alpha: float = modeling.DEFAULT_ALPHA, k: int = 10, seed: int = 42) -> DataFrame:
    """Each training account forecast by the model fitted without its own fold."""
    _, design = _design(spark, data_dir, first, last)
    return modeling.out_of_fold(design, alpha, k, seed)


def coefficient_ranking(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST,
                        alpha: float = modeling.DEFAULT_ALPHA, out_dir: str | None = None) -> DataFrame:
    """Features kept by the fitted model, ranked from the most positive coefficient; written as CSV."""
    coef = lasso_fit(spark, data_dir, first, last, alpha)
    ranked = reports.rank_coefficients(coef)
    reports.write_csv(ranked, out_dir or output_path(spark, "reports", "coefficients"))
    return ranked


def revenue_model_training(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST,
                           out_dir: str | None = None, repeats: int = modeling.REPEATS) -> DataFrame:
    """Train the 180-day revenue model on one window; save it and report its cross-validated error."""
    train = _train(spark, data_dir, first, last)
    model, metrics, _ = modeling.train_model(train, repeats=repeats)
    pred_month = modeling.month_after(as_date(last))
    target = out_dir or default_model_dir(spark)
    reports.save_model(spark, target, model)
    summary = spark.createDataFrame(
        [(as_date(first), as_date(last), pred_month, metrics["cv_mape"], metrics["cv_rmse"], model.alpha, len(model.selected()))],
        T.StructType([T.StructField("model_start_date", T.DateType()), T.StructField("model_end_date", T.DateType()),
                      T.StructField("pred_month", T.LongType()), T.StructField("cv_mape", T.DoubleType()),
                      T.StructField("cv_rmse", T.DoubleType()), T.StructField("best_alpha", T.DoubleType()),
                      T.StructField("n_features", T.LongType())]))
    reports.write_csv(summary, os.path.join(target, "summary"))
    coef = spark.createDataFrame(list(model.coefficients.items()), "feature string, coefficient double")
    reports.write_csv(reports.rank_coefficients(coef), os.path.join(target, "features"))
    return summary


def default_model_dir(spark: SparkSession) -> str:
    return output_path(spark, "models", "revenue")


@dataclass
class MonthlySets:
    """Training rows of every predicted month and the players of its weeks, encoded by that month's encoders."""

    months: list[dt.date]
    training: DataFrame      # account_id, model_month, features, label
    weeks: DataFrame         # account_id, week_start, model_month, features, label
    encoders: dict[dt.date, DataFrame]


def _monthly_sets(current: DataFrame, first, last) -> MonthlySets:
    months = sorted({dt.date(m.year, m.month, 1) for m in evaluation.mondays(first, last)})
    rows = evaluation.training_rows(current, months).cache()
    tests = evaluation.test_weeks(current, first, last)
    encoders, training, weeks = {}, [], []
    for month in months:
        train_m = rows.filter(F.col("model_month") == F.lit(month))
        encoders[month] = fit_target_encoders(train_m).cache()
        training.append(design_frame(train_m, encoders[month], keep=("account_id", "model_month")))
        weeks.append(design_frame(tests.filter(F.col("model_month") == F.lit(month)), encoders[month],
                                  keep=("account_id", "week_start", "model_month")))
    return MonthlySets(months, reduce(DataFrame.unionByName, training).cache(), reduce(DataFrame.unionByName, weeks), encoders)


def lasso_monthly_backtest(spark: SparkSession, data_dir: str, first=FIRST_MONDAY, last=LAST_MONDAY,
                           repeats: int = modeling.REPEATS, out_dir: str | None = None) -> DataFrame:
    """Walk-forward weekly backtest: one Lasso model per month, trained ten to seven months back.

    All months are trained together: every training row is expanded to the months whose
    window holds it, encoders are fitted per month, and the penalty search and fits run on
    moments keyed by month, so the whole backtest is a fixed number of Spark jobs.
    """
    sets = _monthly_sets(_current(spark, data_dir), first, last)
    searched = modeling.search_penalty(sets.training, ["model_month"], repeats)
    alphas = searched.groupBy("model_month").agg(F.avg("best_alpha").alias("alpha"))
    coefs = modeling.fit_lasso_by_key(sets.training, "model_month", alphas)
    pred = F.lit(None).cast("double")
    for m, c in coefs.items():
        pred = F.when(F.col("model_month") == F.lit(m), lasso.linear_prediction(c)).otherwise(pred)
    weekly = sets.weeks.withColumn("pred", pred).groupBy("week_start", "model_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"), F.sum("label").alias("true_revenue"),
        F.sum("pred").alias("pred_revenue"))
    report = weekly.select("week_start", yyyymm(F.col("model_month")).alias("model_month"), "accounts",
                           "true_revenue", "pred_revenue",
                           evaluation.ape(F.col("pred_revenue"), F.col("true_revenue")).alias("pred_ape"))
    target = out_dir or output_path(spark, "reports", "lasso_backtest")
    reports.write_csv(report, os.path.join(target, "weekly"))
    for m in sorted(coefs):
        c = spark.createDataFrame(list(coefs[m].items()), "feature string, coefficient double")
        c.write.mode("overwrite").parquet(os.path.join(target, "models", f"{m:%Y%m}", "coefficients"))
        sets.encoders[m].write.mode("overwrite").parquet(os.path.join(target, "models", f"{m:%Y%m}", "encoders"))
    return spark.read.option("header", True).schema(report.schema).csv(os.path.join(target, "weekly"))


def boosted_tree_fit(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST,
                     score_first=SCORE_FIRST, score_last=SCORE_LAST, params: trees.TreeParams = trees.TreeParams(),
                     seed: int = 42) -> DataFrame:
    """Boosted trees fitted on a training window; forecasts for a scoring window's accounts."""
    enc, design = _design(spark, data_dir, first, last)
    model = trees.fit(design, params, seed)
    scoring = design_frame(cohort_range(_current(spark, data_dir), score_first, score_last), enc, label=None)
    return trees.predict(model, scoring)


def boosted_tree_search(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST,
                        trials: int = 50, seed: int = 42, log_dir: str | None = None) -> DataFrame:
    """Random search of tree settings by ten-fold cross-validated squared error."""
    return _searched_settings(spark, data_dir, first, last, trials, seed, log_dir, random_trials=trials)


def boosted_tree_search_budget(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST,
                               trials: int = 50, seed: int = 42, log_dir: str | None = None) -> DataFrame:
    """Search of tree settings in which later trials learn from earlier ones; every trial and the best one.

    With `log_dir` a search that was stopped goes on from the trials finished there.
    """
    return _searched_settings(spark, data_dir, first, last, trials, seed, log_dir, random_trials=10)


def _searched_settings(spark, data_dir, first, last, trials, seed, log_dir, random_trials) -> DataFrame:
    _, design = _design(spark, data_dir, first, last)
    log = log_dir or output_path(spark, "searches", uuid.uuid4().hex)
    with boosting.prepared(assign_folds(design, 10, seed).withColumn("group", F.lit(0))) as rows:
        tried = growth_search.search(rows, log, trials, 10, seed, random_trials).get(0, [])
    best = growth_search.best_of(tried) if tried else None
    names = [r.name for r in growth_search.RANGES]
    return spark.createDataFrame(
        [(i + 1, *(getattr(growth, name) for name in names), error, i == best) for i, (growth, error) in enumerate(tried)],
        "trial int, trees int, learning_rate double, max_depth int, min_rows int, subsample double, feature_subsample double, "
        "min_gain double, cv_mse double, best boolean")


def tree_feature_importance(spark: SparkSession, data_dir: str, first=TRAIN_FIRST, last=TRAIN_LAST,
                            params: trees.TreeParams = trees.TreeParams(), seed: int = 42,
                            out_dir: str | None = None) -> DataFrame:
    """Features of the fitted trees ranked by their share of split gain; written as CSV per model month."""
    _, design = _design(spark, data_dir, first, last)
    model = trees.fit(design, params, seed)
    ranked = trees.importance(spark, model)
    month = modeling.month_after(as_date(last))
    reports.write_csv(ranked, os.path.join(out_dir or output_path(spark, "reports", "tree_importance"), str(month)))
    return ranked


# Settings found for the game's players, used where a backtest does not search its own.
FOUND_GROWTH = boosting.Growth(trees=581, learning_rate=0.028958, max_depth=5, min_rows=200, subsample=0.730391,
                               feature_subsample=0.525772, min_gain=10.797854, l1=60.0, l2=40.0, leaves=428)
BACKTEST_FIRST, BACKTEST_LAST = dt.date(2022, 8, 1), dt.date(2023, 1, 9)


def tree_model_backtest(spark: SparkSession, data_dir: str, first=BACKTEST_FIRST, last=BACKTEST_LAST,
                        trials: int = 50, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Walk-forward weekly backtest of boosted trees whose settings are searched for every month."""
    return _tree_backtest(spark, data_dir, first, last, None, trials, seed, out_dir or output_path(spark, "reports", "tree_backtest"))


def tree_model_backtest_fixed(spark: SparkSession, data_dir: str, first=BACKTEST_FIRST, last=BACKTEST_LAST,
                              growth: boosting.Growth = FOUND_GROWTH, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Walk-forward weekly backtest of boosted trees with given settings."""
    return _tree_backtest(spark, data_dir, first, last, growth, 0, seed,
                          out_dir or output_path(spark, "reports", "tree_backtest_fixed"))


def _tree_backtest(spark, data_dir, first, last, growth: boosting.Growth | None, trials: int, seed: int, target: str) -> DataFrame:
    """One model per month and one for each fold left out of it, all trained together.

    Each month M trains on registrations of M-10 .. M-7 with its own encoders. Writes a training
    report per month, the weekly report, and the nodes and feature importance of each month's trees.
    """
    current = _current(spark, data_dir)
    sets = _monthly_sets(current, first, last)
    number = yyyymm(F.col("model_month")).cast("int")
    design = assign_folds(sets.training, 10, seed, within=["model_month"]).withColumn("group", number)
    groups = [m.year * 100 + m.month for m in sets.months]
    with boosting.prepared(design) as rows:
        growths = dict.fromkeys(groups, growth)
        if growth is None:
            tried = growth_search.search(rows, output_path(spark, "searches", uuid.uuid4().hex), trials, 10, seed)
            growths = {g: tried[g][growth_search.best_of(tried[g])][0] if g in tried else FOUND_GROWTH for g in groups}
        problems = [boosting.Problem(g, growths[g], fold, keep_trees=fold < 0) for g in groups for fold in range(-1, 10)]
        models, fits = boosting.train(rows, problems, seed)
    monthly = {p.group: model for p, model in zip(problems, models, strict=True) if p.held_out < 0}

    training = []
    for g in groups:
        whole, *parts = (fit for p, fit in zip(problems, fits, strict=True) if p.group == g)
        if whole is None:
            continue
        error = lambda fit: 100 * abs(fit.forecast - fit.truth) / fit.truth if fit.truth else None
        errors = [e for e in (error(fit) for fit in parts if fit) if e is not None]
        training.append((g, whole.rows, whole.truth, whole.forecast, whole.truth / whole.rows, whole.forecast / whole.rows, error(whole),
                         sum(errors) / len(errors) if errors else None, *astuple(growths[g])))
    settings = ", ".join(f"{f.name} {'double' if f.type == 'float' else 'int'}" for f in fields(boosting.Growth))
    reports.write_csv(spark.createDataFrame(
        training, "model_month int, accounts bigint, true_total double, pred_total double, true_mean double, pred_mean double, "
                  f"ape double, cv_ape double, {settings}"), os.path.join(target, "training"))
    nodes = boosting.node_table(spark, monthly)
    nodes.write.mode("overwrite").partitionBy("model_month").parquet(os.path.join(target, "trees"))
    boosting.split_importance(nodes).repartition("model_month").write.mode("overwrite").partitionBy("model_month").option(
        "header", True).csv(os.path.join(target, "importance"))

    scored = boosting.forecast(sets.weeks.withColumn("group", number), monthly, ["week_start"])
    report = evaluation.ratio_baseline(current, first, last).join(
        scored.groupBy("week_start").agg(F.sum("pred").alias("pred_revenue")), "week_start", "left")
    report = report.select("week_start", yyyymm(F.trunc("week_start", "month")).alias("model_month"), "accounts",
                           F.col("true_total").alias("true_revenue"), F.col("control_total").alias("control_revenue"),
                           "pred_revenue", "control_ape",
                           evaluation.ape(F.col("pred_revenue"), F.col("true_total")).alias("pred_ape"))
    reports.write_csv(report, os.path.join(target, "weekly"))
    return spark.read.option("header", True).schema(report.schema).csv(os.path.join(target, "weekly"))


def model_comparison_summary(spark: SparkSession, data_dir: str, first=BACKTEST_FIRST, last=BACKTEST_LAST) -> DataFrame:
    """Median and mean weekly error of the ratio baseline, the Lasso and the boosted trees over the same weeks."""
    weekly = [ratio_baseline_backtest(spark, data_dir, first, last).select(F.lit("ratio").alias("model"), F.col("control_ape").alias("ape"))]
    for name, backtest in (("lasso", lasso_monthly_backtest), ("trees", tree_model_backtest_fixed)):
        weekly.append(backtest(spark, data_dir, first, last).select(F.lit(name).alias("model"), F.col("pred_ape").alias("ape")))
    return reduce(DataFrame.unionByName, weekly).groupBy("model").agg(
        F.count("ape").cast("bigint").alias("weeks"), F.median("ape").alias("median_ape"), F.avg("ape").alias("mean_ape"))


def feature_drift_report(spark: SparkSession, data_dir: str, month: dt.date = dt.date(2022, 11, 1)) -> DataFrame:
    """Which first-week features of a month's new players have drifted from the month's training data."""
    day, start = F.col("register_date_utc8"), date_lit(month)
    new = day.between(F.trunc(start, "month"), F.last_day(start))
    players = _current(spark, data_dir).filter(new | day.between(train_window_start(start), train_window_end(start)))
    return feature_drift(players.withColumn("is_new", new), FEATURE_COLUMNS, CATEGORY_COLUMNS)
