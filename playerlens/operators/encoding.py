"""Category encoders and feature transforms fitted on a training window.

channel and first_player become the mean label of their exact value; country becomes a
smoothed mean (sum + m * prior) / (n + m). A null category is a value of its own. Encoders
are small tables (one row per distinct value seen in training) joined back on the value;
a value unseen in training gets the prior.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.schema import CATEGORY_COLUMNS, FEATURE_COLUMNS, LABEL

# Columns encoded with the plain mean, and the smoothed one with its weight.
MEAN_ENCODED = ("channel", "first_player")
SMOOTHED = {"country": 10.0}
DECIMALS = 5


def fit_target_encoders(train: DataFrame, label: str = LABEL,
                        columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """One row per (column, category): n, encoded value and the prior, rounded to 5 places."""
    prior = train.agg(F.avg(label).alias("prior"))
    stacked = train.select(label, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("category")) for c in columns])).alias("kv"))
    stats = (stacked.groupBy(F.col("kv.column").alias("column"), F.col("kv.category").alias("category"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.sum(label).alias("_sum")))
    # The prior is one row; joining it on a constant key keeps the plan a plain equi-join.
    stats = stats.withColumn("_k", F.lit(1)).join(F.broadcast(prior.withColumn("_k", F.lit(1))), "_k").drop("_k")
    mean = F.col("_sum") / F.col("n")
    encoded = mean
    for c, m in SMOOTHED.items():
        encoded = F.when(F.col("column") == c,
                         (F.col("_sum") + F.lit(m) * F.col("prior")) / (F.col("n") + F.lit(m))).otherwise(encoded)
    return stats.select("column", "category", "n", F.round(encoded, DECIMALS).alias("encoded"),
                        F.round("prior", DECIMALS).alias("prior"))


def apply_encoders(df: DataFrame, encoders: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS,
                   suffix: str = "_enc") -> DataFrame:
    """Add `<column><suffix>` with the fitted value of each exact category; unseen values get the prior.

    Encoders are joined as a broadcast when their row count is under the broadcast limit,
    and as a shuffled join otherwise.
    """
    enc = encoders
    prior = encoders.agg(F.max("prior").alias("_prior"))
    out = df.withColumn("_k", F.lit(1)).join(F.broadcast(prior.withColumn("_k", F.lit(1))), "_k").drop("_k")
    for c in columns:
        table = enc.filter(F.col("column") == c).select(F.col("category").alias(f"_cat_{c}"),
                                                        F.col("encoded").alias(f"_enc_{c}"))
        out = out.join(table, out[c].cast("string").eqNullSafe(table[f"_cat_{c}"]), "left")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_enc_{c}"), F.col("_prior"))).drop(
            f"_cat_{c}", f"_enc_{c}")
    return out.drop("_prior")


def design_frame(df: DataFrame, encoders: DataFrame, features: Sequence[str] = FEATURE_COLUMNS,
                 label: str | None = LABEL, keep: Sequence[str] = ("account_id",)) -> DataFrame:
    """Numeric model input: stored features with null as 0, encoded categories under their own names."""
    enc = apply_encoders(df, encoders)
    cols = [F.col(k) for k in keep]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]
    cols += [F.col(f"{c}_enc").cast("double").alias(c) for c in CATEGORY_COLUMNS]
    if label is not None:
        cols.append(F.col(label).cast("double").alias("label"))
    return enc.select(*cols)


def fit_minmax(train: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> dict[str, tuple[float, float]]:
    """Per-feature minimum and maximum over the training rows, null as 0 (model-sized)."""
    row = train.agg(*[F.min(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"lo_{c}") for c in features],
                    *[F.max(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"hi_{c}") for c in features]
                    ).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in features}


def minmax_scaled(test: DataFrame, ranges: dict[str, tuple[float, float]], key: str = "account_id") -> DataFrame:
    """One row per test account and feature: (round(x, 5) - lo) / (hi - lo), 0 when hi = lo; not clipped."""
    items = []
    for c, (lo, hi) in ranges.items():
        x = F.round(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), DECIMALS)
        if lo is None or hi is None or hi == lo:
            value = F.lit(0.0)
        else:
            value = (x - F.lit(lo)) / F.lit(hi - lo)
        items.append(F.struct(F.lit(c).alias("feature"), value.alias("value")))
    return test.select(key, F.explode(F.array(*items)).alias("kv")).select(key, "kv.feature", "kv.value")


def log_target(df: DataFrame, label: str = LABEL, key: str = "account_id") -> DataFrame:
    """y and log(y + 1); null where y + 1 <= 0. Invert with inverse_log_target."""
    y = F.col(label).cast("double")
    return df.select(key, y.alias("y"), F.when(y > -1.0, F.log1p(y)).alias("log_y"))


def inverse_log_target(col: str = "log_y"):
    """exp(log_y) - 1, the forecast back in money."""
    return F.expm1(F.col(col))
