"""How far the features of new players have moved from those a model was trained on.

Features are turned into rows and counted by value. Values of one feature may be many, so their
cumulative counts are taken over value ranges instead of a window that holds a whole feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.operators.ranking import running_sums

COUNTS = ("train", "new", "train_absent", "new_absent")


def _value_counts(players: DataFrame, features: Sequence[str], kind: str) -> DataFrame:
    """Players of both groups by feature and value, and how many of them lack the value."""
    value = {c: F.nullif(F.col(c).cast(kind), F.lit("NaN").cast(kind)) if kind == "double" else F.col(c) for c in features}
    rows = players.select("is_new", F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), v.alias("value")) for c, v in value.items()])))
    absent, new = F.col("value").isNull(), F.col("is_new")
    conditions = (~new, new, ~new & absent, new & absent)
    filled = F.coalesce("value", F.lit(0.0)) if kind == "double" else F.col("value")
    marked = rows.select("feature", filled.alias("value"), *[F.when(c, 1).otherwise(0).alias(n) for n, c in zip(COUNTS, conditions, strict=True)])
    return marked.groupBy("feature", "value").agg(*[F.sum(n).alias(n) for n in COUNTS])


def feature_drift(players: DataFrame, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Missing shares, means and drift of every feature between old and new players (is_new).

    Drift of a number is the largest difference between the groups' shares of players with at
    most some value, missing values counting as 0. Drift of a text is half the summed difference
    between the shares of each value. What needs an empty group is null.
    """
    totals = [F.sum(n).alias(f"all_{n}") for n in COUNTS]
    share = lambda group, count: F.try_divide(F.col(count), F.col(f"all_{group}"))

    running = running_sums(_value_counts(players, numbers, "double"), ["train", "new"], ["value"], ["feature"])
    sums = running.groupBy("feature").agg(*totals, *[F.sum(F.col("value") * F.col(g)).alias(f"{g}_sum") for g in ("train", "new")])
    moved = running.select("feature", "train_so_far", "new_so_far").join(sums, "feature").groupBy("feature").agg(
        F.max(F.abs(share("train", "train_so_far") - share("new", "new_so_far"))).alias("drift"))
    of_numbers = sums.join(moved, "feature")

    counts = _value_counts(players, texts, "string")
    sums = counts.groupBy("feature").agg(*totals)
    moved = counts.join(sums, "feature").groupBy("feature").agg((F.sum(F.abs(share("train", "train") - share("new", "new"))) / 2).alias("drift"))
    found = of_numbers.unionByName(sums.join(moved, "feature"), allowMissingColumns=True)

    names = players.sparkSession.createDataFrame([(c,) for c in (*numbers, *texts)], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", share("train", "all_train_absent").alias("train_missing"), share("new", "all_new_absent").alias("new_missing"),
        share("train", "train_sum").alias("train_mean"), share("new", "new_sum").alias("new_mean"), "drift")
