"""How likely players are to stay away, learnt from past behaviour snapshots."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 50_000
ABSENT = -1.0    # stands for a null feature; no daily metric is negative


def _assembled(rows: DataFrame, features: list[str]) -> DataFrame:
    filled = rows.select("account_id", "date", "lost", *[F.coalesce(F.col(c).cast("double"), F.lit(ABSENT)).alias(c) for c in features])
    return VectorAssembler(inputCols=features, outputCol="features").transform(filled).select("account_id", "date", "lost", "features")


def churn_probabilities(training: DataFrame, players: DataFrame, seed: int = 42) -> DataFrame:
    """`players` (account_id, date, lost) with churn_probability, by a random forest over `training`.

    Both have the columns of the snapshot table; all but account_id, date and lost are features.
    A forest only counts rows, so its splits do not depend on the order of sums, and equal rows
    give equal probabilities. If all training rows have one label, that is the forecast; without
    training rows it is 0.5.
    """
    features = [c for c in training.columns if c not in ("account_id", "date", "lost")]
    known = training.agg(F.count(F.lit(1)).alias("rows"), F.avg("lost").alias("share")).first()
    if known["share"] in (None, 0.0, 1.0):
        sure = 0.5 if known["share"] is None else known["share"]
        return players.select("account_id", "date", "lost", F.lit(sure).alias("churn_probability"))
    # Samples and split candidates are drawn by partition and order, so the layout follows from the rows alone.
    partitions = 8 + known["rows"] // ROWS_PER_PARTITION
    rows = _assembled(training, features).repartition(partitions, "account_id", "date").sortWithinPartitions("account_id", "date")
    forest = RandomForestClassifier(labelCol="lost", numTrees=40, maxDepth=8, minInstancesPerNode=5, featureSubsetStrategy="0.5", seed=seed)
    return forest.fit(rows).transform(_assembled(players, features)).select(
        "account_id", "date", "lost", vector_to_array("probability")[1].alias("churn_probability"))
