"""Exact row numbers without a single-partition window.

A window with no partition key (or a key with few values) sorts everything in one task.
Instead the rows are range-partitioned on (group, order) and sorted within each partition;
each partition counts its rows per group, a small table of those counts gives every
(partition, group) its starting offset, and a row's number is that offset plus its
position inside the partition. The count table has at most one row per partition and
group boundary; adaptive execution broadcasts it while it is small. The numbered partitions are checkpointed first, so the
count table and the rows it is joined back to come from the same materialised layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlens.session import materialize


def row_numbers(df: DataFrame, order: Sequence[str], group: Sequence[str] = (), name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Add `name` = 1, 2, ... in `order` within each `group`. Order keys must be unique per group."""
    order, group = list(order), list(group)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = materialize(df.repartitionByRange(n, *group, *order).sortWithinPartitions(*group, *order)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_pos", F.monotonically_increasing_id()))
    counts = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid") if group else Window.orderBy("_pid")
    offsets = counts.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    joined = ranged.join(offsets, ["_pid", *group])
    return (joined.withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_pos", "_first", "_offset"))


def running_sums(df: DataFrame, columns: Sequence[str], order: Sequence[str], group: Sequence[str]) -> DataFrame:
    """Add `<column>_so_far`: the sum over the rows of the `group` up to this one. Order keys must be unique per group."""
    order, group = list(order), list(group)
    ranged = materialize(df.repartitionByRange(*group, *order).withColumn("_pid", F.spark_partition_id()))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_pid", *group).agg(*[F.sum(c).alias(c) for c in columns]).select(
        "_pid", *group, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    within = Window.partitionBy("_pid", *group).orderBy(*order)
    return ranged.join(offsets, ["_pid", *group]).select(
        *df.columns, *[(F.sum(c).over(within) + F.col(f"_{c}")).alias(f"{c}_so_far") for c in columns])
