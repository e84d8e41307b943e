"""Connected components of a link table, computed by joins and grouped minima only.

Alternates two steps until nothing changes: every node passes the smallest node it knows to
its larger neighbours, then to its smaller ones. Links shrink to stars around the smallest
node of each component. Minima are combined before the shuffle and joins split hot nodes, so
a node with very many links never needs one task to hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.llm.staging import Staging


def _pass_minimum(links: DataFrame, larger: bool) -> DataFrame:
    """Links (a, b) with a < b become links from the smallest known node to every neighbour."""
    sides = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    if larger:
        sides = sides.union(links.select(F.col("a").alias("node"), F.col("b").alias("other")))
    least = sides.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    passed = sides.join(least, "node")
    if larger:
        passed = passed.where("other > node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    else:
        passed = (passed.select(F.col("least").alias("a"), F.col("other").alias("b"))
                  .union(least.select(F.col("least").alias("a"), F.col("node").alias("b"))))
    return passed.where("a < b").distinct()


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """Rows (node, component) for every node of `links` (a, b); component is its smallest node."""
    stars = staging.table(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                          .where("a < b").distinct())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, before = state, stars
        stars = staging.table(_pass_minimum(_pass_minimum(before, larger=True), larger=False))
        staging.drop(before)
    return (stars.select(F.col("b").alias("node"), F.col("a").alias("component"))
            .union(stars.select("a", "a").distinct()))
