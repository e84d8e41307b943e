"""Mix sources to target weights that change over the course of training.

Each source has a weight schedule over training time 0 to 1. Its integral decides how many
words the source contributes in all; its running integral says how much of that is due by any
time. A document lies somewhere in the stream of its source's words, and the time at which
that much is due, found by inverting the running integral, is its training position.

The place in the stream is a running total over the source's documents in the order of a hash.
It is taken within small ranges of hashes, after the totals of whole ranges, so a source that
holds most of the corpus is spread over as many tasks as its documents need.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.llm.let import let
from playerlens.llm.staging import Staging
from playerlens.operators.ranking import row_numbers

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 20_000     # documents of all sources for each range of hashes


@dataclass(frozen=True)
class Schedule:
    """Weight of a source over training time: straight lines between (time, weight) knots from 0 to 1."""

    knots: tuple[tuple[float, float], ...]

    def areas(self) -> list[float]:
        """Integral of the weight over each line."""
        return [(t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(self.knots, self.knots[1:], strict=False)]

    def weight(self) -> float:
        return sum(self.areas())

    def time_of(self, share: Column) -> Column:
        """When `share` (0 to 1) of the source's words are due."""
        def solved(due: Column) -> Column:
            time, before = F.lit(0.0), 0.0
            for (t0, w0), (t1, w1), area in zip(self.knots, self.knots[1:], self.areas(), strict=False):
                if area > 0:
                    rest = F.greatest(due - before, F.lit(0.0))
                    root = F.sqrt(F.greatest(w0 * w0 + rest * (2 * (w1 - w0) / (t1 - t0)), F.lit(0.0)))
                    found = F.least(t0 + F.coalesce(F.try_divide(2 * rest, w0 + root), F.lit(0.0)), F.lit(float(t1)))
                    time = F.when(due >= before, found).otherwise(time)
                before += area
            return time
        return let(share * self.weight(), solved)


# Integrals of 1, 2 and 3: the first kind of source fades out while the third comes in.
FADING, STEADY, RISING = Schedule(((0, 1.5), (1, 0.5))), Schedule(((0, 2.0), (1, 2.0))), Schedule(((0, 2.0), (0.5, 3.0), (1, 4.0)))


def source_targets(sources: DataFrame, staging: Staging, most: float) -> DataFrame:
    """`sources` (source_size, weight, ...) with target: all words shared by weight.

    No target exceeds `most` times its source's size; what is over is shared again by weight
    among the others, until none is above.
    """
    sources = staging.table(sources)
    limit, capped = F.lit(most) * F.col("source_size"), None
    rate = None
    while True:
        over = F.lit(False) if rate is None else F.lit(rate) * F.col("weight") >= limit
        row = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(over, limit)).alias("full"),
                          F.sum(F.when(~over, F.col("weight"))).alias("weight"), F.count_if(over).alias("n")).first()
        if row["n"] == capped or not row["weight"]:
            break
        capped, rate = row["n"], (row["all"] - (row["full"] or 0.0)) / row["weight"]
    return sources.withColumn("target", F.least(F.lit(rate or 0.0) * F.col("weight"), limit).cast("double"))


def mix_sources(docs: DataFrame, schedules: Sequence[Schedule] = (FADING, STEADY, RISING), most: float = 3.0) -> DataFrame:
    """What the mix takes of each document of `docs` (doc_id, text, source), and when.

    Sources take the schedules in turn, in the order of their names by code point, rows without
    source last. Returns one row per row: doc_id, size (words), source_size, target
    (words due from the source), taken (words the mix takes, repeats counted), source and
    positions, the training time of each repeat. Rows are range-sorted by their first position; those that are
    not taken come last.

    Each source is read in the order of a hash of its documents, again from the start when it
    ends, until its target is reached; only the document in which that happens is taken in part.
    No document is taken more than `most` times, rounded up. Null and empty texts have no words and are never
    taken. Rows without doc_id are documents like others, and so are repeated rows. Other
    columns are ignored.
    """
    staging = Staging(docs.sparkSession, "mix")
    sized = staging.table(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64("doc_id", "text").alias("place")))

    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    named = totals.withColumn("unnamed", F.col("source").isNull())
    turn = F.pmod(F.col("row_number") - 1, F.lit(len(schedules)))
    weight = F.element_at(F.array(*[F.lit(schedule.weight()) for schedule in schedules]), F.col("turn") + 1)
    targets = staging.table(source_targets(
        row_numbers(named, ["unnamed", "source"]).withColumn("turn", turn.cast("int")).withColumn("weight", weight), staging, most))

    # Every range of hashes starts where the ranges before it end.
    ranged = sized.withColumn("range", F.pmod("place", F.lit(1 + sized.count() // RANGE_ROWS)))
    starts = ranged.groupBy("source", "range").agg(F.sum("size").alias("words")).select(
        "source", "range", (F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")).alias("start"))
    starts = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.*", "source_size", "target", "turn")
    within = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (ranged.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .alias("d").join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.range") == F.col("s.range")))
              .select("doc_id", "d.source", "size", (F.col("before") + F.col("start")).alias("from"), "source_size", "target", "turn"))

    due = F.round("target").cast("bigint")
    rounds = F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1))
    parts = F.filter(F.transform(rounds, lambda n: let(
        n * F.col("source_size") + F.col("from"),
        lambda start: F.struct(start.alias("start"), F.greatest(F.least(due - start, F.col("size")), F.lit(0)).alias("words")))),
        lambda part: part["words"] > 0)
    times = F.transform("parts", lambda part: let((part["start"] + part["words"] / 2) / F.col("target"),
                                                  lambda share: _by_turn(schedules, share)))
    mixed = placed.withColumn("parts", parts).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("parts", F.lit(0).cast("bigint"), lambda total, part: total + part["words"]).alias("taken"),
        "source", times.alias("positions"))
    first = F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0))
    return mixed.repartitionByRange(first, "doc_id").sortWithinPartitions(first, "doc_id")


def _by_turn(schedules: Sequence[Schedule], share: Column) -> Column:
    time = schedules[0].time_of(share)
    for turn, schedule in enumerate(schedules[1:], 1):
        time = F.when(F.col("turn") == turn, schedule.time_of(share)).otherwise(time)
    return time


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document of `mixed` is taken, range-sorted by its position."""
    each = mixed.select("*", F.posexplode("positions").alias("repeat", "position")).drop("positions")
    return each.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
