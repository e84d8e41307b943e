"""Hard negatives by a vertical scan: vectors are read one dimension at a time.

For every anchor the rows of its own label with the highest inner products are its positives.
Its hard negatives are the best rows of other labels whose score lies in a window below a
positive's. A block of rows is kept as columns, with the smallest and largest value of each.
An anchor reads the columns in the order of its own largest components. What the columns not
yet read can still add is bounded by their smallest and largest values, so after every few
columns the rows that can no longer matter leave the candidates. The scores of those that
stay are exact.

Anchors are held in memory in sets of bounded size. Every task compares its rows with all
anchors of a set and keeps only the best rows of each, so results stay small however many rows
there are, and no pair of rows is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.llm.staging import Staging
from playerlens.session import ship_package

HELD_ANCHORS = 32_768     # anchors compared with all rows at a time
TASK_ROWS = 50_000        # rows that one task compares with them
STEPS = (0.5, 0.65, 0.8, 0.9)    # shares of the dimensions after which candidates are looked through


@dataclass(frozen=True)
class Mining:
    """How many positives and negatives an anchor has, and the window of scores below a positive, in per cent."""

    positives: int = 5
    negatives: int = 3
    lowest: int = 50
    highest: int = 95
    scale: int = 256


@dataclass
class Block:
    """Rows by dimension: columns[d] holds component d of every row."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray

    def __post_init__(self) -> None:
        self.least, self.most = (
            (self.columns.min(axis=1), self.columns.max(axis=1)) if len(self.ids) else (np.zeros(len(self.columns)),) * 2)

    @staticmethod
    def of(batch: pa.RecordBatch | pa.Table, scale: int, dimensions: int) -> Block:
        """Components times `scale`, rounded down; vectors are filled up with 0 or cut to `dimensions`."""
        vectors = batch.column("embedding")
        vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
        values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
        sizes = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
        columns = np.zeros((dimensions, len(sizes)))
        if len(values) and (sizes == dimensions).all():
            columns[:] = values.reshape(-1, dimensions).T
        else:
            row = np.repeat(np.arange(len(sizes)), sizes)
            columns[np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes), row] = values
        return Block(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), columns)

    def where(self, rows: np.ndarray) -> Block:
        return Block(self.ids[rows], self.labels[rows], self.columns[:, rows])

    def exact_in(self, other: Block) -> np.dtype:
        """The smallest kind of number in which all inner products with `other` are exact."""
        largest = float(np.maximum(np.abs(self.least), np.abs(self.most)) @ np.maximum(np.abs(other.least), np.abs(other.most)))
        return np.dtype(np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64)


def scan(block: Block, anchor: np.ndarray, matters: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of `block` that matter, and their inner products with `anchor`.

    `matters` gets the lowest and the highest score that each candidate can still reach and
    returns which of them to keep.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    anchor, columns = anchor[order], block.columns
    ends = anchor * block.least[order].astype(anchor.dtype), anchor * block.most[order].astype(anchor.dtype)
    least, most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (np.minimum(*ends), np.maximum(*ends)))
    rows, scores, read = None, np.zeros(columns.shape[1], anchor.dtype), 0
    for stop in [*(int(step * len(order)) for step in STEPS), len(order)]:
        if stop > read:
            part = columns[order[read:stop]]
            scores = scores + anchor[read:stop] @ (part if rows is None else part[:, rows])
            read = stop
        keep = np.flatnonzero(matters(scores + least[read], scores + most[read]))
        if read == len(order) or len(keep) < 0.8 * len(scores):
            rows, scores = keep if rows is None else rows[keep], scores[keep]
    return rows, scores


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the first `count` by falling score, ties by id."""
    return np.lexsort((ids, -scores))[:count]


class Positives:
    """The best rows of each anchor's own label, among the rows seen so far."""

    schema = "anchor_id bigint, vec_id bigint, score bigint"

    def __init__(self, anchors: Block, rule: Mining) -> None:
        self.anchors, self.count = anchors, rule.positives
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(anchors.ids)

    def add(self, block: Block) -> None:
        kind = block.exact_in(self.anchors)
        for label in np.unique(block.labels):
            own = block.where(np.flatnonzero(block.labels == label))
            own.columns = own.columns.astype(kind)
            for i in np.flatnonzero(self.anchors.labels == label):
                ids, scores = self.found[i]
                bar = scores[-1] if len(scores) == self.count else None

                def matters(low: np.ndarray, high: np.ndarray, bar: int | None = bar) -> np.ndarray:
                    if len(low) > self.count + 1:     # one of them may be the anchor itself
                        sure = np.partition(low, len(low) - self.count - 1)[len(low) - self.count - 1]
                        return high >= (sure if bar is None else max(sure, bar))
                    return np.ones(len(low), bool) if bar is None else high >= bar

                rows, new = scan(own, self.anchors.columns[:, i].astype(kind), matters)
                rows, new = rows[own.ids[rows] != self.anchors.ids[i]], new[own.ids[rows] != self.anchors.ids[i]]
                ids, scores = np.append(ids, own.ids[rows]), np.append(scores, new.astype(np.int64))
                best = _best(ids, scores, self.count)
                self.found[i] = ids[best], scores[best]

    def rows(self) -> pa.RecordBatch:
        sizes = [len(ids) for ids, _ in self.found]
        ids, scores = (np.concatenate([np.empty(0, np.int64), *part]) for part in (
            [found[0] for found in self.found], [found[1] for found in self.found]))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(self.anchors.ids, sizes)), pa.array(ids), pa.array(scores)],
                                          ["anchor_id", "vec_id", "score"])


class Negatives:
    """The best rows of other labels in the window below each positive, among the rows seen so far."""

    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"

    def __init__(self, anchors: Block, rule: Mining, positives: dict[int, list[tuple[int, int]]]) -> None:
        self.anchors, self.count = anchors, rule.negatives
        self.windows = [[(vec_id, score, -(-rule.lowest * score // 100), rule.highest * score // 100)
                         for vec_id, score in positives.get(anchor, ())] for anchor in anchors.ids.tolist()]
        self.found = [[(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows] for windows in self.windows]

    def _open(self, i: int) -> list[tuple[int, int]]:
        """Ranges of scores that would still change the result, merged where they overlap."""
        ranges = sorted((max(low, scores[-1]) if len(scores) == self.count else low, high)
                        for (_, _, low, high), (_, scores) in zip(self.windows[i], self.found[i], strict=True) if low <= high)
        merged: list[tuple[int, int]] = []
        for low, high in ranges:
            if merged and low <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(high, merged[-1][1])
            else:
                merged.append((low, high))
        return merged

    def add(self, block: Block) -> None:
        kind = block.exact_in(self.anchors)
        block.columns = block.columns.astype(kind)
        for i, label in enumerate(self.anchors.labels.tolist()):
            ranges = self._open(i)
            if ranges:
                def matters(low: np.ndarray, high: np.ndarray, ranges: list[tuple[int, int]] = ranges) -> np.ndarray:
                    keep = (high >= ranges[0][0]) & (low <= ranges[0][1])
                    for start, end in ranges[1:]:
                        keep |= (high >= start) & (low <= end)
                    return keep

                rows, new = scan(block, self.anchors.columns[:, i].astype(kind), matters)
                other = block.labels[rows] != label
                rows, new = rows[other], new[other].astype(np.int64)
                for k, (_, _, low, high) in enumerate(self.windows[i]):
                    inside = (new >= low) & (new <= high)
                    ids, scores = np.append(self.found[i][k][0], block.ids[rows[inside]]), np.append(self.found[i][k][1], new[inside])
                    best = _best(ids, scores, self.count)
                    self.found[i][k] = ids[best], scores[best]

    def rows(self) -> pa.RecordBatch:
        flat = [(anchor, positive, score, *negative) for anchor, windows, found in zip(
            self.anchors.ids.tolist(), self.windows, self.found, strict=True) for (positive, score, _, _), own in zip(
            windows, found, strict=True) for negative in zip(own[0].tolist(), own[1].tolist(), strict=True)]
        names = [column.split()[0] for column in self.schema.split(", ")]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in (zip(*flat, strict=True) if flat else [()] * len(names))], names)


def _searched(rows: DataFrame, search: Callable[[], Positives | Negatives], schema: str, rule: Mining, dimensions: int) -> DataFrame:
    """What each task finds among its rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = search()
        for batch in batches:
            if len(batch):
                found.add(Block.of(batch, rule.scale, dimensions))
        yield found.rows()

    return rows.mapInArrow(run, schema)


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best `count` rows for each of `keys`, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, rule: Mining = Mining(), held: int = HELD_ANCHORS) -> DataFrame:
    """Hard negatives of the rows of `vectors` (vec_id, embedding, label) that `anchors` marks.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score: for each
    anchor and each of its positives up to `rule.negatives` rows of other labels, best first,
    with a score from `rule.lowest` to `rule.highest` per cent of the positive's. Scores are
    inner products of the components times `rule.scale`, rounded down. Equal scores are
    ordered by vec_id.

    Rows without vec_id, label or vector, or with a component that is null or not finite, take no
    part. Rows that repeat a vec_id count once: the one with the smallest label and vector. A
    vector shorter than others counts as filled up with zeros. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    staging = Staging(spark, "hard-negatives")
    value = F.col("embedding").cast("array<double>")
    broken = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    tasks = max(spark.sparkContext.defaultParallelism, 1 + vectors.count() // TASK_ROWS)
    rows = staging.table(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.coalesce(broken, F.lit(True)))
        .withColumn("vec_id", F.col("vec_id").cast("bigint")).repartition(tasks, "vec_id").groupBy("vec_id")
        .agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "embedding")).alias("row")).select("vec_id", "row.*"))
    chosen = rows.where(anchors)
    dimensions = rows.agg(F.max(F.size("embedding"))).first()[0] or 0

    results, sets = [], 1 + chosen.count() // held
    for part in range(sets):
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(sets)) == part).toArrow()
        held_anchors = Block.of(own, rule.scale, dimensions)
        positives = _first(_searched(rows, lambda a=held_anchors: Positives(a, rule), Positives.schema, rule, dimensions),
                           ["anchor_id"], rule.positives)
        by_anchor: dict[int, list[tuple[int, int]]] = {}
        for row in positives.collect():      # at most rule.positives rows for each anchor of the set
            by_anchor.setdefault(row["anchor_id"], []).append((row["vec_id"], row["score"]))
        results.append(staging.table(_first(
            _searched(rows, lambda a=held_anchors, p=by_anchor: Negatives(a, rule, p), Negatives.schema, rule, dimensions),
            ["anchor_id", "positive_id"], rule.negatives)))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
