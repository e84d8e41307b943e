"""Pack tokenised documents into as few training sequences as possible.

What matters for packing is only how many pieces there are of each length. Patterns of up to
three pieces that fill a sequence are enumerated; non-negative least squares gives how often
each must repeat to use up the histogram of lengths. Repeats are rounded down, and the last piece
of each pattern is the longest that still fits. What is left, with all short pieces, goes
where it fits best, longest first. The plan is made from the
histogram alone, so it costs the same for any number of documents; each document finds its
place in it by its rank among the pieces of equal length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerlens.llm.byte_tokens import ByteTokenizer, read_ranks
from playerlens.llm.staging import Staging
from playerlens.session import ship_package

@dataclass(frozen=True)
class Sequences:
    """Size of a sequence, the token that ends a document, and the grid of the patterns."""

    tokens: int = 2048
    end: int = 0
    levels: int = 128
    short: int = 400


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method; few entries are not zero."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[active] = 0
        if gain.max(initial=0) <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                break
            step = (x[low] / (x[low] - trial[low] + 1e-300)).min()
            x = x + step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
        x = trial
    return x


def _patterns(levels: int) -> list[tuple[int, ...]]:
    """Up to three levels, longest first, that add up to a full sequence."""
    return ([(levels,)] + [(a, levels - a) for a in range(levels - 1, (levels - 1) // 2, -1)]
            + [(a, b, levels - a - b) for a in range(levels - 2, 0, -1)
               for b in range(min(a, levels - a - 1), 0, -1) if 0 < levels - a - b <= b])


def plan_sequences(counts: np.ndarray, rule: Sequences) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of the pieces, number of such sequences) that use up `counts` by length exactly."""
    left, grid = counts.copy(), rule.tokens // rule.levels
    level_of = -(-np.arange(rule.tokens + 1) // grid)
    long = np.where(np.arange(rule.tokens + 1) > rule.short, left, 0)
    patterns = _patterns(rule.levels)
    uses = np.zeros((rule.levels + 1, len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(uses[:, column], list(pattern), 1)
    repeats = np.floor(nonnegative_least_squares(uses, np.bincount(level_of, long, rule.levels + 1)) + 1e-6).astype(int)

    open_groups: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for column in np.flatnonzero(repeats):
        wanted = int(repeats[column])
        while wanted:
            lengths = []
            for place, level in enumerate(patterns[column], 1):
                most = level * grid if place < len(patterns[column]) else rule.tokens - sum(lengths)
                own = np.arange((level - 1) * grid + 1, most + 1)
                there = [n for n in own[own > rule.short] if left[n] > lengths.count(n)]
                if not there:
                    break
                lengths.append(int(there[-1]))
            if len(lengths) < len(patterns[column]):
                break
            times = min([wanted, *(int(left[n]) // lengths.count(n) for n in lengths)])
            for n in lengths:
                left[n] -= times
            open_groups[rule.tokens - sum(lengths)].append((tuple(lengths), times))
            wanted -= times

    for length in range(rule.tokens, 0, -1):
        while left[length]:
            gap = min((gap for gap, groups in open_groups.items() if gap >= length and groups), default=rule.tokens)
            pieces, there = open_groups[gap].pop() if open_groups[gap] else ((), int(left[length]))
            fit = gap // length
            times = min(there, int(left[length]) // fit)
            if not times:
                fit, times = int(left[length]), 1
            left[length] -= fit * times
            open_groups[gap - fit * length].append((pieces + (length,) * fit, times))
            if pieces and there > times:
                open_groups[gap].append((pieces, there - times))
    return [group for groups in open_groups.values() for group in groups]


def _places(plan: list[tuple[tuple[int, ...], int]], tokens: int) -> dict[int, np.ndarray]:
    """By length: rows (first rank, first sequence, offset), ordered by rank."""
    places, taken, sequence = defaultdict(list), np.zeros(tokens + 1, np.int64), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            places[length].append((int(taken[length]), sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"


def _cut(batches: Iterator[pa.RecordBatch], ranks: bytes, special: dict[str, int], rule: Sequences) -> Iterator[pa.RecordBatch]:
    """Pieces of every text, numbered among those of equal length in this partition."""
    model, seen = ByteTokenizer(read_ranks(ranks), special), np.zeros(rule.tokens + 1, np.int64)
    part = TaskContext.get().partitionId()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids = np.append(model.encode(text or ""), rule.end).astype("<u4")
            size = len(ids)
            cuts = [0, *range(size % rule.tokens or rule.tokens, size + 1, rule.tokens)]
            for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                length = stop - start
                rows.append((doc_id, piece, start, length, crc32(ids[start:stop]), part, int(seen[length])))
                seen[length] += 1
        names = [column.split()[0] for column in PIECES.split(", ")]
        kinds = [pa.int32() if name in ("piece", "part") else pa.int64() for name in names]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*rows, strict=True) if rows else [[]] * len(names), kinds, strict=True)], names)


def _placed(batches: Iterator[pa.RecordBatch], places: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each piece with the sequence and offset that the plan has for its length and rank."""
    for batch in batches:
        lengths, ranks = (batch.column(name).to_numpy() for name in ("length", "rank"))
        found = np.empty((2, len(lengths)), np.int64)
        for length in np.unique(lengths):
            rows, own = places[int(length)], lengths == length
            at = rows[np.searchsorted(rows[:, 0], ranks[own], "right") - 1]
            found[:, own] = at[:, 1] + ranks[own] - at[:, 0], at[:, 2]
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(found[0]), pa.array(found[1])],
                                         [*batch.schema.names[:5], "sequence_id", "offset"])


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def pack_documents(docs: DataFrame, vocabulary: bytes, special: dict[str, int], rule: Sequences = Sequences()) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    `vocabulary` holds the tokenizer's ranks (one base64 token and its id a line), `special`
    its special tokens. Each row of `docs` (doc_id, text) is one document: its ids, then the
    end token; null and empty texts are an end token alone. Only documents longer than a
    sequence are cut, and the first piece takes the remainder. Returns doc_id, piece, start,
    length, ids_crc32, sequence_id, offset. Repeated rows are packed as often as they occur;
    other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    staging = Staging(spark, "packing")
    pieces = staging.table(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        lambda batches: _cut(batches, vocabulary, special, rule), PIECES))
    counted = staging.table(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")))
    counts = np.zeros(rule.tokens + 1, np.int64)
    for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = _places(plan_sequences(counts, rule), rule.tokens)

    before = counted.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
    ranked = pieces.join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(lambda batches: _placed(batches, places), "doc_id bigint, piece int, start bigint, "
                             "length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
