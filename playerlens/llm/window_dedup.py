"""Repeated passages: hashes of every fixed-length window, counted across documents.

A unit, which is a word or a byte, goes if a window that covers it also starts in a document
with a smaller doc_id. Every window has a Rabin-Karp hash; Spark finds the first document of
each hash, and the windows that a document does not own merge into maximal removal intervals.

Most windows of a corpus occur once, and shuffling them all would cost many times the text.
Two equal windows have equal parts, and so agree on which of their shorter runs has the
smallest hash. These runs are looked up first. Only windows around a run that two documents
share can repeat, and only those are counted. No repeated window is lost by this.

Runs travel in packed arrays, one per batch and bucket. Inside a bucket, whose size does not
grow with the corpus, half of a hash tells runs apart; two that agree by chance only add windows
to compare. A run that several documents of a batch share is known to repeat and travels once,
so a very frequent run adds one entry per batch to its bucket, however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.llm.staging import Staging
from playerlens.llm.windows import mix, window_hashes, word_hashes
from playerlens.session import ship_package

BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
BUCKET_BYTES = 16 << 20   # text whose runs share a bucket
NOBODY = -(1 << 63)


@dataclass(frozen=True)
class Passage:
    """Length of the windows, and of the runs inside them that are looked up first, in units."""

    length: int = 50
    run: int = 10
    words: bool = True

    def units(self, text: bytes) -> tuple[np.ndarray, list[bytes] | np.ndarray]:
        """Hash of every unit, and the units themselves."""
        if self.words:
            words = text.split()
            return word_hashes(words), words
        data = np.frombuffer(text, np.uint8)
        return BYTE_CODES[data], data

    def joined(self, units: list[bytes] | np.ndarray, kept: np.ndarray | None = None) -> bytes:
        """The kept units as text: words with one space between them, bytes as they were."""
        if self.words:
            return b" ".join(units if kept is None else [units[i] for i in np.flatnonzero(kept)])
        return (units if kept is None else units[kept]).tobytes()


WORDS = Passage()
BYTES = Passage(run=24, words=False)


def smallest_runs(units: np.ndarray, rule: Passage) -> tuple[np.ndarray, np.ndarray]:
    """For every window the place of its smallest run, and the hashes of all runs."""
    runs = window_hashes(units, rule.run)
    width = rule.length - rule.run + 1
    if len(runs) < width:
        return np.empty(0, np.int64), runs
    return np.arange(len(runs) - width + 1) + sliding_window_view(runs, width).argmin(axis=1), runs


def bucket_count(text_bytes: int) -> int:
    return 1 + text_bytes // BUCKET_BYTES


def run_names(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of every run in the upper half, and half of its hash in the lower half."""
    return (hashes % np.uint64(buckets) << np.uint64(32) | hashes >> np.uint64(32)).view(np.int64)


def covered_units(starts: np.ndarray, n_units: int, length: int) -> np.ndarray:
    """Mask of the units that windows at `starts` cover."""
    edges = np.zeros(n_units + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def _by_document(docs: np.ndarray, keys: np.ndarray) -> list[pa.Array]:
    """Columns (doc_id, shared) with one row for each document."""
    order = np.argsort(docs, kind="stable")
    owners, starts = np.unique(docs[order], return_index=True)
    return [pa.array(owners, pa.int64()), pa.ListArray.from_arrays(
        pa.array(np.append(starts, len(docs)), pa.int32()), pa.array(keys[order], pa.int64()))]


def _summed_up(batches: Iterator[pa.RecordBatch], rule: Passage) -> Iterator[pa.RecordBatch]:
    """Per text its number of units and its digest."""
    for batch in batches:
        counts, digests = [], []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            units = (text or b"").split() if rule.words else np.frombuffer(text or b"", np.uint8)
            counts.append(len(units))
            digests.append(sha256(rule.joined(units)).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string())],
                                         ["doc_id", "n_units", "digest"])


RUNS = "doc_id bigint, shared array<bigint>, bucket int, keys binary, docs binary"


def _runs(batches: Iterator[pa.RecordBatch], rule: Passage, buckets: int) -> Iterator[pa.RecordBatch]:
    """Runs shared within the batch, by document, and all runs packed by bucket."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        found = []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            places, hashes = smallest_runs(rule.units(text)[0], rule)
            found.append(np.unique(run_names(hashes[np.unique(places)], buckets)))
        keys, docs = np.concatenate([np.empty(0, np.int64), *found]), np.repeat(ids, [len(own) for own in found])
        if not len(keys):    # every text is shorter than a window
            continue
        order = np.argsort(keys, kind="stable")
        keys, docs = keys[order], docs[order]
        first = np.append(True, keys[1:] != keys[:-1])
        several = np.diff(np.append(np.flatnonzero(first), len(keys))) > 1
        shared = np.repeat(several, np.diff(np.append(np.flatnonzero(first), len(keys))))
        owners, lists = _by_document(docs[shared], keys[shared])
        yield pa.RecordBatch.from_arrays(
            [owners, lists, *(pa.nulls(len(owners), kind) for kind in (pa.int32(), pa.binary(), pa.binary()))],
            ["doc_id", "shared", "bucket", "keys", "docs"])
        keys, docs = keys[first], np.where(several, NOBODY, docs[first])
        place = keys >> 32
        order = np.lexsort((docs, place))     # equal neighbours in `docs` take little room once compressed
        keys, docs = keys[order].astype(np.uint32), docs[order]
        used, starts = np.unique(place, return_index=True)
        cuts = list(zip(starts, np.append(starts[1:], len(place)), strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(used), pa.int64()), pa.nulls(len(used), pa.list_(pa.int64())), pa.array(used, pa.int32()),
             pa.array([keys[a:b].tobytes() for a, b in cuts], pa.binary()),
             pa.array([docs[a:b].tobytes() for a, b in cuts], pa.binary())],
            ["doc_id", "shared", "bucket", "keys", "docs"])


def _met(bucket: pa.Table) -> pa.Table:
    """Runs of one bucket that more than one batch holds, by document."""
    keys, docs = (np.frombuffer(b"".join(bucket.column(name).to_pylist()), kind)
                  for name, kind in (("keys", np.uint32), ("docs", np.int64)))
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    same = keys[1:] == keys[:-1]
    shared = (np.append(same, False) | np.append(False, same)) & (docs != NOBODY)
    names = bucket.column("bucket")[0].as_py() << 32 | keys[shared].astype(np.int64)
    return pa.table(_by_document(docs[shared], names), names=["doc_id", "shared"])


def near_shared(places: np.ndarray, runs: np.ndarray, shared: np.ndarray, buckets: int) -> np.ndarray:
    """Which of the windows with smallest runs at `places` have one that another document shares."""
    return np.isin(run_names(runs[places], buckets), shared)


def _windows(batches: Iterator[pa.RecordBatch], rule: Passage, buckets: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows around runs that another document shares."""
    for batch in batches:
        found = []
        for text, shared in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("shared"), strict=True):
            units, _ = rule.units(text)
            places, runs = smallest_runs(units, rule)
            near = near_shared(places, runs, shared.values.to_numpy(), buckets)
            found.append(np.unique(window_hashes(units, rule.length)[near]).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text"), pa.array(found, pa.list_(pa.int64()))],
            ["doc_id", "text", "windows"])


def _repeated_windows(hashes: np.ndarray, repeated: np.ndarray, rule: Passage) -> np.ndarray:
    """Mask of the units that windows with a hash in `repeated` cover."""
    starts = np.flatnonzero(np.isin(window_hashes(hashes, rule.length), repeated.view(np.uint64)))
    return covered_units(starts, len(hashes), rule.length)


def cut_documents(texts: DataFrame, rule: Passage, gone_units: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Texts of `texts` (doc_id, text, repeated) without the units that `gone_units` marks.

    It gets the hashes of a text's units and what `repeated` holds for it.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, digests, kept = [], [], [], []
            for text, repeated in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("repeated"), strict=True):
                hashes, units = rule.units(text)
                gone = gone_units(hashes, repeated.values.to_numpy())
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.append(False, gone[:-1])).sum()))
                kept.append(rule.joined(units, ~gone))
                digests.append(sha256(kept[-1]).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(kept, pa.binary())],
                ["doc_id", "n_removed", "n_spans", "kept_digest", "kept"])

    return texts.mapInArrow(cut, "doc_id bigint, n_removed bigint, n_spans bigint, kept_digest string, kept binary"
                            ).dropDuplicates(["doc_id"])


def _with_windows(near: DataFrame, buckets: int) -> DataFrame:
    return near.mapInArrow(lambda batches: _windows(batches, WORDS, buckets),
                           "doc_id bigint, text string, windows array<bigint>")


def _cut_windows(near: DataFrame, text_bytes: int) -> DataFrame:
    """What is left of the documents of `near` (doc_id, text, windows) that repeat windows."""
    windows = near.select("doc_id", F.explode("windows").alias("window"))
    owners = windows.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    repeated = (windows.join(owners, "window").where("doc_id > owner")
                .groupBy("doc_id").agg(F.collect_set("window").alias("repeated")))
    return cut_documents(near.select("doc_id", "text").join(repeated, "doc_id"), WORDS,
                         lambda hashes, repeated: _repeated_windows(hashes, repeated, WORDS))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document of `docs` (doc_id, text) without passages seen before.

    Returns one row per row: doc_id, n_units (words), n_removed, n_spans (maximal removed runs),
    digest (SHA-256 of what is kept, in lowercase hex) and kept, the remaining text in UTF-8,
    which is null where nothing was removed. Null texts have no words. A row without doc_id has
    no place in the order: it is left whole and takes nothing from others. Rows that repeat a
    doc_id are one document, so they take nothing from each other. Other columns are ignored.
    """
    return without_passages(docs, WORDS, _with_windows, _cut_windows)


def without_passages(docs: DataFrame, rule: Passage, prepare: Callable[[DataFrame, int], DataFrame],
                     cut_near: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """What is left of each document after `cut_near` has cut those that share runs with others.

    `prepare` gets their doc_id, text and shared runs, and the number of buckets of runs; `cut_near` gets its stored result and the
    bytes of all texts. Exact copies of an earlier document go whole and are not among them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    staging = Staging(spark, "repeats")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    read = staging.table(texts.mapInArrow(lambda batches: _summed_up(batches, rule),
                                          "doc_id bigint, n_units bigint, digest string"))
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = bucket_count(text_bytes)
    packed = staging.table(texts.where("doc_id is not null and text is not null").mapInArrow(
        lambda batches: _runs(batches, rule, buckets), RUNS))
    met = packed.where("bucket is not null").select("bucket", "keys", "docs").groupBy("bucket").applyInArrow(
        _met, "doc_id bigint, shared array<bigint>")
    shared = (packed.where("doc_id is not null").select("doc_id", "shared").union(met)
              .groupBy("doc_id").agg(F.flatten(F.collect_list("shared")).alias("shared")))

    # A copy is covered whole by the first document with its text; only first ones are compared.
    firsts = staging.table(read.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first")))
    shared = staging.table(shared.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"))
    staging.drop(packed)
    near = staging.table(prepare(texts.where("text is not null").join(shared, "doc_id"), buckets))
    staging.drop(shared)
    cut = cut_near(near, text_bytes)

    whole = F.coalesce((F.col("first") < F.col("doc_id")) & (F.col("n_units") >= rule.length), F.lit(False))
    some = F.coalesce(F.col("n_removed") > 0, F.lit(False))
    nothing = F.lit("").cast("binary")
    return (read.join(firsts, "digest", "left").join(cut, "doc_id", "left").select(
        "doc_id", "n_units",
        F.when(whole, F.col("n_units")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("bigint").alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("bigint").alias("n_spans"),
        F.when(whole, F.sha2(nothing, 256)).when(some, F.col("kept_digest")).otherwise(F.col("digest")).alias("digest"),
        F.when(whole, nothing).when(some, F.col("kept")).alias("kept")))
