"""Repeated strings: suffix arrays of shards find every 50-byte string that an earlier document holds.

The text around runs that two documents share is cut into stretches. All strings of a stretch
have the same smallest run, and the run decides the shard, so equal strings always meet. Each
shard sorts the suffixes of its stretches. Neighbours in that order that share 50 bytes hold
the same string, which stays in the document with the smallest doc_id only.

A stretch that several documents of a batch hold travels once, for the first of them; the
others lose it whole. So a very frequent passage adds one stretch per batch to its shard. There
equal stretches are settled in the same way, and only those are sorted whose run also lies in a
different one. A task keeps the text of its shard, and suffixes that memory has no room for, in scratch files
that vanish with the task. No other task reads them.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.llm.suffixes import DEPTH, PADDING, sorted_suffixes
from playerlens.llm.window_dedup import BYTES, bucket_count, cut_documents, near_shared, smallest_runs, without_passages

GROUP_BYTES = 4 << 20    # text whose equal stretches are looked for at a time
SHARD_BYTES = 4 << 20    # text of the corpus for each shard
BREAK = b"\xff\x00"      # between stretches, so that runs of one byte end
STRETCHES = "shard bigint, doc_id bigint, places array<int>, stretch binary, spans array<bigint>"
SPANS = "doc_id bigint, spans array<bigint>"


def _stretches(text: bytes, shared: np.ndarray, buckets: int) -> Iterator[tuple[int, int, bytes]]:
    """Smallest run, place and text of every stretch around a shared run."""
    places, runs = smallest_runs(BYTES.units(text)[0], BYTES)
    if not len(places):
        return
    starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    ends = np.append(starts[1:], len(places)) + DEPTH - 1
    near = near_shared(places[starts], runs, shared, buckets)
    for key, start, end in zip(runs[places[starts]][near].view(np.int64).tolist(), starts[near].tolist(), ends[near].tolist(), strict=True):
        yield key, start, text[start:end]


def _span(start: int, end: int) -> int:
    return start << 32 | end


def _grouped(batch: pa.RecordBatch) -> Iterator[list[tuple[int, bytes, np.ndarray]]]:
    """Documents of a batch by doc_id, some megabytes at a time."""
    group, size = [], 0
    for row in np.argsort(batch.column("doc_id").to_numpy(), kind="stable").tolist():
        text = batch.column("text")[row].as_buffer().to_pybytes()
        group.append((batch.column("doc_id")[row].as_py(), text, batch.column("shared")[row].values.to_numpy()))
        size += len(text)
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _dealt(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Stretches with their shard, and spans already known to repeat."""
    schema = pa.schema([("shard", pa.int64()), ("doc_id", pa.int64()), ("places", pa.list_(pa.int32())),
                        ("stretch", pa.binary()), ("spans", pa.list_(pa.int64()))])
    for batch in batches:
        for group in _grouped(batch):
            holders: dict[bytes, tuple[int, int, list[int]]] = {}
            known = defaultdict(list)
            for doc_id, text, shared in group:
                for key, place, stretch in _stretches(text, shared, buckets):
                    holder = holders.setdefault(stretch, (key, doc_id, []))
                    if holder[1] == doc_id:
                        holder[2].append(place)
                    else:
                        known[doc_id].append(_span(place, place + len(stretch)))
            keys, docs, places = zip(*holders.values(), strict=True) if holders else ((), (), ())
            none = [None] * len(known)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip((
                [*keys, *known], [*docs, *known], [*places, *none], [*holders, *none],
                [*[None] * len(holders), *known.values()]), schema.types, strict=True)], schema=schema)


def repeated_in_shard(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Places in `text` of strings that also lie in a stretch of a smaller document."""
    stretch = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(np.append(starts, len(text))))
    repeated = np.zeros(len(text), bool)
    for places, common in sorted_suffixes(text):
        if not len(places):
            continue
        classes = np.flatnonzero(common < DEPTH)
        own = stretch[places]
        whole = places + DEPTH <= ends[own]
        owners = np.minimum.reduceat(np.where(whole, docs[own], np.iinfo(np.int64).max), classes)
        later = docs[own] > np.repeat(owners, np.diff(np.append(classes, len(places))))
        repeated[places[whole & later]] = True
    return np.flatnonzero(repeated)


def _unsettled(batches: Iterator[pa.RecordBatch], settled: dict[int, list[int]]) -> Iterator[pa.Table]:
    """Stretches that may hold strings of other ones, from rows sorted by shard, stretch and doc_id.

    `settled` gets the spans of stretches that an earlier document holds whole.
    """
    waiting, key_before = None, None     # the last row, whose run may go on in the next batch
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([waiting, rows] if waiting else [rows]).combine_chunks()
        if not len(rows):
            continue
        docs, stretches = rows.column("doc_id").to_numpy(), rows.column("stretch")
        equal = np.append(False, pa.compute.equal(stretches[1:], stretches[:-1]).to_numpy())
        later = docs > docs[np.maximum.accumulate(np.where(equal, 0, np.arange(len(docs))))]
        whole = rows.filter(pa.array(later))
        for doc_id, places, length in zip(whole.column("doc_id").to_pylist(), whole.column("places").to_pylist(),
                                          pa.compute.binary_length(whole.column("stretch")).to_pylist(), strict=True):
            settled[doc_id] += [_span(place, place + length) for place in places]
        rows = rows.filter(pa.array(~later))
        keys = rows.column("shard").to_numpy()
        follows = np.append(keys[0] == key_before, keys[1:] == keys[:-1])
        yield rows[:-1].filter(pa.array(follows[:-1] | follows[1:]))
        waiting, key_before = rows[-1:], keys[-2] if len(keys) > 1 else key_before
    if waiting and waiting.column("shard")[0].as_py() == key_before:
        yield waiting


def _sorted_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of documents that repeat strings of earlier ones."""
    docs, lengths, held_at, spans = [], [], [], defaultdict(list)

    def new_stretches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.filter(pa.compute.is_valid(batch.column("spans")))
            for doc_id, own in zip(known.column("doc_id").to_pylist(), known.column("spans").to_pylist(), strict=True):
                spans[doc_id] += own
            yield batch.filter(pa.compute.is_valid(batch.column("stretch")))

    with tempfile.TemporaryFile() as file:
        for rows in _unsettled(new_stretches(), spans):
            docs.append(rows.column("doc_id").to_numpy())
            lengths.append(pa.compute.binary_length(rows.column("stretch")).to_numpy())
            held_at += rows.column("places").chunks
            file.write(b"".join(stretch + BREAK for stretch in rows.column("stretch").to_pylist()))
        file.write(PADDING)
        file.flush()
        text = np.memmap(file, np.uint8, "r")
        docs = np.concatenate([np.empty(0, np.int64), *docs])
        lengths = np.concatenate([np.empty(0, np.int64), *lengths]).astype(np.int64)
        held_at = pa.chunked_array(held_at, pa.list_(pa.int32()))
        starts = np.cumsum(lengths + len(BREAK)) - lengths - len(BREAK)
        found = repeated_in_shard(text, starts, starts + lengths, docs) if len(docs) else starts
    firsts = found[np.append(True, np.diff(found) > 1)[:len(found)]]
    lasts = found[np.append(np.diff(found) > 1, True)[:len(found)]]
    own = np.searchsorted(starts, firsts, side="right") - 1
    for doc_id, places, start, end in zip(docs[own].tolist(), held_at.take(pa.array(own)).to_pylist(),
                                          (firsts - starts[own]).tolist(), (lasts - starts[own] + DEPTH).tolist(), strict=True):
        spans[doc_id] += [_span(place + start, place + end) for place in places]
    yield pa.RecordBatch.from_arrays([pa.array(spans, pa.int64()), pa.array(spans.values(), pa.list_(pa.int64()))],
                                     ["doc_id", "spans"])


def _gone(units: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Mask of the bytes inside spans."""
    edges = np.zeros(len(units) + 1, np.int64)
    np.add.at(edges, spans >> 32, 1)
    np.add.at(edges, spans & 0xFFFFFFFF, -1)
    return np.cumsum(edges[:-1]) > 0


def _cut_strings(near: DataFrame, text_bytes: int) -> DataFrame:
    """What is left of the documents of `near` (doc_id, text, shared) that repeat strings."""
    buckets = bucket_count(text_bytes)
    spans = (near.mapInArrow(lambda batches: _dealt(batches, buckets), STRETCHES).repartition(1 + text_bytes // SHARD_BYTES, "shard")
             .sortWithinPartitions("shard", "stretch", "doc_id").mapInArrow(_sorted_shard, SPANS)
             .groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("repeated")))
    return cut_documents(near.select("doc_id", "text").join(spans, "doc_id"), BYTES, _gone)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document of `docs` (doc_id, text) without strings seen before.

    Returns one row per row: doc_id, n_units (bytes), n_removed, n_spans (maximal removed runs),
    digest (SHA-256 of what is kept, in lowercase hex) and kept, the remaining bytes, which is
    null where nothing was removed. Null texts have no bytes. A row without doc_id has no place
    in the order: it is left whole and takes nothing from others. Rows that repeat a doc_id are
    one document, so they take nothing from each other. Other columns are ignored.
    """
    return without_passages(docs, BYTES, lambda near, buckets: near, _cut_strings)


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with all columns, and texts without strings that earlier documents hold.

    A character of which only some bytes are left goes as a whole, and so do replacement
    characters in texts that lose something.
    """
    left = remove_repeats(docs).where("kept is not null").select("doc_id", "kept").dropDuplicates(["doc_id"])
    text = F.when(F.col("left.kept").isNull(), F.col("docs.text")).otherwise(
        F.regexp_replace(F.make_valid_utf8(F.col("left.kept").cast("string")), "\ufffd", ""))
    return docs.alias("docs").join(left.alias("left"), F.col("docs.doc_id") == F.col("left.doc_id"), "left").select(
        [text.alias(name) if name == "text" else F.col(f"docs.`{name}`") for name in docs.columns])
