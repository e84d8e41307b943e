"""Score texts by prediction by partial matching, with a word-frequency score beside it.

The model is a trie of byte contexts up to five bytes long, counted over all training texts.
A byte that follows its longest context in training is predicted from there. Otherwise the
model escapes to the next shorter context, with a probability that grows with the number of
different bytes seen (method C), and leaves out the bytes it would have predicted before.
Below the empty context all unseen bytes are equally likely.

The probability of a byte depends on it and the five before it only. So the trie is never
needed in one place: each block of documents gets the scores of the six-byte strings, and the
counts of the words, that occur in it. Blocks are cut by the size of their text as it is read,
so none outgrows a task, whatever the ids are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.llm.staging import Staging
from playerlens.llm.windows import word_hashes
from playerlens.session import ship_package

ORDER = 5                 # bytes of the longest context
START = b"\n" * ORDER     # stands before every text
END = b"\xff"             # ends every text; UTF-8 never contains it
BLOCK_BYTES = 32 << 20    # text that one task scores at a time; a longer text is a block of its own
SLICE_BYTES = 1 << 20     # text whose strings are counted at a time
PART_CODES = 1 << 18      # different strings that one group scores, on average


def gram_codes(text: bytes) -> np.ndarray:
    """Each byte of a text and its end, with the bytes before it, as one integer."""
    data = np.frombuffer(START + text + END, np.uint8).astype(np.int64)
    codes = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        codes |= data[ORDER - back:-back] << (8 * back)
    return codes


def gram_scores(codes: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each code after the others.

    `counts` says how often each code occurs in training, possibly never; all codes that share
    the last two context bytes must be given together. `pairs` counts all pairs of bytes.
    """
    levels = {}
    for order in range(ORDER, 1, -1):
        keys, places = np.unique(codes & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        levels[order] = keys, np.bincount(places, counts, len(keys))
    every = np.arange(1 << 16)
    levels[1] = every, pairs.astype(float)
    levels[0] = every[:256], pairs.reshape(256, 256).sum(axis=0).astype(float)

    def seen(order: int, wanted: np.ndarray) -> np.ndarray:
        keys, times = levels[order]
        return times[np.searchsorted(keys, wanted)]

    scores, open_codes = np.zeros(len(codes)), np.ones(len(codes), bool)
    left_out, kinds_out = np.zeros(len(codes)), np.zeros(len(codes))
    for order in range(ORDER, -1, -1):
        keys, times = levels[order]
        known = times > 0
        contexts, places = np.unique(keys >> 8, return_inverse=True)
        mine = np.searchsorted(contexts, (codes & ((1 << 8 * (order + 1)) - 1)) >> 8)
        total, kinds = np.bincount(places, times)[mine], np.bincount(places, known)[mine]
        count = seen(order, codes & ((1 << 8 * (order + 1)) - 1))
        new = kinds - kinds_out
        mass = np.maximum(total - left_out + new, 1)
        found, escaped = open_codes & (count > 0), open_codes & (count == 0) & (new > 0)
        scores[found] += np.log10(count[found] / mass[found])
        scores[escaped] += np.log10(new[escaped] / mass[escaped])
        open_codes &= count == 0
        if order:
            shorter = np.where(known, seen(order - 1, keys & ((1 << 8 * order) - 1)), 0)
            left_out, kinds_out = np.bincount(places, shorter)[mine], kinds
    scores[open_codes] -= np.log10(np.maximum(256 - kinds[open_codes], 1))
    return scores


def _tallied(keys: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places, found = pd.factorize(keys)
    return found, np.bincount(places, training, len(found)).astype(np.int64)


def _keys(texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Word keys, with one for the end, and six-byte codes of every text."""
    return ([word_hashes([*text.split(), b""]).view(np.int64) for text in texts], [gram_codes(text) for text in texts])


def in_blocks(texts: DataFrame, limit: int = BLOCK_BYTES) -> DataFrame:
    """`texts` with a column block: successive rows of a partition with up to `limit` bytes of text.

    Another run may read the rows in another order, so store the result before using it twice.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            blocks = []
            for size in pa.compute.binary_length(batch.column("text")).to_pylist():
                if filled and filled + (size or 0) > limit:
                    block, filled = block + 1, 0
                filled += size or 0
                blocks.append(block)
            yield batch.append_column("block", pa.array(blocks, pa.int64()))

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in texts.dtypes)
    return texts.mapInArrow(cut, f"{kinds}, block bigint")


class Tally:
    """Counts of keys, put together from slices so that memory follows the different keys and not the text."""

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = self._merged = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._parts.append(_tallied(keys, counts))
        self._size += len(self._parts[-1][0])
        if self._size > 2 * max(self._merged, SLICE_BYTES):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self._parts) > 1:
            keys, counts = (np.concatenate(part) for part in zip(*self._parts, strict=True))
            self._parts = [_tallied(keys, counts)]
        self._size = self._merged = len(self._parts[0][0])
        return self._parts[0]


def _slices(texts: list[bytes], training: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Texts with about SLICE_BYTES together."""
    start, size = 0, 0
    for stop, text in enumerate(texts, 1):
        size += len(text)
        if size >= SLICE_BYTES or stop == len(texts):
            yield texts[start:stop], training[start:stop]
            start, size = stop, 0


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and code of a block occurs in its training texts."""
    for batch in batches:
        blocks, training = batch.column("block").to_numpy(), batch.column("training").to_numpy(zero_copy_only=False)
        texts = [(text or b"").lower() for text in batch.column("text").cast(pa.binary()).to_pylist()]
        for block in np.unique(blocks):
            own, tallies = np.flatnonzero(blocks == block), (Tally(), Tally())
            for part, marks in _slices([texts[i] for i in own], training[own]):
                for tally, keys in zip(tallies, _keys(part), strict=True):
                    tally.add(np.concatenate(keys), np.repeat(marks, [len(k) for k in keys]))
            for is_word, tally in zip((True, False), tallies, strict=True):
                found, counts = tally.total()
                order = np.argsort(found)       # neighbours that begin alike take less room in shuffles
                found, counts = found[order], counts[order]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), block)), pa.array(np.full(len(found), is_word)), pa.array(found),
                     pa.array(counts)], ["block", "is_word", "key", "n"])


def _boxed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a batch by block, compressed together: single texts would travel at up to half their size."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        for block in np.unique(blocks):
            own, box = batch.filter(pa.array(blocks == block)), pa.BufferOutputStream()
            with pa.ipc.new_stream(box, own.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(own)
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([box.getvalue().to_pybytes()], pa.binary())],
                                             ["block", "docs"])


def _scored(boxes: pa.Table, known: pa.Table, tokens: int, words: int) -> pa.Table:
    """Scores of the texts of a block, from the values of all its words and codes, some given twice."""
    docs = pa.concat_tables(pa.ipc.open_stream(box.as_buffer()).read_all() for box in boxes.column("docs"))
    is_word = known.column("is_word").to_numpy()
    keys, values = known.column("key").to_numpy(), known.column("value").to_numpy()
    (counts, first_count), (scores, first_score) = (np.unique(keys[own], return_index=True) for own in (is_word, ~is_word))
    count_of, score_of = values[is_word][first_count], values[~is_word][first_score]
    counts, scores = pd.Index(counts), pd.Index(scores)     # hashed: a search would miss the processor's cache at most steps
    rows = []
    for text in docs.column("text").cast(pa.binary()).to_pylist():
        (own_words,), (codes,) = _keys([(text or b"").lower()])
        times = count_of[counts.get_indexer(own_words)]
        rows.append((len(times), int((times > 0).sum()),
                     float(np.log10((times + 0.5) / (tokens + 0.5 * (words + 1))).sum()),
                     float(score_of[scores.get_indexer(codes)].sum())))
    n_tokens, n_known, base, score = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.table({"doc_id": docs.column("doc_id"), "held_out": pa.compute.invert(docs.column("training")),
                     "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
                     "train_tokens": pa.array(np.full(len(rows), tokens)), "base_score": pa.array(base, pa.float64()),
                     "score": pa.array(score, pa.float64())})


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text of `docs` (doc_id, text) with what the rows marked `training` teach.

    Returns one row per row: doc_id, held_out, n_tokens (words and one end), n_known (of them in
    training), train_tokens, base_score (log10 probability by smoothed word frequencies) and
    score (log10 probability by the context model). A-Z count as a-z. Null and empty texts
    consist of their end. Repeated rows count as often as they occur; rows without doc_id are
    scored like others. Other columns are ignored. Without training rows every byte is
    equally likely.
    """
    spark = docs.sparkSession
    ship_package(spark)
    staging = Staging(spark, "partial-matching")
    texts = staging.table(in_blocks(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))))
    counted = staging.table(texts.mapInArrow(_counted, "block bigint, is_word boolean, key bigint, n bigint"))

    totals = counted.groupBy("is_word", "key").agg(F.sum("n").alias("n"))
    words = staging.table(totals.where("is_word").select("key", "n"))
    codes = staging.table(totals.where("not is_word").select("key", "n"))
    learnt = words.where("n > 0").agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    pairs = np.zeros(1 << 16, np.int64)      # at most one row for each pair of bytes
    kinds_of_codes = 0
    for row in codes.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("codes")).collect():
        pairs[row["pair"]] = row["n"]
        kinds_of_codes += row["codes"]

    def scored_codes(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"is_word": False, "key": group["key"], "value": gram_scores(
            group["key"].to_numpy(), group["n"].to_numpy(), pairs)})

    context = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    scores = codes.groupBy(F.pmod(F.xxhash64(context), F.lit(64 + kinds_of_codes // PART_CODES)).alias("part")).applyInPandas(
        scored_codes, "is_word boolean, key bigint, value double")
    values = scores.union(words.select(F.lit(True), "key", F.col("n").cast("double")))
    known = counted.select("block", "is_word", "key").join(values, ["is_word", "key"])
    tokens, kinds = int(learnt["tokens"] or 0), int(learnt["words"])
    return texts.mapInArrow(_boxed, "block bigint, docs binary").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        lambda left, right: _scored(left, right, tokens, kinds),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
        "score double")
