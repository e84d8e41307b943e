"""Align the tokens of two vocabularies that cut the same text differently.

Both id lists spell the same bytes. Where a token of each ends at the same byte, the text is cut
into groups; inside a group every token of one vocabulary is linked with every token of the
other. How many documents hold an id pair linked shows which token stands for which.

Documents are handled in blocks of bounded text. A block lists each of its id pairs once, with
its number of documents, so what is counted over the corpus are pairs and not links, and only
the counts of its own pairs come back to a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.llm.byte_tokens import ByteTokenizer, read_ranks
from playerlens.llm.staging import Staging
from playerlens.session import ship_package

BLOCK_BYTES = 8 << 20      # text whose id pairs are listed together; a longer text is a block of its own
LINKS_AT_ONCE = 1 << 20
NAMES_AT_ONCE = 1 << 18

FOUND = ("block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
         "codes binary, times binary, pairs array<bigint>, holders array<int>")
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
           "groups_sha256 string")


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side end by each byte at which both have an end, from 0 on."""
    by_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1), strict=True))
    by_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1), strict=True))
    common = sorted(by_a.keys() & by_b.keys())
    return (np.array([0, *map(by_a.__getitem__, common)]), np.array([0, *map(by_b.__getitem__, common)]))


def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b.astype(np.int64)


def linked_pairs(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All id pairs that share a group, and how many links each has."""
    wide, high = np.diff(cuts_a), np.diff(cuts_b)
    links, keys, times = wide * high, [], []
    parts = np.cumsum(np.where(links > LINKS_AT_ONCE, 0, links)) // LINKS_AT_ONCE
    small = links <= LINKS_AT_ONCE
    for part in np.unique(parts[small]):
        own = np.flatnonzero(small & (parts == part))
        group = np.repeat(own, links[own])
        nth = np.arange(len(group)) - np.repeat(np.cumsum(links[own]) - links[own], links[own])
        found = np.unique(_key(a[cuts_a[group] + nth // high[group]], b[cuts_b[group] + nth % high[group]]), return_counts=True)
        keys.append(found[0])
        times.append(found[1])
    for group in np.flatnonzero(~small):     # few ids repeat very often in a group this large
        (own_a, n_a), (own_b, n_b) = (np.unique(ids[cuts[group]:cuts[group + 1]], return_counts=True)
                                      for ids, cuts in ((a, cuts_a), (b, cuts_b)))
        keys.append(_key(np.repeat(own_a, len(own_b)), np.tile(own_b, len(own_a))))
        times.append(np.outer(n_a, n_b).ravel())
    if len(keys) == 1:
        return keys[0], times[0]
    places, distinct = pd.factorize(np.concatenate([np.empty(0, np.int64), *keys]))
    return distinct, np.bincount(places, np.concatenate([np.empty(0), *times]), len(distinct)).astype(np.int64)


class Aligner:
    """Both vocabularies, with the bytes of their tokens."""

    def __init__(self, ranks: bytes, pieces: bytes) -> None:
        tokens = read_ranks(ranks)
        self._a, self._b = ByteTokenizer(tokens), sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self._size_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self._size_a[list(tokens.values())] = [len(token) for token in tokens]
        self._bytes_b = [bytes([int(self._b.id_to_piece(i)[3:-1], 16)]) if self._b.is_byte(i)
                         else self._b.id_to_piece(i).replace("▁", " ").encode() for i in range(self._b.get_piece_size())]
        self._size_b = np.array([len(piece) for piece in self._bytes_b])
        # Each id as it is written inside a group, and at the end of its side.
        self._written = [f"{i}{mark}" for mark, count in ((",", len(self._size_a)), ("|", len(self._size_a)),
                                                          (",", len(self._size_b)), (";", len(self._size_b))) for i in range(count)]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both vocabularies for a space and the text; none if either spells other bytes."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not text:
            return none
        b = self._b.encode(text, num_threads=1)
        if b"".join(map(self._bytes_b.__getitem__, b)) != b" " + text.encode():
            return none
        return self._a.encode(" " + text).astype(np.int64), np.array(b, np.int64)

    def cuts(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return common_ends(np.cumsum(self._size_a[a]), np.cumsum(self._size_b[b]))

    def digest(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
        """SHA-256 of the groups as text; empty without tokens."""
        if not len(a):
            return ""
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[cuts_a[1:] - 1] = last_b[cuts_b[1:] - 1] = 1
        order[np.arange(len(a)) + np.repeat(cuts_b[:-1], np.diff(cuts_a))] = a + last_a * len(self._size_a)
        order[np.arange(len(b)) + np.repeat(cuts_a[1:], np.diff(cuts_b))] = b + last_b * len(self._size_b) + 2 * len(self._size_a)
        digest, written = sha256(), self._written
        for start in range(0, len(order), NAMES_AT_ONCE):
            text = "".join([written[i] for i in order[start:start + NAMES_AT_ONCE].tolist()])
            digest.update((text if start + NAMES_AT_ONCE < len(order) else text[:-1]).encode())
        return digest.hexdigest()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str | None]]]:
    """Documents of a partition, some megabytes at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= BLOCK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _aligned(batches: Iterator[pa.RecordBatch], ranks: bytes, pieces: bytes) -> Iterator[pa.RecordBatch]:
    """Every document with its groups and links, and a row for each block with its id pairs."""
    model = Aligner(ranks, pieces)
    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), *((name, pa.int64()) for name in (
        "n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()), ("codes", pa.binary()), ("times", pa.binary()),
        ("pairs", pa.list_(pa.int64())), ("holders", pa.list_(pa.int32()))])
    for nth, (ids, texts) in enumerate(_blocks(batches)):
        block, rows, pairs, times = TaskContext.get().partitionId() << 32 | nth, [], [], []
        for doc_id, text in zip(ids, texts, strict=True):
            a, b = model.tokens(text)
            cuts_a, cuts_b = model.cuts(a, b)
            own, links = linked_pairs(a, b, cuts_a, cuts_b)
            pairs.append(own)
            times.append(links)
            rows.append([block, doc_id, len(a), len(b), len(cuts_a) - 1, int(links.sum()), model.digest(a, b, cuts_a, cuts_b)])
        codes, distinct = pd.factorize(np.concatenate(pairs))
        holders = np.bincount(codes, minlength=len(distinct)).astype(np.int32)
        ends = np.cumsum([len(own) for own in pairs])
        for row, own, links in zip(rows, np.split(codes.astype("<u4"), ends[:-1]), times, strict=True):
            row += [own.tobytes(), links.astype("<u4" if links.max(initial=0) < 1 << 32 else "<u8").tobytes(), None, None]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block]), *(pa.nulls(1, kind) for kind in schema.types[1:-2]), pa.array([distinct], pa.list_(pa.int64())),
             pa.array([holders], pa.list_(pa.int32()))], schema=schema)


def _counted(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Documents of one block with the corpus-wide counts of their links."""
    order = np.argsort(known.column("code").to_numpy())
    counts, best = (known.column(name).to_numpy(zero_copy_only=False)[order] for name in ("n", "best"))
    n_best, sums = [], []
    for codes, times, links in zip(docs.column("codes"), docs.column("times"), docs.column("n_links").to_pylist(), strict=True):
        own = np.frombuffer(codes.as_buffer() or b"", "<u4")
        often = times.as_buffer() or b""
        often = np.frombuffer(often, "<u4" if len(often) == 4 * len(own) else "<u8").astype(np.int64)
        n_best.append(int(often[best[own]].sum()))
        sums.append(int((often * counts[own]).sum()))
    return pa.table([*(docs.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")),
                     pa.array(n_best, pa.int64()), pa.array(sums, pa.int64()), docs.column("groups_sha256")],
                    names=[column.split()[0] for column in ALIGNED.split(", ")])


def align_documents(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """Groups and links between the tokens of two vocabularies for each text of `docs` (doc_id, text).

    `ranks` holds a byte-level vocabulary (one base64 token and its id a line), `pieces` a
    sentencepiece model. Returns one row per row: doc_id, n_a and n_b (tokens of either), n_groups,
    n_links, n_best (links whose pair is in as many documents as any pair of its first id),
    count_sum (documents that hold the pair, summed over links) and groups_sha256.

    Null and empty texts, and texts that a vocabulary can't spell exactly, have no tokens: their
    numbers are 0 and the digest is empty. Names of special tokens are plain text. Repeated rows
    count as documents of their own, and so do rows without doc_id. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    staging = Staging(spark, "alignment")
    found = staging.table(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        lambda batches: _aligned(batches, ranks, pieces), FOUND))
    listed = found.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("code", "pair"))
    listed = listed.select(F.col("block").alias("listed_in"), "code", F.col("pair.pairs").alias("pair"), F.col("pair.holders").alias("holders"))
    totals = staging.table(listed.groupBy("pair").agg(F.sum("holders").alias("n")).withColumn("a", F.shiftright("pair", 32)))
    most = totals.groupBy("a").agg(F.max("n").alias("most"))
    counts = totals.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    known = listed.join(counts, "pair").select("listed_in", "code", "n", "best")
    return found.where("pairs is null").groupBy("block").cogroup(known.groupBy("listed_in")).applyInArrow(_counted, ALIGNED)
