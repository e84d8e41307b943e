"""Encode and decode texts with a word-level BPE vocabulary, most words by lexicon lookup.

The frequent words of the corpus are counted, encoded once, and compiled into a transducer
that every worker maps into memory. Only words that are not in it are merged, exactly as the
vocabulary's merge list says.
"""

from __future__ import annotations

import json
import os
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.llm.lexicon import Lexicon, compile_lexicon
from playerlens.llm.staging import Staging
from playerlens.session import ship_package

# Parts of a word that are merged apart from each other.
PART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SPACE = regex.compile(r"[^\S\x1c-\x1f]+")
END = "</w>"


def _byte_names() -> dict[str, int]:
    """The visible character that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class WordBpe:
    """The vocabulary file's merges, for many words in one call.

    A line feed, which no word contains, stands for the end of a word, and merges with the
    last byte before anything else does.
    """

    def __init__(self, vocabulary: bytes) -> None:
        content = json.loads(vocabulary)
        ids, names = content["model"]["vocab"], _byte_names()
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        order = [*names, *(name + END for name in names), *("".join(pair) for pair in merges)]
        spell = lambda token: bytes(names[c] for c in token.removesuffix(END)) + b"\n" * token.endswith(END)
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.names = {number: name for name, number in (ids | self.special).items()}
        ranks: dict[bytes, int] = {}
        for token in order:
            ranks.setdefault(spell(token), len(ranks))
        self._ids = np.zeros(len(ranks), "<u4")
        self._ends = np.zeros(len(ranks), bool)
        for token in order:
            rank = ranks[spell(token)]
            self._ids[rank], self._ends[rank] = ids[token], token.endswith(END)
        self._model = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word, which holds no white space, as little-endian unsigned 32-bit integers."""
        parts, counts = [], []
        for word in words:
            own = PART.findall("".join([c.lower() for c in unicodedata.normalize("NFC", word)]))
            parts += own
            counts.append(len(own))
        if not parts:
            return [b""] * len(words)
        ranks = np.array(self._model.encode_ordinary("\n".join(parts) + "\n"))
        ends = np.append(0, np.flatnonzero(self._ends[ranks]) + 1)
        cuts = (4 * ends[np.cumsum([0, *counts])]).tolist()
        data = self._ids[ranks].tobytes()
        found = [data[start:stop] for start, stop in zip(cuts, cuts[1:], strict=False)]
        for i, word in enumerate(words):
            if self._split and self._split.search(word):
                found[i] = b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special
                                    else self.encode([part])[0] for part in self._split.split(word) if part)
        return found


def _words(text: str) -> list[str]:
    return text.split() if not any(c in text for c in "\x1c\x1d\x1e\x1f") else [w for w in SPACE.split(text) if w]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(_words(text))
        if len(counts) > 500_000:
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def _coded(batches: Iterator[pa.RecordBatch], vocabulary: bytes, file: str) -> Iterator[pa.RecordBatch]:
    model, lexicon = WordBpe(vocabulary), Lexicon(np.load(SparkFiles.get(file), mmap_mode="r"))
    named = lambda ids: "".join([f" {model.names[i]}" for i in np.frombuffer(ids, "<u4").tolist()])
    frequent: dict[int, tuple[bytes, str]] = {}
    for batch in batches:
        texts = [_words(text or "") for text in batch.column("text").to_pylist()]
        words = list(set().union(*texts))
        coded: dict[str, tuple[bytes, str]] = {}
        unseen = []
        for word, number in zip(words, lexicon.numbers([word.encode() for word in words]).tolist(), strict=True):
            if number < 0:
                unseen.append(word)
            else:
                if number not in frequent:
                    frequent[number] = (lexicon.ids(number), named(lexicon.ids(number)))
                coded[word] = frequent[number]
        coded.update((word, (ids, named(ids))) for word, ids in zip(unseen, model.encode(unseen), strict=True))
        sizes, hashes, decoded = [], [], []
        for text in texts:
            pairs = [coded[word] for word in text]
            ids = b"".join([pair[0] for pair in pairs])
            sizes.append(len(ids) // 4)
            hashes.append(sha256(ids).hexdigest())
            decoded.append(sha256("".join([pair[1] for pair in pairs])[1:].encode()).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.string()),
                                          pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _frequent(counts: DataFrame, most: int) -> list[str]:
    """The most frequent words of `counts` (word, n), `most` at the most.

    Words are counted by the size of their count, in steps of a fiftieth; only those above the
    lowest step that leaves few enough are fetched.
    """
    level = F.floor(50 * F.log("n")).cast("int")
    lowest, words = None, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        words += row["count"]
        if words > most:
            break
        lowest = row["level"]
    return [] if lowest is None else sorted(row["word"] for row in counts.where(level >= lowest).select("word").collect())


def round_trip_digests(docs: DataFrame, vocabulary: bytes, frequent_words: int = 65_536) -> DataFrame:
    """Digests of the ids of every text and of the text decoded from them.

    One row per row of `docs` (doc_id, text): doc_id, n_tokens, ids_sha256 (of little-endian
    unsigned 32-bit ids), decoded_sha256 (of UTF-8). `vocabulary` is the content of a tokenizer
    file. The lexicon holds up to `frequent_words` of the most frequent words of all texts; others are
    merged when met, so its size changes no result. Null and empty texts have no tokens.
    Repeated rows are coded alike, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = docs.where("text is not null").select("text").mapInArrow(_counted, "word string, n bigint")
    top = _frequent(Staging(spark, "lexicon").table(counts.groupBy("word").agg(F.sum("n").alias("n"))), frequent_words)
    entries = dict(zip((word.encode() for word in top), WordBpe(vocabulary).encode(top), strict=True))
    file = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), file)
    np.save(path, compile_lexicon(entries))
    spark.sparkContext.addFile(path)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        lambda batches: _coded(batches, vocabulary, file),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
