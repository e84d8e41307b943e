"""Near-duplicate documents: similarity sketches, banding, and a check on the full shingle sets.

Texts are compared by their sets of five-word shingles. A sketch has one coordinate per bin.
In each round every shingle is hashed to one bin with a value that grows with the round, and
a bin keeps its smallest value; the first half of the rounds place shingles at random, the
second half give every bin in turn the smallest shingle. So every coordinate is filled, and
a text longer than a few times the number of bins needs one round only.

Texts whose sketches agree in a whole band are compared exactly, but not each with each other.
The members of a band are compared with the smallest one first, then with a few drawn from the
largest group that this gives. Only for members that are still in different groups all pairs
count, and most of those are ruled out by a bound: every shingle flips one bit of a text's
parity, so two texts differ in at least as many shingles as their parities differ in bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.llm.components import connected_components
from playerlens.llm.staging import Staging
from playerlens.llm.windows import BASE, mix, window_hashes, word_hashes
from playerlens.session import ship_package

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
PARITY_BITS = 1024


@dataclass(frozen=True)
class Similarity:
    """What counts as near duplicate, and how finely sketches look for it.

    With 48 bands of 6 coordinates, a pair at exactly 75 % similarity shares no band with
    probability 0.0001, and one at 85 % with 3e-11.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 6
    draws: int = 8    # members of a band's largest group that the other members are compared with


def shingles(text: bytes, length: int) -> tuple[np.ndarray, bytes]:
    """Sorted distinct shingle hashes of a text and the digest of its words; A-Z count as a-z."""
    words = text.lower().split()
    units = word_hashes(words)
    found = np.unique(window_hashes(units, min(length, len(words)))) if words else units
    return found, md5(b" ".join(words)).digest()


def sketch(elements: np.ndarray, bins: int) -> np.ndarray:
    """One 64-bit value for each of `bins` coordinates of a non-empty set of hashes.

    The round stands in the top bits of a value, so what an earlier round placed stays. Small
    sets need many rounds; as many as should fill all bins are taken at once.
    """
    values = np.full(bins, EMPTY)
    together = -(-12 * bins // len(elements))
    for start in range(0, bins, together):
        rounds = np.arange(start, min(start + together, bins), dtype=np.uint64)[:, None]
        hashed = mix(elements + rounds * np.uint64(BASE))
        np.minimum.at(values, (hashed & np.uint64(0xFFFFFFFF)) % np.uint64(bins),
                      (rounds << np.uint64(53)) | (hashed >> np.uint64(11)))
        if values.max() < EMPTY:
            return values
    for place in np.flatnonzero(values == EMPTY):
        values[place] = (np.uint64(bins) << np.uint64(53)) | (mix(elements ^ np.uint64(place)).min() >> np.uint64(11))
    return values


def _sketched(batches: Iterator[pa.RecordBatch], rule: Similarity) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes, bands = [], [], []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            found, key = shingles(text or b"", rule.shingle_words)
            keys.append(key)
            sizes.append(len(found))
            bands.append(window_hashes(sketch(found, rule.bands * rule.rows), rule.rows)[::rule.rows]
                         .view(np.int64) + np.arange(rule.bands) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "key", "n_shingles", "bands"])


def parity(elements: np.ndarray) -> np.ndarray:
    """One bit for each of PARITY_BITS parts of the hash range: whether it holds an odd number of elements."""
    places = (elements % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=PARITY_BITS) % 2 == 1).view(np.int64)


def _shingled(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text, length)[0] for text in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([own.view(np.int64) for own in sets], pa.list_(pa.int64())),
             pa.array([parity(own) for own in sets], pa.list_(pa.int64()))], ["node", "shingles", "parity"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b"))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) with a < b of the columns node and other."""
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _apart(shared: DataFrame, links: DataFrame, staging: Staging) -> DataFrame:
    """Members of the bands that `links` leave in several groups, with the largest group of each."""
    placed = staging.table(shared.join(connected_components(links, staging), "node", "left")
                           .withColumn("component", F.coalesce("component", "node")))
    largest = (placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("members"))
               .groupBy("band").agg(F.max(F.struct("members", "component")).alias("top"), F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").select("band", F.col("top.component").alias("largest")))
    return placed.join(largest, "band")


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id that can be reached over links between texts of the
    given similarity; kept marks that document. A text with fewer words than a shingle is one
    shingle. Texts that are null or without words have none and link with nothing. A row
    without doc_id takes no part: its component_id is null and it is kept. Rows that repeat a
    doc_id belong to one document and share its component. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    staging = Staging(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketched = staging.table(texts.mapInArrow(
        lambda batches: _sketched(batches, rule), "doc_id bigint, key binary, n_shingles bigint, bands array<bigint>"))

    # Copies have one key; the smallest doc_id stands for all of them.
    usable = sketched.where("doc_id is not null and n_shingles > 0")
    classes = usable.groupBy("key").agg(F.min("doc_id").alias("node"))
    banded = usable.join(classes, (usable["key"] == classes["key"]) & (usable["doc_id"] == classes["node"])).select(
        "node", F.explode("bands").alias("band"))
    smallest = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    shared = staging.table(banded.join(smallest, "band").select("band", "node", "first").distinct())

    members = shared.select(F.col("node").alias("doc_id")).distinct()
    sets = staging.table(texts.join(members, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
        lambda batches: _shingled(batches, rule.shingle_words), "node bigint, shingles array<bigint>, parity array<bigint>"))
    links = staging.table(_confirmed(
        shared.where("first < node").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct(),
        sets, rule.percent))
    later = shared.where("node != first").drop("first")
    apart = _apart(later, links, staging)
    drawn = apart.where("component = largest").groupBy("band").agg(F.array_distinct(F.array(
        *(F.min_by("node", F.xxhash64("node", F.lit(i))) for i in range(rule.draws)))).alias("drawn"))
    pairs = apart.where("component != largest").join(drawn, "band").select("node", F.explode("drawn").alias("other"))
    links = staging.table(links.union(_confirmed(_ordered(pairs), sets, rule.percent)))

    apart = _apart(later, links, staging).join(sets.select("node", "parity", F.size("shingles").alias("size")), "node")
    others = apart.select("band", *(F.col(name).alias(f"other_{name}") for name in ("node", "component", "parity", "size")))
    differing = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("other_parity", F.lit(i))))
                    for i in range(PARITY_BITS // 64))
    pairs = apart.where("component != largest").join(others, "band").where(
        (F.col("component") != F.col("other_component"))
        & ((F.col("other_component") == F.col("largest")) | (F.col("node") < F.col("other_node")))
        & ((100 + rule.percent) * differing <= (100 - rule.percent) * (F.col("size") + F.col("other_size")))
    ).select("node", F.col("other_node").alias("other"))
    linked = connected_components(links.union(_confirmed(_ordered(pairs), sets, rule.percent)), staging)

    copies = usable.select("doc_id", "key").join(classes, "key").select("doc_id", "node").join(linked, "node", "left")
    owners = copies.groupBy("doc_id").agg(F.min(F.coalesce("component", "node")).alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketched.join(owners, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def first_of_each_group(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """The rows of `docs` that stand for their group of near duplicates, with all columns."""
    dropped = near_duplicates(docs, rule).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped"), "left_anti")
