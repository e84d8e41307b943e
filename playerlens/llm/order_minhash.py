"""Document fingerprints that notice order: minimal numbered k-mers, hashed in text order.

Every run of two words is numbered by how often it occurred before in the text, so repeated
runs stay apart. A hash sends each numbered run to one of the fingerprint's places. In each
place the runs with the smallest hashes are put back into text order and hashed together.
Two texts agree in a place if they share these runs and hold them in the same order, which
gets rarer the more edits lie between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.llm.let import let

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
EMPTY = "----"


@dataclass(frozen=True)
class Sketch:
    """Number of places of a fingerprint, and of runs hashed together in each."""

    places: int = 64
    together: int = 2


def _grams(text: Column) -> Column:
    """Hash of each pair of neighbouring words; a single word stands alone, an empty text has none."""
    words = let(F.btrim(text, F.lit(SPACES)), lambda t: F.when(t == "", F.array().cast("array<string>"))
                .otherwise(F.split(t, SPACE)))
    return let(words, lambda w: F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.least(F.size(w), F.lit(1)))),
        lambda word, i: F.xxhash64(word, F.get(w, i + 1))))


def _starts(ordered: Column, field: str) -> Column:
    """Places in a sorted array where the value of `field` changes."""
    return F.filter(F.transform(ordered, lambda x, i: F.when(
        (i == 0) | (F.get(ordered, i - 1)[field] != x[field]), i)), lambda i: i.isNotNull())


def _numbered(grams: Column) -> Column:
    """Array of (hash, at): every gram hashed with its occurrence number, and its place in the text."""
    def counted(ordered: Column) -> Column:
        runs = let(_starts(ordered, "gram"), lambda starts: F.flatten(F.transform(starts, lambda start, i: F.sequence(
            F.lit(0), F.coalesce(F.get(starts, i + 1), F.size(ordered)) - start - 1))))
        return F.zip_with(ordered, runs, lambda x, number: F.struct(
            F.xxhash64(x["gram"], number).alias("hash"), x["at"].alias("at")))

    first = lambda: F.transform(grams, lambda gram, i: F.struct(F.xxhash64(gram, F.lit(0)).alias("hash"), i.alias("at")))
    ordered = F.sort_array(F.transform(grams, lambda gram, i: F.struct(gram.alias("gram"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), first()).otherwise(let(ordered, counted))


def fingerprint(text: Column, sketch: Sketch = Sketch()) -> Column:
    """Array of four hexadecimal digits for each place; "----" where no run of the text falls."""
    def place(ordered: Column, start: Column) -> Column:
        own = F.get(ordered, start)["place"]
        chosen = F.filter(F.slice(ordered, start + 1, F.lit(sketch.together)), lambda x: x["place"] == own)
        told = F.transform(F.sort_array(F.transform(chosen, lambda x: F.struct(x["at"], x["hash"]))), lambda x: x["hash"])
        return F.struct(own.alias("place"), F.right(F.concat(F.lit("000"), F.hex(F.pmod(
            F.xxhash64(told), F.lit(65536)))), F.lit(4)).alias("digits"))

    def placed(numbered: Column) -> Column:
        ordered = F.sort_array(F.transform(numbered, lambda x: F.struct(
            F.pmod(x["hash"], F.lit(sketch.places)).cast("int").alias("place"), x["hash"].alias("hash"), x["at"].alias("at"))))
        return let(ordered, lambda o: F.transform(_starts(o, "place"), lambda start: place(o, start)))

    def spread(found: Column) -> Column:
        return let(F.transform(found, lambda x: x["place"]), lambda at: F.transform(
            F.sequence(F.lit(0), F.lit(sketch.places - 1)),
            lambda i: F.coalesce(F.get(found, (F.array_position(at, i) - 1).cast("int"))["digits"], F.lit(EMPTY))))

    return let(let(let(_grams(text), _numbered), placed), spread)


def likeness(left: Column, right: Column) -> Column:
    """Share of places in which two fingerprints agree, of those that either text fills; 1 if equal."""
    both = F.zip_with(left, right, lambda a, b: F.when(F.greatest(a, b) != EMPTY, F.when(a == b, 1).otherwise(0)))
    return F.when(left == right, F.lit(1.0)).otherwise(let(F.array_compact(both), lambda seen: F.aggregate(
        seen, F.lit(0), lambda total, same: total + same).cast("double") / F.size(seen)))


def with_next(docs: DataFrame, columns: list[str], partitions: int) -> DataFrame:
    """`docs` with a struct `next` of `columns` of the next row in descending doc_id order.

    The last row is followed by the first. Rows are dealt into ranges of doc_id; the first row
    of each range is also put at the end of the range before it, so one shuffle is enough. Every
    range has a partition of its own.
    Rows without doc_id come last; equal ones are ordered by `columns`.
    """
    bounds = docs.agg(F.percentile_approx("doc_id", [i / partitions for i in range(1, partitions)], 10000)
                      ).first()[0] if partitions > 1 else []
    bounds = sorted({int(bound) for bound in bounds or []})
    steps = F.array(*(F.lit(bound) for bound in bounds)).cast("array<bigint>")
    ranged = docs.withColumn("_range", F.when(F.col("doc_id").isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(steps, lambda bound: bound <= F.col("doc_id")))))
    heads = ranged.groupBy("_range").agg(F.max("doc_id").alias("head")).orderBy(F.desc("_range")).collect()
    before = F.create_map(*(F.lit(n) for i, row in enumerate(heads) for n in (row["_range"], heads[i - 1]["_range"]))
                          ).cast("map<int,int>")
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(before[F.col("_range")].alias("range"), F.lit(True).alias("guest"))
    leads = F.col("doc_id").isNull() | F.col("doc_id").isin([row["head"] for row in heads if row["head"] is not None])
    copies = F.when(leads, F.array(own, guest)).otherwise(F.array(own))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.col("doc_id").desc_nulls_last(), *columns)
    return (ranged.withColumn("_at", F.explode(copies)).drop("_range").repartitionById(partitions, F.col("_at.range"))
            .withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not _at.guest").drop("_at"))


def compare_with_edits(docs: DataFrame, sketch: Sketch = Sketch()) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how alike they are.

    The edit replaces the last third of the text by the beginning of the next document's text,
    in descending doc_id order. One row per row of `docs` (doc_id, text): doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next. Null texts count as
    empty; an empty text has an empty fingerprint. Repeated rows follow one another. Other
    columns are ignored.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_next(texts.withColumn("marks", fingerprint(F.col("text"), sketch)), ["text", "marks"], partitions)
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third),
                      F.substring(F.col("next.text"), F.lit(1), third))
    return (marked.withColumn("edited", edited).withColumn("edited_marks", fingerprint(F.col("edited"), sketch))
            .select("doc_id", F.length("text").cast("bigint").alias("n_chars"),
                    F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    F.array_join("marks", "").alias("fingerprint"),
                    F.array_join("edited_marks", "").alias("edited_fingerprint"),
                    likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
                    likeness(F.col("marks"), F.col("next.marks")).alias("near_next")))
