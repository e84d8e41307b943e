"""Quality rules on whole documents: word and repetition counts, and lines shared across a host.

Menus, licence notes and footers are lines that many documents of one host have in common.
The rule hashes every normalised line, counts the distinct documents of each host that hold
it, takes lines above the limits out of the count, and rejects documents that little is
left of.

Copies of a document share all their lines without these being boilerplate. Documents are
therefore told apart by what they do not share: the smallest hash of the five-word windows in
lines that no other document of the host holds, or all their lines if there are none such.
Near copies differ in a few words of such lines and mostly have that window in common. A line
counts as boilerplate only if at least half of the documents that hold it differ in this way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.llm.let import let
from playerlens.llm.staging import Staging

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5


@dataclass(frozen=True)
class LineLimits:
    """When a line is boilerplate, and when a document is depleted."""

    min_documents: int = 10          # distinct documents of the host that hold the line
    min_share_of_host: float = 0.001  # and their share of the host's documents
    min_words: int = 10              # a document with fewer words fails
    max_repeat_percent: int = 20     # words in five-word windows found twice or more
    min_left_percent: int = 50       # characters left once boilerplate lines are taken out


def _words(text: Column) -> Column:
    """The words of a text that has neither leading nor trailing white space; none if it is empty."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, SPACE))


def _normal_line(line: Column) -> Column:
    """A line without regard to case, outer white space and the numbers in it."""
    return F.regexp_replace(F.lower(F.btrim(line, F.lit(SPACES))), r"\d+", "0")


def _window_keys(words: Column) -> Column:
    """Hash of each run of five words, in text order; none for shorter texts."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, WINDOW))))


def _line(line: Column) -> Column:
    """Hash and length of a line, and its smallest window, or its hash if it is too short for one."""
    return let(F.xxhash64(_normal_line(line)), lambda key: F.struct(
        key.alias("line"), F.length(line).alias("chars"),
        F.coalesce(F.array_min(let(_words(F.btrim(line, F.lit(SPACES))), _window_keys)), key).alias("window")))


def _words_in_repeats(keys: Column) -> Column:
    """Words covered by windows whose key occurs twice or more, each word once."""
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, i: F.coalesce(F.get(ordered, i - 1)["key"] == x["key"], F.lit(False))
                        | F.coalesce(F.get(ordered, i + 1)["key"] == x["key"], F.lit(False)))
        return let(F.sort_array(F.transform(same, lambda x: x["place"])), covered)

    ordered = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("place"))))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(let(ordered, repeated))


def _measures(text: Column) -> Column:
    """All counts of one text, and its lines."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(_words(F.btrim(text, F.lit(SPACES))), lambda words: let(_window_keys(words), lambda keys: let(
        lines, lambda kept: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.regexp_replace(text, SPACE, "")).cast("bigint").alias("word_chars"),
            F.length(F.regexp_replace(text, SYMBOLS, "")).cast("bigint").alias("n_symbols"),
            (F.size(kept) - F.size(F.array_distinct(kept))).cast("bigint").alias("n_dup_lines"),
            _words_in_repeats(keys).cast("bigint").alias("n_repeat_words"),
            F.length(text).cast("bigint").alias("n_chars"),
            F.transform(kept, _line).alias("lines"),
        ))))


def judge_documents(docs: DataFrame, limits: LineLimits = LineLimits(), host: str = "source") -> DataFrame:
    """One row per row of `docs` (doc_id, text and a host column) with its counts and verdict.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, n_boilerplate_chars. A null text has no words and fails. Documents without a host
    form one host. Repeated rows are judged like any other copies, each on its own; other
    columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "line-rules")
    measured = staging.table(
        docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                    F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", "host", F.monotonically_increasing_id().alias("row"), _measures(F.col("text")).alias("m"))
        .select("doc_id", "host", "row", "m.*"))

    lines = measured.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.*")
    hosts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"))
    found = staging.table(
        lines.groupBy("host", "line")
        .agg(F.min("row").alias("row"), F.max("row").alias("last"), F.count(F.lit(1)).alias("times"),
             F.min("window").alias("window"))
        .where((F.col("row") == F.col("last")) | (F.col("times") >= limits.min_documents)))
    own = found.where("row = last").groupBy("row").agg(F.min("window").alias("own"))
    common = (found.where("row < last").join(hosts, "host")
              .where(F.col("times") >= limits.min_share_of_host * F.col("host_documents")).select("host", "line"))
    held = staging.table(
        lines.join(common, ["host", "line"]).groupBy("row", "host", "line").agg(F.sum("chars").alias("chars"))
        .join(measured.select("row", F.xxhash64("lines.line").alias("whole")).join(own, "row", "left"), "row")
        .select("row", "host", "line", "chars", F.coalesce("own", "whole").alias("identity")))
    frequent = (held.groupBy("host", "line")
                .agg(F.count_distinct("identity").alias("different"), F.count(F.lit(1)).alias("holders"))
                .where((F.col("different") >= limits.min_documents) & (2 * F.col("different") >= F.col("holders")))
                .join(hosts, "host")
                .where(F.col("different") >= limits.min_share_of_host * F.col("host_documents"))
                .select("host", "line"))
    boilerplate = (held.join(frequent, ["host", "line"]).groupBy("row")
                   .agg(F.sum("chars").alias("n_boilerplate_chars")))

    base_failed = ((F.col("n_words") < limits.min_words)
                   | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")))
    left = F.col("n_chars") - F.col("n_boilerplate_chars")
    return (measured.drop("host", "lines").join(boilerplate, "row", "left")
            .withColumn("n_boilerplate_chars", F.coalesce("n_boilerplate_chars", F.lit(0).cast("bigint")))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~base_failed & (100 * left >= limits.min_left_percent * F.col("n_chars")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "n_boilerplate_chars"))


def kept_documents(docs: DataFrame, limits: LineLimits = LineLimits(), host: str = "source") -> DataFrame:
    """The rows of `docs` whose document passes the rules, with all their columns.

    Rows that share a doc_id, or have none, are kept if one of them passes.
    """
    passed = judge_documents(docs, limits, host).where("kept").select(F.col("doc_id").alias("_passed")).distinct()
    return docs.join(passed, docs["doc_id"].eqNullSafe(F.col("_passed")), "left_semi")
