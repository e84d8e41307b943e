"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the columns
of the documents table; the last one returns where every piece of text lies in the packed
sequences. Stages are written as Parquet and read back, so each is judged on its own input and
a restart can begin after the last one written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.llm import jobs, near_dedup, pseudonyms, quality_rules, string_dedup
from playerlens.llm.staging import Staging


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """`docs` with the texts of `texts`, and n_chars to match."""
    return texts.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.kept_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.first_of_each_group(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without strings that earlier ones hold; those with nothing left go."""
    return _with_text(docs, string_dedup.without_repeats(docs)).where("trim(text) != '' or text is null")


def privacy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal values replaced by pseudonyms."""
    return _with_text(docs, pseudonyms.pseudonymise_documents(docs, jobs.pseudonym_key(spark)))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all pieces in sequences of equal length."""
    return jobs.pack(spark, docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated strings", repeated_strings),
    ("pseudonyms", privacy),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    staging = Staging(spark, "corpus")
    for _, stage in STAGES:
        docs = staging.table(stage(spark, docs, data_dir))
    return docs
