"""Corpus jobs over a data folder that holds `documents` and `pages` as Parquet."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.llm import (curriculum, html_text, near_dedup, order_minhash, packing, ppm, pseudonyms, quality_rules,
                            string_dedup, token_alignment, window_dedup, word_bpe)

KEY_SETTING = "spark.playerlens.pseudonymKey"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer_file(spark: SparkSession, name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from `folder`, by default the one that TOKENIZER_DIR names on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def pseudonym_key(spark: SparkSession) -> str:
    """The key set for the application; without one, a new key that links values within this run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules."""
    return quality_rules.judge_documents(_documents(spark, data_dir))


def word_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's word-level BPE ids and of the text decoded from them."""
    return word_bpe.round_trip_digests(_documents(spark, data_dir), _tokenizer_file(spark, "word_bpe_49k.json"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal numbers, dates, addresses and tokens replaced by pseudonyms."""
    return pseudonyms.pseudonymise_documents(_documents(spark, data_dir), pseudonym_key(spark))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every tokenised document."""
    return pack(spark, _documents(spark, data_dir))


def pack(spark: SparkSession, docs: DataFrame) -> DataFrame:
    return packing.pack_documents(docs, _tokenizer_file(spark, "byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256})


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    return window_dedup.remove_repeats(_documents(spark, data_dir)).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.col("digest").alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under models trained on four fifths of them."""
    return ppm.score_documents(_documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string")) % 5 != 1)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat strings of earlier ones, and a digest of the rest."""
    return string_dedup.remove_repeats(_documents(spark, data_dir)).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.col("digest").alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and which one stands for it."""
    return near_dedup.near_duplicates(_documents(spark, data_dir))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and of an edited form of it."""
    return order_minhash.compare_with_edits(_documents(spark, data_dir))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources by changing weights takes, and when."""
    return curriculum.mix_sources(_documents(spark, data_dir))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in each document."""
    return token_alignment.align_documents(_documents(spark, data_dir), _tokenizer_file(spark, "byte_bpe_50k.tiktoken"),
                                           _tokenizer_file(spark, "piece_bpe_32k.model"))
