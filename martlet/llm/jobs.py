"""Runnable corpus jobs of (spark, data_dir).

`data_dir` holds `documents.parquet` (doc_id, text, lang, source, n_chars) and,
where a job names them, `labels`, `benchmark`, `embeddings` and `conversations`.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.bpe import encode_documents, read_ranks
from martlet.llm.decontamination import find_leaks
from martlet.llm.jaccard import near_duplicates
from martlet.llm.langid import held_out, identify, learn_languages
from martlet.llm.lines import dedup_lines
from martlet.llm.phrases import collocations
from martlet.llm.pii import pseudonymise
from martlet.llm.quality import score_quality
from martlet.llm.sharding import assign_shards
from martlet.llm.substrings import dedup_substrings
from martlet.llm.vectors import near_duplicate_vectors

SHARDS = 24
#: Token table in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Score from which a text counts as good.
GOOD = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Stable shard of every document, to spread a corpus over training workers."""
    return assign_shards(_table(spark, data_dir, "documents"), shards)


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already holds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs)


def pseudonymise_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced by linkable pseudonyms.

    Pass a secret key of your own to link values between runs, or to turn pseudonyms
    back.  Without one, each call draws a new key and forgets it: values are linked
    across the documents of its result only, and nobody can reverse them.
    """
    return pseudonymise(_table(spark, data_dir, "documents"), secrets.token_bytes(32) if key is None else key)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by models of the labelled ones that are not held out."""
    docs = _table(spark, data_dir, "documents")
    models = learn_languages(docs.filter(~held_out()))
    return identify(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits", "rejected"
    )


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to, to
    compare runs and tokenizer versions without storing the ids."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encode_documents(_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that give away benchmark items, with how much of each."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).drop("version")


def group_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate embeddings that each vector belongs to."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return score_quality(docs, labels.filter(~held_out())).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def dedup_document_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document and how many of them repeat an earlier passage of 20
    words or more, with a checksum of the words that stay."""
    docs = dedup_substrings(_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \t-\r]+", " "))
    kept = F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1)
    return docs.select(
        "doc_id",
        (kept + F.col("words_removed")).cast("long").alias("n_words"),
        F.col("words_removed").alias("n_removed"),
        F.sha2(words, 256).alias("kept_sha256"),
    )


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language, to extend vocabularies and to spot boilerplate."""
    return collocations(_table(spark, data_dir, "documents"))
