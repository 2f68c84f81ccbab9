"""From raw documents to token ids: the cleaning steps of a training corpus.

Each stage takes (spark, docs, data_dir), works on all documents that the one
before it kept, and returns them with the same columns; the last returns token
ids.  `run` applies them to the documents table and writes every stage as Parquet
to the cluster's shared folder, so that a stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.bpe import encode_documents, read_ranks
from martlet.llm.decontamination import without_leaks
from martlet.llm.jaccard import without_near_duplicates
from martlet.llm.jobs import RANK_FILE
from martlet.llm.langid import identify, learn_languages
from martlet.llm.lines import dedup_lines
from martlet.llm.scratch import Scratch


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that their labels name; texts without
    letters or like none of these languages go."""
    return identify(docs, learn_languages(docs)).filter(~F.col("rejected")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds, and without those
    documents of which nothing is left."""
    left = dedup_lines(docs).filter((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that give away no item of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, ids."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encode_documents(docs, ranks).select("doc_id", "ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the cleaned corpus."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.table(stage(spark, docs, data_dir), f"stage-{i}")
        if i:
            scratch.drop(f"stage-{i - 1}")
    return docs
