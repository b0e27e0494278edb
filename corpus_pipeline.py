"""Prepare the documents of a landed corpus for training a language model.

Each stage takes (spark, docs, folder) and works on all that the stage before it
kept; ``folder`` holds the landed tables.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import benchmark_leaks, mixing, near_duplicates, queries, token_files, toxicity
from paddock.llm.frames import saved, table
from paddock.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that the toxicity network, fitted to the labelled ones, rejects."""
    return toxicity.without_toxic(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold items of the benchmark."""
    return benchmark_leaks.without_leaks(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and thins out documents until the sources stand in their target proportions."""
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes token files, and returns what each document holds there."""
    out = new_run_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER)
    token_files.write_token_files(docs, out, tokenizer, queries.END_ID)
    return token_files.read_token_files(spark, out)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over ``documents``; the result of each is written and read back."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
