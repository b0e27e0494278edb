"""The corpus operators applied to whole landed tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    benchmark_leaks,
    licenses,
    mixing,
    near_duplicates,
    near_vectors,
    ngram_scores,
    phrases,
    repeats,
    secrets,
    token_files,
    toxicity,
)
from paddock.llm.frames import table
from paddock.session import new_run_folder

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded into token files, and what each document holds there."""
    out = new_run_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    token_files.write_token_files(table(spark, folder, "documents"), out, tokenizer, END_ID)
    return token_files.read_token_files(spark, out)


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    return mixing.with_copies(table(spark, folder, "documents"), keep=["doc_id"]).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def run_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans as text."""
    found = secrets.find_secrets(table(spark, folder, "documents"))

    def listed(spans: str) -> F.Column:
        return F.array_join(F.transform(F.expr(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(listed("filter(spans, s -> s.kind != 'random')"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in each document."""
    return benchmark_leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly parallel embeddings that each vector belongs to."""
    return near_vectors.near_vector_groups(table(spark, folder, "embeddings"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a network fitted to labelled ones."""
    docs = table(spark, folder, "documents")
    network = toxicity.fitted(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", toxicity.toxicity(network)("text").alias("score"))
    return scored.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def run_ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual the word sequences of each document are in the whole corpus."""
    return ngram_scores.score_documents(table(spark, folder, "documents"))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that earlier documents hold."""
    return repeats.without_repeats(table(spark, folder, "documents")).drop("kept")


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return phrases.collocations(table(spark, folder, "documents"))
