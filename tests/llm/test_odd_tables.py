"""Corpus operators on an empty table, and on one whose extra columns bear names that the operators use themselves."""

import pytest
from pyspark.sql import functions as F

from paddock.llm import benchmark_leaks, licenses, mixing, near_duplicates, ngram_scores, phrases, repeats, secrets
from tests.llm.rows import ODD, documents

ITEM = "which of these made up questions has been planted in a text for this very test"


def leaks(docs):
    return benchmark_leaks.find_leaks(docs, docs.sparkSession.createDataFrame([(1, ITEM)], "item_id long, text string"))


OPERATORS = {
    "secrets": secrets.find_secrets,
    "licenses": licenses.find_licenses,
    "leaks": leaks,
    "near duplicates": near_duplicates.near_duplicate_groups,
    "n-gram scores": ngram_scores.score_documents,
    "repeats": repeats.without_repeats,
    "collocations": phrases.collocations,
    "mixing": lambda docs: mixing.mixed(docs).select("doc_id"),
}
CLASHING = ["size", "copies", "score", "spans", "notices", "kept", "component_id", "start", "end", "count", "n", "word", "key", "doc", "part", "_b"]


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_change_nothing(spark, name):
    docs = documents(spark, [*ODD, *["some words that stand together, and stand together again " * 3] * 4, ITEM])
    more = docs.select("*", *[F.lit("x").alias(c) for c in CLASHING])
    plain, extra = (sorted(map(repr, OPERATORS[name](d).collect())) for d in (docs, more))
    assert plain == extra
