"""Scores against the same counts taken one text at a time."""

import math
import random
from collections import Counter

import pytest

from paddock.llm import ngram_scores
from paddock.llm.ngram_scores import score_documents
from tests.llm.rows import ODD, documents, prose


@pytest.mark.parametrize("vocabulary", [1 << 20, 20, 0])
def test_scores_equal_plain_counts(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(ngram_scores, "VOCABULARY", vocabulary)
    rng = random.Random(12)
    texts = [*ODD, *(prose(rng, rng.randrange(1, 80), 60) for _ in range(400)), *["the same few words"] * 50]
    split = ["".join(c.lower() if c.isascii() else c for c in t or "").encode().split() for t in texts]
    single, pairs = Counter(), Counter()
    for words in split:
        if words:
            single.update([None, *words])
            pairs.update(zip([None, *words], words))
    total = sum(single.values())

    def score(before, word):
        n = pairs[before, word]
        if n > 1:
            return math.log((n - 1) / max(single[before] - 1, 0.5))
        return math.log(0.4 * max(single[word] - 1, 0.5) / total)

    got = {r.doc_id: (r.n_words, r.score) for r in score_documents(documents(spark, texts)).collect()}
    for i, words in enumerate(split):
        n, mean = got[(i * 7919) % 100_003]
        assert n == len(words)
        assert mean == (pytest.approx(sum(map(score, [None, *words], words)) / n, abs=0.01) if words else None)


def test_no_rows(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
