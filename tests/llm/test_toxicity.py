"""The toxicity network on made-up texts: gradients, held-out accuracy, odd rows."""

import random

import numpy as np

from paddock.llm.toxicity import WINDOW, Network, fitted, toxicity, without_toxic
from tests.llm.rows import ODD, prose


def test_gradients_equal_small_differences():
    rng = np.random.default_rng(0)
    network = Network()
    network.values = {k: v.astype(np.float64) for k, v in network.values.items()}
    x, real = rng.standard_normal((WINDOW, 3, 48)), np.arange(WINDOW)[:, None] < [WINDOW, 7, 1]
    keep: list = []
    network.forward(x, real, keep)
    by_x, found = network.gradients(keep, real, np.ones(3))
    for values, slopes in [(x, by_x), *((network.values[k], found[k]) for k in ("again", "look", "out", "bias"))]:
        for at in rng.integers(0, values.size, 12):
            place, step = np.unravel_index(at, values.shape), 1e-2
            values[place] += step
            high = network.forward(x, real).sum()
            values[place] -= 2 * step
            low = network.forward(x, real).sum()
            values[place] += step
            assert abs((high - low) / (2 * step) - slopes[place]) < 1e-3


def test_held_out_texts_are_told_apart(spark):
    """The insults are made up for the test."""
    rng, insults = random.Random(2), ["glorfhead", "snivvling", "mugwhump", "dratface"]
    rows = []
    for i in range(1500):
        toxic, words = i % 5 == 0, prose(rng, rng.randrange(5, 200), 400).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(10_000 + i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 1000] + [(None, 1), (5_000, None)], "doc_id long, toxic int")
    network = fitted(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity(network)("text").alias("score")).collect()}
    assert np.mean([(scores[i] >= 0.5) == y for i, _, y in rows[1000:]]) >= 0.97
    assert all(0 <= scores[10_000 + i] < 0.5 for i in range(len(ODD)))
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert without_toxic(docs, labels).count() == 2
