"""Links between embeddings against a comparison of all pairs."""

import numpy as np
import pytest

from paddock.llm import near_vectors
from paddock.llm.near_vectors import COSINE, near_vector_groups
from tests.llm.rows import components


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((150, 32))
    rows = [b + rng.standard_normal(32) * s for b in base for s in (0, 0.05, 0.1, 0.15, 0.2)]
    rows += [base[0] * k for k in (1, 1, 2, 1e30)] + [base[1] + rng.standard_normal(32) * 0.05 for _ in range(1300)]
    vectors = [r.tolist() for r in rows]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf"), *[1.0] * 31], [None, *[1.0] * 31], [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, label string")
    units = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= COSINE
    np.fill_diagonal(near, False)
    groups = components(len(rows), zip(*map(np.ndarray.tolist, np.nonzero(np.triu(near)))))
    want_links = int(near.sum())
    got = {r.vec_id: r for r in near_vector_groups(df).collect()}
    assert len(got) == len(vectors) + len(odd)
    assert all(got[i].n_links == near[i].sum() for i in range(len(rows)))  # no pair twice, none below the cosine
    assert sum(r.n_links for r in got.values()) == want_links
    assert all(got[i].component_id == groups[i] for i in range(len(rows)))
    for i in range(len(rows), len(got)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


@pytest.mark.parametrize(("vectors", "codes", "blocks"), [(10_000, 8192, 1), (1_000_000, 8192, 2), (150_000, 64, 3)])
def test_close_vectors_meet_in_tables_of_any_size(monkeypatch, vectors, codes, blocks):
    monkeypatch.setattr(near_vectors, "CODES", codes)
    filters = near_vectors.CapFilters(64, vectors)
    assert len(filters.cuts) == blocks
    rng = np.random.default_rng(2)
    one, across = np.linalg.qr(rng.standard_normal((500, 64, 2)))[0].transpose(2, 0, 1)
    other = COSINE * one + (1 - COSINE**2) ** 0.5 * across
    passed = [set(zip(*map(np.ndarray.tolist, filters.passed(units)))) for units in (one, other)]
    assert len({row for row, _ in passed[0] & passed[1]}) >= 0.97 * len(one)


def test_pairs_that_share_no_filter_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "MEET", 0.3)
    monkeypatch.setattr(near_vectors, "CELL", 100)
    monkeypatch.setattr(near_vectors, "LAST_PART", 32 * 250)
    one, other = near_vectors.trial_pairs(np.random.default_rng(3), 400, 32)
    other += (one - other) * 0.01  # just above the cosine
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([one, other]))]
    got = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(i, 1, i % 400) for i in range(800)]


def test_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_vector_groups(df).count() == 0
