"""Driver ratings: the equation they solve, checked driver by driver on invented races."""

import random
from collections import Counter

import numpy as np
from pytest import approx

from paddock import schemas
from paddock.operators.ratings import Duels, driver_ratings, fit
from tests import fixtures as fx


def placed(season, event, name, position, session="R"):
    return {"Season": season, "EventName": event, "SessionType": session, "FullName": name, "Position": position}


def ratings(spark, rows):
    return {r.FullName: (r.duels, r.wins, r.strength) for r in driver_ratings(fx.frame(spark, schemas.SESSION_RESULTS, rows)).collect()}


def test_strengths_solve_the_equation_of_every_driver(spark):
    rng = random.Random(4)
    rows, met, wins = [], Counter(), Counter()
    for season in range(2000, 2006):  # fields overlap only between neighbouring seasons
        for event in "ABCD":
            field = rng.sample(range(4 * (season - 2000), 4 * (season - 2000) + 10), 7)
            places = sorted(range(7), key=lambda i: field[i] + rng.gauss(0, 4))
            places[1] = places[0]  # a tie is no duel
            rows += [placed(season, event, f"Driver {d}", float(p)) for d, p in zip(field, places)]
            for d, p in zip(field, places):
                for e, q in zip(field, places):
                    met[d, e] += p != q
                    wins[d] += p < q
    found = ratings(spark, rows)
    for name, (duels, won, s) in found.items():
        d = int(name.split()[1])
        against = {e: n for (a, e), n in met.items() if a == d and n}
        assert (duels, won) == (sum(against.values()), wins[d])
        expected = sum(n * s / (s + found[f"Driver {e}"][2]) for e, n in against.items())
        assert expected + 2 * s / (s + 1) == approx(won + 1, abs=1e-9)


def test_odd_rows(spark):
    rows = [
        placed(2021, "A", "José", 1.0), placed(2021, "A", "José", 3.0), placed(2021, "A", "José", 1.0),  # one name, two spellings
        placed(2021, "A", "Bo", 2.0), placed(2021, "A", None, 1.0), placed(2021, "A", "Cy", None),
        placed(2021, "A", "Di", float("nan")), placed(2021, "A", "Ed", float("inf")), placed(2021, "A", "Flo", 1.0, "Q"),
        placed(2022, "A", "bo", 5.0),
    ]
    found = ratings(spark, rows)
    # One duel between two drivers: s = 1 / t, and 2 = s / (s + 1 / s) + 2 s / (s + 1).
    s = found["José"][2]
    assert s * s / (s * s + 1) + 2 * s / (s + 1) == approx(2)
    assert found == {"José": (1, 1, s), "Bo": (1, 0, approx(1 / s)), "bo": (0, 0, 1.0)}
    assert ratings(spark, []) == {}


class HeldDuels(Duels):
    """Duels of a square table, summed up without Spark."""

    def __init__(self, met, groups):
        super().__init__(None, len(met), groups)
        self.rows = (*np.nonzero(met), met[np.nonzero(met)])
        self.passes = 0

    def total(self, terms, size):
        self.passes += 1
        return np.bincount(*terms(*self.rows), size)


def test_a_driver_who_always_wins_has_a_finite_strength():
    wins = np.array([[0, 10_000], [0, 0]])
    x = fit(HeldDuels(wins + wins.T, 256), wins.sum(axis=1))
    assert x[0] == approx(-x[1]) and 10_000 / (1 + np.exp(-2 * x[0])) + 2 / (1 + np.exp(-x[0])) == approx(10_001)


def test_more_drivers_than_groups_take_few_passes():
    rng = np.random.default_rng(1)
    wins = np.zeros((600, 600))
    for season in range(60):
        for _ in range(15):
            field = rng.permutation(rng.choice(np.arange(9 * season, 9 * season + 60), 20, replace=False))
            for place, driver in enumerate(field):
                wins[driver, field[place + 1 :]] += 1
    held = HeldDuels(wins + wins.T, 100)
    s = np.exp(fit(held, wins.sum(axis=1)))
    expected = ((wins + wins.T) * s[:, None] / (s[:, None] + s)).sum(axis=1) + 2 * s / (s + 1)
    assert np.abs(expected - wins.sum(axis=1) - 1).max() < 1e-8
    assert held.passes < 100
