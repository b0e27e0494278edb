"""Driver ratings: one scale for all drivers of all seasons, from who finished ahead of whom.

A race is a set of duels, one for each two of its drivers.  A driver of strength s beats
one of strength t with probability s / (s + t), and every driver also has one win and one
loss against an imagined driver of strength 1, which ties careers together that never met.
The most likely strengths are those under which each driver's expected wins equal the real ones.

The duels stay in Spark, summed up by pair of drivers.  What the calling process holds is
the model, as with any linear model: a few numbers for each driver who ever raced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import finite, is_race_session
from paddock.operators.drivers import composed

Terms = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def finishes(results: DataFrame) -> DataFrame:
    """(Season, EventName, FullName, Position): each driver's best finite position in each race.

    Names count in Unicode composed form; case and white space matter.  Rows without a name
    or position drop out.
    """
    race = ["Season", "EventName", "FullName"]
    best = F.min("Position").alias("Position")
    placed = results.where(is_race_session() & F.col("FullName").isNotNull()).withColumn("Position", finite("Position"))
    landed = placed.where(F.col("Position").isNotNull()).groupBy(*race).agg(best)  # repeats go before names are composed
    return landed.withColumn("FullName", composed("FullName")).groupBy(*race).agg(best)


def duels(finished: DataFrame) -> DataFrame:
    """(FullName, opponent, duels, wins) for each two drivers who met, in both directions.

    Equal positions are no duel.  A race gives as many rows as its field has pairs; over
    races they are summed up before they are shuffled.
    """
    other = finished.select("Season", "EventName", F.col("FullName").alias("opponent"), F.col("Position").alias("place"))
    met = finished.join(other, ["Season", "EventName"]).where(F.col("Position") != F.col("place"))
    return met.groupBy("FullName", "opponent").agg(
        F.count("*").alias("duels"), F.count_if(F.col("Position") < F.col("place")).alias("wins")
    )


def chance(x: np.ndarray) -> np.ndarray:
    """s / (s + t) for x = log(s / t), without overflow."""
    return 0.5 * (1 + np.tanh(x / 2))


class Duels:
    """Sums over the duels of ``pairs`` (driver, opponent, duels), drivers numbered from 0 by first season."""

    def __init__(self, pairs: DataFrame, drivers: int, groups: int = 256):
        self.pairs, self.drivers, self.groups = pairs, drivers, min(drivers, groups)
        self.group = np.arange(drivers) * self.groups // max(drivers, 1)

    def total(self, terms: Terms, size: int) -> np.ndarray:
        """A vector of ``size`` sums; ``terms`` gives the places and values that some pairs add."""

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places, values = terms(*(batch.column(c).to_numpy() for c in ("driver", "opponent", "duels")))
                used, at = np.unique(places, return_inverse=True)
                yield pa.RecordBatch.from_pydict({"place": used.astype(np.int64), "value": np.bincount(at, values, len(used))})

        found = self.pairs.mapInArrow(sums, "place long, value double").toArrow()
        return np.bincount(found.column("place").to_numpy(), found.column("value").to_numpy(), size)

    def slopes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each driver's expected wins at log strengths ``x``, their slope, and the slopes summed by two groups."""
        n, k, group = self.drivers, self.groups, self.group

        def terms(i: np.ndarray, j: np.ndarray, duels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            p = chance(x[i] - x[j])
            slope = duels * p * chance(x[j] - x[i])
            return np.concatenate([i, n + i, 2 * n + group[i] * k + group[j]]), np.concatenate([duels * p, slope, slope])

        expected, slope, between = np.split(self.total(terms, 2 * n + k * k), [n, 2 * n])
        return expected, slope, between.reshape(k, k)

    def product(self, x: np.ndarray, v: np.ndarray) -> np.ndarray:
        """How each driver's expected wins change when all log strengths move from ``x`` along ``v``."""
        return self.total(
            lambda i, j, duels: (i, duels * chance(x[i] - x[j]) * chance(x[j] - x[i]) * (v[i] - v[j])), self.drivers
        )


def fit(duels: Duels, wins: np.ndarray, precision: float = 1e-6) -> np.ndarray:
    """Log strengths under which every driver's expected wins equal the real ones.

    Newton's method; each step is solved by conjugate gradients, so that a pass over the
    duels gives a few numbers for each driver.  The equations summed up by groups of drivers of
    one time are solved directly and guide them: few passes are needed however many drivers there are.

    Steps are shortened to log(1 + r) / r of their length, where r bounds how far they move
    two drivers apart: with that, likelihood never falls.  The error of a full step goes
    with the square of r, so the last r is ``precision`` or less.
    """
    x, group = np.zeros(len(wins)), duels.group
    members = np.bincount(group)
    while len(x):
        expected, slope, between = duels.slopes(x)
        own = 2 * chance(x) * chance(-x)
        coarse = np.diag(np.bincount(group, slope + own)) - between

        def guided(residual: np.ndarray) -> np.ndarray:
            by_group = np.bincount(group, residual)
            apart = (residual - (by_group / members)[group]) / (slope + own)
            return np.linalg.solve(coarse, by_group)[group] + apart - (np.bincount(group, apart) / members)[group]

        residual = wins + 1 - expected - 2 * chance(x)
        step, direction = np.zeros_like(x), guided(residual)
        size = first = residual @ direction
        # Rough steps do while the strengths are far off.
        while size > max(first * min(1e-2, first / len(x)) ** 2, 1e-24 * len(x)):
            product = duels.product(x, direction) + own * direction
            length = size / (direction @ product)
            step += length * direction
            residual = residual - length * product
            towards = guided(residual)
            last, size = size, residual @ towards
            direction = towards + size / last * direction
        r = 2 * np.abs(step).max()
        if r < precision:
            return x + step
        x = x + step * np.log1p(r) / r
    return x


def driver_ratings(results: DataFrame) -> DataFrame:
    """(FullName, duels, wins, strength) of every driver placed in a race.

    Without duels, strength is 1.
    """
    spark = results.sparkSession
    finished = finishes(results)
    met = duels(finished).persist()
    pairs = None
    try:
        totals = met.groupBy("FullName").agg(F.sum("duels").alias("duels"), F.sum("wins").alias("wins"))
        since = finished.groupBy("FullName").agg(F.min("Season").alias("since"))
        drivers = since.join(totals, "FullName", "left").fillna(0, ["duels", "wins"]).toPandas()
        drivers = drivers.sort_values(["since", "FullName"], ignore_index=True).drop(columns="since")
        ids = spark.createDataFrame(drivers[["FullName"]].assign(driver=drivers.index), "FullName string, driver long")
        pairs = (
            met.join(ids, "FullName")
            .join(ids.toDF("opponent", "other"), "opponent")
            .select("driver", F.col("other").alias("opponent"), "duels")
            .persist()
        )
        x = fit(Duels(pairs, len(drivers)), drivers["wins"].to_numpy(dtype=float))
    finally:
        for kept in (pairs, met):
            if kept is not None:
                kept.unpersist()
    return spark.createDataFrame(drivers.assign(strength=np.exp(x)), "FullName string, duels long, wins long, strength double")
