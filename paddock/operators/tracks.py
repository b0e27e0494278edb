"""Where on the track cars are fast: car samples joined to position samples as of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import finite, is_race_session

CAR_SESSION = ["Season", "EventName", "SessionType", "Driver"]

#: Width of the time buckets that samples are ordered in, in microseconds.
BUCKET_US = 10_000_000


def positions_with_speed(positions: DataFrame, telemetry: DataFrame, within_us: int = 1_000_000, bucket_us: int = BUCKET_US) -> DataFrame:
    """Distinct position samples with the speed of their car at that time.

    The speed is that of the car's latest sample at or before the position, at most
    ``within_us`` earlier; at equal times the greatest counts.  Positions without such a
    sample, a clock value or finite X and Y are left out.

    Both streams are ordered in time buckets, so that one car's session is spread over many
    tasks.  A car sample enters each bucket in which it can still be the latest in time.
    """
    first, last = (F.floor((F.col("SessionTime") + d) / bucket_us) for d in (0, within_us))
    cars = telemetry.where(finite("Speed").isNotNull() & F.col("SessionTime").isNotNull()).select(
        *CAR_SESSION, "SessionTime", F.explode(F.sequence(first, last)).alias("bucket"), F.col("Speed")
    )
    own = [c for c in positions.columns if c not in CAR_SESSION + ["SessionTime"]]
    located = positions.where(F.col("SessionTime").isNotNull() & finite("X").isNotNull() & finite("Y").isNotNull()).select(
        *CAR_SESSION, "SessionTime", first.alias("bucket"), F.struct(*own).alias("position")
    )
    # Of rows at one time, car samples come first, the fastest last; then positions, equal ones together.
    order = Window.partitionBy(*CAR_SESSION, "bucket").orderBy("SessionTime", F.col("position").asc_nulls_first(), "Speed")
    sample = F.when(F.isnull("position"), F.struct("SessionTime", "Speed"))
    seen = located.unionByName(cars, allowMissingColumns=True).select(
        *CAR_SESSION, "SessionTime", "position",
        F.last(sample, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("sample"),
        F.lag(F.struct("SessionTime", "position")).over(order).eqNullSafe(F.struct("SessionTime", "position")).alias("repeated"),
    )
    met = F.col("position").isNotNull() & ~F.col("repeated") & (F.col("SessionTime") - F.col("sample.SessionTime") <= within_us)
    return seen.where(met).select(*CAR_SESSION, "SessionTime", "position.*", "sample.Speed")


def track_speed_map(positions: DataFrame, telemetry: DataFrame, cell: int = 100) -> DataFrame:
    """Mean speed of the cars on each square of the track in every race.

    A square is ``cell`` coordinate units wide (100 are 10 m).  ``samples`` counts the
    positions that ``positions_with_speed`` finds there.  Samples are summed up by car
    first, so that a square where very many stand is never one task's work.
    """
    placed = positions_with_speed(positions.where(is_race_session()), telemetry.where(is_race_session())).select(
        "Season", "EventName", *[F.floor(F.col(c) / cell).alias(f"cell_{c.lower()}") for c in "XY"], "Driver", "Speed"
    )
    square = ["Season", "EventName", "cell_x", "cell_y"]
    by_car = placed.groupBy(*square, "Driver").agg(F.count("*").alias("n"), F.sum("Speed").alias("total"))
    return by_car.groupBy(*square).agg(
        F.sum("n").alias("samples"), F.count("*").alias("cars"), (F.sum("total") / F.sum("n")).alias("mean_speed")
    )


# Reference SQL (DuckDB, tables registered as views under their landed names).
TRACK_SPEED_MAP_SQL = """
WITH p AS (SELECT DISTINCT * FROM car_positions
           WHERE SessionType = 'R' AND SessionTime IS NOT NULL AND isfinite(X) AND isfinite(Y)),
t AS (SELECT Season, EventName, Driver, SessionTime, max(Speed) AS Speed FROM car_telemetry
      WHERE SessionType = 'R' AND SessionTime IS NOT NULL AND isfinite(Speed) GROUP BY ALL),
m AS (SELECT p.Season, p.EventName, p.Driver, p.X, p.Y, t.Speed
      FROM p ASOF JOIN t ON p.Season = t.Season AND p.EventName = t.EventName AND p.Driver = t.Driver
           AND p.SessionTime >= t.SessionTime
      WHERE p.SessionTime - t.SessionTime <= 1000000)
SELECT Season, EventName, CAST(floor(X / 100) AS BIGINT) AS cell_x, CAST(floor(Y / 100) AS BIGINT) AS cell_y,
       count(*) AS samples, count(DISTINCT Driver) AS cars, avg(Speed) AS mean_speed
FROM m GROUP BY ALL
"""
