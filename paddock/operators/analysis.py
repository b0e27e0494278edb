"""Reports over the landed session feeds.

All of them are single aggregates or top-k windows over groups whose size is
bounded by the session (drivers, laps) or are split by partial aggregation
(counts, sums, sketches), so a hot car or event never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import is_moving, is_race_session, moving_filter

SESSION = ["Season", "EventName", "SessionType"]
CAR_SESSION = SESSION + ["Driver"]

# Relative accuracy of the quantile sketches: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10_000


def _no_nan(c: str):
    return F.when(~F.isnan(F.col(c)), F.col(c))


def top_results(results: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` results of each session by Position (null and NaN last),
    then car number as text; repeated rows take separate places."""
    order = Window.partitionBy(*SESSION).orderBy(
        _no_nan("Position").asc_nulls_last(), F.col("DriverNumber").asc_nulls_last()
    )
    return (
        results.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select(*SESSION, "rank", "DriverNumber", "FullName", "TeamName", "Position")
    )


def accurate_race_laps(laps: DataFrame) -> DataFrame:
    return laps.where(
        is_race_session() & (F.col("IsAccurate") == F.lit(True)) & F.col("LapTime").isNotNull()
    )


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Each driver's fastest accurate race lap; ties go to the lower lap number, unknown ones last."""
    best = (
        accurate_race_laps(laps)
        .groupBy("Season", "EventName", "DriverNumber")
        .agg(F.min(F.struct("LapTime", F.isnull("LapNumber"), "LapNumber", "Driver", "Compound")).alias("_best"))
    )
    return best.select(
        "Season",
        "EventName",
        "DriverNumber",
        "_best.Driver",
        "_best.LapNumber",
        "_best.LapTime",
        "_best.Compound",
    )


def lap_time_quantiles(laps: DataFrame) -> DataFrame:
    """Exact lap count and sketch-based median / 90th percentile of accurate race laps."""
    q = (
        accurate_race_laps(laps)
        .groupBy("Season", "EventName")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.percentile_approx("LapTime", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
        )
    )
    return q.select("Season", "EventName", "laps", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def speed_quantiles(telemetry: DataFrame) -> DataFrame:
    """Exact count and sketch-based median / 99th percentile of moving speed per car
    and session; the sketch merges partially, so a hot car is split across tasks."""
    q = (
        telemetry.where(moving_filter())
        .groupBy(*CAR_SESSION)
        .agg(
            F.count(F.lit(1)).alias("moving"),
            F.percentile_approx("Speed", [0.5, 0.99], QUANTILE_ACCURACY).alias("_q"),
        )
    )
    return q.select(*CAR_SESSION, "moving", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def pit_stops_per_driver(laps: DataFrame) -> DataFrame:
    """Distinct laps with a pit entry per driver and race; repeated rows add nothing."""
    return (
        laps.where(is_race_session())
        .groupBy("Season", "EventName", "DriverNumber")
        .agg(
            F.countDistinct(F.when(F.col("PitInTime").isNotNull(), F.col("LapNumber"))).alias(
                "pit_stops"
            )
        )
    )


def season_points(results: DataFrame) -> DataFrame:
    """Championship points and races per car number and season (exact repeats once)."""
    race = results.where(is_race_session()).dropDuplicates()
    return race.groupBy("Season", "DriverNumber").agg(
        F.coalesce(F.sum(_no_nan("Points")), F.lit(0.0)).alias("points"),
        F.countDistinct("EventName").alias("races"),
    )


def driver_identity_map(results: DataFrame) -> DataFrame:
    """Car number -> driver code, name and team per session, names exactly as landed."""
    return results.select(
        *SESSION, "DriverNumber", "Abbreviation", "FullName", "TeamName"
    ).distinct()


def race_incident_counts(control: DataFrame) -> DataFrame:
    """Messages, safety-car deployments and red flags per race (exact repeats once)."""
    race = control.where(is_race_session()).dropDuplicates()
    return race.groupBy("Season", "EventName").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(
            (F.col("Category") == F.lit("SafetyCar")) & (F.col("Status") == F.lit("DEPLOYED"))
        ).alias("safety_cars"),
        F.count_if(F.col("Flag") == F.lit("RED")).alias("red_flags"),
    )


def driver_session_telemetry(telemetry: DataFrame) -> DataFrame:
    """Samples landed, samples moving, top speed and mean moving speed per car and session."""
    moving = is_moving()
    return telemetry.groupBy(*CAR_SESSION).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(moving).alias("moving"),
        F.max(_no_nan("Speed")).alias("max_speed"),
        F.avg(F.when(moving, F.col("Speed"))).alias("mean_moving_speed"),
    )



def stint_summary(laps: DataFrame) -> DataFrame:
    """Per driver, race and stint: laps run, first and last lap, the tyre
    compound of the stint's first lap, and the mean accurate lap time.

    Exact repeated lap rows count once.  The compound comes from a
    ``min(struct)`` over (LapNumber, Compound), so the aggregate stays partial.
    """
    race = laps.where(is_race_session()).dropDuplicates()
    accurate = (F.col("IsAccurate") == F.lit(True)) & F.col("LapTime").isNotNull()
    out = race.groupBy("Season", "EventName", "DriverNumber", "Stint").agg(
        F.countDistinct("LapNumber").alias("laps"),
        F.min("LapNumber").alias("first_lap"),
        F.max("LapNumber").alias("last_lap"),
        F.min(F.when(F.col("LapNumber").isNotNull(), F.struct("LapNumber", "Compound"))).alias("_first"),
        F.avg(F.when(accurate, F.col("LapTime"))).alias("mean_lap_time"),
    )
    return out.select(
        "Season",
        "EventName",
        "DriverNumber",
        "Stint",
        "laps",
        "first_lap",
        "last_lap",
        F.col("_first.Compound").alias("compound"),
        "mean_lap_time",
    )


def position_changes(results: DataFrame) -> DataFrame:
    """Grid versus finishing position per car in every race (exact repeats once).

    places_gained is grid minus finish when both are finite numbers and the
    car started from the grid (GridPosition > 0); a pit-lane start or a
    missing position gives null.
    """
    race = results.where(is_race_session()).dropDuplicates()
    grid, finish = _no_nan("GridPosition"), _no_nan("Position")
    return race.select(
        "Season",
        "EventName",
        "DriverNumber",
        F.col("GridPosition").alias("grid"),
        F.col("Position").alias("finish"),
        F.when((grid > 0) & finish.isNotNull(), grid - finish).alias("places_gained"),
        F.col("Status").alias("status"),
    )

# Reference SQL (DuckDB, tables registered as views under their landed names).
TOP_RESULTS_SQL = """
SELECT Season, EventName, SessionType, CAST(rank AS INTEGER) AS rank, DriverNumber, FullName,
       TeamName, Position
FROM (SELECT *, row_number() OVER (
          PARTITION BY Season, EventName, SessionType
          ORDER BY CASE WHEN isnan(Position) THEN NULL ELSE Position END ASC NULLS LAST,
                   DriverNumber ASC NULLS LAST) AS rank
      FROM session_results)
WHERE rank <= 3
"""

FASTEST_LAPS_SQL = """
SELECT Season, EventName, DriverNumber, Driver, LapNumber, LapTime, Compound
FROM (SELECT *, row_number() OVER (PARTITION BY Season, EventName, DriverNumber
                                    ORDER BY LapTime, LapNumber) AS rn
      FROM session_laps WHERE SessionType = 'R' AND IsAccurate AND LapTime IS NOT NULL)
WHERE rn = 1
"""

LAP_TIME_QUANTILES_SQL = """
WITH l AS (SELECT Season, EventName, LapTime,
                  row_number() OVER (PARTITION BY Season, EventName ORDER BY LapTime) AS r,
                  count(*) OVER (PARTITION BY Season, EventName) AS n
           FROM session_laps WHERE SessionType = 'R' AND IsAccurate AND LapTime IS NOT NULL)
SELECT Season, EventName, any_value(n) AS laps,
       max(CASE WHEN r = ceil(0.5 * n) THEN LapTime END) AS p50,
       max(CASE WHEN r = ceil(0.9 * n) THEN LapTime END) AS p90
FROM l GROUP BY Season, EventName
"""

SPEED_QUANTILES_SQL = """
WITH m AS (SELECT Season, EventName, SessionType, Driver, Speed,
                  row_number() OVER (PARTITION BY Season, EventName, SessionType, Driver
                                     ORDER BY Speed) AS r,
                  count(*) OVER (PARTITION BY Season, EventName, SessionType, Driver) AS n
           FROM car_telemetry WHERE nGear > 0 AND Speed > 0 AND (isfinite(Speed) OR isinf(Speed)))
SELECT Season, EventName, SessionType, Driver, any_value(n) AS moving,
       max(CASE WHEN r = ceil(0.5 * n) THEN Speed END) AS p50,
       max(CASE WHEN r = ceil(0.99 * n) THEN Speed END) AS p99
FROM m GROUP BY Season, EventName, SessionType, Driver
"""

PIT_STOPS_PER_DRIVER_SQL = """
SELECT Season, EventName, DriverNumber,
       count(DISTINCT CASE WHEN PitInTime IS NOT NULL THEN LapNumber END) AS pit_stops
FROM session_laps WHERE SessionType = 'R' GROUP BY Season, EventName, DriverNumber
"""

SEASON_POINTS_SQL = """
SELECT Season, DriverNumber,
       coalesce(sum(CASE WHEN (isfinite(Points) OR isinf(Points)) THEN Points END), 0.0) AS points,
       count(DISTINCT EventName) AS races
FROM (SELECT DISTINCT * FROM session_results WHERE SessionType = 'R')
GROUP BY Season, DriverNumber
"""

DRIVER_IDENTITY_MAP_SQL = """
SELECT DISTINCT Season, EventName, SessionType, DriverNumber, Abbreviation, FullName, TeamName
FROM session_results
"""

RACE_INCIDENT_COUNTS_SQL = """
SELECT Season, EventName, count(*) AS messages,
       count(*) FILTER (WHERE Category = 'SafetyCar' AND Status = 'DEPLOYED') AS safety_cars,
       count(*) FILTER (WHERE Flag = 'RED') AS red_flags
FROM (SELECT DISTINCT * FROM race_control WHERE SessionType = 'R')
GROUP BY Season, EventName
"""

DRIVER_SESSION_TELEMETRY_SQL = """
SELECT Season, EventName, SessionType, Driver, count(*) AS samples,
       count(*) FILTER (WHERE nGear > 0 AND Speed > 0 AND (isfinite(Speed) OR isinf(Speed))) AS moving,
       max(CASE WHEN (isfinite(Speed) OR isinf(Speed)) THEN Speed END) AS max_speed,
       avg(CASE WHEN nGear > 0 AND Speed > 0 AND (isfinite(Speed) OR isinf(Speed)) THEN Speed END)
           AS mean_moving_speed
FROM car_telemetry GROUP BY Season, EventName, SessionType, Driver
"""

STINT_SUMMARY_SQL = """
SELECT Season, EventName, DriverNumber, Stint, count(DISTINCT LapNumber) AS laps,
       min(LapNumber) AS first_lap, max(LapNumber) AS last_lap,
       arg_min(Compound, LapNumber) FILTER (WHERE LapNumber IS NOT NULL) AS compound,
       avg(CASE WHEN IsAccurate AND LapTime IS NOT NULL THEN LapTime END) AS mean_lap_time
FROM (SELECT DISTINCT * FROM session_laps WHERE SessionType = 'R')
GROUP BY Season, EventName, DriverNumber, Stint
"""

POSITION_CHANGES_SQL = """
SELECT Season, EventName, DriverNumber, GridPosition AS grid, Position AS finish,
       CASE WHEN (isfinite(GridPosition) OR isinf(GridPosition)) AND GridPosition > 0
                 AND (isfinite(Position) OR isinf(Position))
            THEN GridPosition - Position END AS places_gained,
       Status AS status
FROM (SELECT DISTINCT * FROM session_results WHERE SessionType = 'R')
"""
