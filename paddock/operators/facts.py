"""Fact projections: the rows the four warehouse fact tables hold for a race.

Each projection keeps race-session rows only, renames the columns the
warehouse stores under another name and tags every row with its event key.
Projections and the moving filter are narrow (no shuffle); the weather summary
is the only aggregate and runs as a partial + final hash aggregate, so a hot
event collapses to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions import finite, is_rain, moving_filter
from paddock.operators.calendar import pending_keys
from paddock.operators.common import Seasons, race_rows
from paddock.operators.sqlkey import key_sql as _k

WEATHER_MEASURES = ["AirTemp", "Humidity", "Pressure", "TrackTemp", "WindSpeed"]

# Landed column -> warehouse column, per fact table.
RESULTS_RENAMES = {"Time": "RaceTime", "Status": "RaceStatus"}
LAPS_RENAMES = {"Time": "RaceTime"}
TELEMETRY_RENAMES = {"Date": "RaceDate", "Time": "CarTime"}


def _project(keyed: DataFrame, target, renames: dict[str, str]) -> DataFrame:
    source_of = {v: k for k, v in renames.items()}
    return keyed.select(*[F.col(source_of.get(c, c)).alias(c) for c in schemas.columns(target)])


def results_facts(keyed_results: DataFrame) -> DataFrame:
    """race_data rows from keyed race-session results."""
    return _project(keyed_results, schemas.RACE_DATA_SCHEMA, RESULTS_RENAMES)


def lap_facts(keyed_laps: DataFrame) -> DataFrame:
    """lap_data rows from keyed race-session laps; inaccurate laps stay."""
    return _project(keyed_laps, schemas.LAP_DATA_SCHEMA, LAPS_RENAMES)


def car_samples(keyed_telemetry: DataFrame) -> DataFrame:
    """All keyed race-session samples, stationary ones too, with the columns of car_data."""
    return _project(keyed_telemetry, schemas.CAR_DATA_SCHEMA, TELEMETRY_RENAMES)


def car_facts(keyed_telemetry: DataFrame) -> DataFrame:
    """car_data rows: keyed race-session samples where the car is in gear and moving."""
    return car_samples(keyed_telemetry.where(moving_filter()))


def weather_summary(weather: DataFrame, by: list[str], with_samples: bool = False) -> DataFrame:
    """Unweighted means of the finite measures and a rain flag per group.

    NaN, infinite and null measures are skipped (a group with none gives
    null); Rainfall is false only when every sample says false, so a null
    sample counts as rain.
    """
    aggs = []
    if with_samples:
        aggs.append(F.count(F.lit(1)).alias("samples"))
    aggs += [F.avg(finite(m)).alias(m) for m in WEATHER_MEASURES]
    aggs.append(F.max(is_rain()).alias("Rainfall"))
    measures = ["AirTemp", "Humidity", "Pressure", "Rainfall", "TrackTemp", "WindSpeed"]
    return weather.groupBy(*by).agg(*aggs).select(
        *by, *(["samples"] if with_samples else []), *measures
    )


def weather_facts(keyed_weather: DataFrame) -> DataFrame:
    """weather_data rows: one summary per event key."""
    summary = weather_summary(keyed_weather, ["EventDWKey"])
    return summary.select(*schemas.columns(schemas.WEATHER_DATA_SCHEMA))


def project_results(results: DataFrame, season: Seasons = None) -> DataFrame:
    return results_facts(race_rows(results, season))


def project_laps(laps: DataFrame, season: Seasons = None) -> DataFrame:
    return lap_facts(race_rows(laps, season))


def project_telemetry(telemetry: DataFrame, season: Seasons = None) -> DataFrame:
    return car_facts(race_rows(telemetry, season))


def race_weather_summary(weather: DataFrame, season: Seasons = None) -> DataFrame:
    return weather_facts(race_rows(weather, season))


def weather_means_all(weather: DataFrame) -> DataFrame:
    """Weather summary of every landed session of every type."""
    return weather_summary(weather, ["Season", "EventName", "SessionType"], with_samples=True)


def moving_samples(telemetry: DataFrame) -> DataFrame:
    """Samples of any session where the car is in gear and moving; columns unchanged."""
    return telemetry.where(moving_filter())


def rows_of_events(feed: DataFrame, keys: DataFrame, season: Seasons = None) -> DataFrame:
    """Race-session rows of a feed whose event key is one of ``keys``.

    ``keys`` holds distinct (Season, EventDWKey); joining on the season as well
    lets dynamic partition pruning skip other seasons of a Season-partitioned
    landing area.  The key list comes from the calendar, whose size does not
    grow with the feeds; the planner broadcasts it by its measured size.
    """
    rows = race_rows(feed, season)
    return rows.join(keys, ["Season", "EventDWKey"], "left_semi").select(*rows.columns)


def pending_feed_rows(schedule: DataFrame, telemetry: DataFrame, season: Seasons = None):
    """Telemetry rows of the season's pending races, unfiltered, tagged with their key."""
    return rows_of_events(telemetry, pending_keys(schedule, season), season)


def pending_race_weather(schedule: DataFrame, weather: DataFrame, season: Seasons = None):
    """The weather at each pending race that has weather samples: rows are cut
    to the pending races before the aggregate, not after."""
    return weather_facts(rows_of_events(weather, pending_keys(schedule, season), season)).select(
        "EventDWKey", "AirTemp", "Humidity", "Pressure", "Rainfall", "TrackTemp", "WindSpeed"
    )


# Reference SQL (DuckDB, tables registered as views under their landed names).
def _finite_avg(c: str) -> str:
    return f"avg(CASE WHEN isfinite({c}) THEN {c} END) AS {c}"


_WEATHER_AGGS = (
    f"{_finite_avg('AirTemp')}, {_finite_avg('Humidity')}, {_finite_avg('Pressure')}, "
    "bool_or(coalesce(Rainfall, true)) AS Rainfall, "
    f"{_finite_avg('TrackTemp')}, {_finite_avg('WindSpeed')}"
)

RACE_WEATHER_SUMMARY_SQL = f"""
SELECT {_WEATHER_AGGS}, {_k()} AS EventDWKey
FROM session_weather WHERE SessionType = 'R' GROUP BY {_k()}
"""

PENDING_RACE_WEATHER_SQL = f"""
SELECT {_k()} AS EventDWKey, {_WEATHER_AGGS}
FROM session_weather
WHERE SessionType = 'R' AND {_k()} IN (
    SELECT EventDWKey FROM stored_schedule
    WHERE lower(Session5) = 'race' AND lower(EventDWLoad) = 'n')
GROUP BY {_k()}
"""

WEATHER_MEANS_ALL_SQL = f"""
SELECT Season, EventName, SessionType, count(*) AS samples, {_WEATHER_AGGS}
FROM session_weather GROUP BY Season, EventName, SessionType
"""

_MOVING = "nGear > 0 AND Speed > 0 AND (isfinite(Speed) OR isinf(Speed))"

MOVING_SAMPLES_SQL = f"SELECT * FROM car_telemetry WHERE {_MOVING}"

PROJECT_RESULTS_SQL = f"""
SELECT DriverNumber, BroadcastName, Abbreviation, TeamName, TeamColor, FirstName, LastName,
       FullName, Position, GridPosition, Time AS RaceTime, Status AS RaceStatus, Points,
       {_k()} AS EventDWKey
FROM session_results WHERE SessionType = 'R'
"""

PROJECT_LAPS_SQL = f"""
SELECT Time AS RaceTime, DriverNumber, LapTime, LapNumber, PitOutTime, PitInTime, Sector1Time,
       Sector2Time, Sector3Time, Sector1SessionTime, Sector2SessionTime, Sector3SessionTime,
       SpeedI1, SpeedI2, SpeedFL, SpeedST, IsPersonalBest, Compound, TyreLife, FreshTyre, Stint,
       LapStartTime, Team, Driver, TrackStatus, IsAccurate, LapStartDate, {_k()} AS EventDWKey
FROM session_laps WHERE SessionType = 'R'
"""

PROJECT_TELEMETRY_SQL = f"""
SELECT Date AS RaceDate, RPM, Speed, nGear, Throttle, Brake, DRS, Source, Time AS CarTime,
       SessionTime, Driver, {_k()} AS EventDWKey
FROM car_telemetry WHERE SessionType = 'R' AND {_MOVING}
"""

PENDING_FEED_ROWS_SQL = f"""
SELECT *, {_k()} AS EventDWKey FROM car_telemetry
WHERE SessionType = 'R' AND {_k()} IN (
    SELECT EventDWKey FROM stored_schedule
    WHERE lower(Session5) = 'race' AND lower(EventDWLoad) = 'n')
"""
