"""The weather and the flags of every lap, to tell slow laps from hindered ones.

Both are looked up for distinct lap times only and joined back to the laps.  Work in time
order happens within ten minutes of a session, or on one row for each ten minutes of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import finite, is_rain
from paddock.schemas import SESSION_COLUMNS

SLICE = 600_000_000  # microseconds


def _slice(time: str) -> Column:
    return F.floor(F.col(time) / SLICE)


def _micros(time: str) -> Column:
    """Microseconds from 1970 on, without a time zone."""
    since = F.col(time) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")


def weather_at(starts: DataFrame, weather: DataFrame) -> DataFrame:
    """``starts`` (session, LapStartTime) with the latest weather at or before them, null if there is none."""
    measured = weather.where(F.col("Time").isNotNull()).groupBy(*SESSION_COLUMNS, "Time").agg(
        F.avg(finite("AirTemp")).alias("AirTemp"), F.avg(finite("TrackTemp")).alias("TrackTemp"), F.max(is_rain()).alias("Rainfall")
    )
    readings = measured.select(
        *SESSION_COLUMNS, _slice("Time").alias("slice"), "Time", F.struct("AirTemp", "TrackTemp", "Rainfall").alias("weather")
    )
    asked = starts.select(*SESSION_COLUMNS, _slice("LapStartTime").alias("slice"), F.col("LapStartTime").alias("Time"), F.lit(True).alias("asked"))
    both = asked.unionByName(readings, allowMissingColumns=True)
    within = Window.partitionBy(*SESSION_COLUMNS, "slice").orderBy("Time").rangeBetween(Window.unboundedPreceding, 0)
    latest = both.withColumn("weather", F.last("weather", ignorenulls=True).over(within)).where("asked")
    # What an earlier slice ended with holds until the next reading.
    earlier = Window.partitionBy(*SESSION_COLUMNS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*SESSION_COLUMNS, "slice").agg(F.max_by("weather", F.when(F.col("weather").isNotNull(), F.col("Time"))).alias("ended"))
    carried = carried.withColumn("carried", F.last("ended", ignorenulls=True).over(earlier)).drop("ended")
    return latest.join(carried, [*SESSION_COLUMNS, "slice"]).select(
        *SESSION_COLUMNS, F.col("Time").alias("LapStartTime"), F.coalesce("weather", "carried").alias("weather")
    )


def flags_during(spans: DataFrame, clocks: DataFrame, messages: DataFrame) -> DataFrame:
    """``spans`` (session, DriverNumber, LapStartTime, Time) during which flags were shown, with these in ascending order.

    ``clocks`` gives the calendar time at which each session's clock starts.  Laps and messages
    meet by ten minutes, and a lap is looked at only as far as its session has messages.
    """
    shown = (
        messages.where(F.col("Flag").isNotNull())
        .select(*SESSION_COLUMNS, _micros("Time").alias("at"), "RacingNumber", "Flag").distinct()
        .join(clocks, SESSION_COLUMNS)
        .select(*SESSION_COLUMNS, (F.col("at") - F.col("zero")).alias("at"), "RacingNumber", "Flag")
        .where(F.col("at").isNotNull())
    )
    reach = shown.groupBy(*SESSION_COLUMNS).agg(F.min(_slice("at")).alias("first"), F.max(_slice("at")).alias("last"))
    near = (
        spans.where(F.col("LapStartTime") < F.col("Time"))
        .join(reach, SESSION_COLUMNS)
        .withColumn("first", F.greatest("first", _slice("LapStartTime")))
        .withColumn("last", F.least("last", _slice("Time")))
        .where("first <= last")
        .select(*spans.columns, F.explode(F.sequence("first", "last")).alias("slice"))
    )
    hit = (F.col("at") >= F.col("LapStartTime")) & (F.col("at") < F.col("Time"))
    concerned = F.col("RacingNumber").isNull() | (F.col("RacingNumber") == F.col("DriverNumber"))
    return (
        near.join(shown.withColumn("slice", _slice("at")), [*SESSION_COLUMNS, "slice"])
        .where(hit & concerned)
        .groupBy(*spans.columns).agg(F.array_sort(F.collect_set("Flag")).alias("flags"))
    )


def lap_conditions(laps: DataFrame, weather: DataFrame, messages: DataFrame) -> DataFrame:
    """Every lap with the weather it began in and the flags shown to its car during it.

    Of several readings at one time the means count, without null, NaN and infinite values;
    only an explicit false in all of them is dry.  A lap without a start has no weather, and one
    without a start or an end has no flags.  Messages carry calendar time; a session's clock
    starts at the least difference between the calendar and session times of its laps.
    """
    zero = F.min(_micros("LapStartDate") - F.col("LapStartTime")).alias("zero")
    clocks = laps.groupBy(*SESSION_COLUMNS).agg(zero)
    starts = laps.where(F.col("LapStartTime").isNotNull()).select(*SESSION_COLUMNS, "LapStartTime").distinct()
    spans = laps.select(*SESSION_COLUMNS, "DriverNumber", "LapStartTime", "Time").distinct()
    flags = flags_during(spans, clocks, messages).withColumnRenamed("DriverNumber", "car")
    same = [laps[c] == flags[c] for c in [*SESSION_COLUMNS, "LapStartTime", "Time"]]
    flagged = laps.join(flags, [*same, laps["DriverNumber"].eqNullSafe(flags["car"])], "left").select(laps["*"], flags["flags"])
    return flagged.join(weather_at(starts, weather), [*SESSION_COLUMNS, "LapStartTime"], "left").select(
        *SESSION_COLUMNS, "DriverNumber", "LapNumber", "LapTime", "weather.AirTemp", "weather.TrackTemp", "weather.Rainfall",
        F.coalesce("flags", F.array().cast("array<string>")).alias("flags"),
    )


# Reference SQL (DuckDB, tables registered as views under their landed names).
LAP_CONDITIONS_SQL = """
WITH w AS (SELECT Season, EventName, SessionType, Time, avg(CASE WHEN isfinite(AirTemp) THEN AirTemp END) AS AirTemp,
                  avg(CASE WHEN isfinite(TrackTemp) THEN TrackTemp END) AS TrackTemp, bool_or(coalesce(Rainfall, true)) AS Rainfall
           FROM session_weather WHERE Time IS NOT NULL GROUP BY ALL),
c AS (SELECT Season, EventName, SessionType, min(epoch_us(LapStartDate) - LapStartTime) AS zero FROM session_laps GROUP BY ALL),
m AS (SELECT Season, EventName, SessionType, epoch_us(Time) - zero AS shown, RacingNumber, Flag
      FROM race_control JOIN c USING (Season, EventName, SessionType) WHERE Flag IS NOT NULL),
l AS (SELECT *, row_number() OVER () AS id FROM session_laps),
f AS (SELECT id, list_sort(list(DISTINCT Flag)) AS flags FROM l JOIN m ON l.Season = m.Season AND l.EventName = m.EventName
      AND l.SessionType = m.SessionType AND shown >= LapStartTime AND shown < l.Time AND (RacingNumber IS NULL OR RacingNumber = DriverNumber)
      GROUP BY id)
SELECT l.Season, l.EventName, l.SessionType, DriverNumber, LapNumber, LapTime, AirTemp, TrackTemp, Rainfall, coalesce(flags, []) AS flags
FROM l LEFT JOIN f USING (id)
ASOF LEFT JOIN w ON l.Season = w.Season AND l.EventName = w.EventName AND l.SessionType = w.SessionType AND l.LapStartTime >= w.Time
"""
