"""Reports about laps: the running order, tyre wear, and speed along the fastest ones.

Ordered work happens within one lap of one race, one car's laps of one race, or the
samples of one lap; none of these grows with the number of sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import finite, is_race_session

RACE = ["Season", "EventName"]
CAR_SESSION = RACE + ["SessionType", "DriverNumber"]

#: Metres that a car covers in one microsecond at 1 km/h.
METRES = 1 / 3_600_000


def lap_chart(laps: DataFrame) -> DataFrame:
    """The running order at the end of each race lap, with gaps in microseconds and places gained.

    Cars are compared on the same lap number; equal times share a position.  Of several
    rows for one lap of a car the earliest end counts.  Laps without a number, an end or a
    car are left out; inaccurate ones stay.
    """
    ends = (
        laps.where(is_race_session() & finite("LapNumber").isNotNull() & F.col("DriverNumber").isNotNull() & F.col("Time").isNotNull())
        .groupBy(*RACE, "LapNumber", "DriverNumber")
        .agg(F.min("Time").alias("Time"))
    )
    lap = Window.partitionBy(*RACE, "LapNumber").orderBy("Time")
    car = Window.partitionBy(*RACE, "DriverNumber").orderBy("LapNumber")
    placed = ends.select(
        *RACE, "LapNumber", "DriverNumber",
        F.rank().over(lap).cast("long").alias("position"),
        (F.col("Time") - F.first("Time").over(lap)).alias("gap_to_leader"),
        (F.col("Time") - F.max("Time").over(lap.rangeBetween(Window.unboundedPreceding, -1))).alias("gap_ahead"),
    )
    return placed.withColumn("places_gained", F.max("position").over(car.rangeBetween(-1, -1)) - F.col("position"))


def tyre_wear(laps: DataFrame) -> DataFrame:
    """Lap time lost per lap of tyre age, for each race and compound, in microseconds.

    This is the slope of lap time on tyre age over all accurate laps, where each run (one
    car on one set of tyres) has a level of its own, so that fast and slow cars compare.  It
    comes from the covariance and variance within each run, which Spark merges across tasks.
    It is null if no run has laps of two ages.  Exact repeats count once.
    """
    used = laps.where(
        is_race_session() & F.col("IsAccurate") & F.col("LapTime").isNotNull() & F.col("Compound").isNotNull() & finite("TyreLife").isNotNull()
    ).dropDuplicates()
    runs = used.groupBy(*RACE, F.upper("Compound").alias("Compound"), "DriverNumber", "Stint").agg(
        F.count("*").alias("n"),
        (F.covar_pop("TyreLife", "LapTime") * F.count("*")).alias("together"),
        F.when(F.min("TyreLife") != F.max("TyreLife"), F.var_pop("TyreLife") * F.count("*")).alias("apart"),
    )
    return runs.groupBy(*RACE, "Compound").agg(
        F.sum("n").alias("laps"), F.count("*").alias("runs"), (F.sum("together") / F.sum("apart")).alias("loss_per_lap")
    )


def fastest_lap_of_each_car(laps: DataFrame) -> DataFrame:
    """The fastest accurate lap of each car and session; equal ones go to the earlier start, then the earlier end."""
    known = [F.col(c).isNotNull() for c in ("DriverNumber", "LapTime", "LapStartTime", "Time")]
    timed = laps.where(F.col("IsAccurate") & known[0] & known[1] & known[2] & known[3])
    best = timed.groupBy(*CAR_SESSION).agg(F.min(F.struct("LapTime", "LapStartTime", "Time")).alias("lap"))
    return best.select(*CAR_SESSION, "lap.LapTime", "lap.LapStartTime", F.col("lap.Time").alias("LapEndTime"))


def fastest_lap_traces(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Speed against distance along each car's fastest lap of every session.

    One row for each clock value of the lap's samples, with the greatest speed found there.
    ``elapsed`` is in microseconds since the lap began.  ``distance`` is in metres since the
    first sample: each later one adds its speed over the time since the sample before.
    A car has one such lap in a session, so samples meet one row at most.
    """
    samples = telemetry.where(finite("Speed").isNotNull()).select(
        *RACE, "SessionType", F.col("Driver").alias("DriverNumber"), "SessionTime", "Speed"
    )
    during = (F.col("SessionTime") >= F.col("LapStartTime")) & (F.col("SessionTime") < F.col("LapEndTime"))
    on_lap = samples.join(fastest_lap_of_each_car(laps), CAR_SESSION).where(during)
    values = on_lap.groupBy(*CAR_SESSION, "SessionTime", "LapStartTime").agg(F.max("Speed").alias("Speed"))
    lap = Window.partitionBy(*CAR_SESSION).orderBy("SessionTime")
    step = F.coalesce(F.col("SessionTime") - F.lag("SessionTime").over(lap), F.lit(0)) * F.col("Speed") * METRES
    return values.withColumn("step", step).select(
        *CAR_SESSION, "SessionTime", (F.col("SessionTime") - F.col("LapStartTime")).alias("elapsed"), "Speed",
        F.sum("step").over(lap).alias("distance"),
    )


def lap_time_losses(laps: DataFrame, telemetry: DataFrame, sections: int = 25) -> DataFrame:
    """Where on the lap each car loses time to the session's fastest lap, in microseconds.

    Each trace of ``fastest_lap_traces`` is cut into ``sections`` of equal length between 0
    and its own last distance, so that laps measured slightly longer or shorter compare.  A
    car reaches a cut on the straight line between the samples before and after it.  The
    reference is the fastest of the laps left (then the smallest car number); laps that
    cover no distance are left out.
    """
    traces = fastest_lap_traces(laps, telemetry)
    lap = Window.partitionBy(*CAR_SESSION).orderBy("SessionTime")
    whole = Window.partitionBy(*CAR_SESSION)
    steps = traces.select(
        *CAR_SESSION, "elapsed", "distance", F.max("distance").over(whole).alias("length"),
        F.lag("elapsed").over(lap).alias("elapsed_before"), F.lag("distance").over(lap).alias("distance_before"),
    ).where("length > 0")
    cut = F.explode(F.sequence(F.lit(0), F.lit(sections))).alias("section")
    cuts = steps.select("*", cut).withColumn("at", F.when(F.col("section") == sections, F.col("length")).otherwise(F.col("length") * F.col("section") / sections))
    between = (F.col("at") - F.col("distance_before")) / (F.col("distance") - F.col("distance_before"))
    reached = cuts.where(F.when(F.isnull("distance_before"), F.col("section") == 0).otherwise((F.col("distance_before") < F.col("at")) & (F.col("at") <= F.col("distance")))).select(
        *CAR_SESSION, "section",
        F.coalesce(F.col("elapsed_before") + between * (F.col("elapsed") - F.col("elapsed_before")), F.col("elapsed").cast("double")).alias("time"),
    )
    timed = reached.withColumn("section_time", F.col("time") - F.lag("time").over(Window.partitionBy(*CAR_SESSION).orderBy("section"))).where("section > 0")
    timed = timed.join(fastest_lap_of_each_car(laps).select(*CAR_SESSION, "LapTime"), CAR_SESSION)
    best = Window.partitionBy(*RACE, "SessionType", "section").orderBy("LapTime", "DriverNumber")  # one row for each car
    return timed.select(
        *CAR_SESSION, F.col("section").cast("long").alias("section"), "section_time",
        (F.col("section_time") - F.first("section_time").over(best)).alias("loss"),
    )


# Reference SQL (DuckDB, tables registered as views under their landed names).
LAP_CHART_SQL = """
WITH e AS (SELECT Season, EventName, LapNumber, DriverNumber, min(Time) AS t FROM session_laps
           WHERE SessionType = 'R' AND DriverNumber IS NOT NULL AND Time IS NOT NULL AND isfinite(LapNumber)
           GROUP BY ALL),
p AS (SELECT *, (SELECT count(*) FROM e o WHERE o.Season = e.Season AND o.EventName = e.EventName
                 AND o.LapNumber = e.LapNumber AND o.t < e.t) + 1 AS position,
      (SELECT min(o.t) FROM e o WHERE o.Season = e.Season AND o.EventName = e.EventName
       AND o.LapNumber = e.LapNumber) AS leader,
      (SELECT max(o.t) FROM e o WHERE o.Season = e.Season AND o.EventName = e.EventName
       AND o.LapNumber = e.LapNumber AND o.t < e.t) AS ahead FROM e)
SELECT p.Season, p.EventName, p.LapNumber, p.DriverNumber, p.position, p.t - p.leader AS gap_to_leader,
       p.t - p.ahead AS gap_ahead, b.position - p.position AS places_gained
FROM p LEFT JOIN p b ON b.Season = p.Season AND b.EventName = p.EventName
     AND b.DriverNumber = p.DriverNumber AND b.LapNumber = p.LapNumber - 1
"""

TYRE_WEAR_SQL = """
WITH l AS (SELECT Season, EventName, upper(Compound) AS Compound, DriverNumber, Stint, TyreLife AS x, LapTime AS y
           FROM (SELECT DISTINCT * FROM session_laps WHERE SessionType = 'R' AND IsAccurate
                 AND LapTime IS NOT NULL AND Compound IS NOT NULL AND isfinite(TyreLife))),
r AS (SELECT Season, EventName, Compound, DriverNumber, Stint, avg(x) AS mx, avg(y) AS my FROM l GROUP BY ALL)
SELECT l.Season, l.EventName, l.Compound, count(*) AS laps, count(DISTINCT (l.DriverNumber, l.Stint)) AS runs,
       CASE WHEN sum((x - mx) ** 2) > 1e-9 THEN sum((x - mx) * (y - my)) / sum((x - mx) ** 2) END AS loss_per_lap
FROM l JOIN r ON l.Season = r.Season AND l.EventName = r.EventName AND l.Compound = r.Compound
     AND l.DriverNumber IS NOT DISTINCT FROM r.DriverNumber AND l.Stint IS NOT DISTINCT FROM r.Stint
GROUP BY l.Season, l.EventName, l.Compound
"""

FASTEST_LAP_TRACES_SQL = """
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Season, EventName, SessionType, DriverNumber
                                                       ORDER BY LapTime, LapStartTime, Time) AS place
                          FROM session_laps WHERE IsAccurate AND DriverNumber IS NOT NULL AND LapTime IS NOT NULL
                               AND LapStartTime IS NOT NULL AND Time IS NOT NULL) WHERE place = 1),
s AS (SELECT b.Season, b.EventName, b.SessionType, b.DriverNumber, t.SessionTime,
             t.SessionTime - any_value(b.LapStartTime) AS elapsed, max(t.Speed) AS Speed
      FROM b JOIN car_telemetry t ON t.Season = b.Season AND t.EventName = b.EventName
           AND t.SessionType = b.SessionType AND t.Driver = b.DriverNumber
           AND t.SessionTime >= b.LapStartTime AND t.SessionTime < b.Time AND isfinite(t.Speed)
      GROUP BY b.Season, b.EventName, b.SessionType, b.DriverNumber, t.SessionTime),
d AS (SELECT *, elapsed - lag(elapsed) OVER (PARTITION BY Season, EventName, SessionType, DriverNumber
                                             ORDER BY SessionTime) AS since FROM s)
SELECT Season, EventName, SessionType, DriverNumber, SessionTime, elapsed, Speed,
       sum(coalesce(since, 0) * Speed / 3.6e6) OVER (PARTITION BY Season, EventName, SessionType, DriverNumber
                                                     ORDER BY SessionTime) AS distance
FROM d
"""

LAP_TIME_LOSSES_SQL = f"""
WITH t AS ({FASTEST_LAP_TRACES_SQL}),
l AS (SELECT Season, EventName, SessionType, DriverNumber, max(distance) AS length FROM t GROUP BY ALL HAVING length > 0),
c AS (SELECT *, CASE WHEN section = 25 THEN length ELSE length * section / 25 END AS cut
      FROM l, (SELECT unnest(range(26)) AS section)),
f AS (SELECT c.Season, c.EventName, c.SessionType, c.DriverNumber, section, cut, min(elapsed) AS ends
      FROM c JOIN t USING (Season, EventName, SessionType, DriverNumber) WHERE distance >= cut GROUP BY ALL),
b AS (SELECT f.*, max(elapsed) AS begins FROM f LEFT JOIN t ON t.Season = f.Season AND t.EventName = f.EventName
           AND t.SessionType = f.SessionType AND t.DriverNumber = f.DriverNumber AND elapsed < ends GROUP BY ALL),
r AS (SELECT b.Season, b.EventName, b.SessionType, b.DriverNumber, section,
             CASE WHEN begins IS NULL THEN ends
                  ELSE begins + (cut - x.distance) / (y.distance - x.distance) * (ends - begins) END AS time
      FROM b LEFT JOIN t x ON x.Season = b.Season AND x.EventName = b.EventName AND x.SessionType = b.SessionType
                AND x.DriverNumber = b.DriverNumber AND x.elapsed = begins
             JOIN t y ON y.Season = b.Season AND y.EventName = b.EventName AND y.SessionType = b.SessionType
                AND y.DriverNumber = b.DriverNumber AND y.elapsed = ends),
s AS (SELECT a.*, z.time - a.time AS section_time FROM r a JOIN r z ON a.Season = z.Season AND a.EventName = z.EventName
           AND a.SessionType = z.SessionType AND a.DriverNumber = z.DriverNumber AND z.section = a.section + 1),
q AS (SELECT Season, EventName, SessionType, DriverNumber, min(LapTime) AS LapTime FROM session_laps
      WHERE IsAccurate AND LapStartTime IS NOT NULL AND Time IS NOT NULL GROUP BY ALL)
SELECT Season, EventName, SessionType, DriverNumber, section + 1 AS section, section_time,
       section_time - first_value(section_time) OVER (PARTITION BY Season, EventName, SessionType, section
                                                      ORDER BY LapTime, DriverNumber) AS loss
FROM s JOIN q USING (Season, EventName, SessionType, DriverNumber)
"""
