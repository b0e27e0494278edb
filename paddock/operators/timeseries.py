"""Time-series operators over car telemetry and positions.

One car in one session can hold a large share of all samples, so nothing here
partitions by (session, car) alone.  Samples are cut into fixed time buckets
on the session clock; ordered windows run per (session, car, bucket), and the
few values that must cross a bucket edge are carried over by a second, tiny
window over the per-bucket summaries.  Range joins are equi-joins on the
bucket plus a range condition, so a sample meets only the laps that overlap
its bucket, never every lap of its car.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from paddock.functions.text import computed_once

CAR_SESSION = ["Season", "EventName", "SessionType", "Driver"]

# Bucket widths on the session clock, in microseconds.
GAP_BUCKET_US = 10_000_000
LAP_BUCKET_US = 60_000_000
MERGE_BUCKET_US = 10_000_000


def _bucket(c: str, width: int) -> Column:
    return F.floor(F.col(c) / F.lit(width)).cast("long")


def telemetry_sample_gaps(telemetry: DataFrame, bucket_us: int = GAP_BUCKET_US) -> DataFrame:
    """Distinct non-null SessionTime values per car and session, and the largest
    difference between consecutive ones (null with fewer than two values).  A car
    without any has 0 samples.

    Arrival order does not matter: values are ordered inside each bucket, and
    the gap across a bucket edge is the next bucket's first value minus the
    previous non-empty bucket's last value.
    """
    # The distinct values of a bucket are few, so one aggregate gathers them and the gaps come from that array.
    values = telemetry.groupBy(*CAR_SESSION, _bucket("SessionTime", bucket_us).alias("_b")).agg(
        F.array_sort(F.collect_set("SessionTime")).alias("_t")
    )
    steps = F.greatest(F.size("_t") - 1, F.lit(0))
    gaps = F.zip_with(F.slice("_t", 2, steps), F.slice("_t", 1, steps), lambda later, earlier: later - earlier)
    per_bucket = values.select(
        *CAR_SESSION, "_b",
        F.array_max(gaps).alias("_gap"), F.array_min("_t").alias("_lo"), F.array_max("_t").alias("_hi"),
        F.size("_t").cast("long").alias("_n"),
    )
    across = Window.partitionBy(*CAR_SESSION).orderBy("_b")
    per_bucket = per_bucket.withColumn("_cross", F.col("_lo") - F.lag("_hi").over(across))
    return per_bucket.groupBy(*CAR_SESSION).agg(
        F.sum("_n").alias("samples"),
        F.max(F.greatest("_gap", "_cross")).alias("max_gap"),
    )


def sampled_buckets(telemetry: DataFrame, bucket_us: int = LAP_BUCKET_US) -> DataFrame:
    """The time buckets in which each car and session has samples, as one array ``_held``.

    Buckets are made distinct before they are gathered: a task that gathers arrays for
    many cars sorts all the rows it is given.
    """
    buckets = telemetry.select(*CAR_SESSION, _bucket("SessionTime", bucket_us).alias("_b")).distinct()
    return buckets.groupBy(*CAR_SESSION).agg(F.collect_list("_b").alias("_held"))


def _spread(df: DataFrame, lo: str, hi_exclusive: str, width: int, held: DataFrame) -> DataFrame:
    """One row per time bucket with samples that the interval [lo, hi) touches.

    A lap with a corrupt end, years later, makes no more rows than its car has buckets.
    """
    first, last = _bucket(lo, width), F.floor((F.col(hi_exclusive) - 1) / F.lit(width)).cast("long")
    return df.join(held, CAR_SESSION).select(
        *df.columns, F.explode(F.filter("_held", lambda b: b.between(first, last))).alias("_b")
    )


def lap_segments(laps: DataFrame, held: DataFrame, bucket_us: int = LAP_BUCKET_US) -> DataFrame:
    """Disjoint time segments of each car and session, each with the lap that
    owns it: of the laps covering the segment, the latest start, then the
    lower lap number (repeated lap rows count once).

    Segment edges are all lap starts and ends of the car and session, so a
    lap either covers a segment whole or not at all.  Covering laps are found
    with an equi-join on (car, session, bucket), so a segment meets only the
    laps near it.  Segments without samples are left out (``held`` comes from
    ``sampled_buckets``).  All of this runs on the lap feed, which is small next
    to the samples.
    """
    spans = (
        laps.where(
            F.col("LapStartTime").isNotNull()
            & F.col("Time").isNotNull()
            & (F.col("Time") > F.col("LapStartTime"))
        )
        .select(
            "Season",
            "EventName",
            "SessionType",
            F.col("DriverNumber").alias("Driver"),
            "LapStartTime",
            F.col("Time").alias("_end"),
            "LapNumber",
            "Stint",
        )
        .distinct()
    )
    edges = (
        spans.select(*CAR_SESSION, F.col("LapStartTime").alias("_lo"))
        .unionByName(spans.select(*CAR_SESSION, F.col("_end").alias("_lo")))
        .distinct()
    )
    segments = edges.withColumn(
        "_hi", F.lead("_lo").over(Window.partitionBy(*CAR_SESSION).orderBy("_lo"))
    ).where(F.col("_hi").isNotNull())
    s = _spread(segments, "_lo", "_hi", bucket_us, held).alias("s")
    l = _spread(spans, "LapStartTime", "_end", bucket_us, held).alias("l")
    cover = s.join(
        l,
        [F.col(f"s.{c}") == F.col(f"l.{c}") for c in CAR_SESSION + ["_b"]]
        + [F.col("l.LapStartTime") <= F.col("s._lo"), F.col("l._end") >= F.col("s._hi")],
    )
    owner = cover.groupBy(*[F.col(f"s.{c}") for c in CAR_SESSION + ["_lo", "_hi"]]).agg(
        F.min(
            F.struct(
                (-F.col("l.LapStartTime")).alias("start"),
                F.isnull("l.LapNumber").alias("unknown"),
                F.col("l.LapNumber").alias("LapNumber"),
                F.col("l.Stint").alias("Stint"),
            )
        ).alias("_lap")
    )
    return owner.select(*CAR_SESSION, "_lo", "_hi", "_lap.LapNumber", "_lap.Stint")


def laps_with_telemetry(
    telemetry: DataFrame,
    laps: DataFrame,
    bucket_us: int = LAP_BUCKET_US,
    carry: tuple[str, ...] = ("Date", "SessionTime", "Speed", "nGear"),
    flag_matches: bool = False,
) -> DataFrame:
    """Every telemetry sample with the lap it was recorded in.

    A lap of the same session and car matches when it started at or before the
    sample's SessionTime and ended after it; of several, the latest start wins,
    then the lower lap number.  The laps are first cut into disjoint owned
    segments (``lap_segments``), so each sample meets at most one segment: a
    left equi-join on (session, car, bucket) with a range test, and no
    per-sample aggregation.  A task holds its share of the segments, which are
    few, and lets the samples pass by unsorted.  Samples outside every lap, or
    without a SessionTime, get null.
    """
    carry = tuple(dict.fromkeys(("SessionTime",) + tuple(carry)))
    held = sampled_buckets(telemetry, bucket_us)
    owned = _spread(lap_segments(laps, held, bucket_us), "_lo", "_hi", bucket_us, held).alias("o")
    samples = telemetry.select(
        *CAR_SESSION, *carry, _bucket("SessionTime", bucket_us).alias("_b")
    ).alias("t")
    joined = samples.join(
        owned.hint("shuffle_hash"),
        [F.col(f"t.{c}") == F.col(f"o.{c}") for c in CAR_SESSION + ["_b"]]
        + [F.col("o._lo") <= F.col("t.SessionTime"), F.col("o._hi") > F.col("t.SessionTime")],
        "left",
    )
    ordered = [c for c in ("Date", "SessionTime") if c in carry] + [
        c for c in carry if c not in ("Date", "SessionTime")
    ]
    return joined.select(
        *[F.col(f"t.{c}") for c in CAR_SESSION],
        *[F.col(f"t.{c}") for c in ordered],
        F.col("o.LapNumber").alias("LapNumber"),
        F.col("o.Stint").alias("Stint"),
        *([F.col("o._lo").isNotNull().alias("InLap")] if flag_matches else []),
    )


def lap_profiles(telemetry: DataFrame, laps: DataFrame, bucket_us: int = LAP_BUCKET_US):
    """Per car, session and lap: samples recorded in the lap, mean and top
    speed, and the shares of samples at full throttle (>= 99 %) and braking.

    Samples are matched to laps as in ``laps_with_telemetry``; samples outside
    every lap are left out.  Speeds skip NaN; shares are over the samples
    whose throttle or brake value is known.
    """
    matched = laps_with_telemetry(
        telemetry, laps, bucket_us, ("SessionTime", "Speed", "Throttle", "Brake"), flag_matches=True
    ).where(F.col("InLap"))
    speed = F.when(~F.isnan("Speed"), F.col("Speed"))
    throttle = F.when(~F.isnan("Throttle"), F.col("Throttle"))
    return matched.groupBy(*CAR_SESSION, "LapNumber").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(speed).alias("mean_speed"),
        F.max(speed).alias("top_speed"),
        F.avg(F.when(throttle.isNotNull(), (throttle >= 99).cast("double"))).alias("full_throttle_share"),
        F.avg(F.col("Brake").cast("double")).alias("braking_share"),
    )


CAR_CHANNELS = ["RPM", "Speed", "Throttle"]
CAR_STATES = ["nGear", "Brake", "DRS"]
POS_CHANNELS = ["X", "Y", "Z"]
POS_STATES = ["Status"]


def _interpolate(t: Column, prev: Column, nxt: Column, field: str) -> Column:
    """Linear interpolation of ``field`` at time ``t`` between two samples
    (structs with ``t`` and the field); the nearer side when one is missing, and
    the value itself of a sample at that very time."""
    pv, nv = prev[field], nxt[field]
    pt, nt = prev["t"], nxt["t"]
    return (
        F.when(prev.isNull(), nv)
        .when(nxt.isNull() | (pt == t), pv)
        .when(nt == t, nv)
        .otherwise(pv + (nv - pv) * (t - pt).cast("double") / (nt - pt).cast("double"))
    )


def merge_car_and_position(
    telemetry: DataFrame, positions: DataFrame, bucket_us: int = MERGE_BUCKET_US
) -> DataFrame:
    """One time series per car and session holding every car and position sample.

    Each row keeps its own stream's values; the other stream's continuous
    channels (RPM, Speed, Throttle or X, Y, Z) are interpolated linearly on the
    session clock between the surrounding samples, and its state channels
    (gear, brake, DRS or track status) are taken from the latest sample at or
    before the row (the next one when there is none).  Samples without a
    SessionTime are kept with no interpolated values.
    """
    car_cols = CAR_CHANNELS + CAR_STATES
    pos_cols = POS_CHANNELS + POS_STATES
    car = telemetry.select(
        *CAR_SESSION,
        "Date",
        "SessionTime",
        F.lit("car").alias("Source"),
        *[F.col(c) for c in car_cols],
        *[F.lit(None).cast(positions.schema[c].dataType).alias(c) for c in pos_cols],
    )
    pos = positions.select(
        *CAR_SESSION,
        "Date",
        "SessionTime",
        F.lit("pos").alias("Source"),
        *[F.lit(None).cast(telemetry.schema[c].dataType).alias(c) for c in car_cols],
        *[F.col(c) for c in pos_cols],
    )
    u = car.unionByName(pos).withColumn("_b", _bucket("SessionTime", bucket_us))
    timed = u.where(F.col("SessionTime").isNotNull())

    def sample(src: str, cols: list[str]) -> Column:
        return F.when(
            F.col("Source") == F.lit(src),
            F.struct(F.col("SessionTime").alias("t"), *[F.col(c) for c in cols]),
        )

    car_s, pos_s = sample("car", car_cols), sample("pos", pos_cols)
    is_car = F.col("Source") == "car"
    # The bucket comes first in each key, as it tells most rows apart when they are sorted.
    key = ["_b", *CAR_SESSION]
    w = Window.partitionBy(*key).orderBy("SessionTime", "Source")
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backwards = Window.partitionBy(*key).orderBy(F.desc("SessionTime"), F.desc("Source"))
    after = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def neighbours(df: DataFrame, side: str, frame: WindowSpec) -> DataFrame:
        """The nearest sample of the other stream within the bucket; a row has its own stream's values."""
        near = df.select("*", F.last(car_s, ignorenulls=True).over(frame).alias("_car"), F.last(pos_s, ignorenulls=True).over(frame).alias("_pos"))
        return near.select(*df.columns, F.when(~is_car, F.col("_car")).alias(f"_car_{side}"), F.when(is_car, F.col("_pos")).alias(f"_pos_{side}"))

    # Samples that sit at a bucket edge take their neighbour from the nearest
    # non-empty bucket before or after.
    edges = timed.groupBy(*key).agg(
        F.max_by(car_s, F.when(car_s.isNotNull(), F.col("SessionTime"))).alias("_car_last"),
        F.min_by(car_s, F.when(car_s.isNotNull(), F.col("SessionTime"))).alias("_car_first"),
        F.max_by(pos_s, F.when(pos_s.isNotNull(), F.col("SessionTime"))).alias("_pos_last"),
        F.min_by(pos_s, F.when(pos_s.isNotNull(), F.col("SessionTime"))).alias("_pos_first"),
    )
    wb = Window.partitionBy(*CAR_SESSION).orderBy("_b")
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*CAR_SESSION).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    carry = edges.select(
        *key,
        F.last("_car_last", ignorenulls=True).over(earlier).alias("_car_in"),
        F.last("_car_first", ignorenulls=True).over(later).alias("_car_out"),
        F.last("_pos_last", ignorenulls=True).over(earlier).alias("_pos_in"),
        F.last("_pos_first", ignorenulls=True).over(later).alias("_pos_out"),
    )
    timed = neighbours(neighbours(timed, "prev", before), "next", after).join(carry, key, "left")

    def read(s: str, channels: list[str], states: list[str]) -> Column:
        """The values of a stream at a row of the other one."""
        near = F.struct(F.coalesce(f"_{s}_prev", f"_{s}_in").alias("prev"), F.coalesce(f"_{s}_next", f"_{s}_out").alias("next"))
        return computed_once(near, lambda n: F.struct(
            *[_interpolate(F.col("SessionTime"), n["prev"], n["next"], c).alias(c) for c in channels],
            *[F.when(n["prev"].isNotNull(), n["prev"][c]).otherwise(n["next"][c]).alias(c) for c in states],
        ))

    merged = timed.select(
        *u.columns,
        F.when(~is_car, read("car", CAR_CHANNELS, CAR_STATES)).alias("_car"),
        F.when(is_car, read("pos", POS_CHANNELS, POS_STATES)).alias("_pos"),
    ).select(
        *CAR_SESSION, "Date", "SessionTime", "Source",
        *[F.when(is_car, F.col(c)).otherwise(F.col(f"_car.{c}")).alias(c) for c in car_cols],
        *[F.when(is_car, F.col(f"_pos.{c}")).otherwise(F.col(c)).alias(c) for c in pos_cols],
    )
    untimed = u.where(F.col("SessionTime").isNull()).drop("_b")
    return merged.unionByName(untimed)


# Reference SQL (DuckDB, tables registered as views under their landed names).
TELEMETRY_SAMPLE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT Season, EventName, SessionType, Driver, SessionTime FROM car_telemetry),
g AS (SELECT *, SessionTime - lag(SessionTime) OVER (
          PARTITION BY Season, EventName, SessionType, Driver ORDER BY SessionTime) AS gap FROM d)
SELECT Season, EventName, SessionType, Driver, count(SessionTime) AS samples, max(gap) AS max_gap
FROM g GROUP BY Season, EventName, SessionType, Driver
"""

LAPS_WITH_TELEMETRY_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS rid FROM car_telemetry),
l AS (SELECT DISTINCT Season, EventName, SessionType, DriverNumber, LapStartTime, Time AS lap_end,
             LapNumber, Stint FROM session_laps
      WHERE LapStartTime IS NOT NULL AND Time IS NOT NULL),
m AS (SELECT t.rid, l.LapNumber, l.Stint,
             row_number() OVER (PARTITION BY t.rid ORDER BY l.LapStartTime DESC, l.LapNumber) AS rn
      FROM t JOIN l ON l.Season = t.Season AND l.EventName = t.EventName
        AND l.SessionType = t.SessionType AND l.DriverNumber = t.Driver
        AND l.LapStartTime <= t.SessionTime AND l.lap_end > t.SessionTime)
SELECT t.Season, t.EventName, t.SessionType, t.Driver, t.Date, t.SessionTime, t.Speed, t.nGear,
       m.LapNumber, m.Stint
FROM t LEFT JOIN m ON m.rid = t.rid AND m.rn = 1
"""

LAP_PROFILES_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS rid FROM car_telemetry),
l AS (SELECT DISTINCT Season, EventName, SessionType, DriverNumber, LapStartTime, Time AS lap_end,
             LapNumber, Stint FROM session_laps
      WHERE LapStartTime IS NOT NULL AND Time IS NOT NULL),
m AS (SELECT t.rid, l.LapNumber,
             row_number() OVER (PARTITION BY t.rid ORDER BY l.LapStartTime DESC, l.LapNumber) AS rn
      FROM t JOIN l ON l.Season = t.Season AND l.EventName = t.EventName
        AND l.SessionType = t.SessionType AND l.DriverNumber = t.Driver
        AND l.LapStartTime <= t.SessionTime AND l.lap_end > t.SessionTime)
SELECT t.Season, t.EventName, t.SessionType, t.Driver, m.LapNumber, count(*) AS samples,
       avg(CASE WHEN isfinite(t.Speed) OR isinf(t.Speed) THEN t.Speed END) AS mean_speed,
       max(CASE WHEN isfinite(t.Speed) OR isinf(t.Speed) THEN t.Speed END) AS top_speed,
       avg(CASE WHEN isfinite(t.Throttle) OR isinf(t.Throttle)
                THEN CASE WHEN t.Throttle >= 99 THEN 1.0 ELSE 0.0 END END) AS full_throttle_share,
       avg(CAST(t.Brake AS DOUBLE)) AS braking_share
FROM t JOIN m ON m.rid = t.rid AND m.rn = 1
GROUP BY t.Season, t.EventName, t.SessionType, t.Driver, m.LapNumber
"""
