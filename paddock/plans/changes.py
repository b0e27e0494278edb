"""Find loaded races whose facts no longer match the landed feeds, and load those again.

Stored facts and feeds are compared race by race through fingerprints: the number of rows and
sums over their hashes, which do not depend on the order of rows and count repeats.  They are
aggregated where the rows lie, so that only one row for each race, table and task is shuffled.
Two different sets of rows share a fingerprint with a chance of about one in 2^60.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions import flag_is, is_moving
from paddock.operators.common import race_rows
from paddock.operators.facts import WEATHER_MEASURES, car_samples, lap_facts, results_facts, weather_facts
from paddock.plans.loads import publish_events
from paddock.warehouse import Warehouse

#: Means of one set of samples may differ by this share, as sums depend on the order of rows.
TOLERANCE = 1e-9

#: The column that tells whether a fact table has changed.
CHANGED = {
    schemas.RACE_DATA: "results_changed", schemas.WEATHER_DATA: "weather_changed",
    schemas.LAP_DATA: "laps_changed", schemas.CAR_DATA: "telemetry_changed",
}


def fingerprints(facts: DataFrame, counted: Column | None = None) -> DataFrame:
    """(EventDWKey, rows, print) of keyed rows; only those where ``counted`` holds enter the print.

    Hashes skip nulls, so which columns are null is hashed as well.  The halves of a hash are
    summed on their own, which leaves room for two billion rows of a race.
    """
    row = F.xxhash64(*facts.columns, *[F.isnull(c) for c in facts.columns])
    halves = F.struct((row.bitwiseAND(0xFFFFFFFF)).alias("low"), F.shiftrightunsigned(row, 32).alias("high"))
    kept = facts.select("EventDWKey", halves.alias("h"), (F.lit(True) if counted is None else counted).alias("kept"))
    return kept.groupBy("EventDWKey").agg(
        F.count("*").alias("rows"),
        F.struct(
            F.count_if("kept").alias("n"), F.sum(F.when(F.col("kept"), F.col("h.low"))).alias("low"), F.sum(F.when(F.col("kept"), F.col("h.high"))).alias("high")
        ).alias("print"),
    )


def _differs(a: str, b: str) -> Column:
    near = F.abs(F.col(a) - F.col(b)) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return ~(F.col(a).eqNullSafe(F.col(b)) | F.coalesce(near, F.lit(False)))


def changed_races(warehouse: Warehouse, feeds: dict[str, DataFrame]) -> DataFrame:
    """For each race flagged loaded whose four feeds have landed: which fact tables no longer match them."""
    loaded = warehouse.read(schemas.EVENT_SCHEDULE).where(flag_is("EventDWLoad", "y")).select("EventDWKey").distinct()
    keyed = {name: race_rows(feed) for name, feed in feeds.items()}
    now = {
        schemas.RACE_DATA: fingerprints(results_facts(keyed["results"])),
        schemas.LAP_DATA: fingerprints(lap_facts(keyed["laps"])),
        schemas.CAR_DATA: fingerprints(car_samples(keyed["telemetry"]), is_moving()),
    }
    report = loaded
    for table, current in now.items():  # one row for each race on either side
        stored = fingerprints(warehouse.read(table)).select("EventDWKey", F.col("print").alias("stored"))
        none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high"))
        compared = current.join(stored, "EventDWKey", "left").select(
            "EventDWKey", (~F.col("print").eqNullSafe(F.coalesce("stored", none))).alias(CHANGED[table])
        )
        report = report.join(compared, "EventDWKey")
    stored = warehouse.read(schemas.WEATHER_DATA).select(
        "EventDWKey", F.lit(True).alias("known"), F.col("Rainfall").alias("stored_Rainfall"), *[F.col(m).alias(f"stored_{m}") for m in WEATHER_MEASURES]
    )
    weather = weather_facts(keyed["weather"]).join(stored, "EventDWKey", "left")
    differs = [F.isnull("known"), ~F.col("Rainfall").eqNullSafe(F.col("stored_Rainfall")), *[_differs(m, f"stored_{m}") for m in WEATHER_MEASURES]]
    weather = weather.select("EventDWKey", reduce(lambda a, b: a | b, differs).alias(CHANGED[schemas.WEATHER_DATA]))
    return report.join(weather, "EventDWKey").select("EventDWKey", *CHANGED.values())


def reload_changed_races(warehouse: Warehouse, feeds: dict[str, DataFrame]) -> DataFrame:
    """Load the races again that ``changed_races`` finds; nothing else is written.

    All four fact tables of such a race are replaced, and its flag is back only after that.
    Returns one row for each race compared, with what had changed and whether it was loaded again.
    """
    rows = changed_races(warehouse, feeds).collect()  # bounded by the calendar
    changed = [r.EventDWKey for r in rows if any(r[c] for c in CHANGED.values())]
    done = {r["EventDWKey"] for r in publish_events(warehouse, feeds, changed) if r["loaded"]}
    return warehouse.spark.createDataFrame(
        [(*r, r.EventDWKey in done) for r in rows],
        "EventDWKey STRING, " + ", ".join(f"{c} BOOLEAN" for c in [*CHANGED.values(), "reloaded"]),
    )
