"""Check what landed feeds refer to before a load: the warehouse itself enforces no references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import event_key
from paddock.operators.calendar import keyed_calendar
from paddock.operators.sqlkey import key_sql

SESSION = ["Season", "EventName", "SessionType"]

#: Column with the car number in the feeds whose cars have to be among a session's results.
CAR_OF = {"session_laps": "DriverNumber", "car_telemetry": "Driver", "car_positions": "Driver"}

UNKNOWN_EVENT, UNKNOWN_CAR = "unknown_event", "unknown_car"


def with_reasons(name: str, feed: DataFrame, events: DataFrame, cars: DataFrame) -> DataFrame:
    """The rows of a feed with ``reasons``, an array of what they refer to in vain.

    ``events`` has distinct keys, ``cars`` distinct (session, DriverNumber): both are small
    next to the feed and unique, so a row meets one of each at most and none is repeated.
    """
    found = feed.withColumn("_key", event_key()).join(events.select(F.col("EventDWKey").alias("_key"), F.lit(True).alias("_event")), "_key", "left")
    unknown_car = F.lit(False)
    if name in CAR_OF:
        known = cars.select(*[F.col(c).alias(f"_{c}") for c in SESSION], F.col("DriverNumber").alias("_car"))
        same = [feed[c] == known[f"_{c}"] for c in SESSION] + [feed[CAR_OF[name]] == known["_car"]]
        found = found.join(known, same, "left")
        unknown_car = F.isnull("_car")
    reasons = F.array_compact(F.array(F.when(F.isnull("_event"), UNKNOWN_EVENT), F.when(unknown_car, UNKNOWN_CAR)))
    return found.select(*[feed[c] for c in feed.columns], reasons.alias("reasons"))


def known_references(feeds: dict[str, DataFrame], stored: DataFrame, calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The event keys of the stored and the fetched calendar, and the cars in each session's results."""
    events = stored.select("EventDWKey").union(keyed_calendar(calendar).select("EventDWKey")).distinct()
    return events, feeds["session_results"].select(*SESSION, "DriverNumber").distinct()


def accepted_rows(name: str, feeds: dict[str, DataFrame], stored: DataFrame, calendar: DataFrame) -> DataFrame:
    """The rows of one feed that refer to a known event and, where they name a car, to a known one."""
    checked = with_reasons(name, feeds[name], *known_references(feeds, stored, calendar))
    return checked.where(F.size("reasons") == 0).drop("reasons")


def check_feed_references(feeds: dict[str, DataFrame], stored: DataFrame, calendar: DataFrame, quarantine: str) -> DataFrame:
    """Set aside the rows of every feed that refer to an unknown event or car.

    ``feeds`` goes by table name.  Such rows are written to a table of that name in the
    folder ``quarantine``, all columns as landed, with their ``reasons``; the feeds stay as
    they are.  Returns one row per feed with the numbers of all, faulty and accepted rows.
    A feed is read once for that; its total comes from the file footers.
    """
    events, cars = known_references(feeds, stored, calendar)
    counts = []
    for name, feed in feeds.items():
        path = f"{quarantine}/{name}"
        checked = with_reasons(name, feed, events, cars).where(F.size("reasons") > 0)
        checked.write.parquet(path)
        aside = feed.sparkSession.read.schema(checked.schema).parquet(path).agg(
            *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in (UNKNOWN_EVENT, UNKNOWN_CAR)], F.count("*").alias("aside")
        )
        total = feed.agg(F.count("*").alias("total_rows"))
        counts.append(total.join(aside, how="cross").select(  # one row each
            F.lit(name).alias("feed"), "total_rows", UNKNOWN_EVENT, UNKNOWN_CAR, (F.col("total_rows") - F.col("aside")).alias("accepted_rows")
        ))
    return reduce(DataFrame.union, counts)


# Reference SQL (DuckDB, landed tables registered as views under their names).
def _feed_sql(feed: str) -> str:
    event = f"coalesce({key_sql()} NOT IN (SELECT k FROM known), true)"
    car = (
        f"NOT EXISTS (SELECT 1 FROM session_results r WHERE r.Season = f.Season AND r.EventName = f.EventName "
        f"AND r.SessionType = f.SessionType AND r.DriverNumber = f.{CAR_OF[feed]})"
        if feed in CAR_OF else "false"
    )
    return (
        f"SELECT '{feed}' AS feed, count(*) AS total_rows, count(*) FILTER (WHERE e) AS unknown_event, "
        f"count(*) FILTER (WHERE c) AS unknown_car, count(*) FILTER (WHERE NOT e AND NOT c) AS accepted_rows "
        f"FROM (SELECT {event} AS e, {car} AS c FROM {feed} f)"
    )


FEED_REFERENCES_SQL = (
    f"WITH known AS (SELECT EventDWKey AS k FROM stored_schedule UNION SELECT {key_sql()} FROM race_calendar WHERE EventName IS NOT NULL) "
    + " UNION ALL ".join(
        _feed_sql(f) for f in ["session_results", "session_weather", "session_laps", "car_telemetry", "car_positions", "race_control"]
    )
)
