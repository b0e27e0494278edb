"""Validation and load-planning reports: feed coverage, missing feeds, repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import event_key, flag_is, is_race_session
from paddock.operators.calendar import pending_keys
from paddock.operators.common import Seasons, season_filter
from paddock.operators.sqlkey import key_sql as _k

SESSION = ["Season", "EventName", "SessionType"]

# Count column of each race feed in the load reports.
_ROWS = {"results": "results_rows", "weather": "weather_rows", "laps": "lap_rows", "telemetry": "telemetry_rows"}


def _stack_counts(counts: dict[str, DataFrame], by: list[str]) -> DataFrame:
    """Outer-combine per-feed count tables (one column each, 0 when absent).

    Every feed is counted on its own first (partial aggregation keeps the
    shuffle to one row per group and task), then the small count tables are
    unioned and summed instead of joined.
    """
    names = list(counts)
    parts = [
        df.select(*by, *[(F.col("_n") if n == name else F.lit(0).cast("long")).alias(n) for n in names])
        for name, df in counts.items()
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.groupBy(*by).agg(*[F.sum(n).alias(n) for n in names])


def session_feed_coverage(feeds: dict[str, DataFrame]) -> DataFrame:
    """Row counts of every feed per landed session, 0 where a feed has none.

    ``feeds`` maps the output column name (e.g. ``results_rows``) to the feed.
    """
    counts = {
        name: feed.groupBy(*SESSION).agg(F.count(F.lit(1)).alias("_n")) for name, feed in feeds.items()
    }
    out = _stack_counts(counts, SESSION)
    return out.select(*SESSION, event_key().alias("EventDWKey"), *feeds)


def race_feed_counts(feeds: dict[str, DataFrame], season: Seasons = None) -> DataFrame:
    """Race-session row counts per event key for each feed, 0 where a feed has none.

    Rows are counted per raw (Season, EventName) first, with partial
    aggregation on the scanned columns; the key is then built on that small
    table, so no per-row key is ever computed.
    """
    counts = {}
    for name, feed in feeds.items():
        per_name = (
            feed.where(is_race_session() & season_filter(F.col("Season"), season))
            .groupBy("Season", "EventName")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        counts[name] = (
            per_name.withColumn("EventDWKey", event_key())
            .groupBy("EventDWKey")
            .agg(F.sum("_n").alias("_n"))
        )
    return _stack_counts(counts, ["EventDWKey"])


def missing_feed_report(schedule: DataFrame, feeds: dict[str, DataFrame], season: Seasons = None):
    """Pending races of the season(s) that lack at least one of the four race feeds.

    ``feeds`` maps results/weather/laps/telemetry to the landed feed.
    """
    keys = pending_keys(schedule, season)
    counts = race_feed_counts(feeds, season)
    report = keys.join(counts, "EventDWKey", "left").select(
        "EventDWKey",
        *[(F.coalesce(F.col(n), F.lit(0)) > 0).alias(f"has_{n}") for n in feeds],
    )
    return report.where(~reduce(lambda a, b: a & b, [F.col(f"has_{n}") for n in feeds]))


def loaded_races_with_feeds(schedule: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Races flagged loaded that have landed race rows in any feed, with counts."""
    loaded = schedule.where(flag_is("EventDWLoad", "y")).select("EventDWKey").distinct()
    counts = race_feed_counts(feeds)
    return loaded.join(counts, "EventDWKey", "inner").select(
        "EventDWKey", *[F.col(n).alias(_ROWS.get(n, f"{n}_rows")) for n in feeds]
    )


def repeated_rows(table: DataFrame, name: str) -> DataFrame:
    """Total, distinct and repeated row counts of one table.

    Distinct rows come from a group-by over every column: nulls group
    together and NaN equals NaN, as the count requires.  Most rows are no
    repeats, so they are spread out before they are grouped: a task that groups
    the rows it reads would hold nearly all of them.  Rows with 0.0 and -0.0, or
    with different NaNs, go to the same task, so they move only once.
    """
    per_row = table.repartition(*table.columns).groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeats", F.col("total_rows") - F.col("distinct_rows"))


def repeated_feed_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeat counts for every named table, one row each."""
    return reduce(DataFrame.unionByName, [repeated_rows(df, name) for name, df in tables.items()])


# Reference SQL (DuckDB, tables registered as views under their landed names).
def _count_by_session(table: str, column: str) -> str:
    return (
        f"SELECT Season, EventName, SessionType, '{column}' AS feed, count(*) AS n "
        f"FROM {table} GROUP BY 1, 2, 3"
    )


_COVERAGE = [
    ("session_results", "results_rows"),
    ("session_weather", "weather_rows"),
    ("session_laps", "lap_rows"),
    ("car_telemetry", "telemetry_rows"),
    ("car_positions", "position_rows"),
    ("race_control", "message_rows"),
]

SESSION_FEED_COVERAGE_SQL = (
    "WITH c AS ("
    + " UNION ALL ".join(_count_by_session(t, c) for t, c in _COVERAGE)
    + f") SELECT Season, EventName, SessionType, {_k()} AS EventDWKey, "
    + ", ".join(f"coalesce(sum(n) FILTER (WHERE feed = '{c}'), 0) AS {c}" for _, c in _COVERAGE)
    + " FROM c GROUP BY Season, EventName, SessionType"
)

_RACE_FEEDS = [
    ("session_results", "results"),
    ("session_weather", "weather"),
    ("session_laps", "laps"),
    ("car_telemetry", "telemetry"),
]

_RACE_COUNTS = (
    "WITH c AS ("
    + " UNION ALL ".join(
        f"SELECT {_k()} AS k, '{f}' AS feed, count(*) AS n FROM {t} WHERE SessionType = 'R' GROUP BY 1"
        for t, f in _RACE_FEEDS
    )
    + "), counts AS (SELECT k, "
    + ", ".join(f"coalesce(sum(n) FILTER (WHERE feed = '{f}'), 0) AS {f}" for _, f in _RACE_FEEDS)
    + " FROM c GROUP BY k)"
)

MISSING_FEED_REPORT_SQL = (
    _RACE_COUNTS
    + """
SELECT p.EventDWKey, coalesce(results, 0) > 0 AS has_results, coalesce(weather, 0) > 0 AS has_weather,
       coalesce(laps, 0) > 0 AS has_laps, coalesce(telemetry, 0) > 0 AS has_telemetry
FROM (SELECT DISTINCT EventDWKey FROM stored_schedule
      WHERE lower(Session5) = 'race' AND lower(EventDWLoad) = 'n') p
LEFT JOIN counts ON counts.k = p.EventDWKey
WHERE NOT (coalesce(results, 0) > 0 AND coalesce(weather, 0) > 0 AND coalesce(laps, 0) > 0
           AND coalesce(telemetry, 0) > 0)
"""
)

LOADED_RACES_WITH_FEEDS_SQL = (
    _RACE_COUNTS
    + """
SELECT l.EventDWKey, results AS results_rows, weather AS weather_rows, laps AS lap_rows,
       telemetry AS telemetry_rows
FROM (SELECT DISTINCT EventDWKey FROM stored_schedule WHERE lower(EventDWLoad) = 'y') l
JOIN counts ON counts.k = l.EventDWKey
"""
)

REPEATED_FEED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeats"
    for t in [
        "race_calendar",
        "stored_schedule",
        "session_results",
        "session_weather",
        "session_laps",
        "car_telemetry",
        "car_positions",
        "race_control",
    ]
)
