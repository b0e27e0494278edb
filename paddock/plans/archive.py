"""Append-only archives of landed feeds.

Archives keep rows exactly as landed and apply no key, flag or dedup, so a
second run appends the same rows again; they are partitioned by Season so
readers of one season skip the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock import schemas
from paddock.operators.calendar import pending_keys
from paddock.operators.common import Seasons, race_rows, select_session
from paddock.operators.facts import rows_of_events
from paddock.operators.sqlkey import key_sql
from paddock.warehouse import Warehouse


#: The feeds of a session, by table name.
SESSION_FEEDS = ["session_results", "session_weather", "session_laps", "car_telemetry", "car_positions", "race_control"]


def _append(df: DataFrame, path: str) -> None:
    df.hint("rebalance", "Season").write.mode("append").partitionBy("Season").parquet(path)


def read_archive(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schemas.columns(schema))


def archive_session_feed(
    feed: DataFrame, session_type: str, path: str, season: Seasons = None, event_name: str | None = None
) -> DataFrame:
    """Append every row of a feed with the given session type, unchanged; with a
    season and an event name, only those of one session.  The archive folder is
    created on first use.  Returns the archive."""
    _append(select_session(feed, session_type, season, event_name), path)
    return read_archive(feed.sparkSession, path, feed.schema)


def archive_session(
    feeds: dict[str, DataFrame], season: int, event_name: str, session_type: str, folder: str
) -> dict[str, DataFrame]:
    """Append every row of one session to an archive table per feed, unchanged.

    ``feeds`` and the returned archives go by table name; each archive is a table of that
    name in ``folder``, created on first use even if its feed has no rows.  The warehouse
    is neither read nor written.
    """
    return {
        name: archive_session_feed(feed, session_type, f"{folder}/{name}", season, event_name) for name, feed in feeds.items()
    }


RESULTS_ARCHIVE = T.StructType(
    schemas.SESSION_RESULTS.fields + [T.StructField("RaceDWKey", T.StringType(), True)]
)


def archive_pending_results(
    warehouse: Warehouse, results: DataFrame, path: str, season: Seasons = None
) -> DataFrame:
    """Append the race results of the season's pending races, as landed plus
    their key as RaceDWKey, to a results archive (not to race_data).  No
    flag is set, so a rerun appends the same rows again.  Returns the archive."""
    keys = pending_keys(warehouse.read(schemas.EVENT_SCHEDULE), season)
    rows = rows_of_events(results, keys, season).withColumnRenamed("EventDWKey", "RaceDWKey")
    _append(rows.select(*schemas.columns(RESULTS_ARCHIVE)), path)
    return read_archive(warehouse.spark, path, RESULTS_ARCHIVE)


# Reference SQL (DuckDB, landed tables registered as views under their names).
QUALIFYING_LAPS_ARCHIVE_SQL = "SELECT * FROM session_laps WHERE SessionType = 'Q'"

PENDING_RESULTS_ARCHIVE_SQL = f"""
SELECT *, {key_sql()} AS RaceDWKey FROM session_results
WHERE SessionType = 'R' AND {key_sql()} IN (
    SELECT EventDWKey FROM stored_schedule
    WHERE lower(Session5) = 'race' AND lower(EventDWLoad) = 'n')
"""


def append_by_event(df: DataFrame, path: str) -> DataFrame:
    """Append keyed rows to a table partitioned by event key; returns the table."""
    (
        df.hint("rebalance", "EventDWKey")
        .write.mode("append")
        .partitionBy("EventDWKey")
        .parquet(path)
    )
    return read_archive(df.sparkSession, path, df.schema)


def scan_control_messages(control: DataFrame, path: str) -> DataFrame:
    """Race-control messages of every landed race, typed as landed (no cast to
    text, messages unchanged) and tagged with the event key, appended to a
    messages table partitioned by event."""
    return append_by_event(race_rows(control), path)


def scan_positions(positions: DataFrame, path: str) -> DataFrame:
    """Car position samples of every landed race (NaN coordinates stay), tagged
    with the event key, appended to a positions table partitioned by event."""
    return append_by_event(race_rows(positions), path)


CONTROL_MESSAGES_SQL = f"SELECT *, {key_sql()} AS EventDWKey FROM race_control WHERE SessionType = 'R'"

RACE_POSITIONS_SQL = f"SELECT *, {key_sql()} AS EventDWKey FROM car_positions WHERE SessionType = 'R'"

FIRST_RACE_ARCHIVE_SQL = (
    "WITH r AS (SELECT Season AS s, EventName AS e FROM session_results WHERE SessionType = 'R' ORDER BY s, e LIMIT 1) "
    + " UNION ALL ".join(
        f"SELECT '{t}' AS feed, (SELECT count(*) FROM {t}, r WHERE {_of}) AS archived_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {t}.* FROM {t}, r WHERE {_of})) AS distinct_rows"
        for _of in ["Season = s AND EventName = e AND SessionType = 'R'"]
        for t in SESSION_FEEDS
    )
)
