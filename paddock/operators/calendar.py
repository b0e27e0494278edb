"""Calendar operators: event keys, insert-if-absent candidates, the work list and
calendar history.

The calendar tables are small and do not grow with the session feeds (a few
dozen events per season), so the windows here run over a bounded number of
fetches per season or key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions import event_hash_key, event_key, flag_is
from paddock.operators.common import Seasons, season_filter
from paddock.operators.sqlkey import key_sql as _k


def keyed_calendar(calendar: DataFrame) -> DataFrame:
    """Fetched calendar rows with a name, tagged with their event key.

    A null name cannot build a key; such rows are rejected here.
    """
    return calendar.where(F.col("EventName").isNotNull()).withColumn("EventDWKey", event_key())


def event_keys(calendar: DataFrame) -> DataFrame:
    """The natural key of every fetched calendar row with a name (repeats kept)."""
    return keyed_calendar(calendar).select("Season", "FetchedAt", "EventName", "EventDWKey")


def event_hash_keys(calendar: DataFrame) -> DataFrame:
    """SHA-256 key over the raw season and name of every fetched row with a name."""
    return calendar.where(F.col("EventName").isNotNull()).select(
        "Season", "FetchedAt", "EventName", event_hash_key().alias("EventHashKey")
    )


def tag_schedule(calendar: DataFrame) -> DataFrame:
    """Fetched rows in warehouse-calendar form: the 18 fetched columns unchanged,
    then EventYear = Season, EventDWLoad = 'N' and the event key."""
    keyed = keyed_calendar(calendar)
    return keyed.select(
        *schemas.CALENDAR_COLUMNS,
        F.col("Season").alias("EventYear"),
        F.lit("N").alias("EventDWLoad"),
        "EventDWKey",
    )


def new_events(calendar: DataFrame, stored: DataFrame) -> DataFrame:
    """Fetched rows whose key is on no stored row: an anti join on the key alone,
    so repeated fetched rows (and rows of several fetches) all stay."""
    fetched = keyed_calendar(calendar)
    stored_keys = stored.select("EventDWKey")
    return fetched.join(stored_keys, "EventDWKey", "left_anti").select(
        "Season", "FetchedAt", "RoundNumber", "EventName", "EventDate", "EventDWKey"
    )


def first_appearances(calendar: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows that insert-if-absent adds when fetches are applied in FetchedAt order.

    A key absent from the stored calendar enters from the earliest fetch that
    contains it, with every row of that fetch carrying the key (repeats and
    name twins included); later fetches find it stored and add nothing.  Keys
    begin with the season, so the seasons are independent and every fetch of
    every season can be applied in one pass.
    """
    fetched = keyed_calendar(calendar).join(stored.select("EventDWKey"), "EventDWKey", "left_anti")
    first = fetched.groupBy("EventDWKey").agg(F.min("FetchedAt").alias("FetchedAt"))
    return fetched.join(first, ["EventDWKey", "FetchedAt"], "left_semi")


def pending_races(schedule: DataFrame, season: Seasons = None) -> DataFrame:
    """The work list: calendar rows of the season(s) that hold a race and are not loaded.

    Session5 and the flag compare ignoring case; a null Session5 (test events)
    never qualifies, and there is no date test, so future races count.
    """
    return schedule.where(
        season_filter(F.col("EventYear"), season)
        & flag_is("Session5", "race")
        & flag_is("EventDWLoad", "n")
    ).select("EventYear", "EventName", "EventDWKey")


def pending_keys(schedule: DataFrame, season: Seasons = None) -> DataFrame:
    """Distinct keys of the work list, with their season (for partition pruning)."""
    return (
        pending_races(schedule, season)
        .select(F.col("EventYear").alias("Season"), "EventDWKey")
        .distinct()
    )


def match_stored_events(calendar: DataFrame, stored: DataFrame) -> DataFrame:
    """Fetched rows paired with the stored rows of the same key that are still pending."""
    fetched = keyed_calendar(calendar).select(
        "EventDWKey",
        "FetchedAt",
        F.col("EventName").alias("fetched_EventName"),
        F.col("EventDate").alias("fetched_EventDate"),
    )
    pending = stored.where(flag_is("EventDWLoad", "n")).select(
        "EventDWKey",
        F.col("EventName").alias("stored_EventName"),
        F.col("EventDate").alias("stored_EventDate"),
        "EventDWLoad",
    )
    return fetched.join(pending, "EventDWKey", "inner").select(
        "EventDWKey",
        "FetchedAt",
        "fetched_EventName",
        "fetched_EventDate",
        "stored_EventName",
        "stored_EventDate",
        "EventDWLoad",
    )


def rescheduled_events(calendar: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored events whose dates in their latest fetch differ from the stored dates.

    Set equality is decided with a full outer join of distinct (key, date)
    pairs, so no per-key list is ever collected.
    """
    fetched = keyed_calendar(calendar)
    latest = fetched.groupBy("EventDWKey").agg(F.max("FetchedAt").alias("FetchedAt"))
    in_latest = fetched.join(latest, ["EventDWKey", "FetchedAt"], "left_semi")
    # Sets of dates: a null date is no value, as in SQL set aggregates.
    fetched_pairs = (
        in_latest.where(F.col("EventDate").isNotNull()).select("EventDWKey", "EventDate").distinct()
    )
    stored_pairs = (
        stored.where(F.col("EventDate").isNotNull())
        .select("EventDWKey", "EventDate")
        .join(latest.select("EventDWKey"), "EventDWKey", "left_semi")
        .distinct()
    )
    f, s = fetched_pairs.alias("f"), stored_pairs.alias("s")
    paired = f.join(
        s,
        (F.col("f.EventDWKey") == F.col("s.EventDWKey"))
        & (F.col("f.EventDate") == F.col("s.EventDate")),
        "full_outer",
    )
    # A key differs when one of its dates is on one side only; the key must be
    # both stored and fetched.
    changed = (
        paired.select(
            F.coalesce("f.EventDWKey", "s.EventDWKey").alias("EventDWKey"),
            (F.col("f.EventDWKey").isNull() | F.col("s.EventDWKey").isNull()).alias("_diff"),
        )
        .groupBy("EventDWKey")
        .agg(F.max("_diff").alias("_diff"))
        .where("_diff")
        .select("EventDWKey")
    )
    stored_date = stored.groupBy("EventDWKey").agg(F.min("EventDate").alias("stored_date"))
    fetched_date = in_latest.groupBy("EventDWKey").agg(F.min("EventDate").alias("fetched_date"))
    return changed.join(stored_date, "EventDWKey").join(fetched_date, "EventDWKey")


def colliding_event_keys(calendar: DataFrame) -> DataFrame:
    """Keys built from two or more distinct raw names (compared exactly)."""
    return (
        keyed_calendar(calendar)
        .groupBy("EventDWKey")
        .agg(
            F.countDistinct("EventName").alias("names"),
            F.countDistinct("RoundNumber").alias("rounds"),
        )
        .where(F.col("names") >= 2)
    )


def latest_fetches(calendar: DataFrame) -> DataFrame:
    """The rows of each season's most recent fetch, as landed."""
    latest = calendar.groupBy("Season").agg(F.max("FetchedAt").alias("FetchedAt"))
    return calendar.join(latest, ["Season", "FetchedAt"], "left_semi")


#: The fetched columns that later fetches may correct; the name gives the key and stays.
VERSIONED = [c for c in schemas.CALENDAR_COLUMNS if c != "EventName"]


def latest_versions(calendar: DataFrame) -> DataFrame:
    """(EventDWKey, latest, disputed): what the last fetch holding each key says of the event.

    ``latest`` has the ``VERSIONED`` columns.  Rows of that fetch that differ from each
    other, null being a value of its own, make the key disputed.
    """
    keyed = keyed_calendar(calendar)
    newest = keyed.groupBy("EventDWKey").agg(F.max("FetchedAt").alias("FetchedAt"))
    says = F.struct(*VERSIONED)
    return keyed.join(newest, ["EventDWKey", "FetchedAt"], "left_semi").groupBy("EventDWKey").agg(
        F.min(says).alias("latest"), (~F.min(says).eqNullSafe(F.max(says))).alias("disputed")
    )


def calendar_latest_snapshot(calendar: DataFrame) -> DataFrame:
    """Each season's events as of its most recent fetch, exact repeats removed."""
    snapshot = latest_fetches(calendar).where(F.col("EventName").isNotNull()).dropDuplicates()
    return snapshot.select(
        "Season",
        "RoundNumber",
        "EventName",
        "EventDate",
        "EventFormat",
        "Session5",
        event_key().alias("EventDWKey"),
    )


def calendar_versions(calendar: DataFrame) -> DataFrame:
    """Validity intervals of each event's dates across the fetches of its season.

    A version is a maximal run of consecutive fetches in which the key is
    present with the same EventDate and Session5Date; a fetch without the key
    ends the run.  valid_to is the next fetch of the season after the run, or
    null when the run reaches the season's latest fetch.
    """
    fetches = (
        calendar.select("Season", "FetchedAt")
        .distinct()
        .withColumn("_fetch", F.row_number().over(Window.partitionBy("Season").orderBy("FetchedAt")))
    )
    per_fetch = (
        keyed_calendar(calendar)
        .groupBy("Season", "FetchedAt", "EventDWKey")
        .agg(F.min("EventDate").alias("EventDate"), F.min("Session5Date").alias("Session5Date"))
        .join(fetches, ["Season", "FetchedAt"])
    )
    by_key = Window.partitionBy("EventDWKey").orderBy("_fetch")
    starts = per_fetch.withColumn(
        "_new_run",
        (
            F.lag("_fetch").over(by_key).isNull()
            | (F.lag("_fetch").over(by_key) != F.col("_fetch") - 1)
            | ~F.lag("EventDate").over(by_key).eqNullSafe(F.col("EventDate"))
            | ~F.lag("Session5Date").over(by_key).eqNullSafe(F.col("Session5Date"))
        ).cast("int"),
    ).withColumn(
        "_run", F.sum("_new_run").over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = starts.groupBy("Season", "EventDWKey", "_run").agg(
        F.min("FetchedAt").alias("valid_from"),
        F.max("_fetch").alias("_last"),
        F.first("EventDate").alias("EventDate"),
        F.first("Session5Date").alias("Session5Date"),
    )
    following = fetches.select(
        "Season", (F.col("_fetch") - 1).alias("_last"), F.col("FetchedAt").alias("valid_to")
    )
    return runs.join(following, ["Season", "_last"], "left").select(
        "EventDWKey", "EventDate", "Session5Date", "valid_from", "valid_to"
    )


def landed_sessions(*feeds: DataFrame) -> DataFrame:
    """Distinct sessions present in any of the given feeds."""
    sessions = None
    for feed in feeds:
        s = feed.select("Season", "EventName", "SessionType").distinct()
        sessions = s if sessions is None else sessions.unionByName(s)
    return sessions.distinct()


def scan_session_event(stored: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Each landed session matched to the stored calendar rows of its event key."""
    sessions = landed_sessions(*feeds).withColumn("EventDWKey", event_key())
    calendar = stored.select("EventDWKey", "RoundNumber", "EventDate", "EventDWLoad")
    return sessions.join(calendar, "EventDWKey", "left").select(
        "Season",
        "EventName",
        "SessionType",
        "EventDWKey",
        "RoundNumber",
        "EventDate",
        "EventDWLoad",
    )


# Reference SQL (DuckDB, tables registered as views under their landed names)
# stating each report's result; the tests compare the DataFrame with it.

EVENT_KEY_SQL = f"""
SELECT Season, FetchedAt, EventName, {_k()} AS EventDWKey
FROM race_calendar WHERE EventName IS NOT NULL
"""

EVENT_HASH_KEY_SQL = """
SELECT Season, FetchedAt, EventName, sha256(CAST(Season AS VARCHAR) || EventName) AS EventHashKey
FROM race_calendar WHERE EventName IS NOT NULL
"""

NEW_EVENTS_SQL = f"""
SELECT Season, FetchedAt, RoundNumber, EventName, EventDate, k AS EventDWKey
FROM (SELECT *, {_k()} AS k FROM race_calendar WHERE EventName IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM stored_schedule s WHERE s.EventDWKey = c.k)
"""

PENDING_RACES_SQL = """
SELECT EventYear, EventName, EventDWKey FROM stored_schedule
WHERE lower(Session5) = 'race' AND lower(EventDWLoad) = 'n'
"""

MATCH_STORED_EVENTS_SQL = f"""
SELECT c.k AS EventDWKey, c.FetchedAt, c.EventName AS fetched_EventName,
       c.EventDate AS fetched_EventDate, s.EventName AS stored_EventName,
       s.EventDate AS stored_EventDate, s.EventDWLoad
FROM (SELECT *, {_k()} AS k FROM race_calendar WHERE EventName IS NOT NULL) c
JOIN stored_schedule s ON s.EventDWKey = c.k
WHERE lower(s.EventDWLoad) = 'n'
"""

RESCHEDULED_EVENTS_SQL = f"""
WITH c AS (SELECT *, {_k()} AS k FROM race_calendar WHERE EventName IS NOT NULL),
latest AS (SELECT k, max(FetchedAt) AS f FROM c GROUP BY k),
fd AS (SELECT c.k, list_sort(list_distinct(list(c.EventDate))) AS dates, min(c.EventDate) AS fetched_date
       FROM c JOIN latest l ON c.k = l.k AND c.FetchedAt = l.f GROUP BY c.k),
sd AS (SELECT EventDWKey AS k, list_sort(list_distinct(list(EventDate))) AS dates,
              min(EventDate) AS stored_date
       FROM stored_schedule GROUP BY EventDWKey)
SELECT sd.k AS EventDWKey, sd.stored_date, fd.fetched_date
FROM sd JOIN fd ON sd.k = fd.k WHERE sd.dates <> fd.dates
"""

COLLIDING_EVENT_KEYS_SQL = f"""
SELECT {_k()} AS EventDWKey, count(DISTINCT EventName) AS names,
       count(DISTINCT RoundNumber) AS rounds
FROM race_calendar WHERE EventName IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT EventName) >= 2
"""

CALENDAR_LATEST_SNAPSHOT_SQL = f"""
SELECT Season, RoundNumber, EventName, EventDate, EventFormat, Session5, {_k()} AS EventDWKey
FROM (SELECT DISTINCT * FROM race_calendar c
      WHERE EventName IS NOT NULL
        AND FetchedAt = (SELECT max(FetchedAt) FROM race_calendar x WHERE x.Season = c.Season))
"""

CALENDAR_VERSIONS_SQL = f"""
WITH f AS (SELECT Season, FetchedAt, row_number() OVER (PARTITION BY Season ORDER BY FetchedAt) AS i
           FROM (SELECT DISTINCT Season, FetchedAt FROM race_calendar)),
p AS (SELECT c.Season, c.FetchedAt, {_k("c.Season", "c.EventName")} AS k,
             min(EventDate) AS d, min(Session5Date) AS s5
      FROM race_calendar c WHERE EventName IS NOT NULL GROUP BY 1, 2, 3),
q AS (SELECT p.*, f.i,
             CASE WHEN lag(f.i) OVER w IS NULL OR lag(f.i) OVER w <> f.i - 1
                    OR lag(d) OVER w IS DISTINCT FROM d OR lag(s5) OVER w IS DISTINCT FROM s5
                  THEN 1 ELSE 0 END AS new_run
      FROM p JOIN f USING (Season, FetchedAt) WINDOW w AS (PARTITION BY k ORDER BY f.i)),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY k ORDER BY i ROWS UNBOUNDED PRECEDING) AS run FROM q),
v AS (SELECT Season, k, run, min(FetchedAt) AS valid_from, max(i) AS last_i,
             any_value(d) AS d, any_value(s5) AS s5 FROM r GROUP BY Season, k, run)
SELECT v.k AS EventDWKey, v.d AS EventDate, v.s5 AS Session5Date, v.valid_from,
       f.FetchedAt AS valid_to
FROM v LEFT JOIN f ON f.Season = v.Season AND f.i = v.last_i + 1
"""

SCAN_SESSION_EVENT_SQL = f"""
WITH s AS (SELECT DISTINCT Season, EventName, SessionType FROM (
    SELECT Season, EventName, SessionType FROM session_results UNION ALL
    SELECT Season, EventName, SessionType FROM session_weather UNION ALL
    SELECT Season, EventName, SessionType FROM session_laps UNION ALL
    SELECT Season, EventName, SessionType FROM car_telemetry))
SELECT s.Season, s.EventName, s.SessionType, {_k("s.Season", "s.EventName")} AS EventDWKey,
       c.RoundNumber, c.EventDate, c.EventDWLoad
FROM s LEFT JOIN stored_schedule c ON c.EventDWKey = {_k("s.Season", "s.EventName")}
"""
