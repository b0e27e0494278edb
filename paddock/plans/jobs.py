"""Ready-to-run warehouse jobs over a folder of landed tables.

Each ``run_*`` function takes ``(spark, tables_dir)``, builds a fresh
warehouse under the session's shared checkpoint folder whose calendar starts
as the landed ``stored_schedule`` and whose fact tables start empty, runs the
job over every season, and returns what it wrote, read back from the
warehouse.  Event keys begin with the season, so one pass over every season
equals running the job season by season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions import is_race_session
from paddock.operators.drivers import driver_dimension
from paddock.operators.quality import repeated_feed_rows
from paddock.operators.ratings import driver_ratings
from paddock.plans import archive, loads, references, schedule
from paddock.session import new_run_folder
from paddock.sources import Landing
from paddock.warehouse import Warehouse


def fresh_warehouse(spark: SparkSession, land: Landing) -> Warehouse:
    """A new warehouse whose calendar is the landed stored calendar."""
    warehouse = Warehouse(spark, new_run_folder(spark, "warehouse"))
    warehouse.ensure_tables()
    warehouse.append(schemas.EVENT_SCHEDULE, land.stored_schedule())
    return warehouse


def run_sync_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse calendar after syncing every fetched season."""
    land = Landing(spark, tables_dir)
    return schedule.sync_schedule(fresh_warehouse(spark, land), land.calendar())


def run_calendar_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar-only daily job for every fetched season."""
    land = Landing(spark, tables_dir)
    return schedule.calendar_daily_job(fresh_warehouse(spark, land), land.calendar())


def run_load_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pending race: loaded or not, and rows written to each fact table."""
    land = Landing(spark, tables_dir)
    warehouse = fresh_warehouse(spark, land)
    report = loads.load_season(warehouse, land.calendar(), land.race_feeds())
    return loads.report_frame(spark, report)


def run_load_pending_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pending race of the stored calendar: loaded or not, and rows written."""
    land = Landing(spark, tables_dir)
    report = loads.load_pending_races(fresh_warehouse(spark, land), land.race_feeds())
    return loads.report_frame(spark, report)


def run_publish_events(spark: SparkSession, tables_dir: str, season: int = 2023) -> DataFrame:
    """Force-publish every event of one season, whatever its flag; returns the calendar."""
    land = Landing(spark, tables_dir)
    warehouse = fresh_warehouse(spark, land)
    keys = [
        r.EventDWKey
        for r in warehouse.read(schemas.EVENT_SCHEDULE)
        .where(F.col("EventYear") == F.lit(season))
        .select("EventDWKey")
        .distinct()
        .collect()
    ]
    loads.publish_events(warehouse, land.race_feeds(), keys)
    return warehouse.read(schemas.EVENT_SCHEDULE)


def run_reload_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the pending races, then reload every race that loaded; fact counts after."""
    land = Landing(spark, tables_dir)
    warehouse = fresh_warehouse(spark, land)
    report = loads.load_pending_races(warehouse, land.race_feeds())
    loaded = [r["EventDWKey"] for r in report if r["loaded"]]
    return loads.reload_race(warehouse, land.race_feeds(), loaded)


def run_backfill_all_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse calendar after loading every landed season."""
    land = Landing(spark, tables_dir)
    calendar = loads.backfill_all_seasons(
        fresh_warehouse(spark, land), land.calendar(), land.race_feeds()
    )
    return calendar.select("EventYear", "EventName", "EventDate", "Session5", "EventDWLoad", "EventDWKey")


def run_archive_session_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying laps appended to a new archive."""
    land = Landing(spark, tables_dir)
    return archive.archive_session_feed(land.laps(), "Q", new_run_folder(spark, "laps-archive"))


def run_archive_pending_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race results of the pending races appended to a new results archive."""
    land = Landing(spark, tables_dir)
    warehouse = fresh_warehouse(spark, land)
    return archive.archive_pending_results(
        warehouse, land.results(), new_run_folder(spark, "results-archive")
    )


def run_scan_control_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race-control messages of every race, appended to a new messages table."""
    land = Landing(spark, tables_dir)
    return archive.scan_control_messages(
        land.control_messages(), new_run_folder(spark, "control-messages")
    )


def run_scan_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car positions of every race, appended to a new positions table."""
    land = Landing(spark, tables_dir)
    return archive.scan_positions(land.positions(), new_run_folder(spark, "positions"))


def run_refresh_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse calendar after every event took over its latest fetch."""
    land = Landing(spark, tables_dir)
    return schedule.refresh_calendar(fresh_warehouse(spark, land), land.calendar())[0]


def run_mark_cancelled_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse calendar after cancelled events were taken off the work list."""
    land = Landing(spark, tables_dir)
    marked = schedule.mark_cancelled_events(fresh_warehouse(spark, land), land.calendar(), land.results())
    return marked.select("EventYear", "RoundNumber", "EventName", "EventDate", "EventDWLoad", "EventDWKey")


def run_check_feed_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every feed that refer to an unknown event or car, set aside in new quarantine tables."""
    land = Landing(spark, tables_dir)
    feeds = {name: land.table(name) for name in archive.SESSION_FEEDS}
    return references.check_feed_references(feeds, land.stored_schedule(), land.calendar(), new_run_folder(spark, "quarantine"))


def run_archive_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first landed race, archived feed by feed: rows and distinct rows of each archive."""
    land = Landing(spark, tables_dir)
    race = land.results().where(is_race_session()).orderBy("Season", "EventName").first()
    season, name = (race.Season, race.EventName) if race else (0, "")
    feeds = {name: land.table(name) for name in archive.SESSION_FEEDS}
    archives = archive.archive_session(feeds, season, name, "R", new_run_folder(spark, "session-archive"))
    counted = repeated_feed_rows(archives)
    return counted.select(F.col("table_name").alias("feed"), F.col("total_rows").alias("archived_rows"), "distinct_rows")


def run_driver_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The driver dimension, written to a warehouse table of its own and read back."""
    land = Landing(spark, tables_dir)
    return fresh_warehouse(spark, land).replace_dimension("driver_dimension", driver_dimension(land.results(), land.calendar()))


def run_driver_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver's strength on one scale, from who finished ahead of whom in all landed races."""
    return driver_ratings(Landing(spark, tables_dir).results())
