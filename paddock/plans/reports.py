"""Read-only reports over a folder of landed tables.

Every ``run_*`` function takes ``(spark, tables_dir)``, reads the landed tables
it needs with their declared schemas and returns a lazy DataFrame; nothing is
collected.  Reports with a season parameter cover every season when it is
left out, which equals running them season by season and stacking the rows,
because event keys begin with the season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.functions.text import stringify
from paddock.operators import analysis, calendar, championship, conditions, facts, joins, laps, quality, timeseries, tracks
from paddock.operators.common import Seasons
from paddock.sources import Landing


def run_event_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural event key of every fetched calendar row."""
    return calendar.event_keys(Landing(spark, tables_dir).calendar())


def run_event_hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 event key over the raw season and name of every fetched row."""
    return calendar.event_hash_keys(Landing(spark, tables_dir).calendar())


def run_new_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched rows whose key the warehouse calendar does not hold yet."""
    land = Landing(spark, tables_dir)
    return calendar.new_events(land.calendar(), land.stored_schedule())


def run_pending_races(spark: SparkSession, tables_dir: str, season: Seasons = None) -> DataFrame:
    """The work list of unloaded races."""
    return calendar.pending_races(Landing(spark, tables_dir).stored_schedule(), season)


def run_match_stored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched events that are stored and still pending."""
    land = Landing(spark, tables_dir)
    return calendar.match_stored_events(land.calendar(), land.stored_schedule())


def run_rescheduled_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events whose latest fetched date differs from the stored one."""
    land = Landing(spark, tables_dir)
    return calendar.rescheduled_events(land.calendar(), land.stored_schedule())


def run_colliding_event_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that merge several distinct raw names."""
    return calendar.colliding_event_keys(Landing(spark, tables_dir).calendar())


def run_calendar_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season's calendar as of its latest fetch."""
    return calendar.calendar_latest_snapshot(Landing(spark, tables_dir).calendar())


def run_calendar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every event's dates across fetches."""
    return calendar.calendar_versions(Landing(spark, tables_dir).calendar())


def run_scan_session_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored calendar entry of each landed session."""
    land = Landing(spark, tables_dir)
    return calendar.scan_session_event(land.stored_schedule(), *land.race_feeds().values())


def run_race_weather_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """weather_data rows for every landed race."""
    return facts.race_weather_summary(Landing(spark, tables_dir).weather())


def run_pending_race_weather(spark: SparkSession, tables_dir: str, season: Seasons = None):
    """The weather at each race still to be loaded."""
    land = Landing(spark, tables_dir)
    return facts.pending_race_weather(land.stored_schedule(), land.weather(), season)


def run_weather_means_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather summary of every landed session."""
    return facts.weather_means_all(Landing(spark, tables_dir).weather())


def run_moving_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry samples in gear and moving."""
    return facts.moving_samples(Landing(spark, tables_dir).telemetry())


def run_project_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """race_data rows for every landed race."""
    return facts.project_results(Landing(spark, tables_dir).results())


def run_project_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """lap_data rows for every landed race."""
    return facts.project_laps(Landing(spark, tables_dir).laps())


def run_project_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """car_data rows for every landed race."""
    return facts.project_telemetry(Landing(spark, tables_dir).telemetry())


def run_pending_feed_rows(spark: SparkSession, tables_dir: str, season: Seasons = None):
    """Telemetry rows of the pending races, tagged with their key."""
    land = Landing(spark, tables_dir)
    return facts.pending_feed_rows(land.stored_schedule(), land.telemetry(), season)


def run_top_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First three results of every landed session."""
    return analysis.top_results(Landing(spark, tables_dir).results(), 3)


def run_fastest_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's fastest accurate race lap."""
    return analysis.fastest_laps(Landing(spark, tables_dir).laps())


def run_lap_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile accurate lap time per race."""
    return analysis.lap_time_quantiles(Landing(spark, tables_dir).laps())


def run_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 99th-percentile moving speed per car and session."""
    return analysis.speed_quantiles(Landing(spark, tables_dir).telemetry())


def run_pit_stops_per_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pit stops per driver and race."""
    return analysis.pit_stops_per_driver(Landing(spark, tables_dir).laps())


def run_season_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Championship points per car number and season."""
    return analysis.season_points(Landing(spark, tables_dir).results())


def run_driver_identity_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car number to driver code, name and team per session."""
    return analysis.driver_identity_map(Landing(spark, tables_dir).results())


def run_race_incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race-control messages, safety cars and red flags per race."""
    return analysis.race_incident_counts(Landing(spark, tables_dir).control_messages())


def run_driver_session_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample counts and speeds per car and session."""
    return analysis.driver_session_telemetry(Landing(spark, tables_dir).telemetry())


def run_session_feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the six session feeds per landed session."""
    land = Landing(spark, tables_dir)
    return quality.session_feed_coverage(
        {
            "results_rows": land.results(),
            "weather_rows": land.weather(),
            "lap_rows": land.laps(),
            "telemetry_rows": land.telemetry(),
            "position_rows": land.positions(),
            "message_rows": land.control_messages(),
        }
    )


def run_missing_feed_report(spark: SparkSession, tables_dir: str, season: Seasons = None):
    """Pending races that cannot load because a race feed has no rows."""
    land = Landing(spark, tables_dir)
    return quality.missing_feed_report(land.stored_schedule(), land.race_feeds(), season)


def run_loaded_races_with_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded races that have landed race rows (candidates for a reload)."""
    land = Landing(spark, tables_dir)
    return quality.loaded_races_with_feeds(land.stored_schedule(), land.race_feeds())


def run_repeated_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-repeat counts of every landed table."""
    land = Landing(spark, tables_dir)
    names = [
        "race_calendar",
        "stored_schedule",
        "session_results",
        "session_weather",
        "session_laps",
        "car_telemetry",
        "car_positions",
        "race_control",
    ]
    return quality.repeated_feed_rows({n: land.table(n) for n in names})


def run_stringify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather feed in the all-text staging form."""
    return stringify(Landing(spark, tables_dir).weather(), {"Time"})


def run_telemetry_sample_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest hole in each car's telemetry per session."""
    return timeseries.telemetry_sample_gaps(Landing(spark, tables_dir).telemetry())


def run_laps_with_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every telemetry sample with the lap it was recorded in."""
    land = Landing(spark, tables_dir)
    return timeseries.laps_with_telemetry(land.telemetry(), land.laps())


def run_merge_car_and_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car and position samples merged into one interpolated series per car."""
    land = Landing(spark, tables_dir)
    return timeseries.merge_car_and_position(land.telemetry(), land.positions())


def run_enrich_matching_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race results where only each winner carries their fastest lap."""
    land = Landing(spark, tables_dir)
    return joins.winners_with_fastest_lap(land.results(), land.laps())


def run_stint_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps, compound and mean lap time of every stint of every race."""
    return analysis.stint_summary(Landing(spark, tables_dir).laps())


def run_position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid versus finishing position per car and race."""
    return analysis.position_changes(Landing(spark, tables_dir).results())


def run_lap_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed, throttle and braking profile of every lap from its telemetry."""
    land = Landing(spark, tables_dir)
    return timeseries.lap_profiles(land.telemetry(), land.laps())


def run_lap_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running order of every race, lap by lap."""
    return laps.lap_chart(Landing(spark, tables_dir).laps())


def run_tyre_wear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap time that each tyre compound loses per lap of age in every race."""
    return laps.tyre_wear(Landing(spark, tables_dir).laps())


def run_fastest_lap_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed against distance over each car's fastest lap of every session."""
    land = Landing(spark, tables_dir)
    return laps.fastest_lap_traces(land.laps(), land.telemetry())


def run_track_speed_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed on each patch of track in every race."""
    land = Landing(spark, tables_dir)
    return tracks.track_speed_map(land.positions(), land.telemetry())


def run_championship_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The championship table after every landed race."""
    land = Landing(spark, tables_dir)
    return championship.championship_standings(land.results(), land.calendar())


def run_lap_time_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where on the lap each car loses time to the session's fastest lap."""
    land = Landing(spark, tables_dir)
    return laps.lap_time_losses(land.laps(), land.telemetry())


def run_lap_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lap with the weather it began in and the flags shown during it."""
    land = Landing(spark, tables_dir)
    return conditions.lap_conditions(land.laps(), land.weather(), land.table("race_control"))
