"""Reports that count and sum, on a few invented rows with nulls, NaN, repeats and empty groups, worked out by hand."""

import datetime as dt
import struct

from paddock import schemas
from paddock.operators import analysis, quality
from tests import fixtures as fx

NAN = float("nan")


def row(event="Alpha", session="R", season=2021, **more):
    return {"Season": season, "EventName": event, "SessionType": session} | more


def found(df, skip=0):
    """The rows as tuples without their first columns, in order."""
    return sorted((tuple(r)[skip:] for r in df.collect()), key=repr)


def test_season_points(spark):
    rows = [row(DriverNumber="1", Points=25.0)] * 2  # landed twice
    rows += [row("Bravo", DriverNumber="1", Points=NAN), row("Bravo", DriverNumber="1", Points=1.5), row("Bravo", "S", DriverNumber="1", Points=8.0)]
    rows += [row(DriverNumber="2", Points=None), row(DriverNumber=None, Points=4.0), row(season=2022, DriverNumber="1", Points=6.0), row("Bravo", "Q", DriverNumber="3", Points=1.0)]
    assert found(analysis.season_points(fx.frame(spark, schemas.SESSION_RESULTS, rows))) == [
        (2021, "1", 26.5, 2), (2021, "2", 0.0, 1), (2021, None, 4.0, 1), (2022, "1", 6.0, 1),
    ]


def test_race_incident_counts(spark):
    out = {"Category": "SafetyCar", "Status": "DEPLOYED"}
    first, later = dt.datetime(2021, 3, 7, 14), dt.datetime(2021, 3, 7, 15)
    rows = [row(Time=first, **out), row(Time=first, **out), row(Time=later, **out), row(Category="SafetyCar", Status="ENDING")]
    rows += [row(Category="SafetyCar"), row(Category="safetycar", Status="DEPLOYED"), row(Flag="RED"), row(Flag="red"), row(), row(session="Q", Flag="RED")]
    rows += [row("Bravo", Message="Pit exit open"), row("Charlie", "Q", **out)]
    assert found(analysis.race_incident_counts(fx.frame(spark, schemas.RACE_CONTROL, rows)), 1) == [("Alpha", 8, 2, 1), ("Bravo", 1, 0, 0)]


def test_pit_stops_per_driver(spark):
    rows = [row(DriverNumber="1", LapNumber=7.0, PitInTime=t) for t in (5, 5, 6, None)]  # one lap, whatever its rows say
    rows += [row(DriverNumber="1", LapNumber=20.0, PitInTime=0), row(DriverNumber="1", LapNumber=None, PitInTime=9)]
    rows += [row(DriverNumber="2", LapNumber=1.0), row("Bravo", DriverNumber="1", LapNumber=7.0, PitInTime=5), row("Bravo", "Q", DriverNumber="2", LapNumber=7.0, PitInTime=5)]
    assert found(analysis.pit_stops_per_driver(fx.frame(spark, schemas.SESSION_LAPS, rows)), 1) == [("Alpha", "1", 2), ("Alpha", "2", 0), ("Bravo", "1", 1)]


def test_driver_session_telemetry(spark):
    samples = [(3, 100.0), (3, 100.0), (1, 40.0), (0, 300.0), (None, 250.0), (4, NAN), (4, None), (4, 0.0)]
    rows = [row(Driver="1", nGear=g, Speed=v) for g, v in samples]
    rows += [row(Driver="2", nGear=2, Speed=NAN), row(session="Q", Driver="1", nGear=1, Speed=10.0)]
    assert found(analysis.driver_session_telemetry(fx.frame(spark, schemas.CAR_TELEMETRY, rows)), 2) == [
        ("Q", "1", 1, 1, 10.0, 10.0), ("R", "1", 8, 3, 300.0, 80.0), ("R", "2", 1, 0, None, None),
    ]


def test_missing_feeds_and_coverage(spark):
    def stored(name, flag="N", **more):
        return fx.event(2021, name, 1, 7) | {"EventYear": 2021, "EventDWLoad": flag, "EventDWKey": f"2021{name.upper()}"} | more

    schedule = [stored("Alpha"), stored("Alpha"), stored("Bravo", "n"), stored("Charlie", "Y"), stored("Delta", Session5=None), stored("Echo")]
    feeds = {
        "results": (schemas.SESSION_RESULTS, [row(), row("Bravo"), row("alpha ", "Q")]),
        "weather": (schemas.SESSION_WEATHER, [row(AirTemp=NAN), row("Bravo", "Q")]),
        "laps": (schemas.SESSION_LAPS, [row(), row("bra vo"), row("Bravo", season=2022)]),  # another spelling, the same key
        "telemetry": (schemas.CAR_TELEMETRY, [row(Driver="1", Speed=0.0), row("Bravo", Driver="1")]),
    }
    feeds = {name: fx.frame(spark, schema, rows) for name, (schema, rows) in feeds.items()}
    report = quality.missing_feed_report(fx.frame(spark, schemas.EVENT_SCHEDULE_SCHEMA, schedule), feeds)
    assert found(report) == [("2021BRAVO", True, False, True, True), ("2021ECHO", False, False, False, False)]
    assert found(quality.session_feed_coverage(feeds), 1) == [
        ("Alpha", "R", "2021ALPHA", 1, 1, 1, 1), ("Bravo", "Q", "2021BRAVO", 0, 1, 0, 0), ("Bravo", "R", "2021BRAVO", 1, 0, 0, 1),
        ("Bravo", "R", "2022BRAVO", 0, 0, 1, 0), ("alpha ", "Q", "2021ALPHA", 1, 0, 0, 0), ("bra vo", "R", "2021BRAVO", 0, 0, 1, 0),
    ]


def test_positions_and_stints(spark):
    results = [row(DriverNumber=n, GridPosition=g, Position=p) for n, g, p in [("1", 5.0, 2.0), ("1", 5.0, 2.0), ("2", 0.0, 1.0), ("3", 3.0, NAN), ("4", None, 4.0), ("5", 1.0, 6.0)]]
    results = fx.frame(spark, schemas.SESSION_RESULTS, results)
    gained = {r.DriverNumber: r.places_gained for r in analysis.position_changes(results).collect()}
    assert gained == {"1": 3.0, "2": None, "3": None, "4": None, "5": -5.0} and analysis.position_changes(results).count() == 5
    assert [(r["rank"], r.DriverNumber) for r in analysis.top_results(results).orderBy("rank").collect()] == [(1, "2"), (2, "1"), (3, "1")]
    laps = [row(DriverNumber="1", Stint=1.0, LapNumber=n, Compound=c, LapTime=t, IsAccurate=ok) for n, c, t, ok in
            [(2.0, "HARD", 80, True), (1.0, "SOFT", 100, True), (1.0, "SOFT", 100, True), (3.0, "HARD", 10, False), (4.0, None, None, True), (None, "WET", 90, None)]]
    assert found(analysis.stint_summary(fx.frame(spark, schemas.SESSION_LAPS, laps)), 3) == [(1.0, 4, 1.0, 4.0, "SOFT", 90.0)]


def test_zeros_of_either_sign_and_all_nans_repeat_each_other(spark):
    other_nan = struct.unpack("<d", struct.pack("<Q", 0xFFF8000000000001))[0]
    rows = [row(Speed=v, Time=t) for t in range(100) for v in (0.0, -0.0, NAN, other_nan, None, None, 1.5)]
    counted = quality.repeated_feed_rows({"samples": fx.frame(spark, schemas.CAR_TELEMETRY, rows)})
    assert found(counted) == [("samples", 700, 400, 300)]
    none = quality.repeated_feed_rows({"none": fx.frame(spark, schemas.CAR_TELEMETRY, [])})
    assert found(none) == [("none", 0, 0, 0)]
