"""Declared schemas of the landed feeds and of the warehouse tables.

Feeds are read with these schemas rather than inferred ones, so that a landed
file with a changed column type fails at the scan instead of deep inside a job.
Durations are BIGINT microseconds on the session clock; timestamps carry no
time zone (local track time).
"""

from pyspark.sql import types as T

# Columns that address one session in every session feed.
SESSION_COLUMNS = ["Season", "EventName", "SessionType"]

# The five warehouse fact/dimension tables.
EVENT_SCHEDULE = "event_schedule"
RACE_DATA = "race_data"
WEATHER_DATA = "weather_data"
LAP_DATA = "lap_data"
CAR_DATA = "car_data"
FACT_TABLES = [RACE_DATA, WEATHER_DATA, LAP_DATA, CAR_DATA]

# Column that ties a fact row to its calendar event.
EVENT_KEY = "EventDWKey"


_TYPES = {
    "BIGINT": T.LongType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _struct(fields: str) -> T.StructType:
    """A nullable StructType from 'Name TYPE, Name TYPE, ...' (flat, five types)."""
    pairs = [f.split() for f in fields.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in pairs])


_CALENDAR_FIELDS = (
    "RoundNumber BIGINT, Country STRING, Location STRING, OfficialEventName STRING, "
    "EventDate TIMESTAMP_NTZ, EventName STRING, EventFormat STRING, "
    "Session1 STRING, Session1Date TIMESTAMP_NTZ, Session2 STRING, Session2Date TIMESTAMP_NTZ, "
    "Session3 STRING, Session3Date TIMESTAMP_NTZ, Session4 STRING, Session4Date TIMESTAMP_NTZ, "
    "Session5 STRING, Session5Date TIMESTAMP_NTZ, F1ApiSupport BOOLEAN"
)

# One row per event per fetch of a season's calendar.
RACE_CALENDAR = _struct("Season BIGINT, FetchedAt TIMESTAMP_NTZ, " + _CALENDAR_FIELDS)

# The 18 calendar columns an event keeps in the warehouse, in table order.
CALENDAR_COLUMNS = [f.name for f in _struct(_CALENDAR_FIELDS).fields]

# Warehouse calendar: the fetched columns plus year, load flag and event key.
EVENT_SCHEDULE_SCHEMA = _struct(
    _CALENDAR_FIELDS + ", EventYear BIGINT, EventDWLoad STRING, EventDWKey STRING"
)

_ADDRESS = "Season BIGINT, EventName STRING, SessionType STRING, "

SESSION_RESULTS = _struct(
    _ADDRESS
    + "DriverNumber STRING, BroadcastName STRING, Abbreviation STRING, TeamName STRING, "
    "TeamColor STRING, FirstName STRING, LastName STRING, FullName STRING, Position DOUBLE, "
    "GridPosition DOUBLE, Time BIGINT, Status STRING, Points DOUBLE"
)

SESSION_WEATHER = _struct(
    _ADDRESS
    + "Time BIGINT, AirTemp DOUBLE, Humidity DOUBLE, Pressure DOUBLE, Rainfall BOOLEAN, "
    "TrackTemp DOUBLE, WindDirection BIGINT, WindSpeed DOUBLE"
)

SESSION_LAPS = _struct(
    _ADDRESS
    + "Time BIGINT, DriverNumber STRING, LapTime BIGINT, LapNumber DOUBLE, PitOutTime BIGINT, "
    "PitInTime BIGINT, Sector1Time BIGINT, Sector2Time BIGINT, Sector3Time BIGINT, "
    "Sector1SessionTime BIGINT, Sector2SessionTime BIGINT, Sector3SessionTime BIGINT, "
    "SpeedI1 DOUBLE, SpeedI2 DOUBLE, SpeedFL DOUBLE, SpeedST DOUBLE, IsPersonalBest BOOLEAN, "
    "Compound STRING, TyreLife DOUBLE, FreshTyre BOOLEAN, Stint DOUBLE, LapStartTime BIGINT, "
    "Team STRING, Driver STRING, TrackStatus STRING, IsAccurate BOOLEAN, "
    "LapStartDate TIMESTAMP_NTZ"
)

CAR_TELEMETRY = _struct(
    _ADDRESS
    + "Driver STRING, Date TIMESTAMP_NTZ, RPM DOUBLE, Speed DOUBLE, nGear BIGINT, "
    "Throttle DOUBLE, Brake BOOLEAN, DRS BIGINT, Source STRING, Time BIGINT, SessionTime BIGINT"
)

CAR_POSITIONS = _struct(
    _ADDRESS
    + "Driver STRING, Date TIMESTAMP_NTZ, Status STRING, X DOUBLE, Y DOUBLE, Z DOUBLE, "
    "SessionTime BIGINT"
)

RACE_CONTROL = _struct(
    _ADDRESS
    + "Time TIMESTAMP_NTZ, Category STRING, Message STRING, Status STRING, Flag STRING, "
    "Scope STRING, Sector DOUBLE, RacingNumber STRING, Lap DOUBLE"
)

# Landed tables by name.
LANDED = {
    "race_calendar": RACE_CALENDAR,
    "stored_schedule": EVENT_SCHEDULE_SCHEMA,
    "session_results": SESSION_RESULTS,
    "session_weather": SESSION_WEATHER,
    "session_laps": SESSION_LAPS,
    "car_telemetry": CAR_TELEMETRY,
    "car_positions": CAR_POSITIONS,
    "race_control": RACE_CONTROL,
}

# Warehouse fact tables, key last (the partition column).
RACE_DATA_SCHEMA = _struct(
    "DriverNumber STRING, BroadcastName STRING, Abbreviation STRING, TeamName STRING, "
    "TeamColor STRING, FirstName STRING, LastName STRING, FullName STRING, Position DOUBLE, "
    "GridPosition DOUBLE, RaceTime BIGINT, RaceStatus STRING, Points DOUBLE, EventDWKey STRING"
)

WEATHER_DATA_SCHEMA = _struct(
    "AirTemp DOUBLE, Humidity DOUBLE, Pressure DOUBLE, Rainfall BOOLEAN, TrackTemp DOUBLE, "
    "WindSpeed DOUBLE, EventDWKey STRING"
)

LAP_DATA_SCHEMA = _struct(
    "RaceTime BIGINT, DriverNumber STRING, LapTime BIGINT, LapNumber DOUBLE, PitOutTime BIGINT, "
    "PitInTime BIGINT, Sector1Time BIGINT, Sector2Time BIGINT, Sector3Time BIGINT, "
    "Sector1SessionTime BIGINT, Sector2SessionTime BIGINT, Sector3SessionTime BIGINT, "
    "SpeedI1 DOUBLE, SpeedI2 DOUBLE, SpeedFL DOUBLE, SpeedST DOUBLE, IsPersonalBest BOOLEAN, "
    "Compound STRING, TyreLife DOUBLE, FreshTyre BOOLEAN, Stint DOUBLE, LapStartTime BIGINT, "
    "Team STRING, Driver STRING, TrackStatus STRING, IsAccurate BOOLEAN, "
    "LapStartDate TIMESTAMP_NTZ, EventDWKey STRING"
)

CAR_DATA_SCHEMA = _struct(
    "RaceDate TIMESTAMP_NTZ, RPM DOUBLE, Speed DOUBLE, nGear BIGINT, Throttle DOUBLE, "
    "Brake BOOLEAN, DRS BIGINT, Source STRING, CarTime BIGINT, SessionTime BIGINT, "
    "Driver STRING, EventDWKey STRING"
)

WAREHOUSE = {
    EVENT_SCHEDULE: EVENT_SCHEDULE_SCHEMA,
    RACE_DATA: RACE_DATA_SCHEMA,
    WEATHER_DATA: WEATHER_DATA_SCHEMA,
    LAP_DATA: LAP_DATA_SCHEMA,
    CAR_DATA: CAR_DATA_SCHEMA,
}

# Partition column of each warehouse table: the calendar by season, facts by event.
PARTITION_COLUMN = {
    EVENT_SCHEDULE: "EventYear",
    RACE_DATA: EVENT_KEY,
    WEATHER_DATA: EVENT_KEY,
    LAP_DATA: EVENT_KEY,
    CAR_DATA: EVENT_KEY,
}


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
