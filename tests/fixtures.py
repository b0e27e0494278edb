"""Small invented racing feeds built by the tests (all names and values made up)."""

import datetime as dt

from paddock import schemas


def rows(schema, dicts):
    names = schemas.columns(schema)
    return [tuple(d.get(n) for n in names) for d in dicts]


def frame(spark, schema, dicts):
    return spark.createDataFrame(rows(schema, dicts), schema)


def event(season, name, rnd, day, session5="Race", fetched=1):
    return {
        "Season": season,
        "FetchedAt": dt.datetime(season - 1, 12, fetched),
        "RoundNumber": rnd,
        "Country": "Nowhere",
        "EventDate": dt.datetime(season, 3, day),
        "EventName": name,
        "EventFormat": "conventional" if session5 else "testing",
        "Session5": session5,
        "Session5Date": dt.datetime(season, 3, day, 14),
        "F1ApiSupport": True,
    }


def results(season, name, drivers, session="R"):
    return [
        {
            "Season": season,
            "EventName": name,
            "SessionType": session,
            "DriverNumber": str(d),
            "Abbreviation": f"D{d:02d}",
            "FullName": f"Driver {d}",
            "TeamName": "Team",
            "Position": float(i + 1),
            "GridPosition": float(i + 1),
            "Time": 5_400_000_000 + i,
            "Status": "Finished",
            "Points": float(max(0, 10 - i)),
        }
        for i, d in enumerate(drivers)
    ]


def weather(season, name, temps, session="R"):
    return [
        {
            "Season": season,
            "EventName": name,
            "SessionType": session,
            "Time": 60_000_000 * i,
            "AirTemp": t,
            "Humidity": 50.0,
            "Pressure": 1000.0,
            "Rainfall": False,
            "TrackTemp": 30.0,
            "WindDirection": 90,
            "WindSpeed": 1.0,
        }
        for i, t in enumerate(temps)
    ]


def laps(season, name, driver, n, session="R"):
    return [
        {
            "Season": season,
            "EventName": name,
            "SessionType": session,
            "Time": 90_000_000 * (i + 1),
            "DriverNumber": str(driver),
            "LapTime": 90_000_000,
            "LapNumber": float(i + 1),
            "LapStartTime": 90_000_000 * i,
            "Driver": f"D{driver:02d}",
            "IsAccurate": True,
            "Stint": 1.0,
        }
        for i in range(n)
    ]


def telemetry(season, name, driver, speeds, session="R"):
    return [
        {
            "Season": season,
            "EventName": name,
            "SessionType": session,
            "Driver": str(driver),
            "Date": dt.datetime(season, 3, 1, 14, 0, i),
            "RPM": 10000.0,
            "Speed": s,
            "nGear": 3 if s else 0,
            "Throttle": 50.0,
            "Brake": False,
            "DRS": 0,
            "Source": "car",
            "Time": 1_000_000 * i,
            "SessionTime": 1_000_000 * i,
        }
        for i, s in enumerate(speeds)
    ]
