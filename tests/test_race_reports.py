"""Lap, track and championship reports on a few invented rows, worked out by hand."""

from pytest import approx

from paddock import schemas
from paddock.operators import laps, tracks
from tests import fixtures as fx

NAN = float("nan")
RACE = {"Season": 2021, "EventName": "Alpha Grand Prix", "SessionType": "R"}


def lap(car, number, end, **more):
    return RACE | {"DriverNumber": car, "LapNumber": number, "Time": end, "IsAccurate": True} | more


def test_lap_chart(spark):
    rows = [
        lap("1", 1.0, 100), lap("2", 1.0, 130), lap("3", 1.0, 130), lap("4", 1.0, 170),
        lap("2", 2.0, 200), lap("1", 2.0, 260), lap("1", 2.0, 250, IsAccurate=False), lap("4", 3.0, 400),
        lap("2", 2.0, 200), lap("5", NAN, 10), lap("5", None, 10), lap(None, 1.0, 10), lap("5", 1.0, None),
        lap("5", 1.0, 1, SessionType="Q"),
    ]
    found = laps.lap_chart(fx.frame(spark, schemas.SESSION_LAPS, rows)).collect()
    assert sorted(tuple(r)[2:] for r in found) == [
        (1.0, "1", 1, 0, None, None), (1.0, "2", 2, 30, 30, None), (1.0, "3", 2, 30, 30, None), (1.0, "4", 4, 70, 40, None),
        (2.0, "1", 2, 50, 50, -1), (2.0, "2", 1, 0, None, 1), (3.0, "4", 1, 0, None, None),
    ]


def test_tyre_wear_is_free_of_differences_between_cars(spark):
    def aged(car, stint, age, time, compound="SOFT", **more):
        return lap(car, age, 1, Stint=stint, TyreLife=age, LapTime=time, Compound=compound, **more)

    rows = [aged("1", 1.0, float(a), 90_000_000 + 50_000 * a) for a in range(1, 6)]
    rows += [aged("2", 1.0, float(a), 95_000_000 + 50_000 * a, "soft") for a in range(10, 12)]
    rows += [aged("3", None, 30.0, 80_000_000), aged("3", None, 30.0, 80_000_000)]  # one age, landed twice
    rows += [aged("1", 2.0, 3.0, 91_000_000, "HARD"), aged("2", NAN, 4.0, 92_000_000, "HARD")]
    rows += [aged("1", 1.0, NAN, 5), aged("1", 1.0, 2.0, None), aged("1", 1.0, 2.0, 5, None), aged("1", 1.0, 2.0, 5, IsAccurate=None)]
    found = {r.Compound: (r.laps, r.runs, r.loss_per_lap) for r in laps.tyre_wear(fx.frame(spark, schemas.SESSION_LAPS, rows)).collect()}
    assert found == {"SOFT": (8, 3, approx(50_000)), "HARD": (2, 2, None)}


def test_fastest_lap_traces(spark):
    session = dict(LapStartTime=1_000_000, LapTime=80)
    rows = [lap("1", 2.0, 4_000_000, **session), lap("1", 5.0, 3_000_000, **session), lap("1", 1.0, 9_000_000, LapStartTime=0, LapTime=81)]
    rows += [lap("1", 3.0, 9_000_000, LapStartTime=0, LapTime=10, IsAccurate=False), lap("2", 1.0, 5, LapStartTime=0, LapTime=10)]
    samples = [(2_000_000, 36.0), (999_999, 1.0), (1_000_000, 50.0), (2_500_000, NAN), (2_000_000, 72.0), (3_000_000, 9.0), (2_500_000, 36.0), (None, 5.0)]
    telemetry = [RACE | {"Driver": "1", "SessionTime": t, "Speed": v} for t, v in samples]
    found = laps.fastest_lap_traces(fx.frame(spark, schemas.SESSION_LAPS, rows), fx.frame(spark, schemas.CAR_TELEMETRY, telemetry)).collect()
    # 72 km/h for a second are 20 m, 36 km/h for half a second 5 m.
    assert sorted(tuple(r)[3:] for r in found) == [
        ("1", 1_000_000, 0, 50.0, 0.0), ("1", 2_000_000, 1_000_000, 72.0, approx(20)), ("1", 2_500_000, 1_500_000, 36.0, approx(25)),
    ]


def test_positions_take_the_latest_speed_within_a_second(spark):
    cars = [("1", 9_500_000, 100.0), ("1", 9_500_000, 90.0), ("1", 10_200_000, NAN), ("1", 30_000_000, 50.0), ("2", 10_000_000, 0.0), ("2", None, 7.0)]
    places = [
        ("1", 10_500_000, 150.0, -1.0), ("1", 10_500_000, 150.0, -1.0),  # just in time, in the next bucket, landed twice
        ("1", 10_500_001, 150.0, -1.0), ("1", 9_499_999, 150.0, -1.0),  # too late, too early
        ("1", 30_000_000, -0.5, 99.9), ("2", 10_000_000, 199.9, -100.0), ("2", 10_000_001, NAN, 0.0), ("2", None, 0.0, 0.0),
    ]
    telemetry = fx.frame(spark, schemas.CAR_TELEMETRY, [RACE | {"Driver": d, "SessionTime": t, "Speed": v} for d, t, v in cars])
    positions = fx.frame(spark, schemas.CAR_POSITIONS, [RACE | {"Driver": d, "SessionTime": t, "X": x, "Y": y, "Z": NAN} for d, t, x, y in places])
    assert sorted(tuple(r)[2:] for r in tracks.track_speed_map(positions, telemetry).collect()) == [(-1, 0, 1, 1, 50.0), (1, -1, 2, 2, 50.0)]
    met = tracks.positions_with_speed(positions, telemetry)
    assert sorted((r.Driver, r.SessionTime, r.Speed) for r in met.collect()) == [("1", 10_500_000, 100.0), ("1", 30_000_000, 50.0), ("2", 10_000_000, 0.0)]


def test_lap_time_losses(spark):
    # Car 1 covers 100 m in 10 s, at one speed; car 2 stands for a second halfway; car 3 never moves.
    rows = [lap(c, 1.0, 20_000_000, LapStartTime=0, LapTime=t) for c, t in [("1", 10), ("2", 11), ("3", 1)]]
    cars = [("1", 0, 36.0), ("1", 10_000_000, 36.0), ("2", 0, 36.0), ("2", 5_000_000, 36.0), ("2", 6_000_000, 0.0), ("2", 11_000_000, 36.0), ("3", 0, 0.0), ("3", 9, 0.0)]
    telemetry = fx.frame(spark, schemas.CAR_TELEMETRY, [RACE | {"Driver": d, "SessionTime": t, "Speed": v} for d, t, v in cars])
    found = laps.lap_time_losses(fx.frame(spark, schemas.SESSION_LAPS, rows), telemetry, sections=4).collect()
    assert sorted(tuple(r)[3:] for r in found) == [
        *[("1", i, approx(2_500_000), approx(0)) for i in (1, 2, 3, 4)],
        ("2", 1, approx(2_500_000), approx(0)), ("2", 2, approx(2_500_000), approx(0, abs=1)), ("2", 3, approx(3_500_000), approx(1_000_000)), ("2", 4, approx(2_500_000), approx(0, abs=1)),
    ]
