"""Time-series operators against brute-force pandas versions on small invented
samples, with narrow buckets so that values cross bucket edges."""

import random

import numpy as np
import pandas as pd

from paddock import schemas
from paddock.operators import timeseries
from paddock.operators.timeseries import laps_with_telemetry, merge_car_and_position, telemetry_sample_gaps
from tests import fixtures as fx

BASE = {"Season": 2021, "EventName": "Alpha Grand Prix", "SessionType": "R"}


def _telemetry(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    for car in ["1", "44"]:
        times = sorted(rng.sample(range(0, 5_000_000, 1000), 60))
        times += [times[5], times[5], None]  # repeats and a missing clock
        rng.shuffle(times)  # late arrivals
        for i, t in enumerate(times):
            rows.append(
                dict(BASE, Driver=car, SessionTime=t, Speed=float(rng.randint(0, 300)), nGear=rng.randint(0, 8),
                     RPM=float(rng.randint(8000, 12000)), Throttle=float(rng.randint(0, 100)),
                     Brake=rng.random() < 0.3, DRS=rng.choice([0, 8, 12]))
            )
    return rows


def test_sample_gaps_bruteforce(spark):
    rows = _telemetry(spark)
    df = fx.frame(spark, schemas.CAR_TELEMETRY, rows)
    got = {r.Driver: (r.samples, r.max_gap) for r in telemetry_sample_gaps(df, bucket_us=250_000).collect()}
    pdf = pd.DataFrame(rows)
    want = {}
    for car, g in pdf.groupby("Driver"):
        values = sorted(set(int(v) for v in g.SessionTime.dropna()))
        gaps = np.diff(values)
        want[car] = (len(values), int(gaps.max()) if len(gaps) else None)
    assert got == want


def test_laps_with_telemetry_bruteforce(spark):
    rows = _telemetry(spark)
    laps = []
    for car in ["1", "44"]:
        start = 0
        for n in range(1, 8):
            end = start + 700_000
            laps.append(dict(BASE, DriverNumber=car, LapNumber=float(n), LapStartTime=start, Time=end, Stint=1.0))
            start = end - (50_000 if n == 3 else 0)  # lap 4 overlaps lap 3
    laps.append(dict(laps[0]))  # a repeated lap row
    laps.append(dict(BASE, DriverNumber="1", LapNumber=99.0, LapStartTime=None, Time=10, Stint=2.0))
    tel = fx.frame(spark, schemas.CAR_TELEMETRY, rows)
    lap_df = fx.frame(spark, schemas.SESSION_LAPS, laps)
    out = laps_with_telemetry(tel, lap_df, bucket_us=300_000).collect()
    got = sorted(((r.Driver, r.SessionTime, r.LapNumber) for r in out), key=repr)
    want = []
    for r in rows:
        match = [
            lap for lap in laps
            if lap["DriverNumber"] == r["Driver"] and lap["LapStartTime"] is not None and r["SessionTime"] is not None
            and lap["LapStartTime"] <= r["SessionTime"] < lap["Time"]
        ]
        best = sorted(match, key=lambda lap: (-lap["LapStartTime"], lap["LapNumber"]))
        want.append((r["Driver"], r["SessionTime"], best[0]["LapNumber"] if best else None))
    assert len(out) == len(rows)
    assert got == sorted(want, key=repr)


def test_merge_car_and_position_bruteforce(spark):
    rng = random.Random(3)
    car_rows, pos_rows = [], []
    for i, t in enumerate(sorted(rng.sample(range(0, 3_000_000, 500), 40))):
        car_rows.append(dict(BASE, Driver="1", SessionTime=t, Speed=float(i * 3), RPM=float(9000 + i), Throttle=50.0,
                             nGear=i % 8, Brake=i % 2 == 0, DRS=0))
    for i, t in enumerate(sorted(rng.sample(range(0, 3_000_000, 700), 25))):
        pos_rows.append(dict(BASE, Driver="1", SessionTime=t, X=float(i * 10), Y=float(-i), Z=1.0, Status="OnTrack"))
    tel = fx.frame(spark, schemas.CAR_TELEMETRY, car_rows)
    pos = fx.frame(spark, schemas.CAR_POSITIONS, pos_rows)
    out = merge_car_and_position(tel, pos, bucket_us=200_000).collect()
    assert len(out) == len(car_rows) + len(pos_rows)

    def interp(samples, t, field):
        before = [s for s in samples if s["SessionTime"] <= t]
        after = [s for s in samples if s["SessionTime"] >= t]
        p = before[-1] if before else None
        n = after[0] if after else None
        if p is None:
            return n[field]
        if n is None or n["SessionTime"] == p["SessionTime"]:
            return p[field]
        return p[field] + (n[field] - p[field]) * (t - p["SessionTime"]) / (n["SessionTime"] - p["SessionTime"])

    for r in out:
        t = r.SessionTime
        assert abs(r.Speed - interp(car_rows, t, "Speed")) < 1e-9
        assert abs(r.X - interp(pos_rows, t, "X")) < 1e-9
        if r.Source == "pos":
            before = [s for s in car_rows if s["SessionTime"] <= t]
            assert r.nGear == (before[-1] if before else car_rows[0])["nGear"]


def test_winners_with_fastest_lap_bruteforce(spark):
    import os

    from paddock.plans import reports
    from tests.conftest import data_root

    for folder in ["sf0.001", "odd"]:
        tables = os.path.join(data_root(), folder)
        res = pd.read_parquet(os.path.join(tables, "session_results.parquet"))
        laps = pd.read_parquet(os.path.join(tables, "session_laps.parquet"))
        res = res[res.SessionType == "R"].copy()
        res["_pos"] = res.Position.where(~res.Position.isna(), np.inf)
        res["_num"] = res.DriverNumber.fillna("￿")
        res = res.sort_values(["Season", "EventName", "_pos", "_num"])
        res["rank"] = res.groupby(["Season", "EventName"]).cumcount() + 1
        ok = laps[(laps.SessionType == "R") & laps.IsAccurate.eq(True) & laps.LapTime.notna()]
        best = ok.sort_values(["LapTime", "LapNumber"]).groupby(["Season", "EventName", "DriverNumber"], dropna=False).head(1)
        key = ["Season", "EventName", "DriverNumber"]
        merged = res.merge(best[key + ["LapNumber", "LapTime"]], on=key, how="left")
        want = set()
        for r in merged.itertuples():
            lap = (r.LapNumber, int(r.LapTime)) if r.rank == 1 and not pd.isna(r.LapTime) else (None, None)
            want.add((r.Season, r.EventName, r.DriverNumber, r.rank) + lap)
        got = {
            (r.Season, r.EventName, r.DriverNumber, r.rank, r.FastestLapNumber, r.FastestLapTime)
            for r in reports.run_enrich_matching_rows(spark, tables).collect()
        }
        assert got == want


def test_merge_keeps_every_sample_and_its_own_values_on_odd_tables(spark):
    import math
    import os
    from collections import Counter

    from paddock.plans import reports
    from paddock.sources import Landing
    from tests.conftest import data_root

    tables = os.path.join(data_root(), "odd")
    land = Landing(spark, tables)
    merged = reports.run_merge_car_and_position(spark, tables)

    def bag(rows):
        return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)

    key = ["Season", "EventName", "SessionType", "Driver", "Date", "SessionTime"]
    car_cols = key + ["RPM", "Speed", "Throttle", "nGear", "Brake", "DRS"]
    pos_cols = key + ["X", "Y", "Z", "Status"]
    got_car = merged.where("Source = 'car'").select(*car_cols).collect()
    got_pos = merged.where("Source = 'pos'").select(*pos_cols).collect()
    assert bag(got_car) == bag(land.telemetry().select(*car_cols).collect())
    assert bag(got_pos) == bag(land.positions().select(*pos_cols).collect())


def test_a_car_without_clock_values_has_no_samples(spark):
    rows = [(2021, "A", "R", "1", None), (2021, "A", "R", "2", 5), (2021, "A", "R", "2", 5), (2021, "A", "R", "3", None),
            (2021, "A", "R", "3", 90_000_000), (2021, "A", "R", "3", 1)]
    df = spark.createDataFrame(rows, "Season long, EventName string, SessionType string, Driver string, SessionTime long")
    got = {r.Driver: (r.samples, r.max_gap) for r in timeseries.telemetry_sample_gaps(df).collect()}
    assert got == {"1": (0, None), "2": (1, None), "3": (2, 89_999_999)}


def test_unknown_lap_numbers_lose_ties(spark):
    from paddock.operators.analysis import fastest_laps

    laps = [dict(fx.laps(2021, "A", 1, 1)[0], LapNumber=number) for number in (None, float("nan"), 3.0)]
    frame = fx.frame(spark, schemas.SESSION_LAPS, laps)
    assert [r.LapNumber for r in fastest_laps(frame).collect()] == [3.0]
    held = timeseries.sampled_buckets(fx.frame(spark, schemas.CAR_TELEMETRY, fx.telemetry(2021, "A", 1, [1.0])))
    assert [r.LapNumber for r in timeseries.lap_segments(frame, held).collect()] == [3.0]


def test_a_lap_with_a_corrupt_end_takes_no_more_rows_than_its_car_has_buckets(spark):
    laps = [dict(BASE, DriverNumber="1", LapNumber=float(n), LapStartTime=a, Time=b, Stint=1.0) for n, a, b in [(1, 0, 90_000_000), (2, 90_000_000, 2**62)]]
    cars = [dict(BASE, Driver="1", SessionTime=t) for t in (0, 89_999_999, 90_000_000, 4_000_000_000, 2**61, -1, None)]
    found = laps_with_telemetry(fx.frame(spark, schemas.CAR_TELEMETRY, cars), fx.frame(spark, schemas.SESSION_LAPS, laps))
    assert {r.SessionTime: r.LapNumber for r in found.collect()} == {
        0: 1.0, 89_999_999: 1.0, 90_000_000: 2.0, 4_000_000_000: 2.0, 2**61: 2.0, -1: None, None: None,
    }


def test_a_sample_at_the_same_time_gives_its_own_value(spark):
    car = fx.telemetry(2021, "A", 1, [100.0, None])
    position = dict(car[0], Status="OnTrack", X=1.0, Y=2.0, Z=3.0)
    merged = timeseries.merge_car_and_position(
        fx.frame(spark, schemas.CAR_TELEMETRY, car), fx.frame(spark, schemas.CAR_POSITIONS, [position])
    )
    assert [(r.Speed, r.X) for r in merged.where("Source = 'pos'").collect()] == [(100.0, 1.0)]


def test_states_come_from_the_latest_sample_even_if_unknown(spark):
    cars = [dict(BASE, Driver="1", SessionTime=t, nGear=g, Speed=1.0) for t, g in [(0, 3), (1_000_000, None), (2_000_000, 5)]]
    places = [dict(BASE, Driver="1", SessionTime=1_500_000, X=0.0, Status="OnTrack")]
    merged = merge_car_and_position(fx.frame(spark, schemas.CAR_TELEMETRY, cars), fx.frame(spark, schemas.CAR_POSITIONS, places))
    assert merged.where("Source = 'pos'").first().nGear is None
