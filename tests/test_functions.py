"""Column expressions on hand-derived cases."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions import event_hash_key, event_key, finite, is_moving, is_rain
from paddock.operators.calendar import new_events, pending_races
from paddock.operators.joins import enrich_matching_rows
from paddock.plans import reports
from tests import fixtures as fx
from tests.conftest import data_root


# Event names below are made up for the test (some echo real race names).
@pytest.mark.parametrize(
    "season,name,key",
    [
        (2021, "Spanish Grand Prix", "2021SPANISHGRANDPRIX"),
        (2021, "São Paulo Grand Prix", "2021SÃOPAULOGRANDPRIX"),
        (2021, "Pre-Season Test", "2021PRE-SEASONTEST"),
        (2021, "Großer Preis\t", "2021GROSSERPREIS"),
        (2021, "Dunmore grand  prix  ", "2021DUNMOREGRANDPRIX"),
        (2021, "Kyotaro Grand Prix\u001f", "2021KYOTAROGRANDPRIX"),
        (2021, "\tLead Tab", "2021\tLEADTAB"),
        (2021, None, None),
    ],
)
def test_event_key(spark, season, name, key):
    df = spark.createDataFrame([(season, name)], "Season BIGINT, EventName STRING")
    assert df.select(event_key()).first()[0] == key


def test_event_key_matches_python_rule(spark):
    """The key equals str(year) + name, upper-cased, spaces removed, stripped."""
    names = ["Île Mareaux Grand Prix\t", "ﬁnal ﬂag", "Caldera Bay ", "x　", "ǅemal"]
    df = spark.createDataFrame([(2020, n) for n in names], "Season BIGINT, EventName STRING")
    got = [r[0] for r in df.select(event_key()).collect()]
    assert got == [(str(2020) + n).upper().replace(" ", "").strip() for n in names]


def test_event_hash_key(spark):
    import hashlib

    df = spark.createDataFrame([(2021, "Spanish Grand Prix ")], "Season BIGINT, EventName STRING")
    want = hashlib.sha256("2021Spanish Grand Prix ".encode()).hexdigest()
    assert df.select(event_hash_key()).first()[0] == want


def test_finite_and_moving_and_rain(spark):
    df = spark.createDataFrame(
        [(10.0,), (float("nan"),), (20.0,), (float("inf"),), (None,)], "x DOUBLE"
    )
    assert df.select(F.avg(finite("x"))).first()[0] == 15.0
    samples = [(3, 120.0), (1, 0.5), (0, 80.0), (2, 0.0), (-1, 5.0), (3, float("nan")), (None, 50.0)]
    t = spark.createDataFrame(samples, "nGear BIGINT, Speed DOUBLE")
    kept = [tuple(r) for r in t.where(is_moving()).collect()]
    assert kept == [(3, 120.0), (1, 0.5)]
    groups = [[False, False], [False, True], [False, None]]
    for values, want in zip(groups, [False, True, True]):
        w = spark.createDataFrame([(v,) for v in values], "Rainfall BOOLEAN")
        assert w.select(F.max(is_rain())).first()[0] is want


def test_pending_races_rule(spark):
    rows = [("Race", "N", 2021), ("race", "n", 2021), ("Race", "Y", 2021), (None, "N", 2021), ("Race", "N", 2022)]
    cal = spark.createDataFrame(
        [(s, f, y, f"K{i}", f"E{i}") for i, (s, f, y) in enumerate(rows)],
        "Session5 STRING, EventDWLoad STRING, EventYear BIGINT, EventDWKey STRING, EventName STRING",
    )
    assert [r.EventDWKey for r in pending_races(cal, 2021).collect()] == ["K0", "K1"]


def test_new_events_keeps_batch_duplicates(spark):
    stored = fx.frame(spark, schemas.EVENT_SCHEDULE_SCHEMA, [{"EventDWKey": "2021A", "EventYear": 2021}])
    cal = fx.frame(
        spark,
        schemas.RACE_CALENDAR,
        [dict(fx.event(2021, n, 1, 1)) for n in ["A", "B", "B"]],
    )
    assert sorted(r.EventDWKey for r in new_events(cal, stored).collect()) == ["2021B", "2021B"]


def test_enrich_only_matching_rows(spark):
    left = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 1), ("a", None)], "car STRING, rank INT"
    )
    right = spark.createDataFrame([("a", "x")], "car STRING, payload STRING")
    out = enrich_matching_rows(left, right, ["car"], F.col("_l.rank") == 1)
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted([("a", 1, "x"), ("a", 2, None), ("b", 1, None), ("a", None, None)], key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stringify_matches_pandas(spark, folder):
    tables = os.path.join(data_root(), folder)
    pdf = pd.read_parquet(os.path.join(tables, "session_weather.parquet"))

    def text(v, kind):
        if kind == "duration":
            return "NaT" if pd.isna(v) else str(pd.Timedelta(int(v), unit="us"))
        if kind == "bool":
            return "nan" if v is None or (isinstance(v, float) and math.isnan(v)) else str(bool(v))
        if kind == "double":
            return "nan" if v is None or math.isnan(v) else str(float(v))
        if kind == "int":
            return "nan" if v is None or (isinstance(v, float) and math.isnan(v)) else str(int(v))
        return str(v)

    kinds = {"Time": "duration", "Rainfall": "bool", "Season": "int", "WindDirection": "int"}
    for c in ["AirTemp", "Humidity", "Pressure", "TrackTemp", "WindSpeed"]:
        kinds[c] = "double"
    want = sorted(
        tuple(text(row[c], kinds.get(c, "plain")) for c in pdf.columns)
        for row in pdf.astype(object).where(pdf.notna(), None).to_dict("records")
    )
    got = sorted(tuple(r) for r in reports.run_stringify(spark, tables).collect())
    assert got == want


def test_to_number(spark):
    from paddock.functions import to_number

    values = ["12.5", "1e-05", "nan", "None", "inf", "12abc", None]
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    assert [r[0] for r in df.select(to_number("t")).collect()] == [12.5, 1e-05, None, None, None, None, None]


def test_event_key_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("abcXYZ -éÉßñÖÎã") + ["\t", " ", " ", "\u001c", "　", "\n"])

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.text(alphabet, min_size=0, max_size=12), min_size=20, max_size=20))
    def check(names):
        df = spark.createDataFrame([(1999, n) for n in names], "Season BIGINT, EventName STRING")
        got = [r[0] for r in df.select(event_key()).collect()]
        assert got == [("1999" + n).upper().replace(" ", "").strip() for n in names]

    check()


def test_rescheduled_events_compare_date_sets(spark):
    from paddock.operators.calendar import rescheduled_events

    a, b, c = "Alpha Grand Prix", "Bravo Grand Prix", "Charlie Grand Prix"
    fetched = [
        fx.event(2021, a, 1, 7, fetched=1),
        fx.event(2021, a, 1, 9, fetched=2),  # A moved in the latest fetch
        fx.event(2021, b, 2, 14, fetched=2),  # B unchanged
        dict(fx.event(2021, c, 3, 21, fetched=2), EventDate=None),  # C lost its date
    ]
    stored = [
        {"EventDWKey": "2021ALPHAGRANDPRIX", "EventYear": 2021, "EventDate": fx.event(2021, a, 1, 7)["EventDate"]},
        {"EventDWKey": "2021BRAVOGRANDPRIX", "EventYear": 2021, "EventDate": fx.event(2021, b, 2, 14)["EventDate"]},
        {"EventDWKey": "2021CHARLIEGRANDPRIX", "EventYear": 2021, "EventDate": fx.event(2021, c, 3, 21)["EventDate"]},
        {"EventDWKey": "2021NOTFETCHED", "EventYear": 2021, "EventDate": None},
    ]
    out = rescheduled_events(
        fx.frame(spark, schemas.RACE_CALENDAR, fetched), fx.frame(spark, schemas.EVENT_SCHEDULE_SCHEMA, stored)
    ).collect()
    got = {(r.EventDWKey, r.stored_date.day, r.fetched_date.day if r.fetched_date else None) for r in out}
    assert got == {("2021ALPHAGRANDPRIX", 7, 9), ("2021CHARLIEGRANDPRIX", 21, None)}
