"""Streams over a landing folder that grows between runs: restarts from the
checkpoint neither lose nor double rows, and late rows reload a race."""

import os
from glob import glob
from shutil import copyfile

import pytest

from paddock import schemas
from paddock.operators.facts import project_telemetry, weather_means_all
from paddock.sources import Landing
from paddock.streaming import jobs, runs
from tests import fixtures as fx

A, B = "Alpha Grand Prix", "Bravo Grand Prix"
KA, KB = "2021ALPHAGRANDPRIX", "2021BRAVOGRANDPRIX"


def land_file(spark, root, table, schema, rows):
    """Write one more landed file of a table (folder-per-table layout)."""
    fx.frame(spark, schema, rows).coalesce(1).write.mode("append").parquet(f"{root}/{table}")


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_car_data_stream_exactly_once_across_restarts(spark, scratch):
    root = scratch + "/landing"
    first = fx.telemetry(2021, A, 1, [100.0, 0.0, 120.0]) + fx.telemetry(2021, A, 1, [100.0])
    second = fx.telemetry(2021, B, 2, [80.0, float("nan")]) + fx.telemetry(2021, A, 1, [55.0], session="Q")
    land_file(spark, root, "car_telemetry", schemas.CAR_TELEMETRY, first)
    land = Landing(spark, root, suffix="")
    sink, ckpt = scratch + "/car_data", scratch + "/ckpt"
    jobs.stream_car_data(land, sink, ckpt, max_files=1)
    jobs.stream_car_data(land, sink, ckpt, max_files=1)  # restart with nothing new
    land_file(spark, root, "car_telemetry", schemas.CAR_TELEMETRY, second)
    jobs.stream_car_data(land, sink, ckpt, max_files=1)
    got = jobs.read_sink(spark, sink, schemas.CAR_DATA_SCHEMA)
    want = project_telemetry(land.telemetry())
    assert bag(got) == bag(want)
    assert got.count() == 4


def test_weather_summary_state_survives_restart(spark, scratch):
    root = scratch + "/landing"
    land_file(spark, root, "session_weather", schemas.SESSION_WEATHER, fx.weather(2021, A, [10.0, 20.0]))
    land = Landing(spark, root, suffix="")
    table, ckpt = scratch + "/summary", scratch + "/ckpt"
    jobs.stream_weather_summary(land, table, ckpt)
    land_file(spark, root, "session_weather", schemas.SESSION_WEATHER, fx.weather(2021, A, [float("nan"), 30.0]))
    jobs.stream_weather_summary(land, table, ckpt)
    got = spark.read.parquet(table)
    assert bag(got) == bag(weather_means_all(land.weather()))
    assert got.first().samples == 4 and got.first().AirTemp == 20.0


def test_streams_read_tables_that_are_files_or_folders(spark, scratch):
    rows = fx.frame(spark, schemas.SESSION_WEATHER, fx.weather(2021, A, [10.0, 20.0]) + fx.weather(2021, B, [30.0]))
    rows.repartition(3).write.parquet(f"{scratch}/folder/session_weather.parquet")
    rows.coalesce(1).write.parquet(f"{scratch}/one")
    os.mkdir(f"{scratch}/file")
    copyfile(*glob(f"{scratch}/one/*.parquet"), f"{scratch}/file/session_weather.parquet")
    for root in ("folder", "file"):
        got = runs.run_stream_weather_summary(spark, f"{scratch}/{root}")
        assert bag(got) == bag(weather_means_all(rows))


def status_of(wh, *keys):
    return {r.EventDWKey: (r.loaded, r.race_rows, r.car_rows) for r in jobs.loader_status(wh, list(keys)).collect()}


def land_race(spark, root, name, speeds):
    land_file(spark, root, "session_results", schemas.SESSION_RESULTS, fx.results(2021, name, [1, 2]))
    land_file(spark, root, "session_weather", schemas.SESSION_WEATHER, fx.weather(2021, name, [10.0]))
    land_file(spark, root, "session_laps", schemas.SESSION_LAPS, fx.laps(2021, name, 1, 2))
    land_file(spark, root, "car_telemetry", schemas.CAR_TELEMETRY, fx.telemetry(2021, name, 1, speeds))


def add_event(spark, wh, name, key):
    row = dict(fx.event(2021, name, 1, 7), EventYear=2021, EventDWLoad="N", EventDWKey=key)
    wh.append(schemas.EVENT_SCHEDULE, fx.frame(spark, schemas.EVENT_SCHEDULE_SCHEMA, [row]))
