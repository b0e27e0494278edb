"""Warehouse jobs, run on a fresh warehouse, equal their reference SQL."""

import os

import pytest

from paddock.operators import drivers
from paddock.plans import jobs
from paddock.streaming import jobs as streams
from paddock.streaming import runs
from tests.compare import assert_same_bag
from tests.conftest import data_root

STREAMS = {
    "stream_car_data": streams.CAR_DATA_STREAM_SQL,
    "stream_race_control": streams.RACE_CONTROL_STREAM_SQL,
    "stream_weather_summary": streams.WEATHER_SUMMARY_STREAM_SQL,
    "stream_schedule_sync": streams.SCHEDULE_SYNC_STREAM_SQL,
    "stream_race_loader": streams.RACE_LOADER_STREAM_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_matches_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    df = getattr(runs, f"run_{name}")(spark, tables)
    assert_same_bag(df, tables, STREAMS[name])
