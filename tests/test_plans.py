"""Physical plans: filters reach the scan, columns are pruned, no Python UDF
runs, and building a report neither reads data nor plans a shuffle of samples."""

import contextlib
import io
import os
import re

import pytest

from paddock.operators import quality
from paddock.plans import reports
from paddock.sources import Landing
from tests.conftest import data_root


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize(
    "name",
    ["project_telemetry", "project_results", "project_laps", "race_weather_summary", "pending_race_weather",
     "fastest_laps", "pit_stops_per_driver", "lap_time_quantiles"],
)
def test_race_filter_is_pushed(spark, tables, name):
    plan = plan_of(getattr(reports, f"run_{name}")(spark, tables))
    assert "EqualTo(SessionType,R)" in plan


@pytest.mark.parametrize("name", sorted(n[4:] for n in dir(reports) if n.startswith("run_")))
def test_no_python_udf(spark, tables, name):
    plan = plan_of(getattr(reports, f"run_{name}")(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_moving_filter_and_pruning_reach_the_scan(spark, tables):
    plan = plan_of(reports.run_driver_session_telemetry(spark, tables))
    scan = plan.split("ReadSchema:")[1].splitlines()[0]
    assert "Source" not in scan and "RPM" not in scan
    plan = plan_of(reports.run_moving_samples(spark, tables))
    assert "GreaterThan(nGear,0)" in plan and "GreaterThan(Speed,0.0)" in plan


def test_building_a_report_starts_no_job(spark, tables):
    spark.sparkContext.setJobGroup("building", "reports are lazy")
    for name in ("project_telemetry", "pending_feed_rows", "pending_race_weather"):
        getattr(reports, f"run_{name}")(spark, tables)
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("tests", "")
    assert list(started) == []
    plan = plan_of(reports.run_project_telemetry(spark, tables))
    assert "Exchange" not in plan and "Join" not in plan


def test_merged_series_compile_to_methods_that_the_jvm_compiles_in_turn(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan has its code only then
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            reports.run_merge_car_and_position(spark, tables).explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue())]
    assert sizes and max(sizes) <= 8_000  # longer methods stay interpreted


def test_rows_are_spread_out_before_repeats_are_counted(spark, tables):
    plan = plan_of(quality.repeated_rows(Landing(spark, tables).telemetry(), "car_telemetry"))
    steps = re.findall(r"^\(\d+\) (\w+)", plan, re.M)
    assert steps.index("Exchange") < steps.index("HashAggregate")
    assert plan.count("hashpartitioning") == 1 and "as string" not in plan  # rows move once, as they are


@pytest.mark.parametrize("name", ["lap_profiles", "laps_with_telemetry"])
def test_samples_pass_by_their_laps_without_being_held_or_sorted(spark, tables, name):
    plan = plan_of(getattr(reports, f"run_{name}")(spark, tables))
    steps = re.findall(r"^\(\d+\) (\w+)", plan, re.M)
    assert [s for s in steps if s.endswith("Join")][-1] == "ShuffledHashJoin"
    gathered = steps.index("ObjectHashAggregate")
    assert "HashAggregate" in steps[:gathered]  # the buckets of samples are distinct before arrays are made
