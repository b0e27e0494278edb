"""Streaming jobs run to completion over a folder of landed tables.

Each ``run_*`` function takes ``(spark, tables_dir)``, processes every landed
file with an available-now trigger into a fresh sink under the session's
shared checkpoint folder, and returns the sink's final content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import schemas
from paddock.functions import flag_is
from paddock.plans.jobs import fresh_warehouse
from paddock.session import new_run_folder
from paddock.sources import Landing
from paddock.streaming import jobs


def run_stream_car_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    land = Landing(spark, tables_dir)
    root = new_run_folder(spark, "stream-car-data")
    jobs.stream_car_data(land, f"{root}/car_data", f"{root}/_checkpoint")
    return jobs.read_sink(spark, f"{root}/car_data", schemas.CAR_DATA_SCHEMA)


def run_stream_race_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    land = Landing(spark, tables_dir)
    root = new_run_folder(spark, "stream-race-control")
    jobs.stream_race_control(land, f"{root}/messages", f"{root}/_checkpoint")
    schema = T.StructType(schemas.RACE_CONTROL.fields + [T.StructField("EventDWKey", T.StringType())])
    return jobs.read_sink(spark, f"{root}/messages", schema)


def run_stream_weather_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    land = Landing(spark, tables_dir)
    root = new_run_folder(spark, "stream-weather")
    jobs.stream_weather_summary(land, f"{root}/summary", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/summary")


def run_stream_schedule_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    land = Landing(spark, tables_dir)
    warehouse = fresh_warehouse(spark, land)
    root = new_run_folder(spark, "stream-schedule")
    jobs.stream_schedule_sync(land, warehouse, f"{root}/_checkpoint")
    return warehouse.read(schemas.EVENT_SCHEDULE).select(
        "EventYear", "RoundNumber", "EventName", "EventDate", "Session5", "EventDWLoad", "EventDWKey"
    )


def run_stream_race_loader(spark: SparkSession, tables_dir: str) -> DataFrame:
    land = Landing(spark, tables_dir)
    warehouse = fresh_warehouse(spark, land)
    pending = [
        r.EventDWKey
        for r in warehouse.read(schemas.EVENT_SCHEDULE)
        .where(flag_is("Session5", "race") & flag_is("EventDWLoad", "n"))
        .select("EventDWKey")
        .distinct()
        .collect()
    ]
    root = new_run_folder(spark, "stream-loader")
    jobs.stream_race_loader(land, warehouse, f"{root}/_checkpoint")
    return jobs.loader_status(warehouse, pending).where(F.col("EventDWKey").isNotNull())
