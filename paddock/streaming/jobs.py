"""Streaming jobs over the landing area."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock import schemas
from paddock.functions import event_key, flag_is
from paddock.operators.calendar import first_appearances, tag_schedule
from paddock.operators.common import race_rows
from paddock.operators.facts import (
    PROJECT_TELEMETRY_SQL,
    WEATHER_MEANS_ALL_SQL,
    car_facts,
    weather_summary,
)
from paddock.plans import loads
from paddock.plans.archive import CONTROL_MESSAGES_SQL
from paddock.plans.loads import LOAD_PENDING_RACES_SQL
from paddock.plans.schedule import SYNCED_CALENDAR_SQL
from paddock.sources import Landing
from paddock.warehouse import Warehouse

SESSION = ["Season", "EventName", "SessionType"]


def _run(writer, until_done: bool) -> StreamingQuery:
    """Start a stream; with ``until_done`` process what has landed and stop."""
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def stream_car_data(
    land: Landing, sink: str, checkpoint: str, until_done: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Append moving race telemetry to a car_data table as feed files land.

    The file sink commits each batch through its log, so a restart from the
    checkpoint neither loses nor doubles rows; late samples are kept like any
    other.
    """
    rows = car_facts(race_rows(land.stream("car_telemetry", max_files)))
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy("EventDWKey")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .outputMode("append")
    )
    return _run(writer, until_done)


def stream_race_control(
    land: Landing, sink: str, checkpoint: str, until_done: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Append race-control messages of races, tagged with the event key."""
    rows = race_rows(land.stream("race_control", max_files))
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy("EventDWKey")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .outputMode("append")
    )
    return _run(writer, until_done)


def read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    """Rows committed by a file sink (its log hides files of unfinished batches)."""
    return spark.read.schema(schema).parquet(sink).select(*schemas.columns(schema))


def stream_weather_summary(
    land: Landing, table: str, checkpoint: str, until_done: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Keep a running weather summary per session as samples land.

    The aggregation state (counts, sums, rain flag per session) lives in the
    checkpointed state store; each batch rewrites the whole summary table, one
    row per session, so a replayed batch writes the same table again.  No
    watermark: late samples are never dropped.  The rewrite is not atomic for
    a reader that lists the folder mid-batch; the table holds one row per
    session, so it stays small however many samples land.
    """
    summary = weather_summary(land.stream("session_weather", max_files), SESSION, with_samples=True)

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (
        summary.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, until_done)


def _table_beside(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A small table that a stream keeps beside its checkpoint; None before it is written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def stream_schedule_sync(
    land: Landing, warehouse: Warehouse, checkpoint: str, until_done: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Apply calendar fetches to the warehouse calendar as they land.

    A micro-batch only tells which seasons changed.  For those, the first
    appearance of every event is worked out from all landed fetches, so it does
    not matter how a fetch was cut into files or which fetch landed first.
    Events stored before the stream first started are never touched (their keys
    are kept beside the checkpoint), and load flags stay as they are.
    """
    warehouse.ensure_tables()
    spark, path = warehouse.spark, checkpoint.rstrip("/") + "-stored-keys"
    known = _table_beside(spark, path, "EventDWKey STRING")
    if known is None or known.isEmpty():
        # One file, which appears whole or not at all, and a row without a key: a list without rows was never finished.
        keys = warehouse.read(schemas.EVENT_SCHEDULE).select("EventDWKey").distinct()
        nothing = spark.createDataFrame([(None,)], "EventDWKey STRING")
        keys.union(nothing).coalesce(1).write.mode("overwrite").parquet(path)

    def apply(batch: DataFrame, _epoch: int) -> None:
        seasons = [r.Season for r in batch.select("Season").distinct().collect()]
        if not seasons:
            return
        stored = _table_beside(spark, path, "EventDWKey STRING")
        current = warehouse.read(schemas.EVENT_SCHEDULE).where(F.col("EventYear").isin(seasons))
        landed = land.calendar().where(F.col("Season").isin(seasons))
        flags = current.groupBy("EventDWKey").agg(F.max("EventDWLoad").alias("flag"))
        fresh = (
            tag_schedule(first_appearances(landed, stored))
            .join(flags, "EventDWKey", "left")
            .withColumn("EventDWLoad", F.coalesce("flag", "EventDWLoad"))
            .select(*current.columns)
        )
        kept = current.join(fresh.select("EventDWKey"), "EventDWKey", "left_anti").select(*current.columns)
        run_id = warehouse.new_run_id()
        try:
            staged = warehouse.stage(run_id, "stg_event_schedule", kept.unionByName(fresh))
            warehouse.replace_partitions(schemas.EVENT_SCHEDULE, staged)
        finally:
            warehouse.drop_run_staging(run_id)

    writer = (
        land.stream("race_calendar", max_files)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, until_done)


def stream_race_loader(
    land: Landing, warehouse: Warehouse, checkpoint: str, until_done: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Load each pending race as soon as all four of its feeds have landed.

    The four feeds are read as streams only to learn which races received
    rows; each micro-batch then publishes those races from all files landed by
    then (replace by key, flag last), if they are pending or this loader has
    published them before.  So a race that gets rows after it loaded is loaded
    again, and a batch replayed after a restart doubles nothing.  Races whose
    rows land before their calendar row are remembered beside the checkpoint,
    and are published at the next batch or start after the calendar has them.
    """
    warehouse.ensure_tables()
    spark, path, columns = warehouse.spark, checkpoint.rstrip("/") + "-races", "EventDWKey STRING, published BOOLEAN"

    def publish(touched: set[str], starting: bool = False) -> None:
        notes = _table_beside(spark, path, columns)
        known = {r.EventDWKey: r.published for r in notes.groupBy("EventDWKey").agg(F.max("published").alias("published")).collect()} if notes else {}
        pending = set(loads.pending_batch(warehouse))
        keys = {k for k in touched if k in pending or known.get(k)} | {k for k, done in known.items() if (starting or not done) and k in pending}
        new = [(k, k in keys) for k in sorted(touched | keys) if known.get(k) != (k in keys)]
        if new:  # before the facts, so that a stop in between forgets no race
            spark.createDataFrame(new, columns).coalesce(1).write.mode("append").parquet(path)
        loads.publish_events(warehouse, land.race_feeds(), sorted(keys))

    publish(set(), starting=True)
    touched = None
    for name in ["session_results", "session_weather", "session_laps", "car_telemetry"]:
        s = land.stream(name, max_files).where(F.col("SessionType") == F.lit("R")).select(*SESSION)
        touched = s if touched is None else touched.unionByName(s)

    def load(batch: DataFrame, _epoch: int) -> None:
        rows = batch.select(event_key().alias("EventDWKey")).where("EventDWKey IS NOT NULL").distinct().collect()
        publish({r.EventDWKey for r in rows})  # at most one row for each event

    writer = touched.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _run(writer, until_done)


def loader_status(warehouse: Warehouse, keys: list[str]) -> DataFrame:
    """Per key: loaded (flag 'Y') and the fact rows the warehouse holds."""
    counts = loads.fact_counts(warehouse, keys)
    flags = (
        warehouse.read(schemas.EVENT_SCHEDULE)
        .where(F.col("EventDWKey").isin(keys))
        .groupBy("EventDWKey")
        .agg(F.max(flag_is("EventDWLoad", "y")).alias("loaded"))
    )
    return counts.join(flags, "EventDWKey", "left").select(
        "EventDWKey",
        F.coalesce("loaded", F.lit(False)).alias("loaded"),
        "race_rows",
        "weather_rows",
        "lap_rows",
        "car_rows",
    )


# Reference SQL (DuckDB, landed tables registered as views under their names)
# for the final content of each stream's sink: the same rows as the batch jobs.
CAR_DATA_STREAM_SQL = PROJECT_TELEMETRY_SQL
RACE_CONTROL_STREAM_SQL = CONTROL_MESSAGES_SQL
WEATHER_SUMMARY_STREAM_SQL = WEATHER_MEANS_ALL_SQL
SCHEDULE_SYNC_STREAM_SQL = (
    "SELECT EventYear, RoundNumber, EventName, EventDate, Session5, EventDWLoad, EventDWKey FROM ("
    + SYNCED_CALENDAR_SQL
    + ")"
)
RACE_LOADER_STREAM_SQL = LOAD_PENDING_RACES_SQL
