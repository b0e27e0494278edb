"""The landing area: extracts of the racing feed as the loading jobs receive them.

Each landed table is a Parquet dataset (a file or a directory of files,
optionally partitioned by ``Season``) at ``<root>/<name><suffix>``.  Every
scan uses the table's declared schema, so column pruning and filter pushdown
reach the Parquet reader and a changed file type fails at the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paddock import schemas


class Landing:
    """Typed readers for the landed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.LANDED[name]).parquet(self.path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The same table read as a stream of landed files.

        If the table is a folder, the stream watches that folder.  If it is a
        single file, or has not landed yet, the stream watches the root for
        files of that name.
        """
        reader = self.spark.readStream.schema(schemas.LANDED[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if self.suffix and not self._is_folder(name):
            return reader.option("pathGlobFilter", f"{name}{self.suffix}").parquet(self.root)
        return reader.parquet(self.path(name))

    def _is_folder(self, name: str) -> bool:
        """Whether a table has landed as a folder of files."""
        try:
            files = self.table(name).inputFiles()
        except AnalysisException:  # nothing there yet
            return False
        return not any(f.endswith(f"/{name}{self.suffix}") for f in files)

    # One reader per feed, named after what it holds.
    def calendar(self) -> DataFrame:
        """Calendar fetches: one row per event per fetch of a season."""
        return self.table("race_calendar")

    def stored_schedule(self) -> DataFrame:
        """The warehouse calendar as earlier loads left it."""
        return self.table("stored_schedule")

    def results(self) -> DataFrame:
        return self.table("session_results")

    def weather(self) -> DataFrame:
        return self.table("session_weather")

    def laps(self) -> DataFrame:
        return self.table("session_laps")

    def telemetry(self) -> DataFrame:
        return self.table("car_telemetry")

    def positions(self) -> DataFrame:
        return self.table("car_positions")

    def control_messages(self) -> DataFrame:
        return self.table("race_control")

    def race_feeds(self) -> dict[str, DataFrame]:
        """The four feeds a race needs before it can load."""
        return {
            "results": self.results(),
            "weather": self.weather(),
            "laps": self.laps(),
            "telemetry": self.telemetry(),
        }
