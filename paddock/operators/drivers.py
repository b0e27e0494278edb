"""The driver dimension: who drove for which team under which number, from which race to which."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import is_race_session
from paddock.operators.championship import RACE_ORDER_SQL, race_order


@F.pandas_udf(T.StringType())
def composed(names: pd.Series) -> pd.Series:
    """Text in Unicode composed form, in which an accented letter has one spelling."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def driver_dimension(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """A row for each run of a driver's races with the same number and team, numbered in race order.

    Races that the driver missed don't end a version.  Of several rows in one race the
    smallest number counts, then the smallest team name, null last.  Rows without a name or
    a number are left out.  The work in race order is one row for each driver and race.
    """
    entry = F.struct("DriverNumber", F.col("TeamName").isNull().alias("no_team"), "TeamName")
    entered = (
        results.where(is_race_session() & F.col("FullName").isNotNull() & F.col("DriverNumber").isNotNull())
        .select("Season", "EventName", "FullName", "DriverNumber", "TeamName").distinct()
        .withColumn("FullName", composed("FullName"))
        .groupBy("Season", "EventName", "FullName").agg(F.min(entry).alias("entry"))
        .join(race_order(results, calendar), ["Season", "EventName"])
    )
    career = Window.partitionBy("FullName").orderBy("Season", "race_no")
    same = F.col("entry").eqNullSafe(F.lag("entry").over(career))
    race = F.struct("Season", "race_no", "EventName")
    versions = (
        entered.withColumn("changed", F.when(same, 0).otherwise(1))
        .withColumn("version", F.sum("changed").over(career))
        .groupBy("FullName", "version", "entry")
        .agg(F.min(race).alias("first"), F.max(race).alias("last"), F.count("*").alias("races"))
    )
    latest = F.max("version").over(Window.partitionBy("FullName"))
    return versions.select(
        "FullName", "version", "entry.DriverNumber", "entry.TeamName",
        F.col("first.Season").alias("first_season"), F.col("first.EventName").alias("first_event"),
        F.col("last.Season").alias("last_season"), F.col("last.EventName").alias("last_event"),
        "races", (F.col("version") == latest).alias("is_current"),
    )


# Reference SQL (DuckDB, tables registered as views under their landed names).
DRIVER_DIMENSION_SQL = f"""
WITH {RACE_ORDER_SQL},
e AS (SELECT nfc_normalize(FullName) AS FullName, Season, race_no, EventName, DriverNumber, TeamName
      FROM r JOIN races USING (Season, EventName) WHERE FullName IS NOT NULL AND DriverNumber IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY nfc_normalize(FullName), Season, race_no ORDER BY DriverNumber, TeamName NULLS LAST) = 1),
n AS (SELECT *, row_number() OVER (PARTITION BY FullName ORDER BY Season, race_no) AS i,
             row_number() OVER (PARTITION BY FullName, DriverNumber, TeamName ORDER BY Season, race_no) AS j FROM e),
v AS (SELECT FullName, DriverNumber, TeamName, min(i) AS a, max(i) AS b, count(*) AS races FROM n GROUP BY FullName, DriverNumber, TeamName, i - j)
SELECT v.FullName, row_number() OVER (PARTITION BY v.FullName ORDER BY a) AS version, v.DriverNumber, v.TeamName,
       f.Season AS first_season, f.EventName AS first_event, l.Season AS last_season, l.EventName AS last_event, races,
       b = max(b) OVER (PARTITION BY v.FullName) AS is_current
FROM v JOIN n f ON f.FullName = v.FullName AND f.i = a JOIN n l ON l.FullName = v.FullName AND l.i = b
"""
