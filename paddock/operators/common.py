"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import event_key, is_race_session

Seasons = int | Iterable[int] | None


def season_filter(c: Column, season: Seasons) -> Column:
    """Filter on one season, a list of seasons, or (None) every season."""
    if season is None:
        return F.lit(True)
    if isinstance(season, int):
        return c == F.lit(season)
    return c.isin([int(s) for s in season])


def race_rows(feed: DataFrame, season: Seasons = None) -> DataFrame:
    """Rows of race sessions, tagged with the event key of their Season and EventName.

    The session-type and season tests are plain column comparisons so that
    they reach the Parquet scan (row-group statistics and partition pruning).
    """
    rows = feed.where(is_race_session() & season_filter(F.col("Season"), season))
    return rows.withColumn("EventDWKey", event_key())


def select_session(
    feed: DataFrame, session_type: str = "R", season: Seasons = None, event_name: str | None = None
) -> DataFrame:
    """The rows of one type of session, or of one session (e.g. the 2021 Spanish qualifying)."""
    rows = feed.where((F.col("SessionType") == F.lit(session_type)) & season_filter(F.col("Season"), season))
    return rows if event_name is None else rows.where(F.col("EventName") == F.lit(event_name))
