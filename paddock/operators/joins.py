"""Conditional enrichment join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.analysis import fastest_laps


def enrich_matching_rows(
    left: DataFrame, right: DataFrame, on: list[str], rule: Column
) -> DataFrame:
    """Left-join ``right``'s payload only onto the ``left`` rows meeting ``rule``.

    Rows failing the rule pass through with null payload.  The rule is part of
    the join condition, so this is one scan and one join, not a filter, a join
    and a union.  Keys match null-safely (null meets null), as a pandas merge
    does.
    """
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in on]
    payload = [c for c in right.columns if c not in on]
    joined = l.join(r, [rule, *cond], "left")
    return joined.select(
        *[F.col(f"_l.{c}") for c in left.columns], *[F.col(f"_r.{c}").alias(c) for c in payload]
    )


def winners_with_fastest_lap(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Race results ranked by position, where only the winner (rank 1) carries
    their fastest accurate lap; everyone else passes through unchanged."""
    order = Window.partitionBy("Season", "EventName").orderBy(
        F.when(~F.isnan("Position"), F.col("Position")).asc_nulls_last(),
        F.col("DriverNumber").asc_nulls_last(),
    )
    ranked = (
        results.where(F.col("SessionType") == F.lit("R"))
        .select("Season", "EventName", "DriverNumber", "FullName", "TeamName", "Position")
        .withColumn("rank", F.row_number().over(order))
    )
    best = fastest_laps(laps).select(
        "Season",
        "EventName",
        "DriverNumber",
        F.col("LapNumber").alias("FastestLapNumber"),
        F.col("LapTime").alias("FastestLapTime"),
        F.col("Compound").alias("FastestLapCompound"),
    )
    return enrich_matching_rows(
        ranked, best, ["Season", "EventName", "DriverNumber"], F.col("_l.rank") == F.lit(1)
    )
