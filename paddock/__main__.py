"""Command line: run a warehouse job against a landing area.

    spark-submit -m paddock load-season --landing <dir> --warehouse <dir> --season 2024
    python -m paddock sync --landing <dir> --warehouse <dir> --season 2024
    python -m paddock backfill --landing <dir> --warehouse <dir>
    python -m paddock reload --landing <dir> --warehouse <dir> --key 2024SOMEGRANDPRIX

``--suffix`` is the landed table suffix: ``.parquet`` for one file per table,
empty for one folder per table (the default).  The Spark session comes from
the environment (``spark-submit`` settings); on a cluster,
``spark.checkpoint.dir`` must name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from paddock.plans import loads, schedule
from paddock.sources import Landing
from paddock.warehouse import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paddock")
    parser.add_argument("job", choices=["sync", "load-season", "load-pending", "backfill", "reload"])
    parser.add_argument("--landing", required=True)
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--suffix", default="")
    parser.add_argument("--season", type=int, action="append")
    parser.add_argument("--key", action="append", default=[])
    parser.add_argument(
        "--seasons-per-pass", type=int, default=1,
        help="backfill: seasons loaded per pass (each pass is a complete, restartable season load)",
    )
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"paddock-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    land = Landing(spark, args.landing, args.suffix)
    warehouse = Warehouse(spark, args.warehouse)
    season = args.season
    if args.job == "sync":
        schedule.calendar_daily_job(warehouse, land.calendar(), season)
        print(json.dumps({"job": "sync", "seasons": season}))
    elif args.job == "load-season":
        print(json.dumps(loads.load_season(warehouse, land.calendar(), land.race_feeds(), season)))
    elif args.job == "load-pending":
        print(json.dumps(loads.load_pending_races(warehouse, land.race_feeds(), season)))
    elif args.job == "backfill":
        loads.backfill_all_seasons(
            warehouse, land.calendar(), land.race_feeds(), args.seasons_per_pass
        )
        print(json.dumps({"job": "backfill"}))
    else:
        counts = loads.reload_race(warehouse, land.race_feeds(), args.key)
        print(json.dumps([r.asDict() for r in counts.collect()]))


if __name__ == "__main__":
    main()
