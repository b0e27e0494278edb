"""Archives append rows exactly as landed; a rerun appends them again."""

import os

from pyspark.sql import functions as F

from paddock import schemas
from paddock.plans import archive
from paddock.sources import Landing
from tests import fixtures as fx
from tests.conftest import data_root


def test_archive_appends_again_on_rerun(spark, scratch):
    land = Landing(spark, os.path.join(data_root(), "odd"))
    path = os.path.join(scratch, "laps-archive")
    first = archive.archive_session_feed(land.laps(), "T1", path).count()
    expected = land.laps().where(F.col("SessionType") == "T1").count()
    assert expected > 0 and first == expected
    second = archive.archive_session_feed(land.laps(), "T1", path)
    assert second.count() == 2 * expected
    assert second.columns == land.laps().columns


def test_one_session_is_archived_and_no_other(spark, scratch):
    feed = fx.frame(spark, schemas.SESSION_LAPS, [
        lap for season in (2021, 2022) for name in ("Alpha", "Bravo") for kind in "QR" for lap in fx.laps(season, name, 1, 2, kind)
    ])
    rows = archive.archive_session_feed(feed, "Q", scratch + "/laps", 2021, "Bravo").collect()
    assert [(r.Season, r.EventName, r.SessionType) for r in rows] == [(2021, "Bravo", "Q")] * 2
