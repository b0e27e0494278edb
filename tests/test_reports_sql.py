"""Every read-only report equals its reference SQL on the small and the odd tables."""

import os

import pytest
from paddock.operators import calendar, laps
from paddock.plans import reports
from tests.compare import duck
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_lap_time_losses_match_sql(spark, folder):
    """Times interpolated from running sums agree to a thousandth of a microsecond, not to the last digit."""
    tables = os.path.join(data_root(), folder)
    found = {tuple(r)[:5]: r[5:] for r in reports.run_lap_time_losses(spark, tables).collect()}
    with duck(tables) as con:
        wanted = {r[:5]: r[5:] for r in con.execute(laps.LAP_TIME_LOSSES_SQL).fetchall()}
    assert found.keys() == wanted.keys() and found
    assert all(found[k] == pytest.approx(wanted[k], abs=1e-3) for k in wanted)
