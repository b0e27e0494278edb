"""The set-based calendar sync equals applying every fetch one by one, in
FetchedAt order, to the stored calendar (a literal simulation in Python)."""

import os

import pandas as pd
import pytest

from paddock import schemas
from paddock.plans import jobs
from tests.conftest import data_root


def python_key(season, name):
    return (str(season) + name).upper().replace(" ", "").strip()


def simulate(calendar: pd.DataFrame, stored: pd.DataFrame) -> list[tuple]:
    rows = [tuple(r) for r in stored[schemas.CALENDAR_COLUMNS + ["EventYear", "EventDWLoad", "EventDWKey"]].itertuples(index=False)]
    keys = set(stored.EventDWKey)
    fetches = calendar[["Season", "FetchedAt"]].drop_duplicates().sort_values(["Season", "FetchedAt"])
    for f in fetches.itertuples(index=False):
        batch = calendar[(calendar.Season == f.Season) & (calendar.FetchedAt == f.FetchedAt)]
        batch = batch[batch.EventName.notna()]
        inserted = set()
        for r in batch.to_dict("records"):
            k = python_key(r["Season"], r["EventName"])
            if k in keys:
                continue
            inserted.add(k)
            rows.append(tuple(r[c] for c in schemas.CALENDAR_COLUMNS) + (r["Season"], "N", k))
        keys |= inserted
    return rows


def norm(rows):
    out = []
    for r in rows:
        out.append(tuple(None if (v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT) else
                         (pd.Timestamp(v).to_pydatetime() if isinstance(v, pd.Timestamp) else v) for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sync_equals_sequential_fetches(spark, folder):
    tables = os.path.join(data_root(), folder)
    calendar = pd.read_parquet(os.path.join(tables, "race_calendar.parquet"))
    stored = pd.read_parquet(os.path.join(tables, "stored_schedule.parquet"))
    want = norm(simulate(calendar.astype(object).where(calendar.notna(), None),
                         stored.astype(object).where(stored.notna(), None)))
    got = norm([tuple(r) for r in jobs.run_sync_schedule(spark, tables).collect()])
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_calendar_versions_walk(spark, folder):
    from paddock.plans import reports

    tables = os.path.join(data_root(), folder)
    cal = pd.read_parquet(os.path.join(tables, "race_calendar.parquet"))
    cal = cal.astype(object).where(cal.notna(), None)
    want = []
    for season, rows in cal.groupby("Season"):
        fetches = sorted(set(rows.FetchedAt))
        named = rows[rows.EventName.notna()].copy()
        named["k"] = [python_key(s, n) for s, n in zip(named.Season, named.EventName)]
        for k, krows in named.groupby("k"):
            run = None
            for i, f in enumerate(fetches + [None]):
                here = krows[krows.FetchedAt == f] if f is not None else krows.iloc[0:0]
                if len(here):
                    dates = [d for d in here.EventDate if d is not None]
                    s5 = [d for d in here.Session5Date if d is not None]
                    value = (min(dates) if dates else None, min(s5) if s5 else None)
                else:
                    value = None
                if run is not None and value != run[1]:
                    want.append((k, run[1][0], run[1][1], run[0], f))
                    run = None
                if value is not None and run is None:
                    run = (f, value)
    got = [tuple(r) for r in reports.run_calendar_versions(spark, tables).collect()]
    assert norm(got) == norm(want)
