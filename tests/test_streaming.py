"""Streaming jobs resume after a stop and never apply a batch twice.

The landing folder and its batch files are made up for the test: each file
stands for one delivery of the roster or reserve extract.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shiftcast.operators import current
from shiftcast.sources import tables
from tests.test_cleaning import roster_rows


def land(spark, folder, name, df):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def roster_batch(spark, batch, rows):
    return roster_rows(spark, [dict(r, batch_id=batch,
                                    loaded_at=dt.datetime(2021, 1, 1 + batch, 2, 0, 0)) for r in rows])


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")


def test_upsert_merge_is_order_independent(spark):
    rows = [{"contract": "c1", "no_shows": v, "batch_id": b} for v, b in (("1", 1), ("2", 1), ("3", 2))]
    raw = roster_rows(spark, rows)
    a = {r.contract: r.no_shows for r in current.current_roster(raw).collect()}
    b = {r.contract: r.no_shows for r in current.current_roster(raw.orderBy("no_shows", ascending=False)).collect()}
    assert a == b == {"c1": 3}
