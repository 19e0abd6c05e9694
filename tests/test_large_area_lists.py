"""Segment sums give the same answers when the area list is too large to broadcast.

Setting the broadcast limit to zero sends every segment job down the path that
sums rows per area before meeting the list in a shuffle join.
"""

from __future__ import annotations

import pytest

from shiftcast.operators import marts
from shiftcast.plans import forecasting, loading, reference_sql
from tests.compare import assert_same, duck

JOBS = {
    "standby_daily": loading.standby_daily,
    "daily_base": loading.daily_base,
    "segment_series": forecasting.segment_series,
    "standby_coverage_history": forecasting.standby_coverage_history,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_unbroadcast_area_list_matches_sql(spark, data_root, monkeypatch, name, which):
    monkeypatch.setattr(marts, "MAX_BROADCAST_AREAS", 0)
    data_dir = f"{data_root}/{which}"
    df = JOBS[name](spark, data_dir)
    assert_same(df, duck(data_dir), reference_sql.BY_JOB[name])

