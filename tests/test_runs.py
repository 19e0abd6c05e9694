"""Restartable runs and incremental refreshes give the same tables as one clean run."""

from __future__ import annotations

import datetime as dt

from shiftcast.plans import forecasting, loading, runs
from shiftcast.sources import tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_end_to_end_rerun_and_restart(spark, sf_small):
    first = rows(runs.end_to_end_forecast_run(spark, sf_small))
    assert first == rows(forecasting.absence_forecast(spark, sf_small))
    # A stop after some stages: drop the last two stage markers and tables.
    root = f"{tables.shared_root(spark)}/runs/forecast-{runs._content(spark, sf_small)}"
    assert tables.path_exists(spark, f"{root}/_done/models")
    for stage in ("models", "absence_forecast"):
        tables.delete_path(spark, f"{root}/_done/{stage}")
        tables.delete_path(spark, f"{root}/tables/{stage}")
    assert rows(runs.end_to_end_forecast_run(spark, sf_small)) == first
    assert rows(runs.end_to_end_forecast_run(spark, sf_small)) == first


def test_incremental_refresh_is_independent_of_run_grouping(spark, sf_small):
    expected = rows(loading.daily_base_frame(spark, sf_small))
    for cuts in ([None], [dt.datetime(2021, 3, 1), None],
                 [dt.datetime(2020, 6, 1), dt.datetime(2020, 6, 2), dt.datetime(2021, 11, 5), None]):
        table = tables.scratch_path(spark, "incremental-test")
        for cut in cuts:
            runs.refresh_daily_sums(spark, sf_small, table, cut)
        assert rows(runs.daily_base_of_sums(spark, sf_small, table)) == expected
    # Rows of other roles may have landed last; once they are read, a rerun adds nothing.
    assert runs.refresh_daily_sums(spark, sf_small, table, None) == 0
    assert rows(runs.daily_base_of_sums(spark, sf_small, table)) == expected
