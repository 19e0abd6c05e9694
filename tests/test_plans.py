"""How jobs move their rows: what is broadcast, shuffled and read."""

from __future__ import annotations

import re

import pytest

from shiftcast.operators import current
from shiftcast.plans import forecasting, quality, runs
from shiftcast.sources import extracts, tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    forecasting.ols_rolling_backtest])
def test_backtests_broadcast_no_series(spark, sf_small, job):
    joins = re.findall(r"BroadcastHashJoin \[(.*?)\]", plan(job(spark, sf_small)))
    assert all(re.fullmatch(r"measure#\d+", on) for on in joins)  # the candidates' table alone


def test_versions_are_shuffled_unsorted(spark, sf_small):
    found = plan(current.current_roster(extracts.roster_extract(spark, sf_small)))
    below = found[found.index("Exchange"):]
    assert "Aggregate" not in below and "Sort" not in below


def test_distinct_contracts_read_only_keys(spark, sf_small):
    found = plan(quality.approx_distinct_contracts(spark, sf_small))
    assert "remarks" not in found
    assert "approx_count_distinct" not in found[found.index("Exchange"):]


def test_run_fits_on_window_days_only(spark, data_root, monkeypatch):
    sizes = []
    windows_for = forecasting.windows_for

    def seen(arrays, specs, keys, *rest):
        if keys:
            sizes.append(arrays.selectExpr("max(size(values))").first()[0])
        return windows_for(arrays, specs, keys, *rest)

    monkeypatch.setattr(forecasting, "windows_for", seen)
    monkeypatch.setattr(runs, "_content", lambda *_: "window-days")
    runs.end_to_end_forecast_run(spark, f"{data_root}/sf0.001")
    assert sizes == [90]
