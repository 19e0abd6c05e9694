"""Jobs with an exact statement in SQL agree with it on the shared tables."""

from __future__ import annotations

import pytest

from shiftcast.plans import forecasting, reference_sql, runs
from tests.compare import assert_same, duck


def test_one_lag_ols_matches_sql(spark, sf_small):
    from pyspark.sql import functions as F
    df = forecasting.fit_subset_ar_ols(spark, sf_small).where(
        F.col("measure").isin("early_leaves", "suspensions"))
    assert_same(df, duck(sf_small), reference_sql.FIT_SUBSET_AR_OLS_ONE_LAG, float_tol=1e-6)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_least_squares_fits_match_sql(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    df = forecasting.fit_subset_ar_ols(spark, data_dir)
    assert_same(df, duck(data_dir), reference_sql.FIT_SUBSET_AR_OLS, float_tol=1e-6)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_least_squares_forecasts_match_sql(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    df = forecasting.ols_forecast(spark, data_dir)
    assert_same(df, duck(data_dir), reference_sql.OLS_FORECAST, float_tol=1e-6)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_least_squares_backtest_matches_sql(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    df = forecasting.ols_rolling_backtest(spark, data_dir)
    assert_same(df, duck(data_dir), reference_sql.OLS_ROLLING_BACKTEST, float_tol=1e-6)
