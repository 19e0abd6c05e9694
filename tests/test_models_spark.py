"""Model jobs on small keyed series the tests build: fits, forecasts, properties."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pyspark.sql import functions as F

from shiftcast.operators import ar_kernel, models

CUTOFF = dt.date(2021, 12, 31)


def make_series(spark, keys_values: dict[str, list[float]], measure="no_shows"):
    rows = []
    for key, vals in keys_values.items():
        n = len(vals)
        for i, v in enumerate(vals):
            rows.append((key, measure, CUTOFF - dt.timedelta(days=n - 1 - i), int(v)))
    return spark.createDataFrame(rows, "area string, measure string, day date, value bigint")


def specs(spark, lags=(2, 7), window=90):
    return spark.createDataFrame([("no_shows", window, "cand", False, list(lags), True)],
                                 "measure string, window_days int, label string, auto boolean, "
                                 "lags array<int>, selected boolean")


def poisson(seed, n=90, lam=3.0):
    return np.random.default_rng(seed).poisson(lam, n).astype(float).tolist()


def fit(spark, series, lags=(2, 7), window=90):
    w = models.series_windows(series, specs(spark, lags, window), ["area"], [CUTOFF])
    return models.fit_windows(w, ["area"])


def test_fit_matches_kernel_and_keys_are_independent(spark):
    a, b = poisson(1), poisson(2)
    one = {r.area: r for r in fit(spark, make_series(spark, {"a": a})).collect()}
    two = {r.area: r for r in fit(spark, make_series(spark, {"a": a, "b": b})).collect()}
    direct = ar_kernel.fit_subset_ar(np.array(a), [2, 7])
    assert one["a"].coefs == pytest.approx(direct["coefs"])
    assert two["a"].coefs == pytest.approx(one["a"].coefs)
    assert two["a"].loglik == pytest.approx(one["a"].loglik)


def test_constant_series_forecasts_its_value(spark):
    m = fit(spark, make_series(spark, {"z": [2.0] * 90, "p": poisson(3)}))
    fc = {(r.area, r.step): r.forecast for r in models.forecast_rows(m, ["area"], 7).collect()}
    assert [fc[("z", s)] for s in range(1, 8)] == [2.0] * 7
    st = {r.area: r.status for r in m.collect()}
    assert st == {"z": "constant", "p": "ok"}


def test_forecast_recursion_and_prefix_property(spark):
    m = fit(spark, make_series(spark, {"a": poisson(5)}), lags=(1,), window=60)
    r = m.collect()[0]
    mu, phi = r.mean, r.coefs[0]
    y = r.history[-1]
    expected = []
    for _ in range(7):
        y = mu + phi * (y - mu)
        expected.append(y)
    long = [x.forecast for x in models.forecast_rows(m, ["area"], 7).orderBy("step").collect()]
    short = [x.forecast for x in models.forecast_rows(m, ["area"], 3).orderBy("step").collect()]
    assert long == pytest.approx(expected)
    assert short == pytest.approx(long[:3])


def test_known_ar1_forecast(spark):
    m = spark.createDataFrame(
        [("k", "no_shows", CUTOFF, [1.0, 6.0], [1], [0.5], 2.0, "ok")],
        "area string, measure string, origin date, history array<double>, lags array<int>, "
        "coefs array<double>, mean double, status string")
    vals = [r.forecast for r in models.forecast_rows(m, ["area"], 3).orderBy("step").collect()]
    assert vals == pytest.approx([4.0, 3.0, 2.5])


def test_save_and_load_changes_nothing(spark, tmp_path):
    m = fit(spark, make_series(spark, {"a": poisson(7), "b": poisson(8)}))
    path = str(tmp_path / "models")
    m.write.mode("overwrite").partitionBy("measure").parquet(path)
    back = spark.read.parquet(path)
    f1 = sorted((r.area, r.step, r.forecast) for r in models.forecast_rows(m, ["area"], 7).collect())
    f2 = sorted((r.area, r.step, r.forecast) for r in models.forecast_rows(back, ["area"], 7).collect())
    assert f1 == f2


def test_windows_take_last_days_in_order(spark):
    vals = list(range(100))
    w = models.series_windows(make_series(spark, {"a": vals}), specs(spark, window=60), ["area"],
                              [CUTOFF]).collect()[0]
    assert w.history == [float(v) for v in range(40, 100)]
    assert w.first_day == CUTOFF - dt.timedelta(days=59)


def test_no_python_row_udfs_in_forecast_plan(spark):
    m = fit(spark, make_series(spark, {"a": poisson(1)}))
    plan = models.forecast_rows(m, ["area"], 7)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_refitting_one_measure_replaces_only_its_partition(spark, tmp_path):
    from shiftcast.sources import tables
    path = str(tmp_path / "models")
    a = fit(spark, make_series(spark, {"a": poisson(1)}, "no_shows"))
    b = fit(spark, make_series(spark, {"a": poisson(2)}, "no_shows")).withColumn("measure", F.lit("suspensions"))
    tables.write_table(a.unionByName(b), path, partition_by=["measure"], dynamic=True)
    before = {r.measure: r.coefs for r in spark.read.parquet(path).collect()}
    refit = fit(spark, make_series(spark, {"a": poisson(3)}, "no_shows"))
    tables.write_table(refit, path, partition_by=["measure"], dynamic=True)
    after = {r.measure: r.coefs for r in spark.read.parquet(path).collect()}
    assert after["suspensions"] == before["suspensions"]
    assert after["no_shows"] != before["no_shows"]
