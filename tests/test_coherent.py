"""Forecasts of all levels add up, with the least change."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from shiftcast.operators import coherent
from shiftcast.plans import forecasting

SCHEMA = "level string, area string, shift string, role string, measure string, step int, base double"


def test_example(spark):
    rows = [("total", None, None, None, 12.0), ("area", "A", None, None, 10.0), ("key", "A", "DAY", "GUARD", 4.0),
            ("key", "A", "NIGHT", "GUARD", 5.0)]
    base = spark.createDataFrame([(*r[:4], "no_shows", 1, r[4]) for r in rows], SCHEMA)
    found = {(r.level, r.shift): r.forecast for r in coherent.reconciled(base).collect()}
    assert found == pytest.approx({("total", None): 10.6, ("area", None): 10.6, ("key", "DAY"): 4.8, ("key", "NIGHT"): 5.8})


def test_least_squares(spark):
    """Invented forecasts of areas with one to six keys, against a general least-squares solver."""
    rng = random.Random(4)
    keys = [(f"A{a}", f"S{k}") for a in range(5) for k in range(rng.randint(1, 6))]
    names = [("total", None, None), *(("area", a, None) for a in sorted({a for a, _ in keys})), *(("key", *k) for k in keys)]
    base = [rng.uniform(-5, 20) for _ in names]
    df = spark.createDataFrame([(*n, "GUARD" if n[2] else None, "no_shows", 3, b) for n, b in zip(names, base)], SCHEMA)
    found = {(r.level, r.area, r.shift): r.forecast for r in coherent.reconciled(df).collect()}
    sums = np.array([[level == "total" or (area == a and shift in (None, s)) for a, s in keys] for level, area, shift in names], float)
    expected = sums @ np.linalg.lstsq(sums, np.array(base), rcond=None)[0]
    assert found == pytest.approx(dict(zip(names, expected.tolist())))


def test_all_levels_of_the_roster(spark, sf_small):
    rows = forecasting.coherent_absence_forecast(spark, sf_small).collect()
    sums = defaultdict(lambda: np.zeros(2))
    for r in rows:
        if r.level == "key":
            for area in (r.area, None):
                sums[area, r.measure, r.step] += (r.actual, r.forecast)
    upper = {(r.area, r.measure, r.step): (r.actual, r.forecast) for r in rows if r.level != "key"}
    assert upper.keys() == sums.keys()
    for k, both in upper.items():
        assert both == pytest.approx(tuple(sums[k]), abs=1e-6)
    saved = {(r.area, r.shift, r.role, r.measure, r.step): r.forecast
             for r in forecasting.forecast_from_saved_models(spark, sf_small).collect()}
    assert {(r.area, r.shift, r.role, r.measure, r.step): r.base for r in rows if r.level == "key"} == pytest.approx(saved)
