"""Standby plans against plain arithmetic, and names that differ only in writing."""

from __future__ import annotations

import math
from fractions import Fraction
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from shiftcast.operators import standby
from shiftcast.plans import forecasting
from shiftcast.plans import standby as plans


def test_errors_grow_through_the_lags(spark):
    fits = [("ok", [2, 7], [0.5, -0.3], 2.0), ("ok", [1], [0.9], 1.5), ("constant", [1], None, 0.0), ("automatic", None, None, None)]
    rows = spark.createDataFrame(fits, "status string, lags array<int>, coefs array<double>, sigma2 double")
    for r in standby.error_variances(rows, 9).collect():
        if r.status != "ok":
            assert r.error_variance == [0.0 if r.status == "constant" else None] * 9
            continue
        w = [1.0]
        for i in range(1, 9):
            w.append(sum(c * w[i - lag] for lag, c in zip(r.lags, r.coefs) if lag <= i))
        assert r.error_variance == pytest.approx([r.sigma2 * sum(x * x for x in w[:h]) for h in range(1, 10)])


def test_posts_are_shared_by_largest_remainder(spark):
    days = [(1, 5, {"a": 4, "b": 3, "c": 1}), (2, 9, {"a": 4, "b": 5}), (3, 0, {"a": 1}), (4, 2, {"b": 1, "a": 1, "ä": 1, "B": 1}),
            (5, 3, {"a": 0, "b": 0}), (6, 10, {"a": 7, "b": 7, "c": 7})]
    rows = spark.createDataFrame([(d, n, posts, need) for d, posts, needs in days for n, need in needs.items()],
                                 "step int, area string, standby long, forecast long")
    found = {(r.step, r.area): r.allocated for r in standby.allocate_posts(rows, "step", "area", "forecast", "standby").collect()}
    expected = {}
    for d, posts, needs in days:
        total = sum(needs.values())
        share = {n: Fraction(posts * need, total) if posts < total else Fraction(need) for n, need in needs.items()}
        given = {n: math.floor(x) for n, x in share.items()}
        for n in sorted(share, key=lambda n: (given[n] - share[n], n))[:min(posts, total) - sum(given.values())]:
            given[n] += 1
        expected |= {(d, n): x for n, x in given.items()}
    assert found == expected
    assert [found[1, n] for n in "abc"] == [2, 2, 1]


def test_requirement_covers_the_forecast(spark, sf_small):
    plan = {r.step: r for r in plans.standby_requirement_plan(spark, sf_small).collect()}
    assert sorted(plan) == list(range(1, 8))
    for r in plan.values():
        assert r.required == max(0, math.ceil(r.expected + NormalDist().inv_cdf(0.95) * r.std_dev))
    higher = plans.standby_requirement_plan(spark, sf_small, 0.99).collect()
    assert all(r.required >= plan[r.step].required for r in higher)
    with pytest.raises(ValueError):
        plans.standby_requirement_plan(spark, sf_small, 1.0)


def test_allocation_follows_the_keyed_forecast(spark, sf_small):
    rows = plans.standby_allocation_plan(spark, sf_small).collect()
    keyed = {(r.step, r.area): max(0, r.employee_absences_forecast or 0) for r in forecasting.keyed_absence_forecast(spark, sf_small)
             .where((F.col("role") == "GUARD") & (F.col("shift") == "DAY")).collect()}
    assert rows and all(keyed[r.step, r.area] == r.forecast for r in rows)
    for step in range(1, 8):
        day = [r for r in rows if r.step == step]
        assert sum(r.allocated for r in day) == min(day[0].standby, sum(r.forecast for r in day))
        assert all(0 <= r.allocated <= r.forecast and r.uncovered == r.forecast - r.allocated for r in day)
