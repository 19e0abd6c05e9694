"""Cleaning, daily tables and metrics on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from shiftcast.config import Segment
from shiftcast.functions.metrics import ape, headcount
from shiftcast.operators import clean, evaluate, marts

RAW_COLS = ("batch_id", "loaded_at", "day", "area", "shift", "role", "contract", "posts",
            "no_shows", "vacations", "early_leaves", "trainings", "suspensions", "unpaid_leave",
            "paid_leave", "benefit_return", "leave_total", "social_leave", "company_hold", "remarks")
TS = dt.datetime(2021, 1, 2, 3, 0, 0)


def roster_rows(spark, rows):
    full = []
    for r in rows:
        base = dict(batch_id=1, loaded_at=TS, day="2021-01-01", area="A", shift="DAY", role="GUARD",
                    contract="CT-1", posts="10", no_shows="1", vacations="0", early_leaves="0",
                    trainings="0", suspensions="0", unpaid_leave="0", paid_leave="0",
                    benefit_return="0", leave_total="0", social_leave="0", company_hold="0",
                    remarks=None)
        base.update(r)
        full.append(tuple(base[c] for c in RAW_COLS))
    schema = ("batch_id bigint, loaded_at timestamp, "
              + ", ".join(f"{c} string" for c in RAW_COLS[2:]))
    return spark.createDataFrame(full, schema)


def test_count_parsing_rules(spark):
    raw = roster_rows(spark, [
        {"no_shows": "NULL"}, {"no_shows": ""}, {"no_shows": None}, {"no_shows": "abc"},
        {"no_shows": "1.5"}, {"no_shows": "40000"}, {"no_shows": " 2\t"}, {"no_shows": "-2.7"},
        {"no_shows": "99999999999"}, {"posts": "NULL"}, {"no_shows": "n/d"}, {"no_shows": "-"},
    ])
    out = clean.clean_roster(raw).collect()
    ns = [r.no_shows for r in out]
    assert ns[:9] == [0, None, None, None, 1, 40000, 2, -2, None]
    assert out[9].posts is None and out[9].no_shows == 1
    assert ns[10] is None and ns[11] is None
    # A null part nulls both totals.
    assert out[1].employee_absences is None and out[1].total_absences is None
    assert out[0].employee_absences == 0


def test_day_and_key_cleaning(spark):
    raw = roster_rows(spark, [
        {"day": "2020-01-01 00:00:00.000"}, {"day": "01/02/2020"}, {"day": "2021-02-30"},
        {"day": None}, {"day": "2021-02-28", "area": "  Área\t ", "shift": " DAY "},
    ])
    out = clean.clean_roster(raw).collect()
    assert [r.day for r in out[:4]] == [None, None, None, None]
    assert out[4].day == dt.date(2021, 2, 28)
    # Only U+0020 is trimmed: the tab stays, accents and case stay.
    assert out[4].area == "Área\t" and out[4].shift == "DAY"
    assert "unpaid_leave" not in clean.clean_roster(raw).columns


def test_standby_counts_duplicate_listing_twice(spark):
    reserve = spark.createDataFrame(
        [("A", "DAY", "GUARD", dt.date(2021, 1, 1), 3), ("A", "DAY", "GUARD", None, 2),
         ("B", "DAY", "GUARD", dt.date(2021, 1, 1), 5), ("A", "NIGHT", "GUARD", dt.date(2021, 1, 1), 7)],
        "area string, shift string, role string, day date, posts int")
    areas = spark.createDataFrame([("A", "C", "S"), ("A", "C", "S"), ("B", "c", "S")],
                                  "area string, city string, state string")
    got = {r.day: r.standby for r in marts.standby_daily(reserve, areas, Segment("S", "C")).collect()}
    assert got == {dt.date(2021, 1, 1): 6, None: 4}


def test_salary_filter_and_mean(spark):
    payroll = spark.createDataFrame([
        ("A", "DAY", "GUARD", "2020-01-01", None, "1000.00"),
        ("A", "DAY", "GUARD", "2020-01-01", "soon", "3000"),
        ("A", "DAY", "GUARD", "2020-01-01", "2999-01-01", "5000"),
        ("A", "DAY", "GUARD ", "2020-01-01", None, "7000"),
        ("A", "DAY", "GUARD", "2020-01-01", None, "1500,50"),
    ], "area string, shift string, role string, opened_on string, closed_on string, mean_salary string")
    out = marts.area_mean_salary(clean.clean_payroll(payroll), Segment()).collect()
    assert len(out) == 1 and out[0].mean_salary == pytest.approx(2000.0)


def test_headcount_rounding(spark):
    df = spark.createDataFrame([(-1.2,), (3.0000000000000004,), (float("nan"),), (0.2,),
                                (float("inf"),), (None,)], "f double")
    assert [r.h for r in df.select(headcount("f").alias("h")).collect()] == [-1, 3, None, 1, None, None]


def test_ape_zero_actual(spark):
    df = spark.createDataFrame([(0.0, 1.0), (0.0, 0.0), (4.0, 2.0)], "a double, f double")
    vals = [r.e for r in df.select(ape("a", "f").alias("e")).collect()]
    assert vals[0] == math.inf and math.isnan(vals[1]) and vals[2] == 0.5


@pytest.mark.parametrize("actual,forecast,sse,mae,mape", [
    ([6, 1, 8, 7, 12, 10, 13], 6, 131.0, 25 / 7, 0.975903),
    ([0, 0, 2, 2, 0, 1, 4], 1, 14.0, 8 / 7, math.inf),
    ([1, 1, 1, 2, 2, 1, 1], 1, 2.0, 2 / 7, 1 / 7),
])
def test_known_metric_answers(spark, actual, forecast, sse, mae, mape):
    df = spark.createDataFrame([("k", i + 1, a, float(forecast)) for i, a in enumerate(actual)],
                               "key string, step int, actual long, forecast double")
    r = evaluate.score(df, ["key"]).collect()[0]
    assert r.n == 7 and r.sse == pytest.approx(sse) and r.mae == pytest.approx(mae)
    assert r.mape == pytest.approx(mape, rel=1e-6) if math.isfinite(mape) else r.mape == math.inf


def test_horizon_metrics_and_best_horizon(spark):
    df = spark.createDataFrame([("k", 1, 2, 4.0), ("k", 2, 4, 4.0), ("k", 3, 1, 4.0)],
                               "key string, step int, actual long, forecast double")
    hm = evaluate.horizon_metrics(df, ["key"], 3)
    mapes = [r.mape for r in hm.orderBy("horizon").collect()]
    assert mapes == pytest.approx([1.0, 0.5, 4 / 3])
    best = evaluate.best_horizon(hm, ["key"]).collect()[0]
    assert best.best_horizon == 2 and best.mape == pytest.approx(0.5)


def test_best_horizon_without_finite_mape_is_one(spark):
    df = spark.createDataFrame([("k", 1, 0, 1.0), ("k", 2, 1, 1.0)],
                               "key string, step int, actual long, forecast double")
    best = evaluate.best_horizon(evaluate.horizon_metrics(df, ["key"], 2), ["key"]).collect()[0]
    assert best.best_horizon == 1 and best.mape == math.inf


def test_null_forecast_nulls_later_horizons(spark):
    df = spark.createDataFrame([("k", 1, 1, 1.0), ("k", 2, 1, None), ("k", 3, 1, 1.0)],
                               "key string, step int, actual long, forecast double")
    rows = evaluate.horizon_metrics(df, ["key"], 3).orderBy("horizon").collect()
    assert rows[0].mae == 0.0 and rows[1].mae is None and rows[2].mae is None


def test_daily_base_keeps_only_standby_days(spark):
    raw = roster_rows(spark, [{"day": "2021-01-01"}, {"day": "2021-01-02"},
                              {"day": "2021-01-02", "no_shows": "abc"}])
    roster = clean.clean_roster(raw)
    areas = spark.createDataFrame([("A", "C", "S")], "area string, city string, state string")
    standby = spark.createDataFrame([(dt.date(2021, 1, 2), 4)], "day date, standby bigint")
    out = marts.daily_base(roster, areas, standby, Segment("S", "C"), dt.date(2020, 1, 1),
                           dt.date(2021, 12, 31)).collect()
    assert len(out) == 1
    r = out[0]
    # The unparseable count is skipped by the sum, and nulls its row's totals.
    assert (r.no_shows, r.employee_absences, r.standby) == (1, 1, 4)
