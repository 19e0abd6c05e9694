"""Keyed model jobs agree with a by-hand calculation for every series.

The series come from the DuckDB statement of the keyed series; each selected
window is fitted with the likelihood kernel called directly (the kernel itself
is checked against a dense brute force in the flagship test), forecast by the
recursion written out here, and scored with NumPy. Least-squares fits are
checked against ``numpy.linalg.lstsq``. This covers the Spark side of the
jobs: windows, joins, pivots, rounding and scoring over all keys.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from shiftcast.operators import ar_kernel
from shiftcast.plans import forecasting, reference_sql
from tests.compare import duck

CUTOFF = dt.date(2021, 12, 31)
KEY = ("area", "shift", "role")


def recursion(window, lags, coefs, const):
    hist, out = list(window), []
    for _ in range(7):
        y = const + sum(c * hist[-lag] for lag, c in zip(lags, coefs))
        hist.append(y)
        out.append(y)
    return out


def headcount(f):
    return None if f is None or not math.isfinite(f) else math.ceil(round(f, 9))


def ape(a, f):
    if a == 0:
        return math.inf if f != 0 else math.nan
    return abs(a - f) / abs(a)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, by_hand(data_dir)


def by_hand(data_dir):
    con = duck(data_dir)
    specs = {m: (sorted(lags), w) for m, lags, w in con.execute(
        "SELECT measure, lags, window_days FROM model_specs WHERE selected AND NOT auto").fetchall()}
    series = defaultdict(dict)
    for area, shift, role, measure, day, value in con.execute(reference_sql.KEYED_SERIES).fetchall():
        if measure in specs:
            series[(area, shift, role, measure)][day] = value
    out = {}
    for key, days in series.items():
        lags, w = specs[key[3]]
        window = np.array([days[CUTOFF - dt.timedelta(days=w - 1 - i)] for i in range(w)], float)
        actual = [days[CUTOFF + dt.timedelta(days=h)] for h in range(1, 8)]
        fit = ar_kernel.fit_subset_ar(window, lags, want_errors=False)
        if fit["status"] == "constant":
            fc = [float(window[0])] * 7
        elif fit["status"] == "ok":
            mu = fit["mean"]
            fc = recursion(window - mu, lags, fit["coefs"], 0.0)
            fc = [mu + f for f in fc]
        else:
            fc = [None] * 7
        out[key] = {"lags": lags, "window": window, "actual": actual, "forecast": fc,
                    "days": days, "window_days": w, "fit": fit}
    assert out
    return out


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= tol * max(1.0, abs(b))


def near_integer(f):
    return f is not None and math.isfinite(f) and abs(f - round(f)) < 1e-3


def test_keyed_forecast_matches_hand(spark, case):
    data_dir, hand = case
    rows = forecasting.keyed_absence_forecast(spark, data_dir).collect()
    keys = {k[:3] for k in hand}
    assert {tuple(r[c] for c in KEY) for r in rows} == keys
    assert len(rows) == 7 * len(keys)
    for r in rows:
        k = tuple(r[c] for c in KEY)
        heads = []
        for m in ("no_shows", "early_leaves", "suspensions"):
            h = hand[k + (m,)]
            assert r[f"{m}_actual"] == h["actual"][r.step - 1]
            f = h["forecast"][r.step - 1]
            got = r[f"{m}_forecast"]
            assert got == headcount(f) or (near_integer(f) and abs(got - headcount(f)) <= 1)
            heads.append(got)
        want_total = None if None in heads else sum(heads)
        assert r.employee_absences_forecast == want_total


def test_evaluate_forecast_matches_hand(spark, case):
    data_dir, hand = case
    rows = forecasting.evaluate_forecast(spark, data_dir).collect()
    assert len(rows) == len(hand)
    for r in rows:
        h = hand[tuple(r[c] for c in KEY) + (r.measure,)]
        pairs = [(a, f) for a, f in zip(h["actual"], h["forecast"]) if f is not None]
        assert r.n == len(pairs)
        if not pairs:
            assert r.sse is None and r.mae is None
            continue
        err = np.array([a - f for a, f in pairs])
        assert close(r.sse, float(err @ err))
        assert close(r.mae, float(np.abs(err).mean()))
        assert close(r.mape, float(np.mean([ape(a, f) for a, f in pairs])))


def test_model_vs_baseline_matches_hand(spark, case):
    data_dir, hand = case
    rows = forecasting.model_vs_baseline(spark, data_dir).collect()
    assert len(rows) == len(hand)
    for r in rows:
        h = hand[tuple(r[c] for c in KEY) + (r.measure,)]
        base = math.ceil(round(float(h["window"].mean()), 9))
        assert r.baseline == base
        a = h["actual"]
        assert close(r.baseline_mae, float(np.mean([abs(x - base) for x in a])))
        assert close(r.baseline_mape, float(np.mean([ape(x, base) for x in a])))
        if any(near_integer(f) for f in h["forecast"]) or None in h["forecast"]:
            continue
        hc = [headcount(f) for f in h["forecast"]]
        assert close(r.model_mae, float(np.mean([abs(x - y) for x, y in zip(a, hc)])))
        assert close(r.model_mape, float(np.mean([ape(x, y) for x, y in zip(a, hc)])))


def test_ols_forecast_matches_lstsq(spark, case):
    data_dir, hand = case
    rows = forecasting.ols_forecast(spark, data_dir).collect()
    got = defaultdict(dict)
    for r in rows:
        got[tuple(r[c] for c in KEY) + (r.measure,)][r.step] = r.forecast
    assert set(got) == set(hand)
    checked = 0
    for key, h in hand.items():
        x, lags = h["window"], h["lags"]
        p = max(lags)
        design = np.column_stack([np.ones(len(x) - p)] + [x[p - lag:len(x) - lag] for lag in lags])
        if np.all(x == x[0]) or np.linalg.matrix_rank(design) < design.shape[1]:
            continue
        beta, *_ = np.linalg.lstsq(design, x[p:], rcond=None)
        want = recursion(x, lags, beta[1:], beta[0])
        for step in range(1, 8):
            assert close(got[key][step], want[step - 1], tol=1e-6)
        checked += 1
    assert checked > 0


def yule_walker_pacf(x, max_lag):
    """PACF by solving the Yule-Walker system afresh at every lag."""
    z = x - x.mean()
    denom = z @ z
    r = np.array([z[: len(z) - k] @ z[k:] / denom for k in range(max_lag + 1)])
    out = []
    for k in range(1, max_lag + 1):
        toeplitz = r[np.abs(np.subtract.outer(np.arange(k), np.arange(k)))]
        out.append(float(np.linalg.solve(toeplitz, r[1:k + 1])[-1]))
    return out


def test_partial_autocorrelation_matches_yule_walker(spark, case):
    data_dir, hand = case
    got = defaultdict(dict)
    for r in forecasting.partial_autocorrelation(spark, data_dir).collect():
        got[tuple(r[c] for c in KEY) + (r.measure,)][r.lag] = (r.pacf, r.bound)
    for key, h in hand.items():
        x = h["window"]
        n = len(x)
        lags = min(int(math.floor(10 * math.log10(n))), n - 1)
        assert sorted(got[key]) == list(range(1, lags + 1))
        if np.all(x == x[0]):
            assert all(v[0] is None for v in got[key].values())
            continue
        want = yule_walker_pacf(x, lags)
        for k in range(1, lags + 1):
            pacf, bound = got[key][k]
            assert close(pacf, want[k - 1], tol=1e-8)
            assert close(bound, 1.959964 / math.sqrt(n))


def test_horizon_report_matches_hand(spark, case):
    data_dir, hand = case
    rows = forecasting.horizon_report(spark, data_dir).collect()
    assert len(rows) == len(hand)
    for r in rows:
        h = hand[tuple(r[c] for c in KEY) + (r.measure,)]
        if None in h["forecast"]:
            continue
        best, best_mape, metrics = 1, None, {}
        for hz in range(1, 8):
            a = np.array(h["actual"][:hz], float)
            f = np.array(h["forecast"][:hz], float)
            mape = float(np.mean([ape(x, y) for x, y in zip(a, f)]))
            metrics[hz] = (float(((a - f) ** 2).sum()), float(np.abs(a - f).mean()), mape)
            if math.isfinite(mape) and (best_mape is None or mape < best_mape):
                best, best_mape = hz, mape
        sse, mae, mape = metrics[best]
        if r.best_horizon != best:
            # Equal MAPEs up to rounding may pick a different horizon; the values must tie.
            assert close(metrics[r.best_horizon][2], mape, tol=1e-9)
            continue
        assert close(r.mape, mape)
        # Python's round() also sends halves to even; only values a hair from a half may differ.
        for got, value in ((r.mae_rounded, mae), (r.sse_rounded, sse)):
            if abs(abs(value - math.floor(value)) - 0.5) > 1e-6:
                assert got == round(value)


def month_ends():
    out, y, m = [], 2021, 6
    while (y, m) <= (2022, 2):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def test_ols_rolling_backtest_matches_lstsq(spark, case):
    data_dir, hand = case
    rows = forecasting.ols_rolling_backtest(spark, data_dir).collect()
    origins = month_ends()
    assert len(origins) == 9 and len(rows) == 9 * len(hand)
    for r in rows:
        h = hand[tuple(r[c] for c in KEY) + (r.measure,)]
        lags, w, days = h["lags"], h["window_days"], h["days"]
        x = np.array([days[r.origin - dt.timedelta(days=w - 1 - i)] for i in range(w)], float)
        p = max(lags)
        design = np.column_stack([np.ones(len(x) - p)] + [x[p - lag:len(x) - lag] for lag in lags])
        if np.all(x == x[0]):
            assert r.status == "constant"
            fc = [x[0]] * 7
        elif np.linalg.matrix_rank(design) < design.shape[1]:
            assert r.status == "singular" and r.mae is None
            continue
        else:
            beta, *_ = np.linalg.lstsq(design, x[p:], rcond=None)
            fc = recursion(x, lags, beta[1:], beta[0])
        if any(near_integer(f) for f in fc):
            continue
        a = [days[r.origin + dt.timedelta(days=k)] for k in range(1, 8)]
        hc = [headcount(f) for f in fc]
        assert close(r.mae, float(np.mean([abs(x_ - y) for x_, y in zip(a, hc)])))
        assert close(r.mape, float(np.mean([ape(x_, y) for x_, y in zip(a, hc)])))


def test_fit_summary_criteria(spark, case):
    data_dir, hand = case
    rows = forecasting.model_fit_summary(spark, data_dir).collect()
    ok = {k for k, h in hand.items() if h["fit"]["status"] == "ok"}
    assert {tuple(r[c] for c in KEY) + (r.measure,) for r in rows} == ok
    for r in rows:
        h = hand[tuple(r[c] for c in KEY) + (r.measure,)]
        c, n = len(h["lags"]) + 1, len(h["window"])
        assert (r.p, r.d, r.q, r.n) == (max(h["lags"]), 0, 0, n)
        assert close(r.loglik, h["fit"]["loglik"], tol=1e-7)
        assert close(r.sigma2, h["fit"]["sigma2"], tol=1e-5)
        assert close(r.aic, -2 * r.loglik + 2 * c, tol=1e-12)
        assert close(r.aicc, r.aic + 2 * c * (c + 1) / (n - c - 1), tol=1e-12)
        assert close(r.bic, -2 * r.loglik + c * math.log(n), tol=1e-12)


def test_coefficient_tests_identities(spark, case):
    data_dir, hand = case
    rows = forecasting.coefficient_tests(spark, data_dir).collect()
    seen = defaultdict(set)
    for r in rows:
        key = tuple(r[c] for c in KEY) + (r.measure,)
        fit = hand[key]["fit"]
        seen[key].add(r.term)
        if r.term == "intercept":
            assert abs(r.estimate - fit["mean"]) <= 1e-3 * max(1.0, abs(fit["mean"]))
        else:
            lag = int(r.term[2:])
            i = hand[key]["lags"].index(lag)
            assert abs(r.estimate - fit["coefs"][i]) <= 1e-3
        if r.std_error is not None and r.std_error > 0:
            assert close(r.z, r.estimate / r.std_error, tol=1e-12)
            # The p-value uses a column-arithmetic erfc with fractional error below 1.2e-7.
            want = math.erfc(abs(r.z) / math.sqrt(2.0))
            assert abs(r.p_value - want) <= 1.2e-7 * want + 1e-15
    for key, terms in seen.items():
        assert terms == {f"ar{lag}" for lag in hand[key]["lags"]} | {"intercept"}


def test_residuals_after_the_largest_lag(spark, case):
    data_dir, hand = case
    got = defaultdict(dict)
    for r in forecasting.model_residuals(spark, data_dir).collect():
        got[tuple(r[c] for c in KEY) + (r.measure,)][r.day] = r.residual
    for key, res in got.items():
        h = hand[key]
        lags, x, fit = h["lags"], h["window"], h["fit"]
        first = CUTOFF - dt.timedelta(days=len(x) - 1)
        assert sorted(res) == [first + dt.timedelta(days=i) for i in range(len(x))]
        mu, coefs = fit["mean"], fit["coefs"]
        for t in range(max(lags), len(x)):
            e = x[t] - mu - sum(c * (x[t - lag] - mu) for lag, c in zip(lags, coefs))
            assert close(res[first + dt.timedelta(days=t)], e, tol=1e-5)
