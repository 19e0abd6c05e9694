"""The segment forecast agrees with a brute-force calculation.

The brute force reads the segment series with DuckDB, maximizes the dense
multivariate-normal likelihood by grid refinement (no shared code with the
library's kernel), runs the forecast recursion by hand and rounds up.
"""

from __future__ import annotations

import itertools
import math

import numpy as np

from shiftcast.plans import forecasting, reference_sql
from tests.compare import duck

CANDIDATES = {"no_shows": ([2, 7], 90), "early_leaves": ([17], 90), "suspensions": ([1], 60)}


def dense_nll(x, lags, coefs, mu):
    """Concentrated -loglik from the full covariance (autocovariances by MA(inf) weights)."""
    n, p = len(x), max(lags)
    phi = np.zeros(p)
    for lag, c in zip(lags, coefs):
        phi[lag - 1] = c
    roots = np.roots(np.r_[-phi[::-1], 1.0])
    if np.any(np.abs(roots) <= 1.0 + 1e-9):
        return math.inf
    psi = np.zeros(3000)
    psi[0] = 1.0
    for k in range(1, len(psi)):
        psi[k] = sum(phi[j] * psi[k - 1 - j] for j in range(min(p, k)))
    gam = np.array([psi[: len(psi) - k] @ psi[k:] for k in range(n)])
    cov = gam[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    r = x - mu
    q = r @ np.linalg.solve(cov, r)
    _, logdet = np.linalg.slogdet(cov)
    s2 = q / n
    return 0.5 * (n * math.log(2 * math.pi * s2) + logdet + n)


def brute_fit(x, lags):
    best = (math.inf, None)
    centre = [0.0] * len(lags) + [float(x.mean())]
    step = [0.2] * len(lags) + [0.5]
    for _ in range(7):
        axes = [np.linspace(c - 2 * s, c + 2 * s, 5) for c, s in zip(centre, step)]
        for point in itertools.product(*axes):
            v = dense_nll(x, lags, point[:-1], point[-1])
            if v < best[0]:
                best = (v, point)
        centre = list(best[1])
        step = [s / 3 for s in step]
    return best[1]


def test_segment_forecast_matches_brute_force(spark, sf_mid):
    con = duck(sf_mid)
    series = {}
    for measure, day, value in con.execute(reference_sql.SEGMENT_SERIES).fetchall():
        series.setdefault(measure, {})[day] = value
    got = {r.step: r for r in forecasting.absence_forecast(spark, sf_mid).collect()}
    assert sorted(got) == list(range(1, 8))
    for measure, (lags, window) in CANDIDATES.items():
        days = sorted(series[measure])
        values = np.array([series[measure][d] for d in days], dtype=float)
        cut = days.index(max(d for d in days if d.isoformat() <= "2021-12-31"))
        x = values[cut - window + 1: cut + 1]
        if np.all(x == x[0]):
            fc = [x[0]] * 7
        else:
            point = brute_fit(x, lags)
            coefs, mu = point[:-1], point[-1]
            hist = list(x)
            fc = []
            for _ in range(7):
                y = mu + sum(c * (hist[-lag] - mu) for lag, c in zip(lags, coefs))
                hist.append(y)
                fc.append(y)
        for step in range(1, 8):
            row = got[step]
            assert getattr(row, f"{measure}_actual") == values[cut + step]
            f = fc[step - 1]
            head = getattr(row, f"{measure}_forecast")
            near_integer = abs(f - round(f)) < 2e-2
            assert head == math.ceil(round(f, 9)) or (near_integer and abs(head - math.ceil(f)) <= 1)
