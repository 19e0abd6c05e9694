"""Numeric checks of the per-series kernels against independent calculations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shiftcast.operators import ar_kernel as K


def simulate_ar(phi, n, mu=2.0, seed=0):
    rng = np.random.default_rng(seed)
    p = len(phi)
    x = np.zeros(n + 500)
    for t in range(p, n + 500):
        x[t] = sum(phi[j] * x[t - 1 - j] for j in range(p)) + rng.normal()
    return x[500:] + mu


def dense_negloglik(x, lags, coefs, mu, sigma2):
    """-loglik from the full n x n covariance matrix."""
    p = max(lags)
    phi = K.full_phi(np.array(lags), np.array(coefs), p)
    n = len(x)
    gam = list(K.autocovariance(phi))
    for k in range(p + 1, n):
        gam.append(sum(phi[j] * gam[k - 1 - j] for j in range(p)))
    cov = np.array(gam)[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))] * sigma2
    _, logdet = np.linalg.slogdet(cov)
    r = x - mu
    return 0.5 * (n * math.log(2 * math.pi) + logdet + r @ np.linalg.solve(cov, r))


@pytest.mark.parametrize("lags,true", [([2, 7], [0, 0.3, 0, 0, 0, 0, 0.25]), ([17], [0] * 16 + [0.4]),
                                       ([1], [0.5])])
def test_likelihood_equals_dense_density(lags, true):
    x = simulate_ar(true, 90, seed=len(lags))
    fit = K.fit_subset_ar(x, lags)
    assert fit["status"] == "ok"
    assert -fit["loglik"] == pytest.approx(
        dense_negloglik(x, lags, fit["coefs"], fit["mean"], fit["sigma2"]), rel=1e-9)


def test_ar1_matches_grid_search():
    x = simulate_ar([0.5], 60, seed=4)
    fit = K.fit_subset_ar(x, [1])
    model = K.SubsetAR(x, [1])
    grid = np.linspace(-0.99, 0.99, 19801)
    vals = [model.profile(np.array([g]))[0] for g in grid]
    assert fit["coefs"][0] == pytest.approx(grid[int(np.argmin(vals))], abs=2e-4)


def test_estimate_is_a_maximum():
    x = simulate_ar([0, 0.3, 0, 0, 0, 0, 0.25], 90, seed=7)
    fit = K.fit_subset_ar(x, [2, 7])
    theta = np.array(fit["coefs"] + [fit["mean"]])
    base = K.SubsetAR(x, [2, 7]).nll(theta)
    for i in range(3):
        for d in (1e-3, -1e-3):
            t = theta.copy()
            t[i] += d
            assert K.SubsetAR(x, [2, 7]).nll(t) >= base - 1e-9


def test_parameter_recovery_long_series():
    x = simulate_ar([0, 0.3, 0, 0, 0, 0, 0.25], 5000, mu=3.0, seed=11)
    fit = K.fit_subset_ar(x, [2, 7], want_errors=False)
    assert fit["coefs"] == pytest.approx([0.3, 0.25], abs=0.05)
    assert fit["mean"] == pytest.approx(3.0, abs=0.15)
    assert fit["sigma2"] == pytest.approx(1.0, abs=0.08)


def test_constant_and_nulls():
    assert K.fit_subset_ar(np.zeros(60), [1])["status"] == "constant"
    assert K.fit_subset_ar(np.array([1.0, np.nan] * 30), [1])["status"] == "has_nulls"


def test_standard_errors_match_hessian_of_dense_likelihood():
    x = simulate_ar([0.5], 90, seed=5)
    fit = K.fit_subset_ar(x, [1])
    # Independent observed information: finite differences of the dense likelihood
    # with sigma2 profiled out at each point.
    def f(th):
        phi, mu = th
        m = K.SubsetAR(x, [1])
        comp = m._components(np.array([phi]))
        a, b, _ = comp
        s2 = float(((a - mu * b) ** 2).sum()) / len(x)
        return dense_negloglik(x, [1], [phi], mu, s2)
    th = np.array([fit["coefs"][0], fit["mean"]])
    h = 1e-4
    hess = np.zeros((2, 2))
    for i in range(2):
        for j in range(2):
            ei, ej = np.eye(2)[i] * h, np.eye(2)[j] * h
            hess[i, j] = (f(th + ei + ej) - f(th + ei - ej) - f(th - ei + ej) + f(th - ei - ej)) / (4 * h * h)
    se = np.sqrt(np.diag(np.linalg.inv(hess)))
    assert fit["std_errors"] == pytest.approx(list(se), rel=1e-2)


def test_residuals_are_plain_errors_after_max_lag():
    x = simulate_ar([0.5], 60, seed=6)
    fit = K.fit_subset_ar(x, [1])
    res = K.residuals(x, [1], fit["coefs"], fit["mean"])
    mu, phi = fit["mean"], fit["coefs"][0]
    assert res[1:] == pytest.approx((x[1:] - mu) - phi * (x[:-1] - mu))
    gamma0 = 1.0 / (1.0 - phi * phi)
    assert res[0] == pytest.approx((x[0] - mu) / math.sqrt(gamma0))


def test_pacf_matches_toeplitz_solve():
    from numpy.linalg import solve
    x = simulate_ar([0.6, -0.3], 200, seed=3)
    m = x.mean()
    d = x - m
    r = np.array([d[k:] @ d[:len(d) - k] for k in range(6)]) / (d @ d)
    for k in range(1, 6):
        R = r[np.abs(np.subtract.outer(np.arange(k), np.arange(k)))]
        pkk = solve(R, r[1:k + 1])[-1]
        # Durbin-Levinson in numpy for the same lag
        phi = []
        for kk in range(1, k + 1):
            num = r[kk] - sum(phi[j] * r[kk - 1 - j] for j in range(kk - 1))
            den = 1 - sum(phi[j] * r[j + 1] for j in range(kk - 1))
            a = num / den
            phi = [phi[j] - a * phi[kk - 2 - j] for j in range(kk - 1)] + [a]
        assert phi[-1] == pytest.approx(pkk)


def test_normal_p_value():
    assert K.normal_two_sided_p(1.959964) == pytest.approx(0.05, abs=1e-6)
    assert K.normal_two_sided_p(0.0) == pytest.approx(1.0)


@pytest.mark.parametrize("lag", [1, 8, 17])
def test_single_lag_closed_form_equals_general_likelihood(lag):
    x = simulate_ar([0] * (lag - 1) + [0.4], 90, seed=lag)
    model = K.SubsetAR(x, [lag])
    for c in (-0.7, 0.0, 0.35, 0.9):
        assert K.single_lag_profile(x, lag, c)[0] == pytest.approx(model.profile(np.array([c]))[0])


@pytest.mark.parametrize("lag", [1, 8, 17])
def test_single_lag_closed_form_likelihood_at_given_mean(lag):
    x = simulate_ar([0] * (lag - 1) + [0.4], 90, seed=lag) + 1000.0
    model, closed = K.SubsetAR(x, [lag]), K.SingleLag(x, lag)
    for c, mu in ((-0.7, 999.0), (0.0, 1000.5), (0.35, 1001.0), (0.9, 998.0)):
        theta = np.array([c, mu])
        assert closed.nll(theta) == pytest.approx(model.nll(theta), rel=1e-10)
