"""NumPy kernels run inside Spark tasks, one short series at a time.

These are the per-group bodies of ``applyInPandas`` jobs; Spark distributes
the series, each kernel sees one bounded window (tens of values).

Model: x[t] - mu = sum_j phi[j] (x[t-j] - mu) + e[t] over a set of free lags,
the other coefficients pinned at 0. The exact Gaussian likelihood of all n
values from a stationary start is computed by the prediction-error
decomposition: the first p values through the Cholesky factor of their
p x p autocovariance matrix, the rest as plain one-step errors. For fixed
phi the mean has a closed-form GLS estimate, so the search runs over phi only.
"""

from __future__ import annotations

import math

import numpy as np

LOG_2PI = math.log(2.0 * math.pi)


# ---------------------------------------------------------------- AR structure
def full_phi(lags: np.ndarray, coefs: np.ndarray, p: int) -> np.ndarray:
    phi = np.zeros(p)
    phi[lags - 1] = coefs
    return phi


def is_stationary(phi: np.ndarray) -> bool:
    """All roots of 1 - sum phi_j z^j outside the unit circle.

    Schur-Cohn step-down: the reflection coefficients recovered from phi must
    all lie strictly inside (-1, 1).
    """
    if not np.all(np.isfinite(phi)):
        return False
    nz = np.nonzero(phi)[0]
    if nz.size == 0:
        return True
    p = nz[-1] + 1
    if nz.size == 1:
        return abs(phi[p - 1]) < 1.0
    a = np.array(phi[:p], dtype=float)
    for k in range(p, 0, -1):
        r = a[k - 1]
        if not abs(r) < 1.0:
            return False
        if k > 1:
            head = a[:k - 1]
            a = (head + r * head[::-1]) / (1.0 - r * r)
    return True


def stationary_many(phi: np.ndarray) -> np.ndarray:
    """Row-wise Schur-Cohn step-down test for a (G, p) array of AR coefficients."""
    a = np.ascontiguousarray(np.asarray(phi, dtype=float).T)
    ok = np.isfinite(a).all(axis=0)
    for k in range(len(a), 0, -1):
        r = a[k - 1]
        ok &= np.abs(r) < 1.0
        if k > 1:
            head = a[:k - 1]
            a = (head + r * head[::-1]) / np.where(ok, 1.0 - r * r, 1.0)
    return ok


def lag_operators(lags: np.ndarray, p: int) -> np.ndarray:
    """For each free lag j, the (p+1)x(p+1) matrix E_j with gamma-equation
    coefficients: (I - sum_j phi_j E_j) gamma = e_0."""
    ops = np.zeros((len(lags), p + 1, p + 1))
    for i, j in enumerate(lags):
        for k in range(p + 1):
            ops[i, k, abs(k - j)] += 1.0
    return ops


def autocovariance(phi: np.ndarray, lags: np.ndarray | None = None,
                   ops: np.ndarray | None = None) -> np.ndarray:
    """gamma(0..p) of a stationary AR(p) with unit innovation variance."""
    p = len(phi)
    if lags is None:
        lags = np.nonzero(phi)[0] + 1
    if ops is None:
        ops = lag_operators(lags, p)
    a = np.eye(p + 1) - np.tensordot(phi[lags - 1], ops, axes=1)
    rhs = np.zeros(p + 1)
    rhs[0] = 1.0
    return np.linalg.solve(a, rhs)


class SubsetAR:
    """Exact likelihood of one series under AR models with given free lags."""

    def __init__(self, x: np.ndarray, lags: list[int]):
        self.x = np.asarray(x, dtype=float)
        self.n = len(self.x)
        self.lags = np.asarray(sorted(lags), dtype=int)
        self.p = int(self.lags.max()) if len(self.lags) else 0
        self._ops = lag_operators(self.lags, self.p) if self.p else None
        self._toeplitz = np.abs(np.subtract.outer(np.arange(self.p), np.arange(self.p)))
        self._shift = float(self.x.mean()) if self.n else 0.0
        self._z = self.x - self._shift
        if self.n > self.p:
            z, n, p = self._z, self.n, self.p
            cols = np.stack([z[p:]] + [z[p - lag:n - lag] for lag in self.lags])
            self._gram = cols @ cols.T
            self._sums = cols.sum(axis=1)

    def _components(self, coefs: np.ndarray):
        """Whitened data a and whitened mean regressor b, plus log det."""
        x, n, p = self.x, self.n, self.p
        phi = full_phi(self.lags, coefs, p)
        if not is_stationary(phi):
            return None
        if p == 0:
            return x.copy(), np.ones(n), 0.0
        gamma = autocovariance(phi, self.lags, self._ops)
        v = gamma[self._toeplitz]
        try:
            chol = np.linalg.cholesky(v)
        except np.linalg.LinAlgError:
            return None
        logdet = 2.0 * float(np.sum(np.log(np.diag(chol))))
        head = np.linalg.solve(chol, np.column_stack([x[:p], np.ones(p)]))
        tail_a = x[p:].copy()
        for lag, c in zip(self.lags, coefs):
            tail_a -= c * x[p - lag:n - lag]
        tail_b = np.full(n - p, 1.0 - float(np.sum(coefs)))
        return (np.concatenate([head[:, 0], tail_a]), np.concatenate([head[:, 1], tail_b]),
                logdet)

    def profile(self, coefs: np.ndarray):
        """(-loglik, mu, sigma2) at the GLS mean for these coefficients."""
        comp = self._components(np.asarray(coefs, dtype=float))
        if comp is None:
            return math.inf, math.nan, math.nan
        a, b, logdet = comp
        bb = float(b @ b)
        if bb <= 0:
            return math.inf, math.nan, math.nan
        mu = float(a @ b) / bb
        r = a - mu * b
        sigma2 = float(r @ r) / self.n
        if not sigma2 > 0:
            return math.inf, mu, sigma2
        nll = 0.5 * (self.n * (LOG_2PI + math.log(sigma2)) + logdet + self.n)
        return nll, mu, sigma2

    def _products_many(self, c: np.ndarray):
        """Whitened inner products a.a, a.b, b.b and log det for a coefficient grid.

        The data are centred first (the likelihood does not change under a
        shift, only mu moves with it). The first p values are whitened by a
        batched Cholesky factor; the remaining n - p residuals are linear in
        the coefficients, so their inner products come from the Gram matrix
        and sums of the lagged windows, computed once per series: a grid costs
        O(grid * p^3) instead of O(grid * n). Returns (ok, aa, ab, bb, logdet)
        for the stationary rows, or None when a batched factorization fails.
        """
        z, n, p = self._z, self.n, self.p
        g = len(c)
        phi = np.zeros((g, p))
        phi[:, self.lags - 1] = c
        ok = stationary_many(phi)
        if not ok.any():
            return ok, None, None, None, None
        c = c[ok]
        a_mat = np.eye(p + 1)[None, :, :] - np.tensordot(c, self._ops, axes=1)
        rhs = np.zeros((len(c), p + 1, 1))
        rhs[:, 0, 0] = 1.0
        gamma = np.linalg.solve(a_mat, rhs)[:, :, 0]
        v = gamma[:, self._toeplitz]
        try:
            chol = np.linalg.cholesky(v)
        except np.linalg.LinAlgError:
            return None
        head = np.linalg.solve(chol, np.broadcast_to(np.column_stack([z[:p], np.ones(p)]),
                                                     (len(c), p, 2)))
        w = np.concatenate([np.ones((len(c), 1)), -c], axis=1)
        rest = 1.0 - c.sum(axis=1)
        aa = np.einsum("ij,ij->i", head[:, :, 0], head[:, :, 0]) + np.einsum(
            "ij,jk,ik->i", w, self._gram, w)
        ab = np.einsum("ij,ij->i", head[:, :, 0], head[:, :, 1]) + rest * (w @ self._sums)
        bb = np.einsum("ij,ij->i", head[:, :, 1], head[:, :, 1]) + (n - p) * rest * rest
        logdet = 2.0 * np.log(np.diagonal(chol, axis1=1, axis2=2)).sum(axis=1)
        return ok, aa, ab, bb, logdet

    def _concentrated(self, rss: np.ndarray, logdet: np.ndarray) -> np.ndarray:
        n = self.n
        sigma2 = rss / n
        with np.errstate(divide="ignore", invalid="ignore"):
            vals = 0.5 * (n * (LOG_2PI + np.log(sigma2)) + logdet + n)
        vals[~(sigma2 > 0)] = np.inf
        return vals

    def profile_many(self, coef_grid: np.ndarray) -> np.ndarray:
        """-loglik at the GLS mean for each row of ``coef_grid`` (batched linear algebra)."""
        c = np.atleast_2d(np.asarray(coef_grid, dtype=float))
        out = np.full(len(c), np.inf)
        parts = self._products_many(c)
        if parts is None:
            return np.array([self.profile(row)[0] for row in c])
        ok, aa, ab, bb, logdet = parts
        if not ok.any():
            return out
        out[ok] = self._concentrated(aa - ab * ab / bb, logdet)
        return out

    def nll_many(self, thetas: np.ndarray) -> np.ndarray:
        """``nll`` at each row (coefs..., mu) of ``thetas`` in one batched pass."""
        thetas = np.atleast_2d(np.asarray(thetas, dtype=float))
        out = np.full(len(thetas), np.inf)
        parts = self._products_many(thetas[:, :-1])
        if parts is None:
            return np.array([self.nll(row) for row in thetas])
        ok, aa, ab, bb, logdet = parts
        if not ok.any():
            return out
        m = thetas[ok, -1] - self._shift
        out[ok] = self._concentrated(aa - 2.0 * m * ab + m * m * bb, logdet)
        return out

    def nll(self, theta: np.ndarray) -> float:
        """-loglik at (coefs..., mu) with the innovation variance concentrated out."""
        coefs, mu = theta[:-1], theta[-1]
        comp = self._components(np.asarray(coefs, dtype=float))
        if comp is None:
            return math.inf
        a, b, logdet = comp
        r = a - mu * b
        sigma2 = float(r @ r) / self.n
        if not sigma2 > 0:
            return math.inf
        return 0.5 * (self.n * (LOG_2PI + math.log(sigma2)) + logdet + self.n)

    def standardized_residuals(self, coefs: np.ndarray, mu: float) -> np.ndarray:
        """One-step prediction errors divided by their standard deviation / sigma."""
        comp = self._components(np.asarray(coefs, dtype=float))
        if comp is None:
            return np.full(self.n, np.nan)
        a, b, _ = comp
        return a - mu * b

    def least_squares_start(self) -> np.ndarray:
        """Conditional least-squares coefficients, a starting point for the search."""
        x, p, n = self.x, self.p, self.n
        if n - p < len(self.lags) + 2:
            return np.zeros(len(self.lags))
        design = np.column_stack([np.ones(n - p)] + [x[p - lag:n - lag] for lag in self.lags])
        beta, *_ = np.linalg.lstsq(design, x[p:], rcond=None)
        start = np.clip(beta[1:], -0.95, 0.95)
        if not is_stationary(full_phi(self.lags, start, self.p)):
            start = start * 0.5
        return start


class SingleLag:
    """Closed-form exact likelihood of x[t] - mu = c (x[t-lag] - mu) + e[t].

    With one free lag j the first j values are independent with variance
    1/(1 - c^2). Whitened, the model is a = mu * b + e with
    a = (s x[:j], x[j:] - c x[:-j]) and b = (s, ..., 1 - c, ...),
    s = sqrt(1 - c^2), so every inner product is a quadratic in c over seven
    sums of the window: a grid of coefficients costs O(n + grid). The window
    is centred first (the likelihood does not change under a shift of the
    data, only mu moves with it) to keep the differences well conditioned.
    """

    def __init__(self, x: np.ndarray, lag: int):
        x = np.asarray(x, dtype=float)
        self.n, self.lag = len(x), int(lag)
        self.shift = float(x.mean())
        z = x - self.shift
        head, cur, prev = z[:lag], z[lag:], z[:self.n - lag]
        self.s_head, self.s_cur, self.s_prev = head.sum(), cur.sum(), prev.sum()
        self.q_head, self.q_cur, self.q_prev = head @ head, cur @ cur, prev @ prev
        self.cross = cur @ prev

    def _products(self, c: np.ndarray):
        scale2 = np.clip(1.0 - c * c, 1e-300, None)
        rest = 1.0 - c
        bb = self.lag * scale2 + (self.n - self.lag) * rest * rest
        ab = scale2 * self.s_head + rest * (self.s_cur - c * self.s_prev)
        aa = scale2 * self.q_head + self.q_cur - 2.0 * c * self.cross + c * c * self.q_prev
        return aa, ab, bb, -self.lag * np.log(scale2)

    def _nll(self, c: np.ndarray, rss: np.ndarray, logdet: np.ndarray) -> np.ndarray:
        sigma2 = rss / self.n
        with np.errstate(divide="ignore", invalid="ignore"):
            nll = 0.5 * (self.n * (LOG_2PI + np.log(sigma2)) + logdet + self.n)
        nll[~(np.abs(c) < 1.0) | ~(sigma2 > 0)] = np.inf
        return nll

    def profile(self, coefs) -> np.ndarray:
        """-loglik with mean and variance profiled out, for each coefficient."""
        c = np.atleast_1d(np.asarray(coefs, dtype=float))
        aa, ab, bb, logdet = self._products(c)
        return self._nll(c, aa - ab * ab / bb, logdet)

    def nll(self, theta: np.ndarray) -> float:
        """-loglik at (c, mu) with the innovation variance concentrated out."""
        c = np.atleast_1d(float(theta[0]))
        m = float(theta[1]) - self.shift
        aa, ab, bb, logdet = self._products(c)
        return float(self._nll(c, aa - 2.0 * m * ab + m * m * bb, logdet)[0])


def single_lag_profile(x: np.ndarray, lag: int, coefs: np.ndarray) -> np.ndarray:
    """-loglik (mean and variance profiled out) for one free lag, at each of ``coefs``."""
    return SingleLag(x, lag).profile(coefs)


# ------------------------------------------------------------------ optimizers
def golden_min(f, lo: float, hi: float, tol: float = 1e-10, max_iter: int = 200):
    g = (math.sqrt(5.0) - 1.0) / 2.0
    a, b = lo, hi
    c, d = b - g * (b - a), a + g * (b - a)
    fc, fd = f(c), f(d)
    for _ in range(max_iter):
        if abs(b - a) < tol:
            break
        if fc < fd:
            b, d, fd = d, c, fc
            c = b - g * (b - a)
            fc = f(c)
        else:
            a, c, fc = c, d, fd
            d = a + g * (b - a)
            fd = f(d)
    x = (a + b) / 2.0
    return x, f(x)


def nelder_mead(f, x0: np.ndarray, step: float = 0.1, xtol: float = 1e-10,
                ftol: float = 1e-12, max_iter: int = 4000):
    dim = len(x0)
    pts = [np.asarray(x0, dtype=float)]
    for i in range(dim):
        e = np.array(x0, dtype=float)
        e[i] += step
        pts.append(e)
    vals = [f(p) for p in pts]
    for _ in range(max_iter):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        spread = max(float(np.max(np.abs(p - pts[0]))) for p in pts[1:])
        if spread < xtol and abs(vals[-1] - vals[0]) < ftol:
            break
        centroid = np.mean(pts[:-1], axis=0)
        worst = pts[-1]
        xr = centroid + (centroid - worst)
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2.0 * (centroid - worst)
            fe = f(xe)
            if fe < fr:
                pts[-1], vals[-1] = xe, fe
            else:
                pts[-1], vals[-1] = xr, fr
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (worst - centroid) if fr >= vals[-1] else centroid + 0.5 * (xr - centroid)
            fc = f(xc)
            if fc < min(fr, vals[-1]):
                pts[-1], vals[-1] = xc, fc
            else:
                best = pts[0]
                pts = [best] + [best + 0.5 * (p - best) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
    i = int(np.argmin(vals))
    return pts[i], vals[i]


def newton_polish(model: "SubsetAR", start: np.ndarray, h: float = 1e-4, max_iter: int = 30):
    """Newton steps on the profile likelihood with a batched 3^k finite-difference stencil.

    Returns (coefs, value) or None when the local Hessian is not positive
    definite or no step improves, so the caller can fall back to a simplex.
    """
    k = len(start)
    offsets = np.array(np.meshgrid(*([[-1.0, 0.0, 1.0]] * k), indexing="ij")).reshape(k, -1).T
    centre_idx = int(np.argmin(np.abs(offsets).sum(axis=1)))
    c = np.asarray(start, dtype=float)
    f0 = float(model.profile_many(c[None, :])[0])
    for _ in range(max_iter):
        vals = model.profile_many(c + h * offsets)
        if not np.all(np.isfinite(vals)):
            return None
        grid = vals.reshape([3] * k)
        grad = np.zeros(k)
        hess = np.zeros((k, k))
        mid = tuple([1] * k)
        for i in range(k):
            up, dn = list(mid), list(mid)
            up[i], dn[i] = 2, 0
            grad[i] = (grid[tuple(up)] - grid[tuple(dn)]) / (2 * h)
            hess[i, i] = (grid[tuple(up)] - 2 * vals[centre_idx] + grid[tuple(dn)]) / (h * h)
            for j in range(i + 1, k):
                idx = {}
                for si in (0, 2):
                    for sj in (0, 2):
                        pos = list(mid)
                        pos[i], pos[j] = si, sj
                        idx[(si, sj)] = grid[tuple(pos)]
                hess[i, j] = hess[j, i] = (idx[(2, 2)] - idx[(2, 0)] - idx[(0, 2)]
                                           + idx[(0, 0)]) / (4 * h * h)
        try:
            np.linalg.cholesky(hess)
        except np.linalg.LinAlgError:
            return None
        step = -np.linalg.solve(hess, grad)
        t = 1.0
        while t > 1e-8:
            cand = c + t * step
            fc = float(model.profile_many(cand[None, :])[0])
            if fc <= f0:
                break
            t *= 0.5
        else:
            return None
        moved = float(np.max(np.abs(t * step)))
        c, f0 = cand, fc
        if moved < 1e-9:
            return c, f0
    return c, f0


def numeric_hessian(f, theta: np.ndarray, f_many=None) -> np.ndarray:
    """Central-difference Hessian of ``f`` at ``theta``.

    ``f_many``, when given, evaluates all the difference points in one
    batched call instead of one call of ``f`` per point.
    """
    k = len(theta)
    h = 1e-4 * np.maximum(1.0, np.abs(theta))
    steps = [np.zeros(k)]
    for i in range(k):
        ei = np.zeros(k)
        ei[i] = h[i]
        steps += [ei, -ei]
        for j in range(i + 1, k):
            ej = np.zeros(k)
            ej[j] = h[j]
            steps += [ei + ej, ei - ej, -ei + ej, -ei - ej]
    points = theta[None, :] + np.array(steps)
    vals = iter(f_many(points) if f_many is not None else [f(pt) for pt in points])
    f0 = next(vals)
    hess = np.zeros((k, k))
    for i in range(k):
        up, down = next(vals), next(vals)
        hess[i, i] = (up - 2.0 * f0 + down) / (h[i] ** 2)
        for j in range(i + 1, k):
            pp, pm, mp, mm = next(vals), next(vals), next(vals), next(vals)
            hess[i, j] = hess[j, i] = (pp - pm - mp + mm) / (4.0 * h[i] * h[j])
    return hess


# ------------------------------------------------------------------- fitting
def fit_subset_ar(x: np.ndarray, lags: list[int], want_errors: bool = True) -> dict:
    """Exact maximum likelihood fit of an AR model with the given free lags.

    Returns status ('ok', 'constant', 'too_short', 'has_nulls',
    'not_converged'), coefficients, mean, sigma2, loglik and, when asked,
    standard errors of (coefs..., mean) from the inverse observed information.
    """
    x = np.asarray(x, dtype=float)
    n = len(x)
    k = len(lags)
    out = {"status": "ok", "coefs": None, "mean": None, "sigma2": None, "loglik": None,
           "std_errors": None, "n": n}
    if n == 0 or np.any(~np.isfinite(x)):
        out["status"] = "has_nulls" if n else "too_short"
        return out
    if np.all(x == x[0]):
        out["status"] = "constant"
        out["mean"] = float(x[0])
        return out
    model = SubsetAR(x, lags)
    if n <= model.p + k + 1:
        out["status"] = "too_short"
        return out

    def prof(c):
        return model.profile(np.atleast_1d(c))[0]

    if k == 1:
        closed = SingleLag(x, int(lags[0]))
        grid = np.linspace(-0.9995, 0.9995, 2001)
        vals = closed.profile(grid)
        i = int(np.argmin(vals))
        lo = grid[i - 1] if i > 0 else -0.999999
        hi = grid[i + 1] if i < len(grid) - 1 else 0.999999
        best, fbest = golden_min(lambda c: float(closed.profile(c)[0]), lo, hi)
        coefs = np.array([best])
    elif k == 0:
        coefs = np.zeros(0)
        fbest = prof(coefs)
    else:
        # Global search on a dense grid of the coefficient box, evaluated in one
        # batched pass, then a simplex polish from the best grid point.
        axis = np.linspace(-0.975, 0.975, 41 if k == 2 else 13)
        grid = np.array(np.meshgrid(*([axis] * k))).reshape(k, -1).T
        vals = model.profile_many(grid)
        start = grid[int(np.argmin(vals))] if np.isfinite(vals).any() else model.least_squares_start()
        polished = newton_polish(model, start)
        if polished is None:
            c, _ = nelder_mead(prof, start, step=0.02, xtol=1e-8, ftol=1e-11)
            polished = nelder_mead(prof, c, step=0.005, xtol=1e-9, ftol=1e-12)
        coefs, fbest = polished
    if not math.isfinite(fbest):
        out["status"] = "not_converged"
        return out
    nll, mu, sigma2 = model.profile(coefs)
    out.update(coefs=[float(c) for c in coefs], mean=float(mu), sigma2=float(sigma2),
               loglik=float(-nll))
    if want_errors:
        theta = np.concatenate([coefs, [mu]])
        try:
            if k == 1:
                hess = numeric_hessian(SingleLag(x, int(lags[0])).nll, theta)
            else:
                hess = numeric_hessian(model.nll, theta, model.nll_many)
            cov = np.linalg.inv(hess)
            d = np.diag(cov)
            out["std_errors"] = [float(math.sqrt(v)) if v > 0 else None for v in d]
        except np.linalg.LinAlgError:
            out["std_errors"] = [None] * (k + 1)
    return out


def residuals(x: np.ndarray, lags: list[int], coefs: list[float], mu: float) -> np.ndarray:
    return SubsetAR(np.asarray(x, dtype=float), lags).standardized_residuals(
        np.asarray(coefs, dtype=float), mu)


def normal_two_sided_p(z: float) -> float:
    """2 * Phi(-|z|) via the complementary error function."""
    return math.erfc(abs(z) / math.sqrt(2.0))
