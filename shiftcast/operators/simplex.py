"""Nelder-Mead minimisation of many small problems in step.

Each problem takes the steps that ``ar_kernel.nelder_mead`` would take on it alone. One array
operation serves all of them, and new problems join while others are still under way.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class Simplexes:
    """Problems under way. All arrays in ``state`` have one row for each.

    ``value(state, rows, points)`` gives the value of one point for each of these rows. Callers
    may keep arrays of their own in ``state``.
    """

    def __init__(self, value: Callable[[dict, np.ndarray, np.ndarray], np.ndarray], xtol: float, max_iter: int):
        self.value, self.xtol, self.max_iter = value, xtol, max_iter
        self.state: dict[str, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.state["dims"]) if self.state else 0

    def add(self, starts: np.ndarray, free: np.ndarray, steps: np.ndarray, ftol: np.ndarray, **own: np.ndarray) -> None:
        """Start problems that move only the coordinates marked in ``free``, of which each has one at least."""
        n, width = starts.shape
        dims = free.sum(axis=1)
        points = np.repeat(starts[:, None, :], width + 1, axis=1)
        at, coordinate = np.nonzero(free)
        points[at, np.cumsum(free, axis=1)[at, coordinate], coordinate] += steps[at]
        # NaN marks a corner that a problem of fewer dimensions lacks.
        new = {"points": points, "values": np.full((n, width + 1), np.nan), "dims": dims, "free": free, "ftol": ftol,
               "left": np.full(n, self.max_iter), **own}
        for k in range(int(dims.max()) + 1):
            has = np.flatnonzero(dims >= k)
            new["values"][has, k] = self.value(new, has, points[has, k])
        self.state = {k: np.concatenate([self.state[k], v]) for k, v in new.items()} if len(self) else new

    def _leave(self, done: np.ndarray) -> dict[str, np.ndarray]:
        out = {k: v[done] for k, v in self.state.items()}
        best = np.nanargmin(out["values"], axis=1)
        each = np.arange(len(best))
        out["best"], out["least"] = out["points"][each, best], out["values"][each, best]
        self.state = {k: v[~done] for k, v in self.state.items()}
        return out

    def advance(self, steps: int) -> dict[str, np.ndarray]:
        """Take so many steps; the rows of problems that are done leave, with ``best`` and ``least`` added."""
        s = self.state
        going = np.arange(len(self))
        for _ in range(steps):
            going = going[s["left"][going] > 0]
            going = going[self._step(going)] if len(going) else going
            if not len(going):
                break
        done = np.ones(len(self), bool)
        done[going[s["left"][going] > 0]] = False
        return self._leave(done)

    def _step(self, rows: np.ndarray) -> np.ndarray:
        """One step of these rows; False for those that have converged instead."""
        s = self.state
        corners = int(s["dims"][rows].max()) + 1
        values, last = s["values"][rows, :corners], s["dims"][rows]
        order = np.argsort(values, axis=1, kind="stable")
        values = np.take_along_axis(values, order, axis=1)
        points = s["points"][rows[:, None], order]
        each, corner = np.arange(len(rows)), np.arange(corners)
        with np.errstate(invalid="ignore"):
            on = ~(np.abs(values[each, last] - values[:, 0]) < s["ftol"][rows])
        level = np.flatnonzero(~on)
        if len(level):
            apart = np.abs(points[level] - points[level, :1]).max(axis=2)
            on[level] = ~(np.where(corner <= last[level, None], apart, 0.0).max(axis=1) < self.xtol)
        if not on.all():
            stopped = ~on
            s["values"][rows[stopped], :corners], s["points"][rows[stopped], :corners] = values[stopped], points[stopped]
            rows, values, points, last = rows[on], values[on], points[on], last[on]
            each = np.arange(len(rows))
            if not len(rows):
                return on
        worst, top = points[each, last], values[each, last]
        centroid = np.where((corner < last[:, None])[:, :, None], points, 0.0).sum(axis=1) / last[:, None]
        first = centroid + (centroid - worst)
        f1 = self.value(s, rows, first)
        grow = f1 < values[:, 0]
        fair = ~grow & (f1 < values[each, last - 1])
        toward = np.where((f1 < top)[:, None], first - centroid, worst - centroid)
        second = np.where(grow[:, None], centroid + 2.0 * (centroid - worst), centroid + 0.5 * toward)
        f2 = np.full(len(rows), np.inf)
        ask = np.flatnonzero(~fair)
        if len(ask):
            f2[ask] = self.value(s, rows[ask], second[ask])
        use_second = ~fair & (f2 < np.where(grow, f1, np.minimum(f1, top)))
        use_first = fair | (grow & ~use_second)
        points[each, last] = np.where(use_second[:, None], second, np.where(use_first[:, None], first, worst))
        values[each, last] = np.where(use_second, f2, np.where(use_first, f1, top))
        shrink = np.flatnonzero(~use_second & ~use_first)
        if len(shrink):
            points[shrink, 1:] = points[shrink, :1] + 0.5 * (points[shrink, 1:] - points[shrink, :1])
            for k in range(1, corners):
                has = shrink[last[shrink] >= k]
                if len(has):
                    values[has, k] = self.value(s, rows[has], points[has, k])
        s["values"][rows, :corners], s["points"][rows, :corners] = values, points
        s["left"][rows] -= 1
        return on
