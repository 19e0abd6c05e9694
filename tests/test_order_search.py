"""The order search of many series at once, against searches and minimisations one by one."""

from __future__ import annotations

import numpy as np
import pytest

from shiftcast.operators import ar_kernel, simplex


def made_up_series(n: int) -> list[np.ndarray]:
    """Invented counts and random walks of two lengths, with a constant and a short one."""
    rng = np.random.default_rng(4)
    series = [np.cumsum(rng.normal(size=60)) if k % 5 == 0 else rng.poisson(2.0, 90 if k % 2 else 60).astype(float)
              for k in range(n - 2)]
    return [*series, np.full(30, 2.0), np.arange(5.0)]


def test_minimises_as_one_by_one():
    """Each problem has a valley of its own; some move only two of three coordinates."""
    centres = np.random.default_rng(2).normal(size=(20, 3))
    free = np.ones((20, 3), bool)
    free[::3, 1] = False

    def bowl(centre, x):
        return ((x - centre) ** 2 * [1.0, 3.0, 9.0]).sum(axis=-1) + (x[..., 0] - centre[..., 0]) ** 4

    together = simplex.Simplexes(lambda s, rows, at: bowl(s["centre"][rows], at), 1e-4, 500)
    for half in (slice(0, 8), slice(8, 20)):
        together.add(np.zeros((20, 3))[half], free[half], np.full(20, 0.1)[half], np.full(20, 1e-6)[half],
                     centre=centres[half], number=np.arange(20)[half])
        found = together.advance(3)
        assert not len(found["number"])
    found = together.advance(500)
    assert sorted(found["number"]) == list(range(20)) and len(together) == 0
    for k, best, least in zip(found["number"], found["best"], found["least"]):
        def alone(v, k=k):
            x = np.zeros(3)
            x[free[k]] = v
            return float(bowl(centres[k], x))
        point, value = ar_kernel.nelder_mead(alone, np.zeros(free[k].sum()), 0.1, 1e-4, 1e-6, 500)
        assert best[free[k]] == pytest.approx(point, abs=1e-9) and least == pytest.approx(value, abs=1e-9)
