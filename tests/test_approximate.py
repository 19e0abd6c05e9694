"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from shiftcast.plans import quality, reference_sql
from tests.compare import duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_quantiles_rank_tolerance(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    con = duck(data_dir)
    daily = con.execute(f"""
        SELECT area, day, coalesce(sum(no_shows), 0) AS total
        FROM ({reference_sql.ROSTER_UPSERT_LATEST}) c
        WHERE area IS NOT NULL AND day IS NOT NULL GROUP BY area, day""").fetchall()
    per_area: dict[str, list[int]] = {}
    for area, _, total in daily:
        per_area.setdefault(area, []).append(int(total))
    got = {r.area: r for r in quality.approx_daily_quantiles(spark, data_dir).collect()}
    assert set(got) == set(per_area)
    for area, totals in per_area.items():
        totals.sort()
        n = len(totals)
        assert got[area].days == n
        slack = math.ceil(0.01 * n)
        for q, value in ((0.5, got[area].p50), (0.9, got[area].p90), (0.99, got[area].p99)):
            target = math.ceil(q * n)
            ok = [totals[r - 1] for r in range(max(1, target - slack), min(n, target + slack) + 1)]
            assert value in ok, (area, q, value)


def test_distinct_contracts_within_error(spark, sf_mid):
    con = duck(sf_mid)
    exact = {(a, m): (rows, c) for a, m, rows, c in con.execute(f"""
        SELECT area, CAST(date_trunc('month', day) AS DATE), count(*), count(DISTINCT contract)
        FROM ({reference_sql.ROSTER_UPSERT_LATEST}) c
        WHERE area IS NOT NULL AND day IS NOT NULL GROUP BY ALL""").fetchall()}
    got = {(r.area, r.month): (r.rows, r.contracts)
           for r in quality.approx_distinct_contracts(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for k, (rows, c) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - c) <= max(1, 0.05 * c)
