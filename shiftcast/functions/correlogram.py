"""Sample autocorrelation and partial autocorrelation as array expressions.

Each series window is a short, bounded array (a few months of daily values),
so the correlogram is computed by higher-order functions on that array inside
the JVM: no Python worker, no self-join.

* ACF: r[k] = sum_t (x[t]-m)(x[t-k]-m) / sum_t (x[t]-m)^2 over the window,
  with m the window mean (not the correlation of x with its lag).
* PACF: Durbin-Levinson recursion on r, phi[k,k] for k = 1..L.
* Lags run to L = min(floor(10 log10 n), n - 1); the 95% bound is 1.959964/sqrt(n).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_975 = 1.959964


def _let(value: str, sql_type: str, name: str, body: str) -> str:
    """Bind ``value`` to ``name`` inside ``body`` (SQL has no let)."""
    return (f"aggregate(array({value}), CAST(NULL AS {sql_type}), "
            f"(_acc, _v) -> _v, {name} -> {body})")


def _sum(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0D, (_s, _y) -> _s + _y)"


def max_lag(n: str | Column) -> Column:
    n = F.col(n) if isinstance(n, str) else n
    return F.least(F.floor(F.lit(10.0) * F.log10(n.cast("double"))).cast("int"), n - 1)


def bound(n: str | Column) -> Column:
    n = F.col(n) if isinstance(n, str) else n
    return F.lit(Z_975) / F.sqrt(n.cast("double"))


def acf_array(values: str, lag_max: str) -> Column:
    """ACF at lags 0..lag_max of the array column ``values``; null if constant."""
    centred = f"transform({values}, x -> x - {_sum(values)} / size({values}))"
    body = _let(
        _sum("transform(d, y -> y * y)"), "DOUBLE", "ss",
        f"""CASE WHEN ss = 0D THEN NULL ELSE
              transform(sequence(0, {lag_max}), k ->
                aggregate(sequence(k + 1, size(d)), 0D,
                          (s, t) -> s + element_at(d, t) * element_at(d, t - k)) / ss) END""")
    return F.expr(f"CASE WHEN size({values}) > 0 THEN {_let(centred, 'ARRAY<DOUBLE>', 'd', body)} END")


def pacf_array(acf: str, lag_max: str) -> Column:
    """Durbin-Levinson PACF at lags 1..lag_max from an ACF array (lag 0 first)."""
    # phi holds phi[k-1, 1..k-1]; transform's index j is 0-based, so lag j+1.
    num = (f"element_at({acf}, k + 1) - "
           + _sum(f"transform(st.phi, (q, j) -> q * element_at({acf}, k - j))"))
    den = "1D - " + _sum(f"transform(st.phi, (q, j) -> q * element_at({acf}, j + 2))")
    step = _let(
        f"try_divide({num}, {den})", "DOUBLE", "pkk",
        """named_struct(
             'phi', concat(transform(st.phi, (p, i) -> p - pkk * element_at(st.phi, k - 1 - i)),
                           array(pkk)),
             'out', concat(st.out, array(pkk)))""")
    return F.expr(f"""
      CASE WHEN {acf} IS NULL OR {lag_max} < 1 THEN NULL ELSE
        aggregate(sequence(1, {lag_max}),
                  named_struct('phi', CAST(array() AS ARRAY<DOUBLE>),
                               'out', CAST(array() AS ARRAY<DOUBLE>)),
                  (st, k) -> {step},
                  st -> st.out)
      END""")
