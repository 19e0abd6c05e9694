"""Fitting, storing and forecasting autoregressive models for every series.

Plan shape:

1. ``array_windows`` slices one window per candidate and origin from each
   series' array, which holds the days that some window reaches (bounded by
   the origins and the longest ``window_days`` of the candidate table, not by
   data volume).
2. ``fit_windows`` runs the NumPy likelihood kernel with ``mapInPandas``
   over an explicit hash repartition on the series key, so the CPU-heavy fits
   spread over all executors even when the input is only a few megabytes.
3. The model table keeps the window as ``history``; forecasting is then a
   pure projection (``aggregate`` over ``sequence(1, h)``) evaluated in the
   JVM, with no refit and no join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.operators import ar_kernel
from shiftcast.operators.series import as_arrays
from shiftcast.session import ship_package

MAX_SPEC_ROWS = 10_000
AHEAD = "ahead"


def candidate_specs(specs: DataFrame, selected_only: bool = True) -> DataFrame:
    """The selected candidate of each measure, or all that have fixed lags.

    A selected automatic candidate has no lags; its fits have the status ``automatic``.
    """
    chosen = F.col("selected") if selected_only else ~F.col("auto")
    return specs.where(chosen).select("measure", "label", "window_days", F.when(~F.col("auto"), F.col("lags")).alias("lags"))


def array_windows(arrays: DataFrame, specs: DataFrame, keys: Sequence[str],
                  origins: Sequence[dt.date], ahead: int = 0) -> DataFrame:
    """One row per key, measure, candidate and origin with the window array.

    With ``ahead``, the column of that name has the values of so many days after the origin.

    The window of a candidate with ``window_days = w`` at origin ``o`` holds
    the days (o - w, o], in day order. ``arrays`` has one array per series
    (``series.dense_arrays``); every window is sliced from it, so no row is
    copied or shuffled for a candidate or an origin.
    """
    keys = list(keys)
    n_specs = specs.count()
    if not n_specs:
        return _empty_windows(arrays, keys, ahead)
    spec_side = F.broadcast(specs) if n_specs <= MAX_SPEC_ROWS else specs
    rows = arrays.join(spec_side, "measure", "inner").withColumn("origin", F.explode(F.array(*map(F.lit, origins))))
    until = F.least(F.datediff("origin", "first_day") + 1, F.size("values"))
    since = F.greatest(F.datediff("origin", "first_day") + 1 - F.col("window_days"), F.lit(0))
    after = F.slice("values", F.datediff("origin", "first_day") + 2, ahead).alias(AHEAD)
    return rows.where(until > since).select(
        *keys, "measure", "label", "origin", "window_days", "lags",
        F.transform(F.slice("values", since + 1, until - since), lambda v: v.cast("double")).alias("history"),
        F.date_add("first_day", since).alias("first_day"), *([after] if ahead else []))


def series_windows(series: DataFrame, specs: DataFrame, keys: Sequence[str],
                   origins: Sequence[dt.date]) -> DataFrame:
    """``array_windows`` of a series in long form, which has every day of its span."""
    return array_windows(as_arrays(series, keys), specs, keys, origins)


def _empty_windows(series: DataFrame, keys: Sequence[str], ahead: int) -> DataFrame:
    return series.where(F.lit(False)).select(
        *keys, "measure", F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("date").alias("origin"), F.lit(None).cast("int").alias("window_days"),
        F.lit(None).cast("array<int>").alias("lags"),
        F.lit(None).cast("array<double>").alias("history"),
        F.lit(None).cast("date").alias("first_day"),
        *([F.lit(None).cast("array<bigint>").alias(AHEAD)] if ahead else []))


def join_series(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join tables that have rows for every series, both shuffled.

    Stored arrays take few bytes and hold many days, so their file size says nothing about the
    rows made from them: a planner that goes by it may collect all of them for a broadcast.
    """
    return left.join(right.hint("merge"), list(on), how)


def _model_schema(keys: Sequence[str], ahead: bool = False) -> str:
    cols = [f"`{k}` string" for k in keys] + [
        "measure string", "label string", "origin date", "window_days int", "lags array<int>",
        "history array<double>", "first_day date", *([f"{AHEAD} array<bigint>"] if ahead else []), "status string", "coefs array<double>",
        "std_errors array<double>", "p_values array<double>", "mean double", "mean_se double", "mean_p double",
        "sigma2 double",
        "loglik double", "n int"]
    return ", ".join(cols)


_FIT_COLUMNS = ("status", "coefs", "std_errors", "p_values", "mean", "mean_se", "mean_p", "sigma2", "loglik", "n")


def _fit_partition(batches, want_errors: bool):
    for pdf in batches:
        out = []
        for rec in pdf.to_dict("records"):
            x = np.asarray(rec["history"], dtype=float)
            rec.update(dict.fromkeys(_FIT_COLUMNS))
            if rec["lags"] is None:
                out.append(rec | {"status": "automatic", "n": int(len(x))})
                continue
            lags = sorted(int(v) for v in rec["lags"])
            rec["lags"] = lags
            fit = ar_kernel.fit_subset_ar(x, lags, want_errors=want_errors)
            se = fit["std_errors"]
            if se is not None:
                p = [ar_kernel.normal_two_sided_p(v / e) if e else None for v, e in zip([*fit["coefs"], fit["mean"]], se)]
                rec.update(p_values=p[:-1], mean_p=p[-1])
            rec.update(status=fit["status"], coefs=fit["coefs"],
                       std_errors=None if se is None else se[:-1],
                       mean=fit["mean"], mean_se=None if se is None else se[-1],
                       sigma2=fit["sigma2"], loglik=fit["loglik"], n=int(len(x)))
            out.append(rec)
        yield pd.DataFrame(out, columns=[*pdf.columns, *_FIT_COLUMNS])


def spread_for_python(df: DataFrame, cols: Sequence[str], together: bool = False) -> DataFrame:
    """Spread CPU-heavy rows over a fixed number of tasks.

    The rows are few and small, so adaptive execution would coalesce the
    preceding shuffle into one or two partitions and run every fit in one
    task. A repartition by a hash *expression* with an explicit partition
    count is neither removed as redundant nor coalesced. Kernels that take many
    rows ``together`` are faster on long lists, so they get two tasks a core at most.
    """
    spark = df.sparkSession
    ship_package(spark)
    cores, shuffled = spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = min(2 * cores, max(cores, shuffled)) if together else max(cores, shuffled)
    return df.repartition(parts, F.xxhash64(*cols))


def fit_windows(windows: DataFrame, keys: Sequence[str], want_errors: bool = True) -> DataFrame:
    """Exact maximum-likelihood fit of every window row (``mapInPandas``)."""
    keys = list(keys)
    spread = spread_for_python(windows, keys + ["measure", "label", "origin"])
    return spread.mapInPandas(lambda it: _fit_partition(it, want_errors), _model_schema(keys, AHEAD in windows.columns))


def model_columns(models: DataFrame) -> DataFrame:
    """Flat lag/coefficient columns for models with at most two free lags."""
    return models.withColumns({
        "lag_1": F.try_element_at("lags", F.lit(1)),
        "lag_2": F.try_element_at("lags", F.lit(2)),
        "coef_1": F.try_element_at("coefs", F.lit(1)),
        "coef_2": F.try_element_at("coefs", F.lit(2)),
    })


def forecast_arrays(models: DataFrame, horizon: int, intercept: str = "mean",
                    centre: str | None = "mean", coefs: str = "coefs") -> DataFrame:
    """Add ``forecast``: point forecasts for steps 1..horizon.

    Each step is ``intercept + sum_j coef_j * (y[t - lag_j] - centre)``,
    ``y`` being window values or earlier forecasts. Status ``constant``
    repeats the mean; any status other than ``ok`` and ``constant`` gives
    nulls.
    """
    c = "0D" if centre is None else centre
    rec = F.expr(f"""
      slice(aggregate(sequence(1, {horizon}), history,
              (acc, h) -> concat(acc, array(
                 {intercept} + aggregate(zip_with(lags, {coefs},
                    (l, k) -> k * (element_at(acc, size(acc) + 1 - l) - {c})), 0D, (s, y) -> s + y)))),
            size(history) + 1, {horizon})""")
    return models.withColumn(
        "forecast",
        F.when(F.col("status") == "ok", rec)
        .when(F.col("status") == "constant", F.array_repeat(F.col("mean"), horizon))
        .otherwise(F.array_repeat(F.lit(None).cast("double"), horizon)))


def forecast_rows(models: DataFrame, keys: Sequence[str], horizon: int,
                  extra: Sequence[str] = ()) -> DataFrame:
    """Long forecasts: one row per model and step with the day it forecasts.

    Models whose windows have the days ahead also give each day's ``actual``.
    """
    return step_rows(forecast_arrays(models, horizon), [*keys, "measure", *extra, "origin"])


def step_rows(forecasts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``forecast_arrays`` in long form, with ``columns`` repeated."""
    actual = [F.get(AHEAD, F.col("pos")).alias("actual")] if AHEAD in forecasts.columns else []
    return forecasts.select(*columns, *([AHEAD] if actual else []), F.posexplode("forecast").alias("pos", "forecast")).select(
        *columns, (F.col("pos") + 1).cast("int").alias("step"),
        F.date_add("origin", F.col("pos") + 1).alias("day"), "forecast", *actual)


def residual_arrays(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Standardized one-step residual arrays of fitted (status ok) models."""
    keys = list(keys)
    ok = models.where(F.col("status") == "ok").select(
        *keys, "measure", "label", "origin", "first_day", "lags", "coefs", "mean", "history")
    schema = ", ".join([f"`{k}` string" for k in keys] + [
        "measure string", "label string", "origin date", "first_day date",
        "residuals array<double>"])

    def run(batches):
        for pdf in batches:
            res = [ar_kernel.residuals(np.asarray(h, dtype=float), [int(v) for v in lg],
                                       list(c), m).tolist()
                   for h, lg, c, m in zip(pdf["history"], pdf["lags"], pdf["coefs"], pdf["mean"])]
            out = pdf[keys + ["measure", "label", "origin", "first_day"]].copy()
            out["residuals"] = res
            yield out

    return spread_for_python(ok, keys + ["measure", "label", "origin"]).mapInPandas(run, schema)


def coefficient_rows(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """z-tests of free coefficients: ar<lag> terms and the intercept (mean)."""
    keys = list(keys)
    ok = models.where(F.col("status") == "ok")
    terms = F.concat(
        F.transform(F.arrays_zip("lags", "coefs", "std_errors", "p_values"),
                    lambda t: F.struct(F.concat(F.lit("ar"), t["lags"].cast("string")).alias("term"),
                                       t["coefs"].alias("estimate"),
                                       t["std_errors"].alias("std_error"), t["p_values"].alias("p_value"))),
        F.array(F.struct(F.lit("intercept").alias("term"), F.col("mean").alias("estimate"),
                         F.col("mean_se").alias("std_error"), F.col("mean_p").alias("p_value"))))
    rows = ok.select(*keys, "measure", F.inline(terms))
    z = F.when(F.col("std_error") > 0, F.col("estimate") / F.col("std_error"))
    return rows.withColumn("z", z)


def fit_summary(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order, variance, likelihood and information criteria (d = q = 0)."""
    ok = models.where(F.col("status") == "ok")
    c = (F.size("lags") + 1).cast("double")
    m2ll = F.lit(-2.0) * F.col("loglik")
    aic = m2ll + F.lit(2.0) * c
    return ok.select(
        *keys, "measure",
        F.array_max("lags").alias("p"), F.lit(0).alias("d"), F.lit(0).alias("q"), "n",
        "sigma2", "loglik", aic.alias("aic"),
        (aic + F.lit(2.0) * c * (c + 1) / (F.col("n") - c - 1)).alias("aicc"),
        (m2ll + c * F.log(F.col("n").cast("double"))).alias("bic"))




def map_windows(windows: DataFrame, keys: Sequence[str], kernel, out_schema: str,
                carry: Sequence[str] = ("label", "origin"), together: bool = False) -> DataFrame:
    """Run ``kernel(values) -> dict`` on every window array in Python workers.

    With ``together``, the kernel gets a list of windows and returns a list of dicts.

    The windows are hash-repartitioned on the series key first so CPU-heavy
    kernels spread over all executors; output columns are the key, measure,
    ``carry`` columns and the kernel's fields (``out_schema``).
    """
    keys = list(keys)
    head = keys + ["measure"] + list(carry)
    fields = [f.split()[0].strip("`") for f in out_schema.split(",")]
    schema = ", ".join([f"`{k}` string" for k in keys] + ["measure string"]
                       + [_carry_type(c) for c in carry] + [out_schema])

    def run(batches):
        for pdf in batches:
            out = []
            histories = [np.asarray(h, dtype=float) for h in pdf["history"]]
            found = kernel(histories) if together else map(kernel, histories)
            for rec, res in zip(pdf.to_dict("records"), found):
                row = {c: rec[c] for c in head}
                row.update({f: res.get(f) for f in fields})
                out.append(row)
            yield pd.DataFrame(out, columns=head + fields)

    spread = spread_for_python(windows.select(*head, "history"), head, together)
    return spread.mapInPandas(run, schema)


def _carry_type(col: str) -> str:
    return {"label": "label string", "origin": "origin date"}.get(col, f"`{col}` string")
