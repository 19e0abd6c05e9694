"""Series, model and forecast jobs over every area, shift and role.

The fitting windows and candidate lags come from the ``model_specs`` table;
the cutoff, horizon and segment from ``shiftcast.config``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.config import (DEFAULT_CALENDAR, DEFAULT_SEGMENT, FORECAST_MEASURES,
                              SERIES_KEYS, SERIES_MEASURES)
from shiftcast.functions.correlogram import acf_array, bound, max_lag, pacf_array
from shiftcast.functions.metrics import headcount
from shiftcast.operators import coherent, evaluate, models, ols, series
from shiftcast.plans import inputs
from shiftcast.plans.loading import standby_daily_frame
from shiftcast.sources import extracts, tables

SEG, CAL = DEFAULT_SEGMENT, DEFAULT_CALENDAR
KEYS = list(SERIES_KEYS)


# ------------------------------------------------------------------ series
def build_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled daily series per area, shift and role (four measures)."""
    return inputs.keyed_series(spark, data_dir)


def segment_series_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.segment_series(inputs.roster(spark, data_dir), inputs.areas(spark, data_dir),
                                 SEG, CAL.train_start, CAL.holdout_end)


def segment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment's series summed over its areas, every day of the span."""
    return segment_series_frame(spark, data_dir)


def city_series_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.city_series(inputs.roster(spark, data_dir), inputs.areas(spark, data_dir),
                              SEG.role, SEG.shift, CAL.train_start, CAL.holdout_end)


def _forecast_series(df: DataFrame) -> DataFrame:
    return df.where(F.col("measure").isin(*FORECAST_MEASURES))


def staged_series(arrays: DataFrame, name: str) -> DataFrame:
    """Write series arrays once when a job reads them for both fits and actuals.

    Without this, the fit (a separate written stage) and the holdout actuals
    would each rescan and re-aggregate the raw roster.
    """
    return tables.materialize(arrays, f"series_{name}")


def holdout_of(arrays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The horizon's days of series arrays as steps with actuals."""
    return series.holdout_steps(series.as_rows(arrays, keys), keys, CAL.holdout_start, CAL.horizon)


def windows_for(arrays: DataFrame, specs: DataFrame, keys: Sequence[str],
                selected_only: bool = True, origins=None, ahead: int = 0) -> DataFrame:
    return models.array_windows(_forecast_series(arrays), models.candidate_specs(specs, selected_only), keys,
                                origins or [CAL.cutoff], ahead)


def keyed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows_for(inputs.model_arrays(spark, data_dir, until=CAL.cutoff), inputs.specs(spark, data_dir), KEYS)


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window values before the cutoff numbered 1 (oldest) to n."""
    w = keyed_windows(spark, data_dir)
    return w.select(*KEYS, "measure", "first_day", F.posexplode("history").alias("pos", "v")).select(
        *KEYS, "measure", F.date_add("first_day", F.col("pos")).alias("day"),
        (F.col("pos") + 1).cast("int").alias("position"), F.col("v").cast("bigint").alias("value"))


def holdout_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first horizon days after the cutoff as steps, with actuals."""
    return inputs.holdout_steps(spark, data_dir)


def _window_mean():
    return F.aggregate("history", F.lit(0.0), lambda s, y: s + y) / F.size("history")


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window mean and its ceiling as a whole-person naive forecast."""
    return baseline_frame(keyed_windows(spark, data_dir))


def baseline_frame(windows: DataFrame) -> DataFrame:
    return windows.select(*KEYS, "measure", _window_mean().alias("window_mean")).withColumn(
        "baseline", headcount("window_mean"))


def _quantile(sorted_col: str, p: float):
    pos = F.lit(1.0) + (F.size(sorted_col) - 1) * F.lit(p)
    lo = F.floor(pos).cast("int")
    hi = F.least(lo + 1, F.size(sorted_col))
    lo_v = F.element_at(sorted_col, lo)
    return lo_v + (pos - lo) * (F.element_at(sorted_col, hi) - lo_v)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles (linear interpolation), mean and maximum of each window."""
    return summary_frame(keyed_windows(spark, data_dir))


def summary_frame(windows: DataFrame) -> DataFrame:
    w = windows.withColumn("s", F.array_sort("history"))
    return w.select(*KEYS, "measure", F.array_min("s").alias("min"),
                    _quantile("s", 0.25).alias("q1"), _quantile("s", 0.5).alias("median"),
                    _window_mean().alias("mean"), _quantile("s", 0.75).alias("q3"),
                    F.array_max("s").alias("max"))


def _correlogram_arrays(df: DataFrame, values: str) -> DataFrame:
    return (df.withColumn("_n", F.size(values)).withColumn("_L", max_lag("_n"))
            .withColumn("_acf", acf_array(values, "_L"))
            .withColumn("_pacf", pacf_array("_acf", "_L")).withColumn("bound", bound("_n")))


def _explode_lags(df: DataFrame, group: Sequence[str], arr: str, first_lag: int,
                  name: str) -> DataFrame:
    """One row per lag; a null array (constant window) gives null values."""
    idx = F.sequence(F.lit(first_lag), F.col("_L"))
    return df.select(*group, "bound", "_L", F.col(arr).alias("_arr"),
                     F.explode(F.when(F.col("_L") >= first_lag, idx)).alias("lag")).select(
        *group, F.col("lag").cast("int"),
        F.try_element_at("_arr", F.col("lag") - first_lag + 1).alias(name), "bound")


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ACF of each window at lags 0..L with the 95% bound."""
    w = _correlogram_arrays(keyed_windows(spark, data_dir), "history")
    return _explode_lags(w, KEYS + ["measure"], "_acf", 0, "acf")


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample PACF (Durbin-Levinson) of each window at lags 1..L with the 95% bound."""
    w = _correlogram_arrays(keyed_windows(spark, data_dir), "history")
    return _explode_lags(w, KEYS + ["measure"], "_pacf", 1, "pacf")


# ------------------------------------------------------------------ models
MODEL_COLUMNS = ("label", "status", "lag_1", "lag_2", "mean", "coef_1", "coef_2", "sigma2",
                 "loglik", "n")


def fitted_models(spark: SparkSession, data_dir: str, keys=None, arrays=None,
                  selected_only: bool = True, origins=None, written: bool = True) -> DataFrame:
    """Exact-likelihood fits of the candidates on every series.

    The fits are written and read back (``written``) so that consumers reading
    them several times never refit; a caller that writes them itself passes
    ``written=False`` and gets the unwritten plan.
    """
    keys = KEYS if keys is None else keys
    if arrays is None:
        arrays = inputs.model_arrays(spark, data_dir, until=CAL.cutoff)
    w = windows_for(arrays, inputs.specs(spark, data_dir), keys, selected_only, origins)
    fits = models.fit_windows(w, keys)
    if not written:
        return fits
    tag = "_".join(keys) or "segment"
    return tables.materialize(fits, f"models_{tag}_{'selected' if selected_only else 'all'}")


def model_table_path(spark: SparkSession, data_dir: str) -> str:
    """The model table of one data source as it is now: new rows lead to new fits."""
    tag = extracts.content_tag(spark, data_dir, ("roster_extract", "model_specs"))
    return tables.table_path(spark, f"models/{tag}")


def save_models(spark: SparkSession, data_dir: str, fitted: DataFrame) -> DataFrame:
    """Write models partitioned by measure; only refitted measures are replaced."""
    path = model_table_path(spark, data_dir)
    tables.write_table(fitted, path, partition_by=["measure"], dynamic=True)
    tables.write_text(spark, f"{path}.complete", "fitted")
    return tables.read_table(spark, path)


def fit_selected_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every series' selected candidate by exact ML and save the model table."""
    saved = save_models(spark, data_dir, fitted_models(spark, data_dir, written=False))
    return models.model_columns(saved).select(*KEYS, "measure", *MODEL_COLUMNS)


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model table; it is fitted and saved only when none exists yet."""
    path = model_table_path(spark, data_dir)
    if not tables.path_exists(spark, f"{path}.complete"):
        save_models(spark, data_dir, fitted_models(spark, data_dir, written=False))
    return tables.read_table(spark, path)


def forecast_from_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day unrounded forecasts from the saved model table, no refit."""
    saved = saved_models(spark, data_dir)
    fc = models.forecast_rows(saved, KEYS, CAL.horizon)
    return fc.select(*KEYS, "measure", "step", "day", "forecast")


def _report(actuals: DataFrame, forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot actuals and headcounts per key and step in one aggregation."""
    keys = list(keys)
    long = actuals.select(*keys, "measure", "step", "day", F.col("actual"),
                          F.lit(None).cast("bigint").alias("hc")).unionByName(
        forecasts.select(*keys, "measure", "step", "day", F.lit(None).cast("bigint").alias("actual"),
                         headcount("forecast").alias("hc")))
    aggs = []
    for m in SERIES_MEASURES:
        aggs.append(F.max(F.when(F.col("measure") == m, F.col("actual"))).alias(f"{m}_actual"))
        if m in FORECAST_MEASURES:
            aggs.append(F.max(F.when(F.col("measure") == m, F.col("hc"))).alias(f"{m}_forecast"))
    out = long.groupBy(*keys, "step", "day").agg(*aggs)
    total = sum((F.col(f"{m}_forecast") for m in FORECAST_MEASURES[1:]),
                F.col(f"{FORECAST_MEASURES[0]}_forecast"))
    cols = []
    for m in FORECAST_MEASURES:
        cols += [f"{m}_actual", f"{m}_forecast"]
    return out.select(*keys, F.col("step").cast("int"), "day", *cols,
                      "employee_absences_actual", total.alias("employee_absences_forecast"))


def forecast_report(spark: SparkSession, data_dir: str, arrays: DataFrame,
                    keys: Sequence[str]) -> DataFrame:
    arrays = staged_series(arrays, "_".join(keys) or "segment")
    fitted = fitted_models(spark, data_dir, keys, arrays)
    return _report(holdout_of(arrays, keys), models.forecast_rows(fitted, keys, CAL.horizon), keys)


def absence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment forecast per holdout step: actual and headcount per absence type."""
    return forecast_report(spark, data_dir, series.as_arrays(segment_series_frame(spark, data_dir), []), [])


def keyed_absence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, shift and role: holdout actuals and forecast headcounts."""
    return forecast_report(spark, data_dir, inputs.model_arrays(spark, data_dir), KEYS)


def city_absence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and city: holdout actuals and forecast headcounts."""
    keys = ["state", "city"]
    return forecast_report(spark, data_dir, series.as_arrays(city_series_frame(spark, data_dir), keys), keys)


def coherent_absence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts per key, per area and for the whole company that add up, beside the actuals."""
    keys = list(coherent.LEVEL_KEYS)
    arrays = staged_series(coherent.with_sums(_forecast_series(inputs.model_arrays(spark, data_dir))), "levels")
    fitted = fitted_models(spark, data_dir, keys, arrays)
    base = models.forecast_rows(fitted, keys, CAL.horizon).select(*keys, "measure", "step", F.col("forecast").alias("base"))
    found = coherent.reconciled(tables.materialize(base, "level_forecasts")).alias("f")
    actual = holdout_of(arrays, keys).alias("a")
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"a.{c}")) for c in (*keys, "measure", "step")]
    return actual.join(found, same, "left").select(*[f"a.{c}" for c in (*keys, "measure", "step", "day", "actual")], "base", "forecast")


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and MAPE of the segment's rounded forecasts per type and for the total."""
    rep = absence_forecast(spark, data_dir)
    long = rep.select(F.inline(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_actual").alias("actual"),
                 F.col(f"{m}_forecast").alias("forecast")) for m in SERIES_MEASURES))))
    scored = evaluate.score(long, ["measure"], with_sse=False)
    every = spark.createDataFrame([(m,) for m in SERIES_MEASURES], "measure string")
    return every.join(scored, "measure", "left").select(
        "measure", F.coalesce("n", F.lit(0)).alias("n"), "mae", "mape")


def _holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded forecasts from saved models joined to holdout actuals."""
    fc = forecast_from_saved_models(spark, data_dir)
    act = inputs.holdout_steps(spark, data_dir)
    return models.join_series(fc, act.select(*KEYS, "measure", "step", "actual"), KEYS + ["measure", "step"])


def evaluate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """SSE, MAE and MAPE of each series' unrounded seven-day forecast."""
    pairs = _holdout_pairs(spark, data_dir)
    scored = evaluate.score(pairs, KEYS + ["measure"])
    keys = pairs.select(*KEYS, "measure").distinct()
    return keys.join(scored, KEYS + ["measure"], "left").select(
        *KEYS, "measure", F.coalesce("n", F.lit(0)).alias("n"), "sse", "mae", "mape")


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative SSE, MAE and MAPE for horizons 1..7."""
    return evaluate.horizon_metrics(_holdout_pairs(spark, data_dir), KEYS + ["measure"],
                                    CAL.horizon)


def best_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon of least finite MAPE per series, earliest on ties."""
    best = evaluate.best_horizon(horizon_metrics(spark, data_dir), KEYS + ["measure"])
    return best.select(*KEYS, "measure", "best_horizon", "mape")


def horizon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best horizon with its MAPE and whole-number MAE and SSE (halves to even)."""
    best = evaluate.best_horizon(horizon_metrics(spark, data_dir), KEYS + ["measure"])
    return best.select(*KEYS, "measure", "best_horizon", "mape",
                       F.bround("mae").cast("bigint").alias("mae_rounded"),
                       F.bround("sse").cast("bigint").alias("sse_rounded"))


def model_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded model forecast against the rounded window mean, per series."""
    arrays = staged_series(inputs.model_arrays(spark, data_dir), "keyed")
    fitted = fitted_models(spark, data_dir, KEYS, arrays)
    base = fitted.select(*KEYS, "measure", "origin", "history",
                         headcount(_window_mean()).alias("baseline"))
    fc = models.forecast_rows(fitted, KEYS, CAL.horizon).withColumn("hc", headcount("forecast"))
    act = holdout_of(arrays, KEYS)
    pairs = models.join_series(act, fc.select(*KEYS, "measure", "step", "hc"), KEYS + ["measure", "step"], "inner")
    pairs = models.join_series(pairs, base.select(*KEYS, "measure", "baseline"), KEYS + ["measure"], "inner")
    model = evaluate.score(pairs, KEYS + ["measure"], "actual", "hc", with_sse=False)
    naive = evaluate.score(pairs, KEYS + ["measure", "baseline"], "actual", "baseline",
                           with_sse=False)
    return (naive.join(model.select(*KEYS, "measure", F.col("mae").alias("model_mae"),
                                    F.col("mape").alias("model_mape")),
                       KEYS + ["measure"], "left")
            .select(*KEYS, "measure", "baseline", "model_mae", "model_mape",
                    F.col("mae").alias("baseline_mae"), F.col("mape").alias("baseline_mape")))


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: window history, holdout actuals and forecasts in one long table."""
    arrays = staged_series(inputs.model_arrays(spark, data_dir), "keyed")
    fitted = fitted_models(spark, data_dir, KEYS, arrays)
    hist = fitted.select(*KEYS, "measure", "first_day", F.posexplode("history").alias("pos", "value"))
    hist = hist.select(*KEYS, "measure", F.date_add("first_day", F.col("pos")).alias("day"),
                       F.lit("history").alias("kind"), "value")
    act = holdout_of(_forecast_series(arrays), KEYS)
    act = act.select(*KEYS, "measure", "day", F.lit("actual").alias("kind"),
                     F.col("actual").cast("double").alias("value"))
    fc = models.forecast_rows(fitted, KEYS, CAL.horizon).select(
        *KEYS, "measure", "day", F.lit("forecast").alias("kind"), F.col("forecast").alias("value"))
    return hist.unionByName(act).unionByName(fc)


# -------------------------------------------------------------- diagnostics
def model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized one-step residuals of each fitted selected model."""
    res = models.residual_arrays(saved_models(spark, data_dir), KEYS)
    return res.select(*KEYS, "measure", "first_day", F.posexplode("residuals").alias("pos", "residual")).select(
        *KEYS, "measure", F.date_add("first_day", F.col("pos")).alias("day"), "residual")


def residual_correlogram_frame(fitted: DataFrame) -> DataFrame:
    res = _correlogram_arrays(models.residual_arrays(fitted, KEYS), "residuals")
    group = KEYS + ["measure"]
    acf = _explode_lags(res, group, "_acf", 0, "value").withColumn("kind", F.lit("acf"))
    pacf = _explode_lags(res, group, "_pacf", 1, "value").withColumn("kind", F.lit("pacf"))
    return acf.unionByName(pacf).select(*group, "kind", "lag", "value", "bound")


def residual_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF and PACF of each fitted model's residuals with 95% bounds."""
    return residual_correlogram_frame(saved_models(spark, data_dir))


def coefficient_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-tests of each fitted model's free coefficients."""
    return models.coefficient_rows(saved_models(spark, data_dir), KEYS).select(
        *KEYS, "measure", "term", "estimate", "std_error", "z", "p_value")


def model_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order, variance, likelihood and information criteria per fitted model."""
    return models.fit_summary(saved_models(spark, data_dir), KEYS)


def diagnose_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient tests stacked with the residual correlogram, per model."""
    fitted = saved_models(spark, data_dir)
    coefs = models.coefficient_rows(fitted, KEYS).select(
        *KEYS, "measure", F.lit("coef").alias("kind"), "term", F.lit(None).cast("int").alias("lag"),
        "estimate", "std_error", "z", "p_value", F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("double").alias("bound"))
    corr = residual_correlogram_frame(fitted)
    return coefs.unionByName(corr, allowMissingColumns=True).select(
        *KEYS, "measure", "kind", "term", "lag", "estimate", "std_error", "z", "p_value",
        "value", "bound")


def fit_ar1_ml(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-order autoregression with mean fitted to every window by exact ML."""
    specs = inputs.specs(spark, data_dir)
    ar1 = models.candidate_specs(specs).select(
        "measure", F.lit("AR(1)").alias("label"), "window_days", F.array(F.lit(1)).alias("lags"))
    w = models.array_windows(_forecast_series(inputs.model_arrays(spark, data_dir, until=CAL.cutoff)), ar1, KEYS,
                             [CAL.cutoff])
    fitted = tables.materialize(models.fit_windows(w, KEYS, want_errors=False), "models_ar1")
    return fitted.select(*KEYS, "measure", "status", F.try_element_at("coefs", F.lit(1)).alias("phi"),
                         "mean", "sigma2", "loglik")


def fit_subset_ar_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fixed-lag candidate of the spec table fitted to every series; a constant window has its mean alone."""
    fitted = fitted_models(spark, data_dir, selected_only=False)
    rest = [F.when(F.col("status") != "constant", F.col(c)).alias(c) for c in ("lags", "coefs", "sigma2", "loglik", "n")]
    return fitted.select(*KEYS, "measure", "label", "status", *rest[:2], "mean", *rest[2:])


# ------------------------------------------------------------ least squares
def _ols_models(spark: SparkSession, data_dir: str, origins=None, written: bool = True) -> DataFrame:
    """Least-squares fits, written and read back unless ``written`` is false.

    Forecasts must read written fits: their recursion refers to the
    coefficients at every step, and unwritten the optimizer would inline the
    whole fit into each reference. Fits at given ``origins`` have the days ahead of them.
    """
    if origins is None:
        w = keyed_windows(spark, data_dir)
    else:
        arrays = inputs.model_arrays(spark, data_dir, first_origin=min(origins))
        w = windows_for(arrays, inputs.specs(spark, data_dir), KEYS, True, origins, CAL.horizon)
    if not written:
        return ols.fit_ols(w)
    return tables.materialize(ols.fit_ols(w), "ols_models" if origins is None else "ols_backtest")


def fit_subset_ar_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of each selected fixed-lag candidate, closed form.

    A constant window has its mean alone, one without a unique fit has no values at all.
    """
    m = models.model_columns(_ols_models(spark, data_dir, written=False))
    fitted = ~F.col("status").isin("constant", "singular")
    return m.select(*KEYS, "measure", "status",
                    F.when(F.col("status") == "ok", F.col("n_used")).alias("n_used"),
                    F.when(fitted, F.col("lag_1")).alias("lag_1"), F.when(fitted, F.col("lag_2")).alias("lag_2"),
                    "const", "coef_1", "coef_2", "mean")


def _ols_forecasts(m: DataFrame) -> DataFrame:
    fc = models.forecast_arrays(m, CAL.horizon, intercept="const", centre=None)
    return models.step_rows(fc, [*KEYS, "measure", "origin", "status"]).withColumn("headcount", headcount("forecast"))


def ols_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day forecasts and headcounts from the least-squares fits."""
    return _ols_forecasts(_ols_models(spark, data_dir)).select(
        *KEYS, "measure", "step", "day", "forecast", "headcount")


def month_end_origins(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from ``first``'s month while it is not after ``last``."""
    out, y, m = [], first.year, first.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            return out
        out.append(end)
        y, m = nxt.year, nxt.month


def ols_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares candidates refitted at nine month-end origins and scored on 7 days."""
    origins = month_end_origins(dt.date(2021, 6, 30), dt.date(2022, 2, 28))
    m = _ols_models(spark, data_dir, origins)
    scored = evaluate.score(_ols_forecasts(m), KEYS + ["measure", "origin"], "actual", "headcount",
                            with_sse=False)
    return (models.join_series(m.select(*KEYS, "measure", "origin", "status"), scored, KEYS + ["measure", "origin"])
            .select(*KEYS, "measure", "origin", "status", "mae", "mape"))


# ----------------------------------------------------------- standby gaps
def standby_coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, segment employee absences against standby headcount, and the shortfall."""
    seg = segment_series_frame(spark, data_dir).where(F.col("measure") == "employee_absences")
    sb = standby_daily_frame(spark, data_dir).where(F.col("day").isNotNull())
    out = seg.join(sb, "day", "left").select(
        "day", F.col("value").alias("employee_absences"),
        F.coalesce("standby", F.lit(0)).cast("bigint").alias("standby"))
    return out.withColumn("shortfall", F.greatest(F.lit(0).cast("bigint"),
                                                  F.col("employee_absences") - F.col("standby")))


def standby_gap_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forecast day, forecast absence headcount against planned standby posts."""
    fc = absence_forecast(spark, data_dir)
    sb = standby_daily_frame(spark, data_dir).where(F.col("day").isNotNull())
    out = fc.join(sb, "day", "left").select(
        "step", "day", F.col("employee_absences_forecast").alias("forecast"),
        F.coalesce("standby", F.lit(0)).cast("bigint").alias("standby"))
    return out.withColumn("gap", F.col("forecast") - F.col("standby"))
