"""Cleaned inputs shared by the named jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shiftcast.config import DEFAULT_CALENDAR, SERIES_KEYS, SERIES_MEASURES, Calendar
from shiftcast.operators import clean, series
from shiftcast.sources import extracts


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_roster(extracts.roster_extract(spark, data_dir))


def reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_reserve(extracts.reserve_extract(spark, data_dir))


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_areas(extracts.area_sites(spark, data_dir))


def payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_payroll(extracts.payroll_extract(spark, data_dir))


def specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.model_specs(spark, data_dir)


def keyed_series(spark: SparkSession, data_dir: str, cal: Calendar = DEFAULT_CALENDAR,
                 measures=SERIES_MEASURES) -> DataFrame:
    """Gap-filled series per area, shift and role over training + holdout."""
    return series.build_series(roster(spark, data_dir), cal.train_start, cal.holdout_end, measures)


def longest_window(spark: SparkSession, data_dir: str) -> int:
    """Largest candidate window in the spec table (a handful of rows)."""
    return int(specs(spark, data_dir).agg({"window_days": "max"}).collect()[0][0])


def model_arrays(spark: SparkSession, data_dir: str, cal: Calendar = DEFAULT_CALENDAR,
                 first_origin: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Keyed series as arrays of the days that model jobs read: windows and holdout, or up to ``until``."""
    lo = (first_origin or cal.cutoff) - dt.timedelta(days=longest_window(spark, data_dir) - 1)
    return series.keyed_arrays(roster(spark, data_dir), cal.train_start, cal.holdout_end,
                               days=(max(lo, cal.train_start), until or cal.holdout_end))


def holdout_steps(spark: SparkSession, data_dir: str, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """The first horizon days after the cutoff of every keyed series, as steps with actuals."""
    days = (cal.holdout_start, cal.cutoff + dt.timedelta(days=cal.horizon))
    arrays = series.keyed_arrays(roster(spark, data_dir), cal.train_start, cal.holdout_end, days=days)
    return series.holdout_steps(series.as_rows(arrays, SERIES_KEYS), SERIES_KEYS, cal.holdout_start, cal.horizon)
