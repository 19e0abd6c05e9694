"""Keyed daily absence series in long form.

A series is identified by its key columns (any caller-chosen columns, possibly
none) plus ``measure``; it has one row per day of a fixed span, missing days
filled with 0. Keyed series are first built as arrays of the reported days, with
zeros between them, from a single pass over the rows; jobs that only need fitting
windows slice these arrays and never see one row per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.config import SERIES_KEYS, SERIES_MEASURES, Segment
from shiftcast.operators.marts import in_span, segment_sums

SPAN_DAY = "day"


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of [start, end]."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias(SPAN_DAY))


def daily_measure_sums(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys, SPAN_DAY).agg(
        *(F.sum(m).cast("bigint").alias(m) for m in measures))


def dense_arrays(rows: DataFrame, keys: Sequence[str], measures: Sequence[str], start: dt.date,
                 end: dt.date, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """(keys, measure, first_day, values): each series as one array with a value for every day.

    ``rows`` have a day and the measures to sum. Keys are those with a row anywhere in
    [start, end]; ``days`` narrows the days in the arrays. Only the days that a key reported
    are shuffled, and days outside ``days`` as a single row per key. Zeros are put between
    the reported days inside the array, so no calendar is built or joined.
    """
    keys = list(keys)
    lo, hi = days if days else (start, end)
    n_days = (hi - lo).days + 1
    at = F.when(in_span(SPAN_DAY, lo, hi), F.datediff(SPAN_DAY, F.lit(lo)))
    daily = rows.where(in_span(SPAN_DAY, start, end)).groupBy(*keys, at.alias("_at")).agg(
        *(F.coalesce(F.sum(m).cast("bigint"), F.lit(0).cast("bigint")).alias(m) for m in measures))
    reported = F.collect_list(F.when(F.col("_at").isNotNull(), F.struct("_at", *measures)))
    before = F.struct(F.lit(-1).alias("_at"), *(F.lit(0).cast("bigint").alias(m) for m in measures))
    points = daily.groupBy(*keys).agg(F.array_sort(F.concat(F.array(before), reported)).alias("_points"))

    def values(measure: str):
        """Each reported value with the zeros that follow it; the point before the first day is cut off."""
        def followed(p, i):
            until = F.coalesce(F.get("_points", i + 1)["_at"], F.lit(n_days))
            return F.concat(F.array(p[measure]), F.array_repeat(F.lit(0).cast("bigint"), until - p["_at"] - 1))
        return F.slice(F.flatten(F.transform("_points", followed)), 2, n_days)

    every = F.array(*(F.struct(F.lit(m).alias("measure"), values(m).alias("values")) for m in measures))
    return points.select(*keys, F.inline(every)).select(*keys, "measure", F.lit(lo).alias("first_day"), "values")


def as_rows(arrays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Long form of ``dense_arrays``: one row per key, measure and day."""
    return arrays.select(*keys, "measure", "first_day", F.posexplode("values").alias("_at", "value")).select(
        *keys, "measure", F.date_add("first_day", F.col("_at")).alias(SPAN_DAY), "value")


def as_arrays(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One array per key and measure from the long form, which has every day of its span."""
    points = F.array_sort(F.collect_list(F.struct(SPAN_DAY, "value")))
    return series.groupBy(*keys, "measure").agg(points.alias("_points")).select(
        *keys, "measure", F.col("_points")[0][SPAN_DAY].alias("first_day"), F.col("_points.value").alias("values"))


def fill_calendar(daily: DataFrame, measures: Sequence[str], start: dt.date, end: dt.date) -> DataFrame:
    """Long series without keys: every day of [start, end], with 0 where ``daily`` has none."""
    dense = calendar(daily.sparkSession, start, end).join(daily, SPAN_DAY, "left")
    return dense.unpivot([SPAN_DAY], list(measures), "measure", "value").select(
        "measure", SPAN_DAY, F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value"))


def keyed_arrays(roster: DataFrame, start: dt.date, end: dt.date, measures: Sequence[str] = SERIES_MEASURES,
                 keys: Sequence[str] = SERIES_KEYS, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Series per key from cleaned roster rows, as ``dense_arrays``; rows without a key are left out."""
    for k in keys:
        roster = roster.where(F.col(k).isNotNull())
    return dense_arrays(roster, keys, measures, start, end, days)


def build_series(roster: DataFrame, start: dt.date, end: dt.date,
                 measures: Sequence[str] = SERIES_MEASURES,
                 keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Gap-filled series per key over [start, end] from cleaned roster rows."""
    return as_rows(keyed_arrays(roster, start, end, measures, keys), keys)


def segment_series(roster: DataFrame, areas: DataFrame, segment: Segment, start: dt.date,
                   end: dt.date, measures: Sequence[str] = SERIES_MEASURES) -> DataFrame:
    """The segment's series: summed over its areas; every day present."""
    rows = roster.where(in_span(SPAN_DAY, start, end)
                        & (F.col("role") == segment.role) & (F.col("shift") == segment.shift))
    daily = segment_sums(rows, areas, segment, [SPAN_DAY], tuple(measures))
    return fill_calendar(daily, measures, start, end)


def city_series(roster: DataFrame, areas: DataFrame, role: str, shift: str, start: dt.date,
                end: dt.date, measures: Sequence[str] = SERIES_MEASURES) -> DataFrame:
    """Series per (state, city) over the areas listed under each city.

    An area listed twice under one city counts once; under two cities it
    counts in each. Listings without a city or state are skipped.
    """
    listing = (areas.where(F.col("city").isNotNull() & F.col("state").isNotNull())
               .select("area", "state", "city").distinct())
    rows = roster.where(in_span(SPAN_DAY, start, end) & F.col("area").isNotNull()
                        & (F.col("role") == role) & (F.col("shift") == shift))
    per_area = daily_measure_sums(rows, ["area"], measures)
    keys = ["state", "city"]
    return as_rows(dense_arrays(per_area.join(listing, "area", "inner"), keys, measures, start, end), keys)


def holdout_steps(series: DataFrame, keys: Sequence[str], holdout_start: dt.date,
                  horizon: int) -> DataFrame:
    """The first ``horizon`` days after the cutoff numbered as steps 1..horizon."""
    end = holdout_start + dt.timedelta(days=horizon - 1)
    rows = series.where(in_span(SPAN_DAY, holdout_start, end))
    return rows.select(*keys, "measure",
                       (F.datediff(SPAN_DAY, F.lit(holdout_start)) + 1).cast("int").alias("step"),
                       SPAN_DAY, F.col("value").alias("actual"))
