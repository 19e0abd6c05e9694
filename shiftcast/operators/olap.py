"""Reporting aggregates over the current roster and the keyed series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.config import SERIES_KEYS


def rates_by_area_month(current: DataFrame) -> DataFrame:
    rows = current.where(F.col("day").isNotNull() & F.col("area").isNotNull())
    agg = rows.groupBy("area", F.trunc("day", "month").alias("month")).agg(
        *(F.sum(c).cast("bigint").alias(c)
          for c in ("posts", "no_shows", "early_leaves", "suspensions", "employee_absences")))
    rate = F.when(F.col("posts") != 0,
                  F.col("employee_absences").cast("double") / F.col("posts").cast("double"))
    return agg.withColumn("absence_rate", rate)


def iso_weekday(day: str = "day"):
    """1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(day) + 5) % 7 + 1).cast("int")


def weekday_profile(series: DataFrame) -> DataFrame:
    keys = list(SERIES_KEYS)
    return series.groupBy(*keys, iso_weekday().alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.col("value").cast("double")).alias("mean_value"))


def top_areas(current: DataFrame, start: dt.date, end: dt.date, k: int = 10) -> DataFrame:
    """The k areas with most no-shows in [start, end]; a top-k report."""
    rows = current.where(F.col("day").between(F.lit(start), F.lit(end)) & F.col("area").isNotNull())
    agg = rows.groupBy("area").agg(
        F.coalesce(F.sum("no_shows"), F.lit(0)).cast("bigint").alias("no_shows"),
        F.coalesce(F.sum("posts"), F.lit(0)).cast("bigint").alias("posts"))
    # Sort + limit plans as TakeOrderedAndProject: a per-partition top-k and a
    # k-row merge, never a single-partition sort of every area.
    top = agg.orderBy(F.desc("no_shows"), F.asc("area")).limit(k)
    w = Window.orderBy(F.desc("no_shows"), F.asc("area"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "area", "no_shows", "posts")


def approx_daily_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = current.where(F.col("day").isNotNull() & F.col("area").isNotNull())
    daily = rows.groupBy("area", "day").agg(
        F.coalesce(F.sum("no_shows"), F.lit(0)).cast("bigint").alias("total"))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    agg = daily.groupBy("area").agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
    return agg.select("area", "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_distinct_contracts(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct contracts per area and month.

    A sketch takes more room than the contracts of most groups, so rows are brought together
    first and no partial sketches are shuffled.
    """
    rows = current.where(F.col("day").isNotNull() & F.col("area").isNotNull()).select(
        "area", F.trunc("day", "month").alias("month"), "contract").repartition("area", "month")
    return rows.groupBy("area", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("contract", rsd).alias("contracts"))
