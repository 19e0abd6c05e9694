"""Forecasts for keys, areas and the whole company that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.config import SERIES_KEYS
from shiftcast.operators import series

#: ``level`` is key, area or total; keys that a level sums over are null.
LEVEL_KEYS = ("level", *SERIES_KEYS)


def with_sums(arrays: DataFrame) -> DataFrame:
    """Series arrays of all keys, and of the sums of each area's keys and of all keys."""
    none = F.lit(None).cast("string")

    def arranged(df: DataFrame, level: str) -> DataFrame:
        missing = {k: none for k in SERIES_KEYS if k not in df.columns}
        return df.withColumns({"level": F.lit(level), **missing}).select(*LEVEL_KEYS, "measure", "first_day", "values")

    days = series.as_rows(arrays, SERIES_KEYS)
    areas = days.groupBy("area", "measure", "day").agg(F.sum("value").alias("value"))
    total = areas.groupBy("measure", "day").agg(F.sum("value").alias("value"))
    return (arranged(arrays, "key").union(arranged(series.as_arrays(areas, ["area"]), "area"))
            .union(arranged(series.as_arrays(total, []), "total")))


def reconciled(base: DataFrame) -> DataFrame:
    """Add ``forecast``: the values closest to ``base`` that add up, per measure and step.

    ``base`` has a forecast for every key, every area with keys, and the total. Closest means
    the least sum of squared changes over all of these. Its normal equations need only each
    area's sum and number of keys: with the change t of the total and g of an area, each of
    the area's keys changes by -(g + t).
    """
    point = ["measure", "step"]
    is_key = F.col("level") == "key"
    areas = base.where("level != 'total'").groupBy(*point, "area").agg(
        F.sum(F.when(is_key, F.col("base"))).alias("keys"), F.count_if(is_key).alias("n"),
        F.max(F.when(~is_key, F.col("base"))).alias("own"))
    n = F.col("n")
    sums = areas.groupBy(*point).agg(F.sum((F.col("keys") + n * F.col("own")) / (1 + n)).alias("s"), F.sum(n / (1 + n)).alias("w"))
    totals = base.where("level = 'total'").join(sums, point).select(
        *point, ((F.col("s") - F.col("base")) / (1 + F.col("w"))).alias("t"))
    gaps = areas.join(totals, point).select(
        *point, "area", ((F.col("keys") - F.col("own") - n * F.col("t")) / (1 + n)).alias("g"))
    change = F.when(is_key, -F.col("g") - F.col("t")).when(F.col("level") == "area", F.col("g")).otherwise(F.col("t"))
    return (base.join(gaps, [*point, "area"], "left").join(totals, point)
            .select(*base.columns, (F.col("base") + change).alias("forecast")))
