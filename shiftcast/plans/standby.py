"""Planning jobs for the standby pool of the segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.config import DEFAULT_CALENDAR, DEFAULT_SEGMENT
from shiftcast.operators import marts, models, series, standby
from shiftcast.plans import forecasting, inputs, loading

SEG, CAL = DEFAULT_SEGMENT, DEFAULT_CALENDAR


def standby_requirement_plan(spark: SparkSession, data_dir: str, service_level: float = 0.95) -> DataFrame:
    """Per forecast day, the standby posts that cover the segment's absences at ``service_level``.

    The errors of the three absence types are taken as independent.
    """
    arrays = series.as_arrays(forecasting.segment_series_frame(spark, data_dir), [])
    fitted = forecasting.fitted_models(spark, data_dir, [], arrays)
    steps = standby.error_variances(models.forecast_arrays(fitted, CAL.horizon), CAL.horizon).select(
        "origin", F.posexplode(F.arrays_zip("forecast", "error_variance")).alias("pos", "x"))
    total = steps.groupBy((F.col("pos") + 1).alias("step"), F.date_add("origin", F.col("pos") + 1).alias("day")).agg(
        F.sum("x.forecast").alias("expected"), F.sqrt(F.sum("x.error_variance")).alias("std_dev"))
    return total.select(F.col("step").cast("int").alias("step"), "day", "expected", "std_dev",
                        standby.required_posts(F.col("expected"), F.col("std_dev"), service_level).alias("required"))


def standby_allocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forecast day and area of the segment, its share of the planned standby posts.

    Only the segment's own series are fitted.
    """
    keyed = inputs.model_arrays(spark, data_dir).where((F.col("role") == SEG.role) & (F.col("shift") == SEG.shift))
    own = keyed.join(marts.segment_area_names(inputs.areas(spark, data_dir), SEG), "area", "left_semi")
    none = F.lit(0).cast("bigint")
    forecast = forecasting.forecast_report(spark, data_dir, own, forecasting.KEYS).select(
        "step", "day", "area", F.greatest(F.coalesce("employee_absences_forecast", none), none).alias("forecast"))
    planned = loading.standby_daily_frame(spark, data_dir).where(F.col("day").isNotNull())
    demand = forecast.join(planned, "day", "left").withColumn("standby", F.greatest(F.coalesce("standby", none), none))
    return standby.allocate_posts(demand, "step", "area", "forecast", "standby").select(
        "step", "day", "area", "forecast", "standby", "allocated", (F.col("forecast") - F.col("allocated")).alias("uncovered"))
