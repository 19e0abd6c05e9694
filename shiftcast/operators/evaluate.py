"""Scoring forecasts against holdout actuals.

All metrics are grouped aggregates or running windows over at most a
horizon's worth of rows per series; the only shuffle is on the series key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions.metrics import abs_error, ape, squared_error


def score(pairs: DataFrame, group: Sequence[str], actual: str = "actual",
          forecast: str = "forecast", with_sse: bool = True) -> DataFrame:
    """n, SSE, MAE and MAPE over rows where both actual and forecast are present."""
    both = pairs.where(F.col(actual).isNotNull() & F.col(forecast).isNotNull())
    aggs = [F.count(F.lit(1)).cast("int").alias("n")]
    if with_sse:
        aggs.append(F.sum(squared_error(actual, forecast)).alias("sse"))
    aggs += [F.avg(abs_error(actual, forecast)).alias("mae"),
             F.avg(ape(actual, forecast)).alias("mape")]
    return both.groupBy(*group).agg(*aggs)


def horizon_metrics(pairs: DataFrame, group: Sequence[str], max_horizon: int) -> DataFrame:
    """Cumulative SSE, MAE and MAPE over steps 1..h for h = 1..max_horizon.

    A null forecast at step s makes horizons s and later null.
    """
    group = list(group)
    w = (Window.partitionBy(*group).orderBy("step")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = pairs.where(F.col("step").between(1, max_horizon))
    complete = F.count("forecast").over(w) == F.col("step")
    h = F.col("step").cast("double")
    return rows.select(
        *group, F.col("step").alias("horizon"),
        F.when(complete, F.sum(squared_error("actual", "forecast")).over(w)).alias("sse"),
        F.when(complete, F.sum(abs_error("actual", "forecast")).over(w) / h).alias("mae"),
        F.when(complete, F.sum(ape("actual", "forecast")).over(w) / h).alias("mape"))


def best_horizon(metrics: DataFrame, group: Sequence[str]) -> DataFrame:
    """Horizon of least finite MAPE, earliest on ties; horizon 1 when none is finite."""
    group = list(group)
    finite = (F.col("mape").isNotNull() & ~F.isnan("mape")
              & (F.col("mape") != F.lit(float("inf"))))
    values = [c for c in metrics.columns if c not in group and c != "horizon"]
    row = F.struct(F.col("horizon").cast("int").alias("best_horizon"), *values)
    order = F.struct((~finite).alias("last"), F.when(finite, F.col("mape")).alias("by"), F.col("horizon").alias("h"))
    return metrics.groupBy(*group).agg(F.min_by(row, order).alias("best")).select(*group, "best.*")
