"""Forecast accuracy expressions.

MAPE follows the usual fraction definition: a zero actual gives +Inf when the
forecast is not zero and NaN when it is. ``avg`` and ``sum`` propagate both,
so a single NaN term makes the whole metric NaN, as intended. With ANSI mode
on a plain division by zero would fail the job, hence the explicit branches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftcast.functions.text import col_, is_finite

INF = float("inf")
NAN = float("nan")


def abs_error(actual: str | Column, forecast: str | Column) -> Column:
    return F.abs(col_(actual).cast("double") - col_(forecast).cast("double"))


def squared_error(actual: str | Column, forecast: str | Column) -> Column:
    e = col_(actual).cast("double") - col_(forecast).cast("double")
    return e * e


def ape(actual: str | Column, forecast: str | Column) -> Column:
    """Absolute percentage error of one point, as a fraction."""
    a = col_(actual).cast("double")
    f = col_(forecast).cast("double")
    return (F.when(a.isNull() | f.isNull(), F.lit(None).cast("double"))
            .when(a == 0, F.when(f != 0, F.lit(INF)).otherwise(F.lit(NAN)))
            .otherwise(F.abs(a - f) / F.abs(a)))


def headcount(forecast: str | Column) -> Column:
    """Whole people needed: ceiling of the forecast rounded to 9 decimals.

    Rounding first keeps 3.0000000000000004 at 3; a non-finite forecast has
    no headcount. Negative forecasts are kept as they are.
    """
    f = col_(forecast).cast("double")
    return F.when(is_finite(f), F.ceil(F.round(f, 9))).cast("bigint")
