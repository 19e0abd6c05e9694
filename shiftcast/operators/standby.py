"""Sizing the standby pool: posts needed for a service level, and their shares per area."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def error_variances(models: DataFrame, horizon: int) -> DataFrame:
    """Add ``error_variance``: the variance of the forecast error at steps 1..horizon.

    An error of one day carries on into later days through the free lags. With the
    weights w[0] = 1 and w[i] = sum of coefficient * w[i - lag], step h has the variance
    sigma2 * (w[0]^2 + ... + w[h-1]^2). A constant window is forecast without error; a
    model without a forecast has no variance.
    """
    weights = F.expr(f"""
      aggregate(sequence(2, {horizon}), array(1D), (w, i) -> concat(w, array(
        aggregate(zip_with(lags, coefs, (l, k) -> if(l < i, k * try_element_at(w, greatest(i - l, 1)), 0D)),
                  0D, (s, x) -> s + x))))""")
    spread = F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda h: F.col("sigma2") * F.aggregate(
        F.slice("_weights", F.lit(1), h), F.lit(0.0), lambda s, w: s + w * w))
    return models.withColumn("_weights", weights).withColumn(
        "error_variance", F.when(F.col("status") == "ok", spread)
        .when(F.col("status") == "constant", F.array_repeat(F.lit(0.0), horizon))
        .otherwise(F.array_repeat(F.lit(None).cast("double"), horizon))).drop("_weights")


def required_posts(expected: Column, std_dev: Column, service_level: float) -> Column:
    """The fewest posts that cover the absences with this probability, errors being normal."""
    if not 0 < service_level < 1:
        raise ValueError("The service level must lie between 0 and 1")
    need = expected + F.lit(NormalDist().inv_cdf(service_level)) * std_dev
    return F.greatest(F.ceil(need), F.lit(0)).cast("bigint")


def allocate_posts(demand: DataFrame, group: str, name: str, need: str, available: str) -> DataFrame:
    """Add ``allocated``: each group's available posts, shared in proportion to need.

    Whole numbers, none negative; ``available`` is the same in all rows of a group. When
    the posts cover all needs, each gets its need. Otherwise shares are rounded down and
    the posts left over go one each to the largest fractions, ties to the first name.
    """
    totals = demand.groupBy(group).agg(F.sum(need).alias("_total"))
    shares = demand.join(totals, group).withColumns({
        "_short": F.col(available) < F.col("_total"),
        "_whole": F.expr(f"{available} * {need} div nullif(_total, 0)"),
        "_rest": F.expr(f"{available} * {need} % nullif(_total, 0)")})
    order = Window.partitionBy(group).orderBy(F.desc("_rest"), name)
    left = F.col(available) - F.sum("_whole").over(Window.partitionBy(group))
    extra = (F.row_number().over(order) <= left).cast("bigint")
    return (shares.withColumn("_extra", extra)
            .withColumn("allocated", F.when(F.col("_short"), F.col("_whole") + F.col("_extra")).otherwise(F.col(need)))
            .drop("_total", "_short", "_whole", "_rest", "_extra"))
