"""Exact places in a random order, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task's window should hold on average.
ROWS_PER_WINDOW = 20_000
_MAX_BITS = 30


def numbered(df: DataFrame, group: str, order: Column, name: str, n_rows: int) -> DataFrame:
    """Add ``name``: each row's place from 0, without gaps, in its ``group`` by ``order``.

    ``order`` is a non-null long spread evenly, such as a hash. Its top bits cut a
    group into ranges; rows are numbered within their range, and the counts of
    the lower ranges are added. So a group that holds most rows is still spread.
    Ties are broken by all other columns; rows that are equal in all are
    interchangeable.
    """
    bits = min(_MAX_BITS, max(4, (max(n_rows, 1) // ROWS_PER_WINDOW).bit_length()))
    others = [c for c in df.columns if c != group]
    # Shifting a signed long keeps its order, so lower ranges hold lower values.
    ranged = df.withColumn("_order", order).withColumn("_range", F.shiftright("_order", 64 - bits))
    counts = ranged.groupBy(group, "_range").agg(F.count("*").alias("_n"))
    below = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.col(group).alias("_group"), F.col("_range").alias("_of"),
                           F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_below"))
    within = Window.partitionBy(group, "_range").orderBy("_order", *others)
    return (ranged.withColumn("_within", F.row_number().over(within) - 1)
            .join(counts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
            .withColumn(name, F.col("_below") + F.col("_within"))
            .drop("_order", "_range", "_n", "_group", "_of", "_below", "_within"))
