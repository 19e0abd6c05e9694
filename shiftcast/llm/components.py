"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.sources import tables


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches.

    ``links`` has long columns ``a`` and ``b``. Each round points the larger
    neighbours of every node, then its smaller ones, at the smallest, so long
    chains shrink quickly and a hub's neighbours are never paired with each
    other. Rounds are written to the shared folder; only a count comes back.
    """
    spark = links.sparkSession

    def written(df: DataFrame) -> DataFrame:
        return tables.save_and_reload(df, tables.scratch_path(spark, "links"))

    def rehung(edges: DataFrame, larger: bool) -> DataFrame:
        """Hang the neighbours of each node on the smallest of them and itself."""
        if larger:
            edges = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = edges.join(least, "a")
        if larger:
            out = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = (moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .union(least.select("a", F.col("m").alias("b"))))
        return out.where(F.col("a") != F.col("b")).distinct()

    edges = written(links.where(F.col("a") != F.col("b"))
                    .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        edges = written(rehung(rehung(edges, larger=True), larger=False))
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
