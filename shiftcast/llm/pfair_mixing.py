"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents are shuffled and cut into blocks. In an ideal mixture
every source flows at its target weight; when one runs out, the others share its
part. That flow gives each block a release time and a deadline, and slots go to
the released block with the earliest deadline. So at any point of the output a
source is less than one block away from its target. No document is dropped or
repeated. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.llm.ranks import numbered
from shiftcast.sources import tables

#: About so many blocks are scheduled, whatever the number of rows; the schedule stays a small table.
BLOCKS = 2048
#: Without given weights, a source's weight is its number of rows to this power: small sources come up more often.
FLATTENING = 0.7

_ROUNDING = 1e-6


def _shuffle_key(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


def _written(df: DataFrame) -> DataFrame:
    return tables.save_and_reload(df, tables.scratch_path(df.sparkSession, "mixing"))


def _schedule(sources: DataFrame) -> DataFrame:
    """(source, block, release, deadline, slot) for sources with columns source, weight, n_blocks.

    The flow reaches time t(v) = sum of min(n_blocks, v * weight) when a source has
    sent v * weight blocks; block j is released at t(j / weight) and due at
    t((j + 1) / weight).
    """
    def reached(v: Column) -> Column:
        return F.aggregate("all", F.lit(0.0), lambda a, s: a + F.least(s["n_blocks"].cast("double"), v * s["weight"]))

    listed = sources.agg(F.sort_array(F.collect_list(F.struct("source", "weight", "n_blocks"))).alias("all"))
    timed = F.transform("all", lambda s: F.transform(
        F.sequence(F.lit(0).cast("long"), s["n_blocks"] - 1),
        lambda j: F.struct(F.ceil(reached((j + 1) / s["weight"]) - _ROUNDING).alias("deadline"),
                           F.floor(reached(j / s["weight"]) + _ROUNDING).alias("release"))))
    total = F.aggregate("all", F.lit(0).cast("long"), lambda a, s: a + s["n_blocks"])
    timed = _written(listed.where(F.size("all") > 0).select("all", timed.alias("jobs"), total.alias("total")))
    start = F.struct(F.transform("all", lambda s: F.lit(0)).alias("next"), F.array().cast("array<int>").alias("order"))

    def assign(state: Column, slot: Column) -> Column:
        """Give a slot to the released block that is due first."""
        def due(released: bool) -> Column:
            def of(j: Column, s: Column) -> Column:
                job = F.get(F.get("jobs", s), j)
                ok = job.isNotNull() & (job["release"] <= slot) if released else job.isNotNull()
                return F.when(ok, F.struct(job["deadline"].alias("deadline"), s.alias("s")))
            return F.array_min(F.transform(state["next"], of))

        return F.aggregate(
            F.array(F.coalesce(due(True), due(False))), state,
            lambda st, x: F.struct(F.transform(st["next"], lambda j, s: j + (s == x["s"]).cast("int")).alias("next"),
                                   F.concat(st["order"], F.array(x["s"])).alias("order")))

    order = F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("total") - 1), start, assign, lambda a: a["order"])
    ordered = _written(timed.select(order.alias("order"))).select(F.posexplode("order").alias("slot", "s"))
    nth = F.row_number().over(Window.partitionBy("s").orderBy("slot")) - 1
    jobs = (timed.select("all", F.posexplode("jobs").alias("s", "of"))
            .select("s", F.get("all", F.col("s"))["source"].alias("source"), F.posexplode("of").alias("block", "job")))
    return (ordered.withColumn("block", nth).join(jobs, ["s", "block"])
            .select("source", "block", "job.release", "job.deadline", "slot"))


def mixing_plan(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 0) -> DataFrame:
    """One row per source: its blocks' slots, releases, deadlines and first shuffle keys, in order.

    ``weights`` names target weights (any positive scale); sources that it leaves
    out, and all sources without it, get their row count to the power
    ``FLATTENING`` as a part of the sum of these.
    """
    spark = docs.sparkSession
    # A null source is a source of its own; the prefix keeps it apart from any name.
    keyed = docs.select(_source_key().alias("source"), _shuffle_key(seed).alias("key"))
    counts = _written(keyed.groupBy("source").agg(F.count("*").alias("n")))
    n_rows = counts.agg(F.sum("n")).first()[0] or 0
    block_rows = max(1, -(-n_rows // BLOCKS))
    default = F.pow("n", F.lit(FLATTENING)) / F.lit(counts.agg(F.sum(F.pow("n", F.lit(FLATTENING)))).first()[0] or 1.0)
    weight = default
    if weights:
        total = sum(weights.values())
        given = spark.createDataFrame([("=" + k, v / total) for k, v in weights.items()], "source string, given double")
        counts = counts.join(F.broadcast(given), "source", "left")
        weight = F.coalesce("given", default)
    sources = counts.select("source", weight.alias("weight"), F.ceil(F.col("n") / block_rows).alias("n_blocks"))
    slots = _schedule(sources)
    places = numbered(keyed, "source", F.col("key"), "place", n_rows)
    firsts = (places.where(F.col("place") % block_rows == 0)
              .select("source", (F.col("place") / block_rows).cast("int").alias("block"), F.col("key").alias("first_key")))
    blocks = slots.join(firsts, ["source", "block"])
    plan = blocks.groupBy("source").agg(F.sort_array(F.collect_list(
        F.struct("block", "first_key", "slot", "release", "deadline"))).alias("blocks"))
    return _written(plan)


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))


def placed(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with a struct column ``mix_place``: block, slot, release and deadline.

    ``plan`` comes from ``mixing_plan`` on the same rows and seed. It holds about
    ``BLOCKS`` entries in all, so it is broadcast and the texts are not moved.
    Rows with equal ids fall into one block.
    """
    plan = plan.select(F.col("source").alias("mix_source"), "blocks")
    key = _shuffle_key(seed)
    columns = [F.col(c) for c in docs.columns if c != "mix_place"]
    nth = F.greatest(F.size(F.filter("mix_blocks", lambda b: b["first_key"] <= F.col("mix_key"))) - 1, F.lit(0))
    return (docs.select(*columns, _source_key().alias("mix_of"), key.alias("mix_key"))
            .join(F.broadcast(plan.withColumnRenamed("blocks", "mix_blocks")), F.col("mix_of") == F.col("mix_source"))
            .select(*columns, F.get("mix_blocks", nth).alias("mix_place")))


def mixed(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 0) -> DataFrame:
    """All rows and columns of ``docs``, stored in the order of the mixture.

    Reading the partitions (or written part files) in order gives the mixture.
    Null texts and ids, repeated rows and an empty table pass through.
    """
    spark = docs.sparkSession
    plan = mixing_plan(docs, weights, seed)
    n_slots = plan.agg(F.sum(F.size("blocks"))).first()[0] or 1
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slot = F.col("mix_place.slot")
    return (placed(docs, plan, seed)
            .repartitionById(parts, F.floor(slot * parts / n_slots).cast("int"))
            .sortWithinPartitions(slot, _shuffle_key(seed)).drop("mix_place"))
