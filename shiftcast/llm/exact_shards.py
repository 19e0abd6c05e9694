"""A uniform shuffle into shards of exact sizes.

Rows are dealt into partitions by a hash of their id. How many rows each
partition sends to each shard is drawn beforehand as a communication matrix with
the multivariate hypergeometric law, so shard sizes are exact. Each partition
permutes its rows and cuts them by its row of the matrix; after the exchange,
each shard permutes what it got. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcast.llm.ranks import numbered
from shiftcast.sources import tables

SHARDS = 24
#: Rows of the communication matrix.
PARTITIONS = 64
#: Draws look at this many standard deviations on each side of the mean.
_WIDTH = 12


def _unit(*parts: Column) -> Column:
    """A number in (0, 1) that the arguments decide."""
    return (F.shiftright(F.xxhash64(*parts), 11).cast("double") + (1 << 52) + 0.5) / (1 << 53)


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, shifted by eight for small n."""
    z = n.cast("double") + 9
    series = (z - 0.5) * F.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z * z * z)
    low = F.log((z - 1) * (z - 2) * (z - 3) * (z - 4)) + F.log((z - 5) * (z - 6) * (z - 7) * (z - 8))
    return series - low


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` rows out of ``total`` are ``marked``, by inversion at ``u``."""
    least, most = F.greatest(F.lit(0).cast("long"), drawn + marked - total), F.least(drawn, marked)
    n, k, t = drawn.cast("double"), marked.cast("double"), F.greatest(total, F.lit(1)).cast("double")
    mean = n * k / t
    reach = _WIDTH * F.sqrt(F.greatest(mean * (1 - k / t) * (1 - n / t), F.lit(0.0)) * t / F.greatest(t - 1, F.lit(1.0))) + 12
    low = F.greatest(least, F.floor(mean - reach))
    high = F.least(most, F.ceil(mean + reach))
    first = F.exp(_log_choose(marked, low) + _log_choose(total - marked, drawn - low) - _log_choose(total, drawn))
    start = F.struct(low.alias("x"), first.alias("p"), first.alias("sum"), u.alias("u"))

    def step(a: Column, x: Column) -> Column:
        """Go on to x + 1 while the sum of probabilities up to x stays below u."""
        p = (a["p"] * (marked - x).cast("double") * (drawn - x).cast("double")
             / ((x + 1).cast("double") * (total - marked - drawn + x + 1).cast("double")))
        return F.when(a["sum"] >= a["u"], a).otherwise(
            F.struct((x + 1).alias("x"), p.alias("p"), (a["sum"] + p).alias("sum"), a["u"].alias("u")))

    drawn_count = F.aggregate(F.sequence(low, high - 1), start, step, lambda a: a["x"])
    return F.when(high > low, drawn_count).otherwise(low)


def communication_matrix(counts: DataFrame, shards: int, seed: int) -> DataFrame:
    """(part, cuts): how many rows of each partition go to shards 0..s, summed up to s.

    ``counts`` has one row (part, n) for each of at most ``PARTITIONS`` partitions,
    so the matrix is small whatever the data: it is drawn in one row. Shard sizes
    differ by one at most, larger ones first.
    """
    total = F.expr("aggregate(parts, 0L, (a, p) -> a + p.n)")
    listed = (counts.agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("parts"))
              .withColumn("total", total)
              .withColumn("room", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: (
                  F.floor(F.col("total") / shards) + (s < F.col("total") % shards).cast("long")))))

    def deal(state: Column, part: Column) -> Column:
        """Share one partition's rows among the shards' room that is left."""
        start = F.struct(part["n"].alias("left"), F.aggregate(state["room"], F.lit(0).cast("long"), lambda a, r: a + r).alias("free"),
                         F.array().cast("array<bigint>").alias("dealt"))

        def one(a: Column, room: Column) -> Column:
            x = hypergeometric(a["free"], room, a["left"], _unit(part["part"], F.size(a["dealt"]), F.lit(seed)))
            # Folding over an array of one value works the value out once.
            return F.aggregate(F.array(x), a, lambda b, x: F.struct(
                (b["left"] - x).alias("left"), (b["free"] - room).alias("free"),
                F.concat(b["dealt"], F.array(x)).alias("dealt")))

        return F.aggregate(state["room"], start, one, lambda a: a["dealt"])

    def add(state: Column, part: Column) -> Column:
        return F.aggregate(
            F.array(deal(state, part)), state,
            lambda st, dealt: F.struct(
                F.zip_with(st["room"], dealt, lambda r, x: r - x).alias("room"),
                F.concat(st["rows"], F.array(F.struct(part["part"].alias("part"), dealt.alias("dealt")))).alias("rows")))

    start = F.struct(F.col("room"), F.array().cast("array<struct<part:bigint,dealt:array<bigint>>>").alias("rows"))
    rows = listed.select(F.explode(F.aggregate("parts", start, add, lambda a: a["rows"])).alias("r"))
    sums = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda s: (
        F.aggregate(F.slice("r.dealt", F.lit(1), s), F.lit(0).cast("long"), lambda a, x: a + x)))
    return rows.select(F.col("r.part").alias("part"), sums.alias("cuts"))


def shuffled_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, from 0 without gaps).

    ``rows`` needs a ``doc_id`` and should otherwise be narrow. Every assignment
    with equal shard sizes is equally likely over seeds; one seed always gives the
    same result for the same rows. Null ids and repeated rows are dealt like others.
    """
    spark = rows.sparkSession
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTITIONS)))
    counts = dealt.groupBy("part").agg(F.count("*").alias("n"))
    matrix = tables.save_and_reload(communication_matrix(counts, shards, seed), tables.scratch_path(spark, "matrix"))
    n_rows = matrix.agg(F.sum(F.element_at("cuts", -1))).first()[0] or 0
    placed = numbered(dealt, "part", F.xxhash64("doc_id", F.lit(seed + 1)), "place", n_rows)
    sent = (placed.join(F.broadcast(matrix), "part")
            .withColumn("shard", F.size(F.filter("cuts", lambda c: c <= F.col("place"))))
            .drop("part", "place", "cuts"))
    return numbered(sent, "shard", F.xxhash64("doc_id", F.lit(seed + 2)), "slot", n_rows)


def slots_in_order(dealt: DataFrame, order: str) -> DataFrame:
    """Add ``slot``: each row's place in its ``shard`` by ``order``, whole numbers from 0; ties go by a hash.

    The numbers should be spread about evenly, so that ranges of them have similar sizes.
    """
    n_rows, highest = dealt.agg(F.count("*"), F.max(order)).first()
    step = (1 << 62) // ((highest or 0) + 1)
    return numbered(dealt, "shard", F.col(order) * step + F.pmod(F.xxhash64("doc_id"), F.lit(step)), "slot", n_rows)
