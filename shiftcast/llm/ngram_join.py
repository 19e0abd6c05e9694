"""Near-duplicate documents by an exact Jaccard join on word n-grams.

The n-grams have one global order: by hash, with frequent ones last. Two sets
that are similar enough share an n-gram among the first of both, early enough to
leave the others that they must share, so only those are compared. The order is then cut into fragments; overlaps are
counted in each fragment separately and summed per pair (vertical partitioning).

Documents with equal sets count as one throughout. Groups of near copies are
joined through one member each before the rest is compared, so a group never
turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftcast.llm import words
from shiftcast.llm.components import connected_components
from shiftcast.session import ship_package
from shiftcast.sources import tables

SHINGLE_WORDS = 5
#: Linked: PERCENT * size of the union <= 100 * size of the intersection.
PERCENT = 75
FRAGMENTS = 4
#: So many of the most frequent n-grams are put last. It affects speed only: any order gives the same links.
RANKED_NGRAMS = 100_000
#: n-grams that a task holds at once before it passes them on, and that one bucket of the join should get.
BLOCK_NGRAMS = 2_000_000

_SETS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("n_shingles", T.LongType()),
    T.StructField("set_id", T.LongType()), T.StructField("often", T.ArrayType(T.LongType())),
    T.StructField("often_n", T.ArrayType(T.LongType()))])
_LISTS = T.StructType([
    T.StructField("bucket", T.IntegerType()), T.StructField("ngrams", T.BinaryType()),
    T.StructField("sets", T.BinaryType()), T.StructField("sizes", T.BinaryType()), T.StructField("places", T.BinaryType())])
_POSTINGS = "ngram bigint, set_id bigint, n int, place int"
_FRAGMENTS = T.StructType([
    T.StructField("set_id", T.LongType()), T.StructField("fragment", T.IntegerType()),
    T.StructField("ngrams", T.ArrayType(T.LongType()))])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, list[np.ndarray]]]:
    """(batch, first row, n-gram sets of the rows from there on)."""
    for batch in batches:
        for row, bounds, data in words.pieces(batch.column("text")):
            hashes, word_bounds, _, _ = words.word_hashes(bounds, data, words.WHITE_SPACE)
            yield batch, row, words.shingles(hashes, word_bounds, SHINGLE_WORDS)


def _set_id(ngrams: np.ndarray) -> int:
    """One number for a whole set, the same for equal sets."""
    total = words.mix(ngrams).sum(dtype=np.uint64) + np.uint64(len(ngrams))
    return int(words.mix(np.array([total], np.uint64)).view(np.int64)[0])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and id of each document's set; n-grams of several documents go with the last one."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()),
                        ("often", pa.list_(pa.int64())), ("often_n", pa.list_(pa.int64()))])
    held, n_held, rows = [], 0, []

    def out() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        again = counts > 1
        often = [None] * (len(rows) - 1) + [values[again].view(np.int64)]
        often_n = [None] * (len(rows) - 1) + [counts[again]]
        return pa.record_batch([*map(pa.array, zip(*rows)), pa.array(often, schema.types[3]),
                                pa.array(often_n, schema.types[4])], schema)

    for batch, row, sets in _shingled(batches):
        ids = batch.column("doc_id").slice(row, len(sets)).to_pylist()
        rows += [(i, len(s), _set_id(s)) for i, s in zip(ids, sets)]
        held += sets
        n_held += sum(map(len, sets))
        if n_held >= BLOCK_NGRAMS:
            yield out()
            held, n_held, rows = [], 0, []
    if rows:
        yield out()


def _rank(ngrams: np.ndarray, ranked: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """0 for most n-grams; frequent ones have higher ranks, the most frequent the highest."""
    if not len(ranked):
        return np.zeros(len(ngrams), np.int64)
    at = np.minimum(np.searchsorted(ranked, ngrams), len(ranked) - 1)
    return np.where(ranked[at] == ngrams, ranks[at], 0)


def _prefix_lists(ranked: np.ndarray, ranks: np.ndarray, buckets: int):
    """Each set's first n-grams, packed by bucket of the n-gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int32()), ("ngrams", pa.binary()), ("sets", pa.binary()),
                            ("sizes", pa.binary()), ("places", pa.binary())])
        held, n_held, seen = [], 0, set()

        def out() -> pa.RecordBatch:
            grams = np.concatenate([g for g, _, _ in held])
            lengths = [len(g) for g, _, _ in held]
            ids = np.repeat(np.array([i for _, i, _ in held], np.int64), lengths)
            sizes = np.repeat(np.array([n for _, _, n in held], np.int32), lengths)
            places = np.concatenate([np.arange(k, dtype=np.int32) for k in lengths])
            bucket = (grams % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(cuts))
            parts = [order[cuts[b]:cuts[b + 1]] for b in full]
            return pa.record_batch([pa.array(full.astype(np.int32))]
                                   + [pa.array([a[p].tobytes() for p in parts], pa.binary())
                                      for a in (grams, ids, sizes, places)], schema)

        for _, _, sets in _shingled(batches):
            for grams in sets:
                n = len(grams)
                set_id = _set_id(grams) if n else None
                if not n or set_id in seen:
                    continue
                seen.add(set_id)
                first = grams[np.argsort(_rank(grams, ranked, ranks), kind="stable")[:prefix_length(n)]]
                held.append((first, set_id, n))
                n_held += len(first)
            if n_held >= BLOCK_NGRAMS:
                yield out()
                held, n_held, seen = [], 0, set()
        if held:
            yield out()
    return run


def prefix_length(n: int) -> int:
    """How many n-grams of a set of n must hold one that a linked set also has among its first."""
    return n - -(-PERCENT * n // 100) + 1


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lists of a task's buckets, without n-grams that only one set has."""
    types = {"ngrams": np.int64, "sets": np.int64, "sizes": np.int32, "places": np.int32}
    columns = {name: [] for name in types}
    for batch in batches:
        for name, held in columns.items():
            held += [np.frombuffer(x.as_buffer(), types[name]) for x in batch.column(name)]
    if not columns["ngrams"]:
        return
    grams, ids, sizes, places = map(np.concatenate, columns.values())
    order = np.lexsort((ids, grams))
    same_gram = grams[order[1:]] == grams[order[:-1]]
    # Several tasks may have met the same set.
    first = np.r_[True, ~same_gram | (ids[order[1:]] != ids[order[:-1]])]
    order = order[first]
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = grams[order[1:]] == grams[order[:-1]]
    keep = order[same[:-1] | same[1:]]
    for at in range(0, len(keep), 100_000):
        k = keep[at:at + 100_000]
        yield pa.record_batch([pa.array(x[k]) for x in (grams, ids, sizes, places)], ["ngram", "set_id", "n", "place"])


def _fragmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set, cut by ranges of the global order."""
    cuts = np.array([(k << 64) // FRAGMENTS for k in range(1, FRAGMENTS)], np.uint64)
    for batch, row, sets in _shingled(batches):
        ids = batch.column("set_id").slice(row, len(sets)).to_pylist()
        # A doc_id that stands on several rows may bring other texts along.
        parts = [(i, f, part.view(np.int64)) for i, s in zip(ids, sets) if len(s) and _set_id(s) == i
                 for f, part in enumerate(np.split(s, np.searchsorted(s, cuts))) if len(part)]
        if parts:
            i, f, p = zip(*parts)
            yield pa.record_batch([pa.array(i, pa.int64()), pa.array(f, pa.int32()), pa.array(p, pa.list_(pa.int64()))],
                                  ["set_id", "fragment", "ngrams"])


def _prefix(n: str) -> Column:
    """``prefix_length`` of a column of sizes."""
    return F.col(n) - F.ceil(PERCENT * F.col(n) / 100) + 1


def _needed() -> Column:
    """So many n-grams must two sets of sizes n_a and n_b share."""
    return F.ceil(PERCENT * (F.col("n_a") + F.col("n_b")) / (100 + PERCENT))


def _possible() -> Column:
    """From the first n-gram that they share, at places at_a and at_b, both sets have enough n-grams left."""
    return (F.col("n_a") - F.col("at_a") >= _needed()) & (F.col("n_b") - F.col("at_b") >= _needed())


def _promising(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Those of ``pairs`` that share enough of their first n-grams."""
    of_a = postings.select(F.col("set_id").alias("a"), "ngram")
    of_b = postings.select(F.col("set_id").alias("b"), "ngram")
    beyond = F.greatest(*[F.col(n) - _prefix(n) for n in ("n_a", "n_b")])
    return (pairs.join(of_a, "a").join(of_b, ["b", "ngram"]).groupBy("a", "n_a", "b", "n_b").count()
            .where(F.col("count") + beyond >= _needed()).select("a", "n_a", "b", "n_b"))


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, n_a, b, n_b: set ids and sizes) that are similar enough, as a written table."""
    spark = docs.sparkSession
    members = pairs.select(F.col("a").alias("set_id")).union(pairs.select(F.col("b").alias("set_id"))).distinct()
    one = (sets.join(members, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))
    cut = (docs.join(one, "doc_id").select("set_id", "text").mapInArrow(_fragmented, _FRAGMENTS)
           .dropDuplicates(["set_id", "fragment"]))
    fragments = tables.scratch_path(spark, "fragments")
    cut = tables.save_and_reload(cut, fragments)
    left = cut.select(F.col("set_id").alias("a"), "fragment", F.col("ngrams").alias("of_a"))
    right = cut.select(F.col("set_id").alias("b"), "fragment", F.col("ngrams").alias("of_b"))
    partial = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("of_a", "of_b")).alias("overlap")))
    both = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("overlap").alias("overlap"))
    linked = both.where(100 * F.col("overlap") >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("overlap"))).select("a", "b")
    linked = tables.save_and_reload(linked, tables.scratch_path(spark, "links"))
    tables.delete_path(spark, fragments)
    return linked


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    A-Z is lower-cased and words are runs without ASCII white space. Two
    documents link when their sets of five-word shingles have a Jaccard
    similarity of at least 0.75; ``component_id`` is the smallest doc_id that
    links reach. A text of fewer words is one shingle. Empty and null texts have
    none and link with nothing. Rows may repeat: each gets its own result. A row
    with a null doc_id gets the component of equal texts, if any.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def written(df: DataFrame, name: str) -> DataFrame:
        return tables.save_and_reload(df, tables.scratch_path(spark, name))

    described = written(docs.mapInArrow(_sets, _SETS), "sets")
    often = (described.where(F.size("often") > 0).select(F.explode(F.arrays_zip("often", "often_n")).alias("x"))
             .groupBy(F.col("x.often").alias("ngram")).agg(F.sum("x.often_n").alias("n"))
             .orderBy(F.desc("n"), "ngram").limit(RANKED_NGRAMS).select("ngram").toPandas()["ngram"])
    ranked = often.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(ranked)
    ranked, ranks = ranked[order], (len(ranked) - np.arange(len(ranked)))[order]
    sets = described.select("doc_id", "n_shingles", "set_id").where(F.col("n_shingles") > 0)
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(64, total // (4 * BLOCK_NGRAMS // 8))

    lists = docs.select("text").mapInArrow(_prefix_lists(ranked, ranks, buckets), _LISTS)
    postings = written(lists.repartition(buckets, "bucket").mapInArrow(_shared, _POSTINGS), "postings")

    # First every set is compared with one partner. Among near copies, the text that they were
    # made from shares the largest part of its first n-grams, so that one heads their lists.
    share = postings.groupBy("set_id", "n").agg(F.count("*").alias("k")).select("set_id", (F.col("k") / _prefix("n")).alias("share"))
    heads = (postings.join(share, "set_id")
             .groupBy("ngram").agg(F.max(F.struct("share", "set_id", "n", "place")).alias("head")))
    first = (postings.join(heads, "ngram")
             .select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("place").alias("at_a"),
                     F.col("head.set_id").alias("b"), F.col("head.n").alias("n_b"), F.col("head.place").alias("at_b"))
             .where((F.col("a") != F.col("b")) & _possible())
             .groupBy("a", "n_a", "b", "n_b").count()
             .groupBy("a", "n_a").agg(F.max(F.struct("count", "b", "n_b")).alias("x"))
             .select("a", "n_a", "x.b", "x.n_b"))
    linked = _links(docs, sets, written(_promising(first, postings), "pairs"))
    groups = written(connected_components(linked), "groups")

    # Then all sets that are still apart.
    apart = (postings.join(groups, postings.set_id == groups.node, "left")
             .select("ngram", "set_id", "n", "place", F.coalesce("component", "set_id").alias("g")))
    mixed = apart.groupBy("ngram").agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low < high")
    apart = apart.join(mixed.select("ngram"), "ngram", "left_semi")
    a, b = (apart.select("ngram", *[F.col(c).alias(f"{name}_{x}") for c, name in (("n", "n"), ("place", "at"), ("g", "g"))],
                         F.col("set_id").alias(x)) for x in "ab")
    rest = (a.join(b, "ngram").where((F.col("a") < F.col("b")) & (F.col("g_a") != F.col("g_b")) & _possible())
            .select("a", "n_a", "b", "n_b").distinct())
    more = _links(docs, sets, written(_promising(rest, postings), "pairs"))
    joined = written(connected_components(linked.union(more)), "groups")

    of_set = (sets.groupBy("set_id").agg(F.min("doc_id").alias("least"))
              .join(joined, F.col("set_id") == F.col("node"), "left")
              .select("set_id", "least", F.coalesce("component", "set_id").alias("g")))
    least = of_set.groupBy("g").agg(F.min("least").alias("component_id"))
    found = of_set.join(least, "g").select("set_id", "component_id")
    return (described.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
