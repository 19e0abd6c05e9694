"""The trie of shared conversation beginnings: how much of a chat corpus is said more than once.

Each turn becomes a 64-bit id and each conversation a row of ids. Equal rows are
merged first, so a conversation that half the corpus repeats is one row. The rows
are cut into shards by ranges of their order. A shard fills padded matrices with its
rows, a band of columns at a time, sorts them with ``numpy.lexsort`` and marks where
a column, or one before it, changes: there a node starts. ``reduceat`` over these
starts adds up every node of a depth at once. Nodes that reach over the edge of a
shard carry a key, by which their parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.session import ship_package
from shiftcast.sources import tables

#: Turns that one shard should hold on average.
SHARD_TURNS = 1_000_000
#: Columns of one padded matrix. Only longer rows take part in the next one.
BAND = 16
#: Ids of equal conversations are joined to text in ranges of 2**CHUNK_BITS ids.
CHUNK_BITS = 12

_ROWS = "turns array<bigint>, sizes array<int>, least bigint, members bigint, ends string"
_NODES = ("key binary, parent_key binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")


def gathered(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row per turn (conv_id, turn, role, text).

    ``turns`` lists the role and text of each turn by ``turn``, a null one first; turns
    with the same number go by role and text. Null roles and texts become empty. Rows
    without a conv_id belong to no conversation and are left out.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(said))
    return (turns.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns")))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct row of turns; they come sorted, in ranges of conv_id."""
    schema = pa.schema([("turns", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("least", pa.int64()),
                        ("members", pa.int64()), ("ends", pa.string())])
    open_key, row, digest = None, None, None

    def closed() -> list:
        return [*row, digest.hexdigest()]

    for batch in batches:
        done = []
        turns, sizes = batch.column("turns"), batch.column("sizes")
        keys = zip(batch.column("key_a").to_pylist(), batch.column("key_b").to_pylist())
        parts = zip(keys, batch.column("least").to_pylist(), batch.column("members").to_pylist(),
                    batch.column("ids").to_pylist())
        for k, (key, least, members, ids) in enumerate(parts):
            if key == open_key:
                row[3] += members
                digest.update(b"," + ids.encode())
                continue
            if row:
                done.append(closed())
            open_key, row, digest = key, [turns[k].as_py(), sizes[k].as_py(), least, members], hashlib.sha256(ids.encode())
        if done:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema)
    if row:
        yield pa.record_batch([pa.array([v], t) for v, t in zip(closed(), schema.types)], schema)


def _sorted_rows(flat: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of distinct rows, and how many turns each shares with the one before it (-1 for the first)."""
    order = np.arange(len(length))
    shared = np.full(len(length), -1, np.int64)
    # Rows that are equal so far have one rank: the place of their first.
    rank = np.zeros(len(length), np.int64)
    for first in range(0, max(int(length.max()), 1), BAND):
        places = np.flatnonzero(length[order] >= first)
        rows = order[places]
        filled = np.arange(BAND) < (length[rows] - first)[:, None]
        matrix = np.full((len(rows), BAND), -1, np.int64)
        matrix[filled] = flat[(begin[rows, None] + first + np.arange(BAND))[filled]]
        by = np.lexsort([*matrix.T[::-1], rank[rows]])
        rows, matrix = rows[by], matrix[by]
        order[places] = rows
        changed = np.ones((len(rows), BAND + 1), bool)
        changed[1:, 0] = rank[rows[1:]] != rank[rows[:-1]]
        changed[1:, 1:] = matrix[1:] != matrix[:-1]
        changed = np.logical_or.accumulate(changed, axis=1)
        tied = ~changed[:, 0]
        shared[places[tied]] = first + (~changed[tied, 1:]).sum(axis=1)
        rank[rows] = places[np.maximum.accumulate(np.where(changed[:, -1], np.arange(len(rows)), 0))]
    return order, shared


def _keys(turns: np.ndarray, depth: int) -> list[bytes]:
    """A key for each node on the way from the root to ``depth``; none if it is negative."""
    state, keys = hashlib.blake2b(digest_size=16), []
    for at in range(depth + 1):
        keys.append(state.digest())
        state.update(turns[at:at + 1].tobytes())
    return keys


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard in this task; its rows come together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and a < b and held[-1].column("shard")[0].as_py() != shards[a]:
                yield from _shard_nodes(pa.Table.from_batches(held).combine_chunks())
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield from _shard_nodes(pa.Table.from_batches(held).combine_chunks())


def _shard_nodes(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard, a batch for each depth.

    Rows without members are the neighbours in the shards before and after. A node
    that one of them shares is given with its key and only this shard's part of it.
    """
    turns = rows["turns"].combine_chunks()
    length = pc.list_value_length(turns).to_numpy().astype(np.int64)
    begin = np.cumsum(length) - length
    flat = turns.flatten().to_numpy()
    said = np.zeros(len(flat) + 1, np.int64)
    np.cumsum(rows["sizes"].combine_chunks().flatten().to_numpy(), out=said[1:])

    order, shared = _sorted_rows(flat, begin, length)
    members = rows["members"].to_numpy()[order]
    real = np.flatnonzero(members)
    low, high = int(real[0]), int(real[-1]) + 1
    before, after = int(shared[low]), int(shared[high]) if high < len(order) else -1
    # A conversation is a leaf unless the next one goes on where it ends.
    leaf = (np.append(shared[1:], -1) < length[order]).astype(np.int64)[low:high]
    order, shared, members = order[low:high], shared[low:high], members[low:high]
    begin, length = begin[order], length[order]
    least, ends = rows["least"].to_numpy()[order], rows["ends"].combine_chunks().take(pa.array(order))
    total = said[begin + length]
    first_keys = _keys(flat[begin[0]:begin[0] + length[0]], before)
    last_keys = _keys(flat[begin[-1]:begin[-1] + length[-1]], after)

    active = np.arange(len(order))
    parent, parent_part = np.zeros(len(order), np.int64), np.zeros(len(order), np.int8)
    parent_keys = pa.nulls(3, pa.binary())
    for depth in range(int(length.max()) + 1):
        active = active[length[active] >= depth]
        new = shared[active] < depth
        new[0] = True
        starts = np.flatnonzero(new)
        top = active[starts]
        part = np.zeros(len(top), np.int8)
        if depth <= before:
            part[0] = 1
        if depth <= after:
            part[-1] = 2
        keys = pa.array([None, first_keys[depth] if depth <= before else None, last_keys[depth] if depth <= after else None],
                        pa.binary())
        conv_id = np.minimum.reduceat(least[active], starts)
        # Texts from here on: once for each member, less once for each node that starts in this row.
        from_here = total[active] - said[begin[active] + max(depth - 1, 0)]
        once = total[active] - said[begin[active] + np.maximum(shared[active], max(depth - 1, 0))]
        sums = [np.add.reduceat(x, starts) for x in (
            members[active], ((length[active] > depth) & (shared[active] <= depth)).astype(np.int64), leaf[active],
            members[active] * from_here - once)]
        yield pa.record_batch(
            [keys.take(pa.array(part)), parent_keys.take(pa.array(parent_part[top])),
             pa.array(np.full(len(top), depth, np.int64)), pa.array(conv_id),
             pa.array(parent[top], mask=(parent_part[top] > 0) | (depth == 0)), *map(pa.array, sums),
             pc.if_else(pa.array(length[top] == depth), ends.take(pa.array(top)), pa.scalar(None, pa.string()))],
            ["key", "parent_key", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
             "saved_tokens", "ends_sha256"])
        sizes = np.diff(np.append(starts, len(active)))
        parent[active], parent_part[active], parent_keys = np.repeat(conv_id, sizes), np.repeat(part, sizes), keys


def conversation_prefixes(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in (conv_id, turns).

    ``turns`` is an array of (role, text), as ``gathered`` makes it. A node is a sequence
    of turns that conversations start with, from the root, which has none. It is named
    by its depth and the smallest conv_id among its members. Columns: ``conv_id``,
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children, itself included, that follow),
    ``saved_tokens`` (code points that would be saved if this node and those below it
    stored each text once) and ``ends_sha256`` (SHA-256 of the ids, ascending and joined
    by commas, of the members that end here).

    A conversation with null or no turns belongs to the root alone. Null roles and texts
    count as empty. Rows without a conv_id are left out; rows that share one count as
    conversations of their own. Without conversations there is no node.

    Turns are compared by 63-bit hashes, whole conversations by 128 bits. The turn ids of a
    single conversation must fit into a task's memory, its texts need not.
    """
    spark = conversations.sparkSession
    ship_package(spark)

    def written(df: DataFrame, name: str) -> DataFrame:
        return tables.save_and_reload(df, tables.scratch_path(spark, name))

    empty = F.lit("")
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, lambda t: F.shiftrightunsigned(
            F.xxhash64(F.coalesce(t.role, empty), F.coalesce(t.text, empty)), 1)).alias("turns"),
        F.transform(turns, lambda t: F.length(F.coalesce(t.text, empty))).alias("sizes"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ranges = (rows.groupBy(F.xxhash64("turns").alias("key_a"), F.xxhash64(F.lit(1), "turns").alias("key_b"),
                           F.shiftright("conv_id", CHUNK_BITS).alias("range"))
              .agg(F.first("turns").alias("turns"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("least"),
                   F.count("*").alias("members"), ids.alias("ids")))
    distinct = written(ranges.repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "range")
                       .mapInArrow(_merged, _ROWS), "conversation-rows")

    n_turns = distinct.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    n_shards = n_turns // SHARD_TURNS + 1
    shards = written(distinct.repartitionByRange(n_shards, "turns").withColumn("shard", F.spark_partition_id()),
                     "conversation-shards")
    # One row for each shard is all that this window holds.
    along = Window.orderBy("shard")
    edges = (shards.groupBy("shard").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
             .select("shard", F.array(F.lag("high").over(along), F.lead("low").over(along)).alias("beside"))
             .select("shard", F.explode("beside").alias("turns"))
             .where(F.col("turns").isNotNull())
             .select("turns", F.transform("turns", lambda t: F.lit(0)).alias("sizes"), F.lit(0).cast("long").alias("least"),
                     F.lit(0).cast("long").alias("members"), F.lit(None).cast("string").alias("ends"), "shard"))
    nodes = written(shards.unionByName(edges).repartition(n_shards, "shard").sortWithinPartitions("shard")
                    .mapInArrow(_nodes, _NODES), "conversation-nodes")

    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    joined = written(nodes.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.max("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in sums],
        F.max("ends_sha256").alias("ends_sha256")), "conversation-joined-nodes")
    whole = nodes.where(F.col("key").isNull()).unionByName(joined)
    below = (whole.where(F.col("parent_key").isNotNull()).drop("parent_conv_id")
             .join(joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key"))
    return whole.where(F.col("parent_key").isNull()).unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", *sums,
        F.coalesce("ends_sha256", F.sha2(empty, 256)).alias("ends_sha256"))
