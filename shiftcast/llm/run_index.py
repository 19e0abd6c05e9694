"""Repeated passages by a run-length compressed text index.

Texts are cut into short segments that depend on their content alone, so equal
passages give equal segments wherever they stand. Equal segments are settled by
their hashes. Those that are only partly equal come together in one task, which
builds a Burrows-Wheeler transform of them, keeps samples at the ends of its runs,
and streams matching statistics from these samples over the text. Everything that
was longer than the limit and stood earlier in the corpus is marked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.llm import ranks, words
from shiftcast.session import ship_package
from shiftcast.sources import tables

#: A passage is repeated when a string of so many bytes stands earlier.
MIN_BYTES = 100
#: Segments are chosen by the least hash among the strings of so many bytes in a window.
ANCHOR_BYTES = 40
#: Windows in a segment at most.
SEGMENT_WINDOWS = 64
#: Segments that a task holds before it passes them on, and that a task should compare.
BLOCK_SEGMENTS = 1_000_000
#: Bytes that one index covers.
INDEX_BYTES = 2 << 20
#: Segments by which an index may go beyond that.
INDEX_STEP = 1000
#: Anchors with more different segments are cut finer, so that no task gets all of them.
CROWDED = 2000
FINE_WINDOWS = 4
CORE_BYTES = MIN_BYTES - FINE_WINDOWS + 1

_NO_ID = -(1 << 63)
#: A place is a start in its text; texts that share their id are numbered above it.
_START_BITS = 31
_START = (1 << _START_BITS) - 1
#: Above a segment's number of windows: set when a window may stand twice in the segment itself.
_PERIODIC = 1 << 7

_SEGMENTS = "bucket int, anchors binary, hashes binary, ids binary, places binary, sizes binary"
_SPANS = "id bigint, place bigint, windows int, anchor bigint, crowd bigint"
_TEXTS = "anchor bigint, id bigint, place bigint, windows int, bytes binary"
_FIELDS = ("anchors", "hashes", "ids", "places", "sizes")


def segments(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, hash, start, windows, periodic) of the segments of texts that lie side by side.

    A segment is a run of neighbouring windows of ``MIN_BYTES`` bytes with the same
    least anchor. Each window of each text is in just one segment. In a ``periodic``
    one the anchor stands more than once; no window repeats inside any other.
    """
    n = len(data) - MIN_BYTES + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
    run_hash = words.run_hasher(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    least = strings = run_hash(at, at + ANCHOR_BYTES)
    reach, wanted = 1, MIN_BYTES - ANCHOR_BYTES + 1
    while 2 * reach <= wanted:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < wanted:
        least = np.minimum(least[:reach - wanted], least[wanted - reach:])
    inside = np.zeros(n + 1, np.int8)  # windows that don't leave their text
    long = np.flatnonzero(np.diff(bounds) >= MIN_BYTES)
    np.add.at(inside, bounds[long], 1)
    np.add.at(inside, bounds[long + 1] - MIN_BYTES + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    new[bounds[long]] = True
    starts = np.flatnonzero(new)
    sizes = np.diff(starts, append=n)
    ok = inside[starts]
    starts, sizes = starts[ok], sizes[ok]
    if len(sizes) and sizes.max() > SEGMENT_WINDOWS:
        starts, sizes = split(starts, sizes, SEGMENT_WINDOWS)
    anchors, found = least[starts], np.zeros(len(starts), np.uint8)
    stops = starts + sizes + MIN_BYTES - ANCHOR_BYTES
    for k in range(SEGMENT_WINDOWS + MIN_BYTES - ANCHOR_BYTES):
        found += (starts + k < stops) & (strings[np.minimum(starts + k, stops - 1)] == anchors)
    return anchors, run_hash(starts, starts + sizes + MIN_BYTES - 1), starts, sizes, found > 1


def split(starts: np.ndarray, sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut ranges into parts of at most ``most``."""
    parts = -(-sizes // most)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(starts, parts) + nth * most, np.minimum(np.repeat(sizes, parts) - nth * most, most)


def _settle(anchors: np.ndarray, hashes: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, first): an order by anchor and hash, and where in it the earliest of equal segments stands."""
    order = np.lexsort((places, ids, hashes, anchors))
    first = np.ones(len(order), bool)
    a, h = anchors[order], hashes[order]
    first[1:] = (a[1:] != a[:-1]) | (h[1:] != h[:-1])
    return order, first


def _places(batch: pa.RecordBatch, row: int, bounds: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and places of segments that start at ``starts`` of a piece."""
    rows = np.searchsorted(bounds, starts, "right") - 1
    ids = batch.column("id").to_numpy(zero_copy_only=False)[row + rows]
    twins = batch.column("twin").to_numpy(zero_copy_only=False)[row + rows]
    return ids, starts - bounds[rows] + (twins << _START_BITS)


def _cut(buckets: int):
    """Segments of all texts, packed by bucket of the anchor; equal ones in a task's reach are settled here.

    Bucket -1 has the settled ones: all but the earliest.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0

        def out() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held)]
            order, first = _settle(*columns[:4])
            bucket = np.where(first, (columns[0][order] % np.uint64(buckets)).astype(np.int64), -1)
            by = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[by], np.arange(-1, buckets + 1))
            full = np.flatnonzero(np.diff(cuts))
            # Without their random parts, and in order of places, settled ones pack well.
            parts = [order[by[cuts[b]:cuts[b + 1]]] for b in full]
            return pa.record_batch(
                [pa.array((full - 1).astype(np.int32))]
                + [pa.array([b"" if b == 0 and k < 2 else c[p].tobytes() for b, p in zip(full, parts)], pa.binary())
                   for k, c in enumerate(columns)], ["bucket", *_FIELDS])

        for batch in batches:
            for row, bounds, data in words.pieces(batch.column("text")):
                anchors, hashes, starts, sizes, periodic = segments(bounds, data)
                ids, places = _places(batch, row, bounds, starts)
                held.append((anchors, hashes, ids, places, (sizes + periodic * _PERIODIC).astype(np.uint8)))
                n_held += len(anchors)
                if n_held >= BLOCK_SEGMENTS:
                    yield out()
                    held, n_held = [], 0
        if n_held:
            yield out()
    return run


_KINDS = dict(zip(_FIELDS, (np.uint64, np.uint64, np.int64, np.int64, np.uint8)))


def _span_batches(ids, places, windows, anchors, crowds) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(ids), 100_000):
        part = slice(k, k + 100_000)
        yield pa.record_batch([
            pa.array(ids[part]), pa.array(places[part]), pa.array(windows[part].astype(np.int32)),
            pa.array(anchors[part].view(np.int64)), pa.array(crowds[part].astype(np.int64))],
            ["id", "place", "windows", "anchor", "crowd"])


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, places, sizes = (np.frombuffer(batch.column(f)[row].as_buffer(), _KINDS[f]) for f in _FIELDS[2:])
            none = np.zeros(len(ids), np.int64)
            yield from _span_batches(ids, places, sizes % _PERIODIC, none, none)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated segments (crowd 0), and those that are one of ``crowd`` different ones at their anchor.

    The only one at its anchor is left out, unless a window may stand twice in it.
    """
    held = {f: [] for f in _FIELDS}
    for batch in batches:
        for f in _FIELDS:
            held[f] += [np.frombuffer(x.as_buffer(), _KINDS[f]) for x in batch.column(f)]
    if not held["ids"]:
        return
    anchors, hashes, ids, places, sizes = (np.concatenate(held.pop(f)) for f in _FIELDS)
    order, first = _settle(anchors, hashes, ids, places)
    group = np.ones(len(order), bool)
    group[1:] = anchors[order[1:]] != anchors[order[:-1]]
    begin = np.flatnonzero(group)
    different = np.add.reduceat(first.astype(np.int64), begin)
    crowd = np.where(first, np.repeat(different, np.diff(begin, append=len(order))), 0)
    keep = np.flatnonzero((crowd != 1) | (sizes[order] >= _PERIODIC))
    at = order[keep]
    yield from _span_batches(ids[at], places[at], sizes[at] % _PERIODIC, anchors[at], crowd[keep])


def fine_parts(run_hash, start: int, windows: int, anchor: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, sizes, cores) of parts of a segment with up to ``FINE_WINDOWS`` windows.

    They are cut by the distance from a window to its first anchor. At a core start
    the bytes that all windows with such distances share, ``CORE_BYTES`` long. So
    equal windows of different segments have equal cores.
    """
    at = np.arange(start, start + windows + MIN_BYTES - ANCHOR_BYTES)
    anchors = at[run_hash(at, at + ANCHOR_BYTES) == anchor]
    window = np.arange(start, start + windows)
    first = anchors[np.searchsorted(anchors, window)]
    part = (first - window) // FINE_WINDOWS
    begin = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (first[1:] != first[:-1])]))
    return window[begin], np.diff(begin, append=windows), first[begin] - part[begin] * FINE_WINDOWS


def _fetched(most: int):
    """The bytes of the segments in ``asked``.

    Those with more than ``most`` others at their anchor come in parts, keyed by the
    bytes that all windows of a part share. Of equal parts in a task's reach only the
    earliest has its bytes; the others are settled by that.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fine: list[tuple] = []

        def rows(anchors, ids, places, windows, texts) -> pa.RecordBatch:
            return pa.record_batch([pa.array(anchors, pa.int64()), pa.array(ids, pa.int64()), pa.array(places, pa.int64()),
                                    pa.array(windows, pa.int32()), pa.array(texts, pa.binary())],
                                   ["anchor", "id", "place", "windows", "bytes"])

        def parts() -> pa.RecordBatch:
            keys, hashes, ids, places, windows, texts = zip(*fine)
            keys, hashes, ids, places = (np.array(c, t) for c, t in (
                (keys, np.uint64), (hashes, np.uint64), (ids, np.int64), (places, np.int64)))
            order, first = _settle(keys, hashes, ids, places)
            spread = np.where(first, keys[order], words.mix(ids[order].view(np.uint64) + places[order].view(np.uint64)))
            return rows(spread.view(np.int64), ids[order], places[order], [windows[k] for k in order],
                        [texts[k] if f else None for k, f in zip(order, first)])

        for batch in batches:
            for r in range(batch.num_rows):
                data = np.frombuffer(batch.column("text")[r].as_buffer(), np.uint8)
                id_ = batch.column("id")[r].as_py()
                places, windows, anchors, crowd = (
                    batch.column("asked")[r].values.field(f).to_numpy() for f in ("place", "windows", "anchor", "crowd"))
                starts, crowded = places & _START, crowd > most
                if crowded.any():
                    run_hash = words.run_hasher(data)
                    for place, start, n, anchor in zip(places[crowded], starts[crowded], windows[crowded], anchors[crowded]):
                        at, sizes, cores = fine_parts(run_hash, int(start), int(n), anchor.view(np.uint64))
                        keys = run_hash(cores, cores + CORE_BYTES)
                        stops = at + sizes + MIN_BYTES - 1
                        fine += [(k, h, id_, place - start + a, m, data[a:b].tobytes())
                                 for k, h, a, m, b in zip(keys, run_hash(at, stops), at, sizes, stops)]
                plain = ~crowded
                stops = starts + windows + MIN_BYTES - 1
                yield rows(anchors[plain], np.full(plain.sum(), id_), places[plain], windows[plain],
                           [data[a:b].tobytes() for a, b in zip(starts[plain], stops[plain])])
                if len(fine) >= BLOCK_SEGMENTS // 5:
                    yield parts()
                    fine.clear()
        if fine:
            yield parts()
    return run


# --- the index -------------------------------------------------------------------------------

def suffix_order(symbols: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
    """Suffixes of texts in order. ``ends[i]`` is where the text of place i ends; a 0 stands there.

    Equal suffixes are ordered by place.
    """
    n, reach = len(symbols), 7
    key = np.zeros(n, np.int64)
    at = np.arange(n)
    for k in range(reach):
        key = (key << 9) | np.where(at + k < ends, symbols[np.minimum(at + k, n - 1)], 0)
    while True:
        order = np.argsort(key, kind="stable")
        new = np.zeros(n, np.int64)
        new[1:] = key[order[1:]] != key[order[:-1]]
        if reach >= longest or new.sum() == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) + 1
        key = (rank << 31) | np.where(at + reach < ends, rank[np.minimum(at + reach, n - 1)], 0)
        reach *= 2


def common_lengths(symbols: np.ndarray, ends: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at p and q share."""
    most = np.minimum(ends[p] - p, ends[q] - q)
    length, open_ = np.zeros(len(p), np.int64), np.arange(len(p))
    while len(open_):
        here = length[open_]
        more = here < most[open_]
        open_, here = open_[more], here[more]
        same = symbols[p[open_] + here] == symbols[q[open_] + here]
        open_ = open_[same]
        length[open_] += 1
    return length


def earlier_matches(texts: list[bytes], min_length: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """(marked, first place of every text): places whose next ``min_length`` bytes also start at an earlier place.

    Texts count in the order given. The transform is kept by runs: for each run
    the place at its head and the one at the end of the run before. Their common
    length is found by comparing; for all other places it is one less than at the
    place before, so it streams along the texts.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    stops = np.cumsum(sizes)
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
    symbols[stops - 1] = 0
    ends = np.repeat(stops - 1, sizes)
    order = suffix_order(symbols, ends, int(sizes.max()))
    transform = symbols[order - 1]  # the symbol before each suffix; 0 before the first of a text
    head = np.ones(len(order), bool)
    head[1:] = (transform[1:] != transform[:-1]) | (transform[1:] == 0)
    heads = np.flatnonzero(head)[1:]
    run_heads, run_ends = order[heads], order[heads - 1]
    reach = np.zeros(len(order), np.int64)
    reach[run_heads] = common_lengths(symbols, ends, run_heads, run_ends) + run_heads
    matched = np.maximum.accumulate(reach) - np.arange(len(order))
    group = matched[order] < min_length
    group[0] = True
    begin = np.flatnonzero(group)
    earliest = np.repeat(np.minimum.reduceat(order, begin), np.diff(begin, append=len(order)))
    marked = np.zeros(len(order), bool)
    marked[order] = order > earliest
    return marked, stops - sizes


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marked places as spans. Rows come sorted by anchor; an index covers whole anchors."""
    held: list[pa.Table] = []

    def out(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, places = table["id"].to_numpy(), table["place"].to_numpy()
        order = np.lexsort((places, ids))
        texts = table["bytes"].to_pylist()
        marked, firsts = earlier_matches([texts[k] for k in order])
        edge = np.flatnonzero(np.diff(np.concatenate([[0], marked, [0]])))
        starts, stops = edge[::2], edge[1::2]
        text = np.searchsorted(firsts, starts, "right") - 1
        none = np.zeros(len(starts), np.int64)
        yield from _span_batches(ids[order][text], places[order][text] + starts - firsts[text], stops - starts, none, none)

    for batch in (b.slice(k, INDEX_STEP) for b in batches for k in range(0, b.num_rows, INDEX_STEP)):
        settled = pa.Table.from_batches([batch]).filter(batch.column("bytes").is_null())
        none = np.zeros(len(settled), np.int64)
        yield from _span_batches(settled["id"].to_numpy(), settled["place"].to_numpy(), settled["windows"].to_numpy(), none, none)
        held.append(pa.Table.from_batches([batch]).filter(batch.column("bytes").is_valid()))
        if sum(t.nbytes for t in held) < INDEX_BYTES:
            continue
        table = pa.concat_tables(held)
        anchors = table["anchor"].to_numpy()
        cut = len(anchors) and int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
        if cut:
            yield from out(table.slice(0, cut))
        held = [table.slice(cut)]
    if held and (table := pa.concat_tables(held)).num_rows:
        yield from out(table)


# --- results ---------------------------------------------------------------------------------

def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for r in range(batch.num_rows):
            data = memoryview(batch.column("text")[r].as_buffer())
            spans = batch.column("spans")[r]
            starts = stops = np.zeros(0, np.int64)
            if spans.is_valid and len(spans):
                starts = spans.values.field("place").to_numpy() & _START
                order = np.argsort(starts)
                starts = starts[order]
                stops = np.maximum.accumulate((starts + spans.values.field("windows").to_numpy()[order] + MIN_BYTES - 1))
                apart = np.flatnonzero(starts[1:] > stops[:-1])
                starts, stops = starts[np.concatenate([[0], apart + 1])], stops[np.concatenate([apart, [len(stops) - 1]])]
            digest, at = hashlib.sha256(), 0
            for a, b in zip(starts.tolist(), stops.tolist()):
                digest.update(data[at:a])
                at = b
            digest.update(data[at:])
            rows.append((len(data), int((stops - starts).sum()), len(starts), digest.hexdigest(),
                         [{"start": a, "stop": b} for a, b in zip(starts.tolist(), stops.tolist())]))
        if rows:
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), _KINDS_OUT))],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])


_KINDS_OUT = [pa.int64(), pa.int64(), pa.int64(), pa.string(),
              pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))]
_RESULT = ("doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, "
           "removed array<struct<start:bigint,stop:bigint>>")


def repeated_passages(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """What to cut from every row of ``docs`` (doc_id, text) so that no long passage stands twice.

    A byte is removed when it lies in a string of ``MIN_BYTES`` bytes that also
    starts earlier: in a document with a smaller id, or further up in the same
    one. Matches never cross documents. ``removed`` lists the maximal removed
    ranges, in bytes of the UTF-8 text; ``kept_sha256`` is the hash of what is left.

    ``crowded`` is from how many different segments at one anchor on they are cut finer.

    Null texts are empty. A null doc_id counts as smaller than any other. Rows that
    share an id but not their text follow each other in an order fixed by a hash of
    the text; exact repeats of a row count as one document and get the same result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"),
                        F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text"))
    shared_ids = not texts.groupBy("id").count().where("count > 1").isEmpty()
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // 32 // BLOCK_SEGMENTS)

    def written(df: DataFrame, name: str) -> DataFrame:
        return tables.save_and_reload(df, tables.scratch_path(spark, name))

    if shared_ids:
        texts = texts.withColumn("hash", F.xxhash64("text"))
        different = texts.select("id", "hash").distinct()
        twins = written(ranks.numbered(different, "id", F.col("hash"), "twin", different.count()), "twins")
        texts = texts.join(twins, ["id", "hash"]).select("id", "text", F.col("twin").cast("long").alias("twin"))
    else:
        texts = texts.withColumn("twin", F.lit(0).cast("long"))
    key = ["id", "twin"]
    once = texts.dropDuplicates(key) if shared_ids else texts
    cut = written(once.mapInArrow(_cut(buckets), _SEGMENTS), "segments")
    settled = cut.where("bucket < 0").mapInArrow(_settled, _SPANS)
    compared = written(cut.where("bucket >= 0").repartition(buckets, "bucket").mapInArrow(_compared, _SPANS), "compared")

    twin_of = F.shiftright("place", _START_BITS).alias("twin")
    asked = (compared.where("crowd > 0").select("id", twin_of, F.struct("place", "windows", "anchor", "crowd").alias("s"))
             .groupBy(*key).agg(F.collect_list("s").alias("asked")))
    indexed = (once.join(asked, key).mapInArrow(_fetched(crowded), _TEXTS).repartition(buckets, "anchor").sortWithinPartitions("anchor")
               .mapInArrow(_indexed, _SPANS))
    spans = (settled.union(compared.where("crowd = 0")).union(indexed)
             .select("id", twin_of, F.struct("place", "windows").alias("s"))
             .groupBy(*key).agg(F.collect_list("s").alias("spans")))
    return (texts.join(spans, key, "left")
            .select(F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), "text", "spans")
            .mapInArrow(_removed, _RESULT))
