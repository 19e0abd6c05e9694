"""Which tokens of two tokenizers stand for the same text, and how firmly the corpus says so.

Both tokenizers cut at the space before a word, so each distinct word is aligned once:
byte offsets where tokens of both end cut it into groups, and all tokens of a group are
linked. How many documents link a pair of ids is counted in dense vectors: a minimal
perfect hash gives each distinct pair its place, tasks fill a vector each, and the
vectors are summed in two steps. A second pass over the aligned documents looks the
counts up; each key is compared, so a pair that the hash doesn't know is noticed.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.llm import words as hashing
from shiftcast.llm.word_bpe import byte_letters, load_tokenizer, packed, spans, split_words, unpacked
from shiftcast.session import ship_package
from shiftcast.sources import tables

#: Parts of the table of pairs, dealt by the first tokenizer's id. Each has its hash and vectors.
PARTS = 128
#: Tasks that share the counting, and later the look-ups, of one part.
SHARES = 8
#: Distinct words, and words in all, after which a task passes on what it has.
BLOCK_WORDS = 200_000
BLOCK_PLACES = 3_000_000
#: Words that are encoded at once, and words of documents whose links are counted at once.
ENCODED = 20_000
COUNTED = 400_000

_DOC = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                  ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("n_words", pa.int64())])
_DOCS = "array<struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string,n_words:bigint>>"
_ROWS = f"block bigint, part int, data binary, docs {_DOCS}"
_RESULT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
           "groups_sha256 string")


class _Pair:
    """The two tokenizers: ids and lengths in bytes of the tokens of words that start with a space."""

    def __init__(self, byte_level: str, piece_model: bytes):
        import sentencepiece

        self.a = load_tokenizer(byte_level, True)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.size_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        letters = byte_letters()
        for piece, i in vocabulary.items():
            self.size_a[i] = sum(1 if c in letters else len(c.encode()) for c in piece)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(self.b.id_to_piece(i) for i in range(self.b.get_piece_size()))]
        self.size_b = np.array([len(x) for x in self.bytes_b])
        self.space = self.b.piece_to_id("▁")
        ids = range(max(len(self.size_a), len(self.size_b)))
        self.marked = np.array([[f"{i},", f"{i}|", f"{i};"] for i in ids], object)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both, and how many each word has; a word that the second can't spell has none."""
        a = [e.ids for e in self.a.encode_batch(words, add_special_tokens=False)]
        # The second puts a space before each text by itself.
        b = self.b.encode([w[1:] for w in words], num_threads=1)
        if " " in words:
            b = [ids if len(w) > 1 else [self.space] for w, ids in zip(words, b)]
        if b"".join([self.bytes_b[i] for i in chain.from_iterable(b)]) != "".join(words).encode():
            for k, (word, ids) in enumerate(zip(words, b)):
                if b"".join([self.bytes_b[i] for i in ids]) != word.encode():
                    a[k], b[k] = [], []
        return (*[np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b)],
                *[np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b)])


@lru_cache(maxsize=2)
def _loaded(byte_level: str, piece_model: bytes) -> _Pair:
    return _Pair(byte_level, piece_model)


class _Words:
    """Words with their groups, written as ``1,2|7;3|8;``, their figures and their links."""

    def __init__(self, pair: _Pair, words: list[str]):
        self.groups: list[str] = []
        figures, pairs, times, n_pairs = [], [], [], []
        for at in range(0, len(words), ENCODED):
            a, b, n_a, n_b = pair.encode(words[at:at + ENCODED])
            # Words are as long in one as in the other, so all can be aligned as one text.
            end_a, end_b = np.cumsum(pair.size_a[a]), np.cumsum(pair.size_b[b])
            cuts = np.intersect1d(end_a, end_b, assume_unique=True)
            group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
            in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
            word_of = np.repeat(np.arange(len(n_a)), n_a)[np.cumsum(in_a) - 1]
            n_groups = np.bincount(word_of, minlength=len(n_a))
            links = np.bincount(word_of, weights=in_a * in_b, minlength=len(n_a)).astype(np.int64)
            figures.append(np.stack([n_a, n_b, n_groups, links]))
            # All ids in the order of the written groups, each with the mark that follows it.
            written = np.empty(len(a) + len(b), object)
            last_a, last_b = np.append(group_a[1:] != group_a[:-1], True), np.append(group_b[1:] != group_b[:-1], True)
            written[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = pair.marked[a, last_a[:len(a)].astype(int)]
            written[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = pair.marked[b, 2 * last_b[:len(b)]]
            written, ends = written.tolist(), np.cumsum(n_a + n_b).tolist()
            self.groups += ["".join(written[i:j]) for i, j in zip([0, *ends], ends)]
            # An id that stands several times in a group is paired once, with the number of its links.
            left, times_a = np.unique(group_a << 32 | a, return_counts=True)
            right, times_b = np.unique(group_b << 32 | b, return_counts=True)
            n_right = np.bincount(right >> 32, minlength=len(cuts))
            n = n_right[left >> 32]
            other = spans((np.cumsum(n_right) - n_right)[left >> 32], n)
            pairs.append(np.repeat(left & 0xFFFFFFFF, n) << 32 | right[other] & 0xFFFFFFFF)
            times.append(np.repeat(times_a, n) * times_b[other])
            n_pairs.append(np.bincount(word_of[np.repeat(left >> 32, n)], minlength=len(n_a)))
        self.figures = np.concatenate(figures, axis=1)
        self.pairs, self.times, self.n_pairs = map(np.concatenate, (pairs, times, n_pairs))


def _aligned(byte_level: str, piece_model: bytes):
    """Documents as places in a word list with its links (part -1), and the pairs with their counts by part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pair = _loaded(byte_level, piece_model)
        schema = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("data", pa.binary()), ("docs", pa.list_(_DOC))])
        block = TaskContext.get().partitionId() << 32
        docs, places, n_places = [], [], 0
        known: defaultdict[str, int] = defaultdict()
        known.default_factory = known.__len__

        def out() -> Iterator[pa.RecordBatch]:
            words = _Words(pair, list(known))
            unspelled = words.figures[0] == 0
            rows = []
            for k, (doc_id, places_of) in enumerate(zip(docs, places)):
                if unspelled[places_of].any():
                    places[k] = places_of = places_of[:0]
                sha = hashlib.sha256("".join([words.groups[p] for p in places_of.tolist()])[:-1].encode()).hexdigest()
                rows.append((doc_id, *words.figures[:, places_of].sum(axis=1).tolist(), sha if len(places_of) else "",
                             len(places_of)))
            # Pairs are numbered by part, in the order in which the answers will come.
            distinct, of_word = np.unique(words.pairs, return_inverse=True)
            part = (distinct >> 32) % PARTS
            dealt = np.argsort(part, kind="stable")
            number = np.empty(len(dealt), np.int64)
            number[dealt] = np.arange(len(dealt))
            of_word = number[of_word]
            first = np.cumsum(words.n_pairs) - words.n_pairs
            counts = np.zeros(len(distinct), np.int64)
            every = np.concatenate(places)
            doc_of = np.repeat(np.arange(len(places)), [len(p) for p in places])
            cuts, at = np.searchsorted(doc_of, np.arange(len(places) + 1)), 0
            while at < len(places):
                stop = max(at + 1, int(np.searchsorted(cuts, cuts[at] + COUNTED, "right")) - 1)
                here = slice(cuts[at], cuts[stop])
                once = np.unique(doc_of[here] << 32 | every[here])
                n = words.n_pairs[once & 0xFFFFFFFF]
                linked = np.unique(np.repeat(once >> 32, n) << 32 | of_word[spans(first[once & 0xFFFFFFFF], n)])
                counts += np.bincount(linked & 0xFFFFFFFF, minlength=len(counts))
                at = stop
            data = packed([len(known)], words.n_pairs, of_word, words.times, every)
            yield pa.record_batch([pa.array([block]), pa.array([-1], pa.int32()), pa.array([data]),
                                   pa.array([[dict(zip(_DOC.names, r)) for r in rows]], pa.list_(_DOC))], schema)
            cuts = np.searchsorted(part[dealt], np.arange(PARTS + 1))
            full = np.flatnonzero(np.diff(cuts))
            lists = [packed(distinct[dealt[cuts[p]:cuts[p + 1]]], counts[cuts[p]:cuts[p + 1]], width=8) for p in full]
            yield pa.record_batch([pa.array([block] * len(full), pa.int64()), pa.array(full.astype(np.int32)),
                                   pa.array(lists, pa.binary()), pa.array([None] * len(full), pa.list_(_DOC))], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                split = split_words(" " + text) if text else []
                docs.append(doc_id)
                places.append(np.fromiter(map(known.__getitem__, split), np.int64, len(split)))
                n_places += len(split)
                if len(known) >= BLOCK_WORDS or n_places >= BLOCK_PLACES:
                    yield from out()
                    docs, places, n_places = [], [], 0
                    known.clear()
                    block += 1
        if known:
            yield from out()
        elif docs:
            yield pa.record_batch([pa.array([block]), pa.array([-1], pa.int32()), pa.array([packed([0])]),
                                   pa.array([[dict(zip(_DOC.names, (i, 0, 0, 0, 0, "", 0))) for i in docs]], pa.list_(_DOC))],
                                  schema)
    return run


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (hashing.mix(keys.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of distinct keys: for each level, which slots hold one key alone.

    Keys that meet others in their slot go on to the next level.
    """
    levels = []
    while len(keys):
        slots = _slots(keys, len(levels), 2 * len(keys))
        alone = np.bincount(slots, minlength=2 * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[slots]]
    return levels


def hashed_places(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's place from 0 to the number of hashed keys less 1; other keys get any place, or -1."""
    places, left, below = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for k, alone in enumerate(levels):
        rank = np.cumsum(alone)
        slots = _slots(keys[left], k, len(alone))
        found = alone[slots]
        places[left[found]] = below + rank[slots[found]] - 1
        left, below = left[~found], below + int(rank[-1])
    return places


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, levels, keys in the order of their places) for each part; its rows come together."""
    held, part = [], None

    def out() -> pa.RecordBatch:
        keys = np.unique(np.concatenate(held))
        levels = perfect_hash(keys)
        in_order = np.empty_like(keys)
        in_order[hashed_places(levels, keys)] = keys
        sizes = json.dumps([len(x) for x in levels])
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([sizes]), pa.array([np.packbits(np.concatenate(levels)).tobytes()]),
                                pa.array([packed(in_order, width=8)])], ["part", "sizes", "bits", "keys"])

    for batch in batches:
        for of, data in zip(batch.column("part").to_pylist(), batch.column("data")):
            if of != part and held:
                yield out()
                held = []
            part = of
            held.append(np.split(unpacked(data.as_py(), 8), 2)[0])
            if len(held) == 64:
                held = [np.unique(np.concatenate(held))]
    if held:
        yield out()


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[np.ndarray], np.ndarray]]:
    """Rows that bring numbers, each with the hash and keys of its part, which stand before them."""
    levels, keys = [], np.zeros(0, np.int64)
    for batch in batches:
        for k in range(batch.num_rows):
            row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
            if row["sizes"]:
                sizes = json.loads(row["sizes"])
                flags = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(sizes)).astype(bool)
                levels, keys = np.split(flags, np.cumsum(sizes)[:-1]), unpacked(row["keys"], 8)
            yield row, levels, keys


def _places_of(levels: list[np.ndarray], keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    places = hashed_places(levels, asked)
    if (places < 0).any() or (keys[places] != asked).any():
        raise RuntimeError("A pair of ids is missing from the table of pairs")
    return places


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One dense vector of counts for each part and share."""
    vector, at = None, None
    for row, levels, keys in _by_part(batches):
        if row["sizes"]:
            if vector is not None:
                yield pa.record_batch([pa.array([at], pa.int32()), pa.array([packed(vector, width=8)])], ["part", "data"])
            vector, at = np.zeros(len(keys), np.int64), row["part"]
        else:
            asked, counts = np.split(unpacked(row["data"], 8), 2)
            vector[_places_of(levels, keys, asked)] += counts
    if vector is not None:
        yield pa.record_batch([pa.array([at], pa.int32()), pa.array([packed(vector, width=8)])], ["part", "data"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the vectors of each part; the last bit says whether a count is the highest of its first id."""
    vector, kept = None, None

    def out() -> pa.RecordBatch:
        ids = kept[1] >> 32
        most = np.zeros(int(ids.max()) + 1, np.int64)
        np.maximum.at(most, ids, vector)
        row = kept[0] | {"data": packed(vector << 1 | (vector == most[ids]), width=8)}
        return pa.record_batch([pa.array([row["part"]], pa.int32()), *[pa.array([row[c]]) for c in ("sizes", "bits", "keys", "data")]],
                               ["part", "sizes", "bits", "keys", "data"])

    for row, _, keys in _by_part(batches):
        if row["sizes"]:
            if vector is not None:
                yield out()
            vector, kept = np.zeros(len(keys), np.int64), (row, keys)
        else:
            vector += unpacked(row["data"], 8)
    if vector is not None:
        yield out()


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of the pairs that each block asks for."""
    counts = None
    for row, levels, keys in _by_part(batches):
        if row["sizes"]:
            counts = unpacked(row["data"], 8)
        else:
            asked = np.split(unpacked(row["data"], 8), 2)[0]
            data = packed(counts[_places_of(levels, keys, asked)], width=8)
            yield pa.record_batch([pa.array([row["block"]]), pa.array([row["part"]], pa.int32()), pa.array([data])],
                                  ["block", "part", "data"])


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's figures; a block's documents come first, then the counts of its pairs in order."""
    docs, data, answers = None, None, []

    def out() -> pa.RecordBatch:
        numbers = unpacked(data)
        n_words, numbers = numbers[0], numbers[1:]
        n_pairs, numbers = numbers[:n_words], numbers[n_words:]
        of_word, times, places = np.split(numbers, [n_pairs.sum(), 2 * n_pairs.sum()])
        found = np.concatenate([np.zeros(0, np.int64), *answers])[of_word]
        ends = np.concatenate([[0], np.cumsum(n_pairs)])
        bounds = np.concatenate([[0], np.cumsum(docs.field("n_words").to_numpy())])

        def summed(values: np.ndarray) -> pa.Array:
            by_word = np.diff(np.concatenate([[0], np.cumsum(values * times)])[ends])
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(by_word[places])])[bounds]))

        columns = [docs.field(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
        return pa.record_batch([*columns, summed(found & 1), summed(found >> 1), docs.field("groups_sha256")],
                               ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    for batch in batches:
        for k, part in enumerate(batch.column("part").to_pylist()):
            if part >= 0:
                answers.append(unpacked(batch.column("data")[k].as_py(), 8))
                continue
            if docs is not None:
                yield out()
            docs, data, answers = batch.column("docs")[k].values, batch.column("data")[k].as_py(), []
    if docs is not None:
        yield out()


def alignment_support(docs: DataFrame, byte_level: str, piece_model: bytes) -> DataFrame:
    """How the tokens of two tokenizers line up in every row of ``docs`` (doc_id, text).

    ``byte_level`` is the JSON text of a byte-level BPE tokenizer, ``piece_model`` a
    SentencePiece model that puts a space before each text and has no piece with a space
    after another letter. Both encode a space and the text; strings of special tokens are
    plain text. Columns: ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links that more documents hold than any other link of the same first id,
    ties included), ``count_sum`` (documents that hold each link, summed) and
    ``groups_sha256``, a digest of the groups (``1,2|7;3|8``).

    Null and empty texts, and those that the second tokenizer can't spell, have no tokens:
    all figures are 0 and the digest is ''. Each row counts as a document, whatever ids
    repeat or are null.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def written(df: DataFrame, name: str) -> DataFrame:
        return tables.save_and_reload(df, tables.scratch_path(spark, name))

    def shared(of_part: DataFrame, rows: DataFrame) -> DataFrame:
        """Each part's hash before its rows, which several tasks share."""
        every = of_part.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))).withColumn("block", F.lit(-1).cast("long"))
        dealt = rows.withColumn("share", F.pmod(F.xxhash64("block"), F.lit(SHARES)).cast("int"))
        return (every.unionByName(dealt, allowMissingColumns=True).repartition("part", "share")
                .sortWithinPartitions("part", "share", "block"))

    aligned = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                      .mapInArrow(_aligned(byte_level, piece_model), _ROWS), "aligned")
    pairs = aligned.where("part >= 0").drop("docs")
    hashes = written(pairs.select("part", "data").repartition("part").sortWithinPartitions("part")
                     .mapInArrow(_hashes, "part int, sizes string, bits binary, keys binary"), "pair-hashes")
    vectors = shared(hashes, pairs).mapInArrow(_vectors, "part int, data binary")
    counted = written(
        hashes.withColumn("later", F.lit(0)).unionByName(vectors.withColumn("later", F.lit(1)), allowMissingColumns=True)
        .repartition("part").sortWithinPartitions("part", "later")
        .mapInArrow(_summed, "part int, sizes string, bits binary, keys binary, data binary"), "pair-counts")
    answers = shared(counted, pairs).mapInArrow(_answers, "block bigint, part int, data binary")
    return (aligned.where("part < 0").unionByName(answers, allowMissingColumns=True)
            .repartition("block").sortWithinPartitions("block", "part").mapInArrow(_looked_up, _RESULT))


def aligned_groups(docs: DataFrame, byte_level: str, piece_model: bytes) -> DataFrame:
    """(doc_id, groups) for every row of ``docs``: the ids in each group of aligned tokens.

    ``groups`` is an array of (a, b), both arrays of ids; it is empty for texts without tokens.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _loaded(byte_level, piece_model)
        kind = pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))]))
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = split_words(" " + text) if text else []
                found = _Words(pair, words) if words else None
                groups = []
                if words and found.figures[0].all():
                    groups = [dict(zip("ab", ([int(i) for i in side.split(",")] for side in g.split("|"))))
                              for w in found.groups for g in w[:-1].split(";")]
                yield pa.record_batch([pa.array([doc_id], pa.int64()), pa.array([groups], kind)], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, groups array<struct<a:array<int>,b:array<int>>>")
