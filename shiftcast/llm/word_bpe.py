"""Byte-pair encoding of a whole corpus through a table of its distinct words.

Byte-level BPE never joins a word to the space after it, so a text's ids are those of
its words in a row. Tasks split their texts into words and
keep each text as a row of places in the task's word list. The lists are dealt over
the cluster by a hash of the word, where every distinct word is encoded once, and the
ids come back to the texts by place. Text is read back by joining ids to the pieces
of the vocabulary.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.session import ship_package

#: Parts of the word table. A task holds the distinct words of one part at a time.
PARTS = 256
#: Words that a task remembers of one part before it starts afresh.
HELD_WORDS = 4_000_000
#: Distinct words, and words in all, after which a task passes on what it has.
BLOCK_WORDS = 500_000
BLOCK_PLACES = 6_000_000
#: Tokens that one batch of results should hold.
BATCH_TOKENS = 1_000_000

# All characters that Unicode calls white space.
_WHITE = "\t-\r \x85\xa0  -     　"
_RARE_SPACE = re.compile(f"[{_WHITE}] ")
_BEFORE_SPACE = re.compile(f"(?<=[^{_WHITE}])(?= )")
# Letters and digits that a full stop or comma after them never joins.
_PLAIN = "0-9A-Za-zÀ-ÖØ-öø-ɏ"
_RARE_MARK = re.compile(f"[{_WHITE}] |[^{_PLAIN}][.,]|^[.,]")
_BEFORE_SPACE_OR_MARK = re.compile(f"(?<=[^{_WHITE}])(?= )|(?<=[{_PLAIN}])(?=[.,])")

_LISTS = "block bigint, part int, data binary, docs array<bigint>, lengths array<int>"


def split_words(text: str) -> list[str]:
    """Cut ``text`` before each space that follows anything but white space.

    Tokens of byte-level BPE never reach over such a cut.
    """
    if "\0" in text or _RARE_SPACE.search(text):
        return _BEFORE_SPACE.split(text)
    words = text.replace(" ", "\0 ").split("\0")
    return words if words[0] else words[1:]


def split_words_and_marks(text: str) -> list[str]:
    """As ``split_words``, and before a full stop or comma that follows a letter or digit.

    The list of distinct words is shorter. Other tokenizers may join such marks to the word.
    """
    if "\0" in text or _RARE_MARK.search(text):
        return _BEFORE_SPACE_OR_MARK.split(text)
    words = text.replace(" ", "\0 ").replace(".", "\0.").replace(",", "\0,").split("\0")
    return words if words[0] else words[1:]


@lru_cache(maxsize=4)
def load_tokenizer(definition: str, plain: bool = False):
    """The tokenizer of a JSON definition; with ``plain``, special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain
    return tokenizer


def _squeezed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=7).compress(data, asbytes=True)


def _unsqueezed(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def packed(*values: np.ndarray, width: int = 4) -> bytes:
    """Numbers of ``width`` bytes, compressed; equal bytes of all numbers stand together."""
    return _squeezed(np.concatenate(values).astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes())


def unpacked(data: bytes, width: int = 4) -> np.ndarray:
    """What ``packed`` was given."""
    planes = np.frombuffer(_unsqueezed(data), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.int64)


def spans(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places of the ranges that start at ``first``, one range after the other."""
    return np.arange(length.sum()) + np.repeat(first - (np.cumsum(length) - length), length)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as places in a word list (part -1), and the list itself, cut into parts.

    The most frequent words come first, since low places pack well.
    """
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 32
    schema = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("data", pa.binary()), ("docs", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int32()))])
    docs, lengths, places, n_places = [], [], [], 0
    known: defaultdict[str, int] = defaultdict()
    known.default_factory = known.__len__

    def out() -> Iterator[pa.RecordBatch]:
        seen = np.concatenate(places)
        order = np.argsort(-np.bincount(seen), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        words = np.array(list(known), object)[order]
        part = np.array([zlib.crc32(w.encode()) % PARTS for w in words])
        yield pa.record_batch([[block], [-1], [packed([len(part)], part, place[seen])], [docs], [lengths]], schema)
        dealt = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[dealt], np.arange(PARTS + 1))
        full = np.flatnonzero(np.diff(cuts))
        lists = [_squeezed(json.dumps(words[dealt[cuts[p]:cuts[p + 1]]].tolist(), ensure_ascii=False).encode()) for p in full]
        none = [None] * len(full)
        yield pa.record_batch([pa.array([block] * len(full)), pa.array(full.astype(np.int32)), pa.array(lists, pa.binary()),
                               pa.array(none, schema.types[3]), pa.array(none, schema.types[4])], schema)

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            words = split_words_and_marks(text.as_py() or "")
            docs.append(doc_id)
            lengths.append(len(words))
            places.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
            n_places += len(words)
            if len(known) >= BLOCK_WORDS or n_places >= BLOCK_PLACES:
                yield from out()
                docs, lengths, places, n_places = [], [], [], 0
                known.clear()
                block += 1
    if docs:
        yield from out()


def _encoded(definition: str):
    """Replace each part of a word list by the ids of its words; rows come sorted by part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        ids: dict[str, list[int]] = {}
        held = None
        for batch in batches:
            data = []
            for part, listed in zip(batch.column("part").to_pylist(), batch.column("data")):
                if part < 0:
                    data.append(listed.as_py())
                    continue
                if part != held or len(ids) > HELD_WORDS:
                    ids, held = {}, part
                words = json.loads(_unsqueezed(listed.as_py()))
                new = [w for w in words if w not in ids]
                ids.update(zip(new, (e.ids for e in tokenizer.encode_batch(new, add_special_tokens=False))))
                found = [ids[w] for w in words]
                counts = np.fromiter(map(len, found), np.int64, len(found))
                data.append(packed([len(found)], counts, *found))
            yield batch.set_column(2, "data", pa.array(data, pa.binary()))
    return run


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's ids; the rows of a block come together, its texts first and its word list in order."""
    places, texts, counts, ids, block = np.zeros(0, np.int64), None, [], [], None

    def out() -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        of_word, values = np.concatenate([none, *counts]), np.concatenate([none, *ids]).astype(np.int32)
        first = np.cumsum(of_word) - of_word
        docs, lengths = texts
        bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        tokens = np.concatenate([[0], np.cumsum(of_word[places])])[bounds]
        row = 0
        while row < len(lengths):
            stop = max(row + 1, int(np.searchsorted(tokens, tokens[row] + BATCH_TOKENS, "right")) - 1)
            here = places[bounds[row]:bounds[stop]]
            n = of_word[here]
            at = spans(first[here], n)
            ends = pa.array((tokens[row:stop + 1] - tokens[row]).astype(np.int32))
            yield pa.record_batch([docs.slice(row, stop - row), pa.ListArray.from_arrays(ends, pa.array(values[at]))],
                                  ["doc_id", "ids"])
            row = stop

    for batch in batches:
        for k, (of, part, data) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("block", "part", "data")])):
            if of != block and texts:
                yield from out()
            numbers = unpacked(data)
            n_words, numbers = numbers[0], numbers[1:]
            if part < 0:
                block, counts, ids = of, [], []
                listed = np.empty(n_words, np.int64)
                listed[np.argsort(numbers[:n_words], kind="stable")] = np.arange(n_words)
                places = listed[numbers[n_words:]]
                texts = [batch.column("docs")[k].values, batch.column("lengths")[k].values.to_numpy()]
            else:
                counts.append(numbers[:n_words])
                ids.append(numbers[n_words:])
    if texts:
        yield from out()


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text): the text's token ids.

    ``definition`` is the JSON text of a byte-level BPE tokenizer, whose special tokens
    hold no white space. The ids are those that it gives the whole text without adding
    special tokens; one that stands in the text gets its own id. Null and empty texts have
    no ids. Each row gets its result, whatever ids repeat or are null.
    """
    ship_package(docs.sparkSession)
    lists = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_split, _LISTS)
    # Rows of places have no words; they spread by their block while the words are encoded.
    spread = F.when(F.col("part") < 0, F.col("block") + PARTS).otherwise(F.col("part"))
    encoded = lists.repartition(spread).sortWithinPartitions("part").mapInArrow(_encoded(definition), _LISTS)
    return (encoded.repartition("block").sortWithinPartitions("block", "part")
            .mapInArrow(_joined, "doc_id bigint, ids array<int>"))


def pieces(spark: SparkSession, definition: str) -> DataFrame:
    """The vocabulary as a table (id, piece), with a row for each id from 0 on."""
    found = json.loads(definition)
    of = {i: piece for piece, i in found["model"]["vocab"].items()} | {t["id"]: t["content"] for t in found["added_tokens"]}
    return spark.createDataFrame([(i, of.get(i, "")) for i in range(max(of) + 1)], "id int, piece string")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in pieces: printable ones for themselves, the others from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(others)}


def decode(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``encoded`` with the column ``text`` that its ``ids`` stand for.

    ``vocabulary`` is that of ``pieces``. It is joined as one sorted array, so ids find their
    piece by place and no token is shuffled. Ids beyond it add nothing; bytes that are no
    UTF-8 become U+FFFD. Null ids give a null text.
    """
    in_order = F.sort_array(F.collect_list(F.struct("id", "piece")))
    ordered = vocabulary.agg(F.transform(in_order, lambda x: x.piece).alias("pieces"))
    # translate() can't give byte 0, so its letter is replaced afterwards.
    letters = {letter: byte for letter, byte in byte_letters().items() if byte}
    spelled = F.array_join(F.transform("ids", lambda i: F.get(F.col("_pieces"), i)), "")
    plain = F.replace(F.translate(spelled, "".join(letters), "".join(map(chr, letters.values()))), F.lit("\u0100"), F.lit("\0"))
    return (encoded.withColumn("_pieces", ordered.scalar())
            .withColumn("text", F.make_valid_utf8(F.encode(plain, "ISO-8859-1").cast("string"))).drop("_pieces"))
