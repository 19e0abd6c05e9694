"""Benchmark decontamination by templates and by plain words.

Numbers, units and names become typed placeholders, so a question asked again
with other values keeps its template. Windows of template words are hash-joined
with those of the benchmark. A document is contaminated by an item when it holds
most of the item's windows and fills its placeholders consistently. Names show by
capitals and sentence ends, which a copy may lack, so windows of the plain words are
joined as well; most of these are enough, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.llm import words
from shiftcast.session import ship_package
from shiftcast.sources import tables

WINDOW_WORDS = 5
#: Template windows with fewer plain words say too little and are not compared.
MIN_PLAIN_WORDS = 2
#: Part of an item's distinct windows that a document must hold, and of slots that must agree.
MIN_SHARE = 0.75
#: Up to so many benchmark windows are sent to the tasks as a filter; beyond, the join alone decides.
MAX_FILTER_WINDOWS = 2_000_000

#: Units of measure that follow a number.
UNITS = """% km m cm mm kg g mg lb oz l ml mph kmh h hour hours min minute minutes s second seconds day days week weeks
month months year years mile miles inch inches foot feet metre metres meter meters litre litres liter liters gram grams
dollar dollars euro euros cent cents pound pounds percent degree degrees""".split()

_NUMBER, _UNIT, _NAME = (np.uint64(words.text_hash(x)) for x in ("<number>", "<unit>", "<name>"))
_UNIT_HASHES = np.array([words.text_hash(u) for u in UNITS], np.uint64)
_DIGIT = np.isin(np.arange(256), range(0x30, 0x3A))
_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?:\n"])
_SEPARATORS = words.NOT_ALPHANUMERIC.copy()
_SEPARATORS[65:91] = False
_WINDOWS = "id bigint, plain boolean, window bigint, place int, slots array<bigint>"


def _counts(mask: np.ndarray) -> np.ndarray:
    out = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=out[1:])
    return out


def template(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(template word hashes, original word hashes, word bounds by row).

    A word with a digit is a number; a unit word after one is a unit; a word of a
    capital and small letters that does not open a sentence or row is a name.
    """
    after_c3 = np.zeros(len(data), bool)
    after_c3[1:] = data[:-1] == 0xC3
    accented = after_c3 & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    plain, word_bounds, starts, ends = words.word_hashes(bounds, np.where(accented, data + 32, data).astype(np.uint8), _SEPARATORS)
    if not len(plain):
        return plain, plain, word_bounds
    digits, stops = _counts(_DIGIT[data]), _counts(_SENTENCE_END[data])
    number = digits[ends] > digits[starts]
    opens = np.zeros(len(plain), bool)
    opens[word_bounds[:-1][word_bounds[:-1] < len(plain)]] = True
    opens[1:] |= stops[starts[1:]] > stops[ends[:-1]]
    large, small = _counts(((data >= 65) & (data <= 90)) | accented), _counts((data >= 97) & (data <= 122))
    opening = starts + (data[starts] == 0xC3)
    capital = (large[opening + 1] > large[opening]) & (large[ends] == large[opening + 1]) & (small[ends] > small[starts])
    unit = np.zeros(len(plain), bool)
    unit[1:] = number[:-1] & ~opens[1:] & np.isin(plain[1:], _UNIT_HASHES)
    out = np.where(capital & ~opens, _NAME, plain)
    return np.where(number, _NUMBER, np.where(unit, _UNIT, out)), plain, word_bounds


def merged(typed: np.ndarray, plain: np.ndarray, word_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, values) of template words, with neighbouring placeholders of one type as one.

    So "Mary Ann" is one name and "37.5" one number. ``values`` are hashes of all their words.
    """
    new = np.ones(len(typed), bool)
    new[1:] = (typed[1:] == plain[1:]) | (typed[1:] != typed[:-1])
    new[word_bounds[:-1][word_bounds[:-1] < len(typed)]] = True
    first = np.flatnonzero(new)
    nth = np.arange(len(typed)) - np.repeat(first, np.diff(first, append=len(typed)))
    return first, np.add.reduceat(words.mix(plain + nth.astype(np.uint64)), first) if len(first) else plain


def _windows(known: np.ndarray | None):
    """Windows of each row's template and plain words: all of them, or only those whose hash is ``known``."""
    def found(ids: list, is_plain: bool, word: np.ndarray, slot: np.ndarray, values: np.ndarray, places: np.ndarray,
              word_bounds: np.ndarray) -> pa.RecordBatch:
        hashes = words.runs(word, WINDOW_WORDS)
        n = len(hashes)
        row_of = np.repeat(np.arange(len(word_bounds) - 1), np.diff(word_bounds))
        ok = np.zeros(0, bool)
        if n:
            plain_words = _counts(~slot)
            ok = plain_words[WINDOW_WORDS:] - plain_words[:-WINDOW_WORDS] >= MIN_PLAIN_WORDS
            ok &= row_of[:n] == row_of[WINDOW_WORDS - 1:]
        if n and known is not None:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            ok &= known[at] == hashes
        at = np.flatnonzero(ok)
        slots = [values[k:k + WINDOW_WORDS][slot[k:k + WINDOW_WORDS]].view(np.int64) for k in at]
        return pa.record_batch([
            pa.array([ids[r] for r in row_of[at]], pa.int64()), pa.array(np.full(len(at), is_plain)),
            pa.array(hashes[at].view(np.int64)), pa.array((places[at] - places[word_bounds[row_of[at]]]).astype(np.int32)),
            pa.array(slots, pa.list_(pa.int64()))], ["id", "plain", "window", "place", "slots"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, data in words.pieces(batch.column("text")):
                typed, plain, word_bounds = template(bounds, data)
                ids = batch.column("id").slice(row, len(bounds) - 1).to_pylist()
                first, values = merged(typed, plain, word_bounds)
                yield found(ids, False, typed[first], (typed != plain)[first], values, first, np.searchsorted(first, word_bounds))
                yield found(ids, True, plain, np.zeros(len(plain), bool), plain, np.arange(len(plain)), word_bounds)
    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Contaminated documents: doc_id, item_id, n_windows, n_found, share, slots_agree, first_word.

    One row per document and benchmark item that it holds: at least ``MIN_SHARE``
    of the item's distinct template windows are in the text, and as large a part of
    the placeholders pairs each value of the item with one value of the document; or
    at least ``MIN_SHARE`` of its windows of plain words, without regard to case. The
    figures are those of the larger share. ``first_word`` is where the first common
    window starts. Null, empty and very
    short texts have no windows and match nothing, on either side. Rows with a
    null id are left out; repeated rows count once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("id IS NOT NULL")
    items = tables.save_and_reload(items.mapInArrow(_windows(None), _WINDOWS), tables.scratch_path(spark, "benchmark"))
    distinct = items.select("window").distinct()
    n_windows = distinct.count()
    known = None
    if 0 < n_windows <= MAX_FILTER_WINDOWS:
        known = np.sort(distinct.toPandas()["window"].to_numpy(np.int64).view(np.uint64))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id IS NOT NULL")
    found = texts.mapInArrow(_windows(known), _WINDOWS)
    sizes = items.groupBy(F.col("id").alias("item_id"), "plain").agg(F.countDistinct("window").alias("n_windows"))
    one = items.groupBy(F.col("id").alias("item_id"), "plain", "window").agg(F.min("slots").alias("item_slots"))
    both = (found.groupBy(F.col("id").alias("doc_id"), "plain", "window")
            .agg(F.min("place").alias("place"), F.min("slots").alias("slots")).join(one, ["plain", "window"]))
    both = tables.save_and_reload(both, tables.scratch_path(spark, "windows"))
    keys = ["doc_id", "item_id", "plain"]
    held = (both.groupBy(*keys).agg(F.count("*").alias("n_found"), F.min("place").alias("first_word"))
            .join(sizes, ["item_id", "plain"]).where(F.col("n_found") >= MIN_SHARE * F.col("n_windows")))
    pairs = (both.select(*keys, F.explode(F.arrays_zip("item_slots", "slots")).alias("s"))
             .groupBy(*keys, F.col("s.item_slots").alias("asked"), F.col("s.slots").alias("given")).count())

    def agreeing(side: str):
        return (pairs.groupBy(*keys, side).agg(F.max("count").alias("top"), F.sum("count").alias("all"))
                .groupBy(*keys).agg((F.sum("top") / F.sum("all")).alias(side)))

    agreed = agreeing("asked").join(agreeing("given"), keys).select(*keys, F.least("asked", "given").alias("agree"))
    share = F.col("n_found") / F.col("n_windows")
    figures = F.struct("n_windows", "n_found", share.alias("share"), "slots_agree", "first_word")
    return (held.join(agreed, keys, "left").withColumn("slots_agree", F.coalesce("agree", F.lit(1.0)))
            .where(F.col("slots_agree") >= MIN_SHARE)
            .groupBy("doc_id", "item_id").agg(F.max_by(figures, F.struct(share, ~F.col("plain"))).alias("best"))
            .select("doc_id", "item_id", "best.*"))
