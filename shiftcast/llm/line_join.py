"""Near-duplicate lines by an exact set-similarity join.

A line is the set of its words, rarest first. Two similar lines must share one of
their first few words, so only those are joined; the lengths, the positions of the
common word and a bitmap of each set rule out most pairs before the words
themselves are compared. A line that is similar to an earlier one is removed. All of
it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.llm.quality_ratio import SPACE
from shiftcast.sources import tables

#: Jaccard similarity in percent from which on a later line is removed.
PERCENT = 80
#: Shorter lines without a letter or digit, such as brackets, stay.
MIN_CHARS = 20
#: Words are hashed into so many counters to rank them by rarity. Any order gives the same result.
COUNTERS = 1 << 18

_NO_ID = -(1 << 63)
_LEVEL_SHIFT = 48
#: Postings hold 31 bits of a word's hash. Words that share them only make more candidates.
_WORD_MASK = (1 << 31) - 1


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _judged(line: Column) -> Column:
    return (F.length(F.btrim(line, F.lit(SPACE))) >= MIN_CHARS) | line.rlike(r"[\p{L}\p{N}]")


def word_set(line: Column) -> Column:
    """Hashes of a line's distinct words, without regard to case."""
    spaced = F.lower(line)
    for c in SPACE.replace("\n", "")[1:]:
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    # A single blank is split without a pattern; runs of blanks leave empty texts.
    hashes = F.transform(F.split(spaced, " "), lambda w: F.xxhash64(w))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _counter(h: Column) -> Column:
    return h.bitwiseAND(COUNTERS - 1).cast("int")


def rarity(sets: DataFrame) -> Column:
    """An array with a level for each counter, from 0 (rare) to some hundreds (frequent)."""
    words = sets.select(F.explode_outer("words").alias("w"))
    counted = words.groupBy(_counter(F.col("w")).alias("at")).agg(F.count("w").alias("n"))
    every = sets.sparkSession.range(COUNTERS).select(F.col("id").cast("int").alias("at"))
    level = F.floor(20 * F.log2(1 + F.coalesce("n", F.lit(0)))).cast("string")
    rows = every.join(counted, "at", "left").agg(F.sort_array(F.collect_list(F.struct("at", level.alias("level")))).alias("r"))
    # Its size is fixed, so it becomes a constant. As a column it would be copied for every line.
    return F.split(F.lit(rows.select(F.array_join("r.level", ",")).first()[0]), ",").cast("array<int>")


def needed(n_a: Column, n_b: Column) -> Column:
    """How many words two sets of these sizes must share."""
    return F.ceil(PERCENT * (n_a + n_b) / F.lit(100 + PERCENT))


def _possible(a: Callable[[str], Column], b: Callable[[str], Column]) -> Column:
    """Whether two lines that share one of their first words may be similar."""
    least = needed(a("n"), b("n"))
    return ((100 * a("n") >= PERCENT * b("n")) & (100 * b("n") >= PERCENT * a("n"))
            # With the first common word, all words before it are missing on the other side.
            & (a("n") - a("place") >= least) & (b("n") - b("place") >= least)
            # Each word that only one set has flips a bit.
            & (F.bit_count(a("bits").bitwiseXOR(b("bits"))) <= a("n") + b("n") - 2 * least))


def _with_earliest(postings: DataFrame) -> DataFrame:
    """Postings beside the earliest line that holds their word, where that line may be similar (of_id, of_line).

    Others stay if the word may also have other lines of a fitting length to compare them with (``more``).
    """
    by_word = Window.partitionBy("word")
    by_size = by_word.orderBy("n")
    near = postings.select("*", F.lag("n").over(by_size).alias("shorter"), F.lead("n").over(by_size).alias("longer"))
    beside = near.select("*", F.min(F.struct("id", "line", "n", "bits", "place")).over(by_word).alias("h"),
                         F.count("*").over(by_word).alias("holders"))
    later = (F.col("h.id") != F.col("id")) | (F.col("h.line") != F.col("line"))
    fits = ((100 * F.col("shorter") >= PERCENT * F.col("n")) | (100 * F.col("n") >= PERCENT * F.col("longer")))
    possible = later & _possible(F.col, lambda c: F.col(f"h.{c}"))
    return beside.select(
        *postings.columns, F.when(possible, F.col("h.id")).alias("of_id"), F.when(possible, F.col("h.line")).alias("of_line"),
        (later & (F.col("holders") > 2) & F.coalesce(fits, F.lit(False))).alias("more")
    ).where(F.col("more") | F.col("of_line").isNotNull())


def _pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Candidates (id, line, of_id, of_line): lines of ``left`` with earlier ones of ``right``."""
    a, b = left.alias("a"), right.alias("b")
    earlier = (F.col("b.id") < F.col("a.id")) | ((F.col("b.id") == F.col("a.id")) & (F.col("b.line") < F.col("a.line")))
    possible = _possible(lambda c: F.col(f"a.{c}"), lambda c: F.col(f"b.{c}"))
    return a.join(b, (F.col("a.word") == F.col("b.word")) & earlier & possible).select(
        "a.id", "a.line", F.col("b.id").alias("of_id"), F.col("b.line").alias("of_line")).distinct()


def _similar(texts: DataFrame, pairs: DataFrame, written: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(id, line) of the pairs' later lines that are similar enough to the earlier one."""
    # Written first: a short list is then sent to the texts, which need no shuffle.
    asked = written(pairs.select("id", "line").union(pairs.select("of_id", "of_line")).distinct()
                    .groupBy("id").agg(F.collect_list("line").alias("asked")), "asked-lines")
    sets = written(
        texts.join(asked, "id").select("id", "asked", _lines(F.col("text")).alias("lines"))
        .select("id", F.explode_outer(F.transform("asked", lambda k: F.struct(k.alias("line"), F.get("lines", k).alias("of")))).alias("l"))
        .select("id", "l.line", word_set(F.col("l.of")).alias("words")), "asked-sets")
    both = (pairs.join(sets, ["id", "line"])
            .join(sets.select(F.col("id").alias("of_id"), F.col("line").alias("of_line"), F.col("words").alias("of_words")),
                  ["of_id", "of_line"]))
    common = F.size(F.array_intersect("words", "of_words"))
    return (both.where(common >= needed(F.size("words"), F.size("of_words"))).select("id", "line").distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_removed, removed) for every row of ``docs`` (doc_id, text).

    ``removed`` lists the numbers, from 0, of the lines whose set of words has a
    Jaccard similarity of at least ``PERCENT`` percent with an earlier line: one of a
    document with a smaller id, or further up. Lines count as they are in the input,
    removed or not. Lines of fewer than ``MIN_CHARS`` characters stay if they have no
    letter or digit.

    Null and empty texts have one empty line. A null doc_id counts as smaller than any
    other. Rows that share an id are taken as one document with the lines of each, in
    an order fixed by a hash of their texts; exact repeats of a row get the same result.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        return tables.save_and_reload(df, tables.scratch_path(spark, name))

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), "text")
    shared_ids = not texts.groupBy("id").count().where("count > 1").isEmpty()
    if shared_ids:
        texts = texts.withColumn("id", F.struct("id", F.xxhash64("text").alias("twin")))
    once = texts.dropDuplicates(["id"]) if shared_ids else texts
    # An inner explode would first be asked whether its array is empty, which splits every text and line twice.
    lines = (once.select("id", F.posexplode_outer(_lines(F.col("text"))).alias("line", "of")).where(_judged(F.col("of")))
             .select("id", "line", word_set(F.col("of")).alias("words")))

    levels = rarity(lines)
    ranked = F.sort_array(F.transform("words", lambda w: F.shiftleft(F.get(levels, _counter(w)).cast("long"), _LEVEL_SHIFT)
                                      .bitwiseOR(F.shiftrightunsigned(w, 64 - _LEVEL_SHIFT))))
    bits = F.aggregate("words", F.lit(0).cast("long"), lambda a, w: a.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(w, 58).cast("int"))))
    n = F.size("words")
    prefix = F.transform(F.slice("ranked", 1, n - F.ceil(PERCENT * n / 100).cast("int") + 1),
                         lambda w: w.bitwiseAND(_WORD_MASK).cast("int"))
    first = F.min(F.struct("id", "line", "n", "bits", "prefix")).alias("first")
    sets = written(
        lines.select("id", "line", n.alias("n"), bits.alias("bits"), ranked.alias("ranked"), "words")
        .select("id", "line", "n", "bits", prefix.alias("prefix"), F.xxhash64("ranked").alias("set_id"))
        .groupBy("set_id").agg(first).select("first.*"), "line-sets")
    postings = sets.select("id", "line", "n", "bits", F.posexplode("prefix").alias("place", "word"))

    # Each line is compared with the earliest holder of each of its first words. That settles the
    # members of a group of near copies, which are then never paired with each other.
    shared = written(_with_earliest(postings), "shared-words")
    nearest = written(shared.where(F.col("of_line").isNotNull()).select("id", "line", "of_id", "of_line").distinct(), "line-pairs")
    settled = written(_similar(once, nearest, written), "settled-lines")
    others = shared.where("more").select(*postings.columns)
    rest = others.join(settled, ["id", "line"], "left_anti")
    more = _similar(once, written(_pairs(rest, others), "line-pairs"), written)
    kept = (sets.select("id", "line").join(settled.union(more), ["id", "line"], "left_anti")
            .groupBy("id").agg(F.collect_list("line").alias("kept")))

    judged = F.filter(F.transform(_lines(F.col("text")), lambda x, i: F.when(_judged(x), i)), lambda i: i.isNotNull())
    id_ = F.col("id.id") if shared_ids else F.col("id")
    return (texts.select("id", judged.alias("judged"), F.size(_lines(F.col("text"))).cast("long").alias("n_lines"))
            .join(kept, "id", "left")
            .withColumn("removed", F.array_except("judged", F.coalesce("kept", F.array().cast("array<int>"))))
            .select(F.when(id_ != _NO_ID, id_).alias("doc_id"), "n_lines", F.size("removed").cast("long").alias("n_removed"),
                    "removed"))


def without_repeated_lines(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``found``, from ``repeated_lines``, lists. Needs unique ids."""
    found = found.where("n_removed > 0").select(F.col("doc_id").alias("_of"), F.col("removed").alias("_removed"))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_removed", i)), "\n")
    return (docs.join(found, F.col("doc_id") == F.col("_of"), "left")
            .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(left)).drop("_of", "_removed"))
