"""Quality rules: shape limits, then a log-likelihood ratio of hashed n-grams.

Every text is scored by how much likelier its words and word pairs are in a
trusted sample than in the whole corpus, per n-gram. Texts under a fixed score
are rejected. All of it is DataFrame expressions: no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: n-grams are hashed into this many counters; the table of weights has this fixed size.
BUCKETS = 1 << 14
#: The trusted multinomial is counted on at most so many labelled documents.
TRUSTED_DOCS = 100_000
#: Texts whose mean log-ratio per n-gram is lower are rejected.
MIN_SCORE = -0.1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: A window's hash and its position share one long: so many low bits hold the position.
_POSITION_BITS = 24
_POSITION = (1 << _POSITION_BITS) - 1


def split_words(text: Column) -> Column:
    """Words between ASCII white space; an empty array for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def _joined(hashes: Column, words: Column, skip: int) -> Column:
    """Hashes of runs one word longer: each hash joined with the word ``skip`` further on."""
    n = F.greatest(F.size(words) - skip, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(words, skip + 1, n), lambda a, b: F.xxhash64(a, b))


def _repeated_positions(hashes: Column, packed: Column) -> Column:
    """Positions, in order, of the windows whose hash occurs more than once.

    ``packed`` is sorted, so equal windows are neighbours; their full hashes are
    compared, since the packed ones are shortened.
    """
    def full(x: Column) -> Column:
        return F.get(hashes, x.bitwiseAND(_POSITION).cast("int"))

    def equal(x: Column, k: Column) -> Column:
        return F.coalesce(full(x) == full(F.get(packed, k)), F.lit(False))

    again = F.filter(packed, lambda x, k: equal(x, k - 1) | equal(x, k + 1))
    return F.sort_array(F.transform(again, lambda x: x.bitwiseAND(_POSITION)))


def _covered_words(positions: Column) -> Column:
    """How many words lie in the three-word windows that start at ``positions``."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
    return F.aggregate(
        positions, start,
        lambda a, x: F.struct((a["n"] + F.least(F.lit(3).cast("long"), x - a["last"])).alias("n"),
                              x.alias("last")),
        lambda a: a["n"])


def _bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(BUCKETS - 1).cast("int")


def trusted_documents(labels: DataFrame, limit: int = TRUSTED_DOCS) -> DataFrame:
    """Ids of documents labelled good and not toxic: at most ``limit``, picked by hash."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0))
    return (good.where(F.col("doc_id").isNotNull()).select("doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def ngram_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row: for every counter, log p(trusted) - log p(corpus).

    The corpus multinomial counts all texts. ``trusted`` must be bounded, as
    ``trusted_documents`` is: it is broadcast. Add-one smoothing keeps unseen
    counters finite; without any trusted text all weights are 0.
    """
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).distinct()
    n, i = F.size("words"), F.col("i")
    # Places 0 to n-1 stand for the words, the next n-1 for the word pairs.
    word = F.xxhash64(F.get("words", F.when(i < n, i).otherwise(i - n)))
    pair = F.xxhash64(word, F.xxhash64(F.get("words", i - n + 1)))
    grams = (docs.select("doc_id", "text")
             .join(F.broadcast(ids), F.col("doc_id") == F.col("trusted_id"), "left")
             .select(F.col("trusted_id").isNotNull().cast("long").alias("good"),
                     split_words(F.col("text")).alias("words"))
             .where(n > 0)
             .select("good", "words", F.explode(F.sequence(F.lit(0), 2 * n - 2)).alias("i"))
             .select("good", _bucket(F.when(i < n, word).otherwise(pair)).alias("bucket")))
    counted = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("n_good"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    table = (every.join(counted, "bucket", "left").na.fill(0, ["n", "n_good"])
             .agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "n_good"))).alias("rows"),
                  F.sum("n").alias("total"), F.sum("n_good").alias("total_good")))
    ratio = F.transform("rows", lambda r: (
        F.log((r["n_good"] + 1) / (F.col("total_good") + BUCKETS))
        - F.log((r["n"] + 1) / (F.col("total") + BUCKETS))))
    return table.select(F.when(F.col("total_good") > 0, ratio)
                        .otherwise(F.transform("rows", lambda r: F.lit(0.0))).alias("weights"))


def judge_quality(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Shape figures, score and verdict for every row of ``docs`` (doc_id, text).

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` percent of the words in repeated three-word windows.
    ``score``: mean log-ratio per word and word pair; 0 without words.
    ``kept``: not failed, and a score of at least ``min_score``. Null text counts
    as empty. Repeated rows each get their own row. Other columns are ignored, but
    for a struct ``row``, which is passed on.
    """
    passed = [c for c in docs.columns if c == "row"]
    docs = docs.select("doc_id", "text", *passed)
    weights = ngram_weights(docs, trusted_documents(labels))
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    worded = docs.select(
        "doc_id", *passed, split_words(text).alias("words"), F.regexp_count(text, F.lit(SYMBOLS)).alias("symbols"),
        lines.alias("lines"))
    hashed = worded.select(
        "doc_id", *passed, F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    packed = F.sort_array(F.transform(
        "windows", lambda h, i: F.shiftleft(h, _POSITION_BITS).bitwiseOR(i.cast("long"))))

    def total(hashes: str) -> Column:
        return F.aggregate(hashes, F.lit(0.0), lambda a, h: a + F.get(F.col("weights"), _bucket(h)))

    scored = (hashed.withColumn("pairs", _joined(F.col("hashes"), F.col("hashes"), 1))
              .withColumn("windows", _joined(F.col("pairs"), F.col("hashes"), 2))
              .withColumn("packed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), packed)
                          .otherwise(F.array().cast("array<bigint>")))
              .withColumn("n_repeat_words",
                          _covered_words(_repeated_positions(F.col("windows"), F.col("packed"))))
              .withColumn("weights", weights.scalar())
              .withColumn("score", (total("hashes") + total("pairs"))
                          / F.greatest(F.size("hashes") + F.size("pairs"), F.lit(1))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    result = F.struct("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      failed.alias("base_failed"), (~failed & (F.col("score") >= min_score)).alias("kept"), "score",
                      *passed)
    # A generated row keeps later filters from being pushed down, which would work out all of this again for them.
    return scored.select(F.inline(F.array(result)))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    judged = judge_quality(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")), labels)
    return judged.where("kept").select("row.*")
