"""Language identification by sparse multinomial logistic regression.

Texts are TF-IDF vectors of hashed character n-grams. Document frequencies come
from all labelled texts; the regression is trained on a bounded sample by
follow-the-regularised-leader with elastic-net penalties, which leaves most
weights at zero. A temperature fitted on held-back samples calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.llm import words
from shiftcast.session import ship_package

#: n-grams of one to so many characters, hashed into so many features.
MAX_NGRAM = 3
FEATURES = 1 << 15
#: Labelled documents that the regression is trained on, shared evenly among the languages.
SAMPLE_DOCS = 4000
#: Every so many-th of them is kept for the temperature.
CALIBRATION_EVERY = 5
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.001
UNKNOWN = "und"


def ngram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, bool]]:
    """(batch, row, feature counts, whether the text has a letter) for every row."""
    for batch in batches:
        for first, bounds, data in words.pieces(batch.column("text")):
            # Characters: every byte that does not continue one. ASCII letters are lower-cased.
            chars = np.zeros(len(data) + 1, np.int64)
            np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
            text = words.LOWER[data].tobytes().decode("utf-8", "replace")
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            grams, hashed = [], np.zeros(len(codes), np.uint32)
            for n in range(MAX_NGRAM):
                hashed = hashed[:len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
                spread = hashed * np.uint32(0x9E3779B1)
                grams.append((spread >> np.uint32(17)).astype(np.int32))
                if len(hashed) <= 1:
                    break
            ends = chars[bounds]
            for r in range(len(bounds) - 1):
                a, b = ends[r], ends[r + 1]
                parts = [g[a:b - n] for n, g in enumerate(grams) if b - n > a]
                counts = np.bincount(np.concatenate(parts), minlength=FEATURES) if parts else np.zeros(FEATURES, np.int64)
                part = codes[a:b]
                letter = bool(((part >= 97) & (part <= 122)).any()) or any(c.isalpha() for c in text[a:b])
                yield batch, first + r, counts, letter


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(FEATURES + 1, np.int64)  # the last place counts the documents
    for _, _, counts, _ in ngram_counts(batches):
        seen[:-1] += counts > 0
        seen[-1] += 1
    yield pa.record_batch([pa.array(np.arange(FEATURES + 1)), pa.array(seen)], ["feature", "n"])


def _vector(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features and values of a TF-IDF vector of length 1."""
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / max(float(np.sqrt((values ** 2).sum())), 1e-12)


def _vectors(idf: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, counts, letter in ngram_counts(batches):
            if letter:
                at, values = _vector(counts, idf)
                yield pa.record_batch([
                    batch.column("lang").slice(row, 1), batch.column("pick").slice(row, 1),
                    pa.array([at.astype(np.int32)], pa.list_(pa.int32())),
                    pa.array([values.astype(np.float32)], pa.list_(pa.float32()))], ["lang", "pick", "at", "x"])
    return run


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int) -> np.ndarray:
    """Weights (features x classes) by follow-the-regularised-leader, one sample at a time."""
    z, n = np.zeros((FEATURES, n_classes)), np.zeros((FEATURES, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(EPOCHS):
        for at, x, label in samples:
            w = weights(z[at], n[at])
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.02, 20, 120)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def _predicted(languages: list[str], idf: np.ndarray, weights: np.ndarray, temperature: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def out() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _NAMES)

        for batch, row, counts, letter in ngram_counts(batches):
            best, score = UNKNOWN, 0.0
            if letter and languages:
                at, x = _vector(counts, idf)
                p = _softmax(x @ weights[at] / temperature)
                best, score = languages[int(p.argmax())], float(p.max())
            rows.append((batch.column("doc_id")[row].as_py(), batch.column("held_out")[row].as_py(), best, score))
            if len(rows) == BATCH_ROWS:
                yield out()
                rows.clear()
        if rows:
            yield out()
    return run


#: Results that a task passes on at once.
BATCH_ROWS = 10_000
_NAMES = ["doc_id", "held_out", "lang_pred", "score"]
_TYPES = [pa.int64(), pa.bool_(), pa.string(), pa.float64()]


def identify_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs`` (doc_id, text, lang).

    Rows whose crc32 of the id, as text, leaves 2 when divided by 4 are held out:
    nothing is learnt from them, nor from rows without an id or language. The
    prediction uses the text alone. ``lang_pred`` is ``und`` with score 0 for null
    texts, texts without a letter, and when there is nothing to learn from.
    """
    ship_package(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"),
                       held_out.alias("held_out"))
    known = docs.where(~F.col("held_out") & F.col("doc_id").isNotNull() & F.col("lang").isNotNull()
                       & F.col("text").isNotNull())
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())

    counted = known.select("text").mapInArrow(_document_frequencies, "feature bigint, n bigint")
    seen = np.zeros(FEATURES + 1)
    for r in counted.groupBy("feature").agg(F.sum("n").alias("n")).collect():  # one row per feature
        seen[r["feature"]] = r["n"]
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    # The sample: of every language the documents with the smallest hashes.
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = (known.select("doc_id", "lang").withColumn("nth", nth)
              .where(F.col("nth") <= max(CALIBRATION_EVERY, SAMPLE_DOCS // max(1, len(languages))))
              .select(F.col("doc_id").alias("picked_id"), F.col("nth").alias("pick")))
    sample = (known.join(F.broadcast(picked), F.col("doc_id") == F.col("picked_id")).select("text", "lang", "pick")
              .mapInArrow(_vectors(idf), "lang string, pick int, at array<int>, x array<float>").toPandas())
    sample = sample.sort_values(["pick", "lang"], kind="stable")
    rows = [(np.asarray(at), np.asarray(x, float), languages.index(lang), pick % CALIBRATION_EVERY == 0)
            for at, x, lang, pick in zip(sample["at"], sample["x"], sample["lang"], sample["pick"])]
    weights = train([(at, x, y) for at, x, y, kept in rows if not kept], max(1, len(languages)))
    kept = [(x @ weights[at], y) for at, x, y, k in rows if k]
    temperature = fit_temperature(np.array([s for s, _ in kept]), np.array([y for _, y in kept], int))
    return docs.select("doc_id", "held_out", "text").mapInArrow(
        _predicted(languages, idf, weights, temperature), "doc_id bigint, held_out boolean, lang_pred string, score double")
