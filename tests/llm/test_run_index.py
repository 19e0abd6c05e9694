"""Repeated passages, against a search over all strings of the texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from shiftcast.llm import run_index


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for k in range(len(data) - run_index.MIN_BYTES + 1):
            window = data[k:k + run_index.MIN_BYTES]
            if window in seen:
                removed[k:k + run_index.MIN_BYTES] = b"\1" * run_index.MIN_BYTES
            seen.add(window)
        kept = bytes(b for b, r in zip(data, removed) if not r)
        spans = sum(r and (k == 0 or not removed[k - 1]) for k, r in enumerate(removed))
        out[doc_id] = (len(data), sum(removed), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts() -> list[tuple[int, str | None]]:
    """Invented words with copies, shared passages, periodic texts and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(80)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    passage, other = prose(60), prose(25)
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "short"), (3, "a" * 700), (4, "ab" * 300), (5, "a" * 99),
                                          (6, "a" * 100)]
    for k in range(7, 90):
        text = prose(rng.randint(5, 120))
        if k % 3 == 0:
            text = prose(rng.randint(0, 9)) + passage + prose(rng.randint(0, 9))
        if k % 7 == 0:
            text += other + rng.choice("xyz") + other
        rows.append((k, text))
    near = prose(200)
    for k in range(90, 110):
        at = rng.randrange(len(near))
        rows.append((k, near[:at] + "#" + near[at + rng.randint(0, 3):]))
    return [*rows, (200, rows[8][1]), (201, rows[8][1]), (-5, rows[9][1])]


def found(df) -> dict[int, tuple]:
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect()}


@pytest.mark.parametrize("crowded", [2000, 1])
def test_equals_brute_force(spark, crowded):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(run_index.repeated_passages(docs, crowded)) == brute_force(rows)


def test_texts_that_repeat_only_themselves(spark):
    """Invented texts of one character, or of one short phrase, that no other text holds."""
    rows = [(k, chr(0x21 + k) * (101 + k)) for k in range(63)]
    rows += [(100 + k, f"<{k:02d} again> " * (11 + k)) for k in range(12)]
    rows += [(200, "~" * 227)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(run_index.repeated_passages(docs)) == brute_force(rows)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"word{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "x" * 99)], "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.n_removed) for r in run_index.repeated_passages(docs.withColumn("id", docs.text)).collect())
    assert removed == [(0, 0), (1, 0), (1, 0), (2, len(text))]


def test_many_texts_without_an_id(spark):
    """Invented texts that share a passage: each is cut by its own places, in the order of the texts' hashes."""
    passage = "one passage that all of these texts share, long enough to be removed from all but one of them, wherever it stands"
    texts = ["".join(chr(97 + int(c)) for c in str(k * 7919)) + passage for k in range(8000)]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    ordered = [r.text for r in docs.orderBy(run_index.F.xxhash64(run_index.F.encode("text", "UTF-8"))).collect()]
    removed = run_index.repeated_passages(docs).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in removed) == sorted(
        brute_force(list(enumerate(ordered))).values())


def test_empty_table(spark):
    assert run_index.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
