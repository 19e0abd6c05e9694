"""Aligned tokens against a plain alignment of whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from shiftcast.llm import token_alignment
from shiftcast.llm.word_bpe import split_words


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(
            os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain_groups(pair, text):
    """Groups of ids, from encoding the whole text at once."""
    if not text:
        return []
    a, b = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    if b"".join(pair.bytes_b[i] for i in b) != (" " + text).encode():
        return []
    end_a, end_b = np.cumsum(pair.size_a[a]).tolist(), np.cumsum(pair.size_b[b]).tolist()
    assert end_a[-1] == end_b[-1] == len(text.encode()) + 1
    groups, i, j = [], 0, 0
    for end in sorted(set(end_a) & set(end_b)):
        next_i, next_j = end_a.index(end) + 1, end_b.index(end) + 1
        groups.append((a[i:next_i], b[j:next_j]))
        i, j = next_i, next_j
    return groups


def plain(rows, pair):
    every = [plain_groups(pair, text) for _, text in rows]
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in every]
    counts = Counter(p for of in links for p in set(of))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    out = []
    for (doc_id, _), groups, of in zip(rows, every, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        out.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(of),
                    sum(counts[p] == most[p[0]] for p in of), sum(counts[p] for p in of),
                    hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return out


def odd_texts():
    """Invented texts of words, spaces, special strings and letters that are spelled in bytes."""
    pick = random.Random(4)
    parts = ["the", "tokenizer", "don't", "naïve", "12,5", "...", "字符", "▁", "\U0001f600", "<|endoftext|>", "<s>", "<0x41>", "\x00",
             "aaaaaaaaaaa", " ", " ", " ", " ", "  ", "   ", "\n", "\t", "\xa0", "　", "​"]
    weights = [0.1 if p in ("▁", "\x00") else 1 for p in parts]
    return ["".join(pick.choices(parts, weights, k=pick.randrange(1, 30))) for _ in range(1500)]


def test_figures_are_those_of_whole_texts(spark, files, monkeypatch):
    texts = [*odd_texts(), None, "", " ", "word ", "ab" * 5_000, "one word " * 3_000]
    rows = [(None if k % 70 == 0 else k // 2, t) for k, t in enumerate(texts)]
    expected = sorted(plain(rows, token_alignment._loaded(*files)), key=str)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_a int").repartition(3)
    for words, at_once in ((300_000, 400_000), (50, 20)):
        monkeypatch.setattr(token_alignment, "BLOCK_WORDS", words)
        monkeypatch.setattr(token_alignment, "ENCODED", at_once)
        monkeypatch.setattr(token_alignment, "COUNTED", at_once)
        assert sorted(map(tuple, token_alignment.alignment_support(docs, *files).collect()), key=str) == expected
    groups = {r.doc_id: [(g.a, g.b) for g in r.groups] for r in token_alignment.aligned_groups(
        spark.createDataFrame(list(enumerate(texts[:300] + [None])), "doc_id long, text string"), *files).collect()}
    assert groups == {k: plain_groups(token_alignment._loaded(*files), t) for k, t in enumerate(texts[:300] + [None])}


def test_documents_without_text(spark, files):
    none = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert sorted(map(tuple, token_alignment.alignment_support(none, *files).collect()), key=str) == [
        (1, 0, 0, 0, 0, 0, 0, ""), (None, 0, 0, 0, 0, 0, 0, "")]
    assert token_alignment.alignment_support(none.limit(0), *files).collect() == []


def test_the_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 48, 20_000))
    levels = token_alignment.perfect_hash(keys)
    assert sorted(token_alignment.hashed_places(levels, keys).tolist()) == list(range(len(keys)))


def test_words_are_aligned_in_small_lists(files, monkeypatch):
    pair = token_alignment._loaded(*files)
    words = sorted({w for t in odd_texts()[:300] for w in split_words(" " + t)})
    whole = token_alignment._Words(pair, words)
    monkeypatch.setattr(token_alignment, "ENCODED", 7)
    parts = token_alignment._Words(pair, words)
    assert whole.groups == parts.groups and (whole.figures == parts.figures).all()
    assert all((getattr(whole, c) == getattr(parts, c)).all() for c in ("pairs", "times", "n_pairs"))
