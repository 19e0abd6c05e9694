"""Ids from the table of distinct words against the tokenizer itself, and the round trip."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from shiftcast.llm import word_bpe


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def odd_texts():
    """Invented texts of words, every kind of white space, special tokens and new letters."""
    pick = random.Random(3)
    parts = ["the", "The", "don't", "'ll", "x1", "12,5", "...", "Ünder", "字符", "࢏", "\U0001f600", "<|endoftext|>", "\x1c", "\x00",
             " ", " ", " ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0", " ", "​", "　", "﻿"]
    return ["".join(pick.choices(parts, k=pick.randrange(1, 40))) for _ in range(3000)]


def test_ids_are_those_of_the_whole_text(spark, definition, monkeypatch):
    texts = [*odd_texts(), None, "", " ", "a" * 50_000, "word " * 50_000]
    rows = [(None if k % 50 == 0 else k // 2, t, "x") for k, t in enumerate(texts)]
    tokenizer = word_bpe.load_tokenizer(definition)
    expected = sorted(((i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows), key=str)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    for words, tokens in ((500_000, 1_000_000), (40, 100)):
        monkeypatch.setattr(word_bpe, "BLOCK_WORDS", words)
        monkeypatch.setattr(word_bpe, "BATCH_TOKENS", tokens)
        assert sorted(map(tuple, word_bpe.encode(docs, definition).collect()), key=str) == expected
    assert word_bpe.encode(docs.limit(0), definition).collect() == []
    assert [r.ids for r in word_bpe.encode(docs.where("text = ''"), definition).collect()] == [[]]


def test_decoding_gives_the_text_back(spark, definition):
    docs = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string")
    vocabulary = word_bpe.pieces(spark, definition)
    decoded = word_bpe.decode(word_bpe.encode(docs, definition), vocabulary)
    assert {r.doc_id: r.text for r in decoded.collect()} == dict(enumerate(odd_texts()))
    # 447 is a piece with the first half of a letter; 60,000 is no id.
    loose = spark.createDataFrame([(1, [15496, 995, 60_000]), (2, [447]), (3, []), (4, None)], "k int, ids array<int>")
    tokenizer = word_bpe.load_tokenizer(definition)
    assert [r.text for r in word_bpe.decode(loose, vocabulary).orderBy("k").collect()] == [
        "Hello world", tokenizer.decode([447], skip_special_tokens=False), "", None]


def test_texts_are_put_together_from_several_blocks(definition, monkeypatch):
    """The three steps by hand, with small blocks and batches."""
    texts = odd_texts()[:300]
    monkeypatch.setattr(word_bpe, "BLOCK_WORDS", 40)
    monkeypatch.setattr(word_bpe, "BATCH_TOKENS", 100)
    monkeypatch.setattr(word_bpe, "HELD_WORDS", 5)
    monkeypatch.setattr("pyspark.TaskContext.get", lambda: type("Task", (), {"partitionId": lambda self: 3})())

    def by(batches, *keys):
        table = pa.Table.from_batches(batches)
        return iter(table.sort_by([(k, "ascending") for k in keys]).to_batches(max_chunksize=7))

    docs = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    lists = list(word_bpe._split(iter([docs.slice(0, 170), docs.slice(170)])))
    assert len({b for x in lists for b in x.column("block").to_pylist()}) > 5
    encoded = list(word_bpe._encoded(definition)(by(lists, "part")))
    found = [r for b in word_bpe._joined(by(encoded, "block", "part")) for r in b.to_pylist()]
    tokenizer = word_bpe.load_tokenizer(definition)
    assert sorted((r["doc_id"], r["ids"]) for r in found) == [
        (k, tokenizer.encode(t, add_special_tokens=False).ids) for k, t in enumerate(texts)]
