"""License scans: a join of runs of words with license notices.

A run of words, over line breaks too, matches a notice when it is about as long and
holds most of the notice's words in their order. The words of the notices have one
global order, rarest in the corpus first. A run that matches must hold one of the
first few words of the notice, so only the surroundings of such words are compared.
Phrases of consecutive words are looked up as well.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.llm import words
from shiftcast.session import ship_package

#: Phrases that name a license wherever their words stand side by side.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices that announce a license, and their labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "Released under the BSD License": "bsd",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
}
#: Words that tell licenses apart. A block must hold those of the notice, whatever else it may miss.
TELLING = "apache bsd cc commons gnu mit mozilla nc noncommercial".split()
#: Words that restrict a license. A notice without any doesn't match a block with one.
RESTRICTIONS = "nc noncommercial sa sharealike nd noderivatives noderivs".split()
#: A block must hold this part of a notice's words, and be longer than the notice by no more than the same factor.
MIN_CONTAINMENT = 0.8

_RESULT = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
           "labels string, score double, blocks array<struct<first_word:bigint,label:string,containment:double>>")


def _word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return words.word_hashes(np.array([0, len(data)]), data, _SEPARATORS)[0]


# Upper-case letters are word characters here, since hashing lower-cases them.
_SEPARATORS = words.NOT_ALPHANUMERIC.copy()
_SEPARATORS[65:91] = False


def _document_counts(wanted: np.ndarray):
    """How many texts hold each of the ``wanted`` (sorted) words, by task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, bounds, data in words.pieces(batch.column("text")):
                hashes, word_bounds, _, _ = words.word_hashes(bounds, data, _SEPARATORS)
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                hit = np.flatnonzero(wanted[at] == hashes)
                row = np.searchsorted(word_bounds, hit, "right")
                counts += np.bincount(np.unique(row * len(wanted) + at[hit]) % len(wanted), minlength=len(wanted))
        yield pa.record_batch([pa.array(np.arange(len(wanted))), pa.array(counts)], ["word", "n"])
    return run


class _Notice:
    """A notice to look for. ``rank`` tells how frequent a word is."""

    def __init__(self, label: str, text: str, rank: Mapping[int, int], min_containment: float):
        hashes = _word_hashes(text)
        self.label, self.n = label, len(hashes)
        self.least = int(np.ceil(min_containment * self.n - 1e-9))
        self.longest = int(self.n / min_containment + 1e-9)
        self.words = np.array(sorted(set(hashes.tolist()), key=rank.__getitem__), np.uint64)
        #: A block may miss n - least words, so it holds one of these.
        self.starters = self.words[:self.n - self.least + 1]
        self.needed = {words.text_hash(w) for w in TELLING} & set(hashes.tolist())
        restrictions = {words.text_hash(w) for w in RESTRICTIONS}
        self.barred = set() if restrictions & set(hashes.tolist()) else restrictions
        #: For each word the places where it stands, counted from the end, as bits.
        self.bits: dict[int, int] = {}
        for k, h in enumerate(hashes[::-1].tolist()):
            self.bits[h] = self.bits.get(h, 0) | 1 << k

    def held(self, block: list[int]) -> tuple[int, int]:
        """(how many of the notice's words the block has in order, how many of its last words that takes)."""
        full = (1 << self.n) - 1
        open_, best, length = full, 0, 0
        for k, h in enumerate(reversed(block), 1):
            if h in self.bits:
                # Each bit that is cleared makes the longest common subsequence one word longer.
                step = open_ & self.bits[h]
                open_ = ((open_ + step) | (open_ - step)) & full
                if self.n - open_.bit_count() > best:
                    best, length = self.n - open_.bit_count(), k
        return best, length

    def blocks(self, hashes: np.ndarray, near: np.ndarray) -> list[tuple[int, int]]:
        """(start, words held) of the matching blocks of a text that don't overlap. ``near``: where starters stand."""
        around = np.arange(1 - self.longest, self.longest)
        region = near[:, None] + around
        found = np.where((region >= 0) & (region < len(hashes)), hashes[np.clip(region, 0, len(hashes) - 1)], 0)
        distinct = sum((found == w).any(axis=1).astype(np.int64) for w in self.words)
        near = near[distinct >= len(self.words) - (self.n - self.least)]
        ends = np.unique(near[:, None] + np.arange(self.longest))
        ends = ends[ends < len(hashes)]
        out: list[tuple[int, int, int]] = []
        for end in ends[np.isin(hashes[ends], self.words)].tolist():
            block = hashes[max(0, end + 1 - self.longest):end + 1].tolist()
            held, length = self.held(block)
            if held < self.least or not self.needed <= set(block[-length:]) or self.barred & set(block[-length:]):
                continue
            start = end + 1 - length
            if not out or start > out[-1][2]:
                out.append((start, held, end))
            elif held > out[-1][1]:
                out[-1] = (start, held, end)
        return [(start, held) for start, held, _ in out]


def _scan(notices: list[_Notice], phrases: list[tuple[str, np.ndarray]]):
    starters = np.unique(np.concatenate([x.starters for x in notices]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, data in words.pieces(batch.column("text")):
                n_rows = len(bounds) - 1
                hashes, wb, _, _ = words.word_hashes(bounds, data, _SEPARATORS)
                row_of = np.repeat(np.arange(n_rows), np.diff(wb))
                places: list[list[tuple[int, str]]] = [[] for _ in range(n_rows)]
                for label, phrase in phrases:
                    n = len(hashes) - len(phrase) + 1
                    if n <= 0:
                        continue
                    hit = hashes[:n] == phrase[0]
                    for k in range(1, len(phrase)):
                        hit &= hashes[k:n + k] == phrase[k]
                    hit &= row_of[:n] == row_of[len(phrase) - 1:]
                    for at in np.flatnonzero(hit):
                        places[row_of[at]].append((int(at - wb[row_of[at]]), label))

                blocks: list[list[dict]] = [[] for _ in range(n_rows)]
                holders = np.flatnonzero(np.isin(hashes, starters))
                for notice in notices:
                    near = holders[np.isin(hashes[holders], notice.starters)]
                    for r in np.unique(row_of[near]):
                        here = near[np.searchsorted(near, wb[r]):np.searchsorted(near, wb[r + 1])] - wb[r]
                        blocks[r] += [{"first_word": start, "label": notice.label, "containment": held / notice.n}
                                      for start, held in notice.blocks(hashes[wb[r]:wb[r + 1]], here)]
                ids = batch.column("doc_id").slice(row, n_rows).to_pylist()
                out = []
                for r in range(n_rows):
                    base = sorted({label for _, label in places[r]})
                    every = sorted(set(base) | {x["label"] for x in blocks[r]})
                    at = [p for p, _ in places[r]]
                    score = 1.0 if base else max((x["containment"] for x in blocks[r]), default=0.0)
                    out.append({"doc_id": ids[r], "n_words": int(wb[r + 1] - wb[r]), "n_base": len(at),
                                "first_word": min(at, default=None), "last_word": max(at, default=None),
                                "base_labels": ",".join(base), "labels": ",".join(every), "score": score,
                                "blocks": sorted(blocks[r], key=lambda x: x["first_word"])})
                yield pa.RecordBatch.from_pylist(out, _SCHEMA)
    return run


_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("blocks", pa.list_(pa.struct([("first_word", pa.int64()), ("label", pa.string()), ("containment", pa.float64())])))])


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, phrases: Mapping[str, str] = PHRASES,
                  min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """License phrases and notices in every row of ``docs`` (doc_id, text).

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. ``n_base`` counts the places of ``phrases``; ``first_word`` and
    ``last_word`` are the smallest and largest word position where one starts,
    else null. ``blocks`` lists the runs of words that hold at least
    ``min_containment`` of a notice's words in order and are about as long as the
    notice, with its words of ``TELLING``; line breaks don't matter. ``labels``
    joins the labels of both. ``score`` is 1 with a phrase, else the best containment, else 0. Null
    and empty texts have no words. Every row gets a result, repeated ones too.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    wanted = np.unique(np.concatenate([_word_hashes(text) for text in notices]))
    counted = texts.select("text").mapInArrow(_document_counts(wanted), "word bigint, n bigint")
    counts = np.zeros(len(wanted), np.int64)
    for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect():  # one row for each word of the notices
        counts[r["word"]] = r["n"]
    rank = dict(zip(wanted.tolist(), counts.tolist()))
    compared = [_Notice(label, text, rank, min_containment) for text, label in notices.items()]
    looked_up = [(label, _word_hashes(phrase)) for phrase, label in phrases.items()]
    return texts.mapInArrow(_scan(compared, looked_up), _RESULT)
