"""Corpus operators against plain Python versions, round trips and planted cases. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import random
import re
import textwrap
import zipfile
from collections import Counter, defaultdict

import pytest

from shiftcast.llm import (exact_shards, language_id, license_blocks, ngram_join, pfair_mixing, quality_ratio,
                           template_leaks, web_archives)

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}é" for _ in range(n)]


def made_up_documents() -> list[tuple]:
    rng = random.Random(11)
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one two"), (4, "One TWO"), (5, "word"), (6, "a b c d e")]
    for k in range(10, 60):
        rows.append((k, " ".join(prose(rng, rng.randint(3, 150)))))
    for start in range(100, 400, 100):
        base = prose(rng, rng.randint(60, 200))
        for k in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((start + k, " ".join(copy)))
    return [*rows, (900, rows[20][1]), (901, rows[20][1])]


def frame(spark, rows, schema="doc_id long, text string"):
    """Rows over a few partitions, with extra columns whose names are used inside the operators."""
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, schema).repartition(3).withColumns(
        {c: F.lit(None).cast("string") for c in ("id", "n", "words", "component", "key")})


def test_near_duplicates_equal_all_pairs(spark):
    rows = made_up_documents()

    def shingles(text):
        found = SPACE.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()

    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    found = ngram_join.near_duplicate_groups(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_of_odd_tables(spark):
    assert ngram_join.near_duplicate_groups(frame(spark, [])).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    found = sorted(((r.doc_id or 0), r.component_id) for r in ngram_join.near_duplicate_groups(frame(spark, rows)).collect()
                   if r.component_id is not None)
    assert found == [(0, 1), (1, 1), (1, 1)]


def test_archives_round_trip(spark, tmp_path):
    rng = random.Random(2)
    shared = "<p>é" + "x" * 1200
    rows = [(k, f"http://a.example/{k}", rng.choice([shared, "short", None, "", "\r\n\r\n" + "y" * rng.randint(900, 2000)]))
            for k in range(120)]
    pages = frame(spark, rows, "page_id long, url string, html string")
    archives = web_archives.write_archives(pages, f"file://{tmp_path}/archives")
    found = {r.page_id: r for r in web_archives.read_archives(archives).collect()}
    last = {}
    for i, _, html in rows:
        last[html] = i
    for i, url, html in rows:
        body, r = (html or "").encode(), found[i]
        refers = last[html] if len(body) >= 1000 and last[html] != i else None
        assert (r.url, r.payload_bytes, r.payload_digest, r.refers_to, r.record_type, r.intact) == (
            url, len(body), hashlib.sha1(body).hexdigest(), refers, "response" if refers is None else "revisit", True)
    assert len(found) == len(rows)
    assert web_archives.read_archives(web_archives.write_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_members_of_a_zip64_file():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        with z.open("a", "w", force_zip64=True) as f:
            f.write(b"first")
        z.writestr("b", b"second")
        z.comment = b"a comment"

    class File:
        def read_at(self, n, at):
            return out.getvalue()[at:at + n]

    members = web_archives.stored_members(File(), len(out.getvalue()))
    assert {k: out.getvalue()[a:a + n] for k, (a, n) in members.items()} == {"a": b"first", "b": b"second"}


def test_license_phrases_and_notices(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted provided the following"
    texts = [None, "", "MIT-License and mit license", "the GNU General\nPublic  LICENSE, apache license", notice + " conditions are met",
             "mité license", "general public", "x " * 5000 + "Apache License", "permission to use the source"]
    found = {r.doc_id: r for r in license_blocks.scan_licenses(frame(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for phrase, label in license_blocks.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        at, r = [k for k, _ in places], found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert found[4].labels == "bsd" and found[8].labels == ""


def test_license_notices_wrapped_over_lines(spark):
    notices = list(license_blocks.NOTICES.items())
    wrapped = ["Some code.\n\n" + textwrap.fill(text, 72, initial_indent=" * ", subsequent_indent=" * ") + "\n */\nMore of it."
               for text, _ in notices]
    # The words of a notice that are strewn over a long line don't make one.
    strewn = " and so on for a long while ".join(["released", "under", "the", "mit", "license"])
    rows = list(enumerate([*wrapped, strewn, "\n".join(wrapped[1:2] * 3)]))
    found = {r.doc_id: r for r in license_blocks.scan_licenses(frame(spark, rows)).collect()}
    assert [found[k].labels for k in range(len(notices))] == [label for _, label in notices]
    assert found[len(notices)].labels == "" and len(found[len(notices) + 1].blocks) == 3


def test_licenses_that_differ_by_a_word(spark):
    expected = {
        "Released under the Apache License": "apache", "Released under the BSD License": "bsd", "Released under the Foo License": "",
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-NC 4.0": "cc-by-nc", "Licensed under CC BY-SA 4.0": "",
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.": "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc"}
    found = license_blocks.scan_licenses(frame(spark, list(enumerate(expected)))).collect()
    assert {list(expected)[r.doc_id]: r.labels for r in found} == expected


def test_languages_of_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "12 34 !", None), (-3, "", "fr"), (None, "the and of that", "en")], docs.schema)
    found = language_id.identify_languages(docs.union(odd)).join(docs.select("doc_id", "lang"), "doc_id", "left").collect()
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id in (-1, -2, -3)} == {-1: "und", -2: "und", -3: "und"}
    tested = [r for r in found if r.held_out and r.lang and r.lang_pred != "und"]
    assert len(tested) > 100 and sum(r.lang == r.lang_pred for r in tested) > 0.97 * len(tested)
    assert all(0 <= r.score <= 1 for r in found)
    assert language_id.identify_languages(docs.limit(0)).count() == 0


def test_languages_of_many_rows_without_an_id(spark, monkeypatch):
    monkeypatch.setattr(language_id, "BATCH_ROWS", 10)
    docs = spark.createDataFrame([(None, "the and of that", None)] * 35, "doc_id long, text string, lang string").coalesce(1)
    assert [r.lang_pred for r in language_id.identify_languages(docs).collect()] == ["und"] * 35


def test_questions_asked_again_with_other_values(spark):
    item = "A train leaves the old station at 40 km per hour while Anna walks 12 miles along the river before noon."
    again = item.replace("40", "65").replace("Anna", "Robert").replace("12", "9")
    other = "The committee met on a quiet afternoon and talked about new trees for the park near the river."
    rows = [(1, f"Some text. {again} More text follows here."), (2, other), (3, None), (4, ""), (5, item), (6, item[:30]), (None, item)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short"), (None, item)], "item_id long, text string")
    leaks = template_leaks.benchmark_leaks(frame(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(1, 7), (5, 7)]
    assert template_leaks.benchmark_leaks(frame(spark, []), benchmark.limit(0)).count() == 0


def test_copies_without_capitals_or_punctuation(spark):
    item = ("A train leaves the old station at 40 km per hour while Anna walks 12 miles along the river before noon. "
            "Later Peter sees her. How far did Anna walk?")
    rows = [(1, item.lower()), (2, item.upper()), (3, re.sub(r"[.?]", "", item)),
            (4, item.replace("Anna", "Mary Ann").replace("40", "37.5")), (5, "Nothing of the kind is asked here. " * 5)]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    leaks = template_leaks.benchmark_leaks(frame(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in leaks) == [(k, 7, 0) for k in range(1, 5)]


def test_shards_have_exact_sizes(spark):
    ids = [(k, None) for k in range(1000)] + [(None, None), (5, None), (5, None)]
    found = exact_shards.shuffled_shards(frame(spark, ids).select("doc_id", "n"), 7).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(found) == len(ids) and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert exact_shards.shuffled_shards(frame(spark, []).select("doc_id")).count() == 0


def test_hypergeometric_draws(spark):
    from math import comb

    from pyspark.sql import functions as F

    total, marked, drawn, n = 30, 12, 9, 20_000
    x = exact_shards.hypergeometric(*(F.lit(v).cast("long") for v in (total, marked, drawn)), (F.col("id") + 0.5) / n)
    counts = Counter(r.x for r in spark.range(n).select(x.alias("x")).collect())
    for k in range(drawn + 1):
        p = comb(marked, k) * comb(total - marked, drawn - k) / comb(total, drawn)
        assert counts[k] / n == pytest.approx(p, abs=2 / n)


def test_mixture_stays_within_a_block(spark):
    rng = random.Random(1)
    rows = [(k, rng.choice(["a"] * 6 + ["b"] * 3 + ["c", None])) for k in range(6000)]
    docs = frame(spark, rows, "doc_id long, source string")
    weights = {"a": 0.5, "b": 0.3, "c": 0.1}
    plan = pfair_mixing.mixing_plan(docs, weights)
    blocks = [(b.slot, p.source, b.release, b.deadline) for p in plan.collect() for b in p.blocks]
    assert sorted(s for s, *_ in blocks) == list(range(len(blocks)))
    assert all(release <= slot < deadline for slot, _, release, deadline in blocks)
    mixed = pfair_mixing.mixed(docs, weights)
    assert sorted(r.doc_id for r in mixed.collect()) == list(range(6000)) and mixed.columns == docs.columns
    assert pfair_mixing.mixed(docs.limit(0)).count() == 0


def test_quality_figures(spark):
    rng = random.Random(4)
    rows = [(0, None), (1, ""), (2, " \n \n"), (3, "a b c a b c\na b c a b c"), (4, "#$ |\n|\n|\n x"), (5, "é" * 10)]
    for k in range(6, 60):
        words = prose(rng, rng.randint(1, 200), rng.choice([3, 8, 400]))
        rows.append((k, "".join(w + rng.choice(" \n\t") for w in words)))
    labels = spark.createDataFrame([(k, int(k % 2), 0) for k in range(0, 60, 3)] + [(4, None, None), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality_ratio.judge_quality(frame(spark, rows), labels).collect()}
    for i, text in rows:
        text = text or ""
        words = SPACE.findall(text)
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if SPACE.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)
        assert not (failed and r.kept)
    assert quality_ratio.judge_quality(frame(spark, []), labels.limit(0)).count() == 0
