"""Near-duplicate lines, against a comparison of all pairs."""

from __future__ import annotations

import random

from shiftcast.llm import line_join


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, list[int]]:
    before, out = [], {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        out[doc_id] = []
        for k, line in enumerate((text or "").split("\n")):
            words = set(line.lower().split())
            if len(line.strip()) < line_join.MIN_CHARS and not any(c.isalnum() for c in line):
                continue
            if any(100 * len(words & w) >= line_join.PERCENT * len(words | w) for w in before):
                out[doc_id].append(k)
            before.append(words)
    return out


def made_up_texts() -> list[tuple[int, str | None]]:
    """Invented lines with exact repeats, changed words and odd rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefé", k=rng.randint(2, 6))) for _ in range(300)]
    pool = [rng.choices(vocabulary, k=rng.randint(4, 25)) for _ in range(60)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "\n\n"), (3, "- - - - - - - - - - - -")]
    for k in range(4, 90):
        lines = []
        for _ in range(rng.randint(1, 6)):
            words = list(rng.choice(pool))
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            lines.append(" ".join(words) if rng.random() < 0.9 else "Short one")
        rows.append((k, "\n".join(lines)))
    return rows


def test_equals_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = line_join.repeated_lines(docs)
    assert {r.doc_id: sorted(r.removed) for r in found.collect()} == brute_force(rows)
    left = line_join.without_repeated_lines(docs, found)
    removed = brute_force(rows)
    expected = {i: t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in removed[i]) for i, t in rows}
    assert {r.doc_id: r.text for r in left.collect()} == expected


def test_short_lines(spark):
    docs = spark.createDataFrame([(1, "Read more\n}\n谢谢\n\n7"), (2, "}\nread more\n谢谢\n\nRead this\n7")], "doc_id long, text string")
    assert {r.doc_id: sorted(r.removed) for r in line_join.repeated_lines(docs).collect()} == {1: [], 2: [1, 2, 5]}


def test_repeated_rows_and_null_ids(spark):
    line = "one two three four five six seven"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line), (None, "other words stand on this line")],
                                 "doc_id long, text string").withColumn("line", line_join.F.lit(1))
    assert sorted((r.doc_id or 0, r.n_removed) for r in line_join.repeated_lines(docs).collect()) == [
        (0, 0), (1, 0), (1, 0), (2, 1)]


def test_white_space_and_case(spark):
    docs = spark.createDataFrame([(1, "one two  three\tfour five"), (2, " ONE\x0btwo\fthree four\r \t five\r")], "doc_id long, text string")
    assert {r.doc_id: r.removed for r in line_join.repeated_lines(docs).collect()} == {1: [], 2: [0]}


def test_only_words_with_fitting_lines_are_compared_further(spark):
    # Word 1 has one line, word 2 an earlier and a later one, word 3 also one that is much longer, word 4 three alike.
    rows = [(1, 0, 5, 0, 0, 1), (1, 0, 5, 0, 1, 2), (2, 0, 5, 0, 1, 2), (1, 0, 5, 0, 2, 3), (2, 0, 20, 0, 2, 3), (3, 0, 90, 0, 2, 3),
            (1, 0, 50, 0, 0, 4), (2, 0, 50, 0, 0, 4), (3, 0, 51, 0, 0, 4)]
    postings = spark.createDataFrame(rows, "id long, line int, n int, bits long, place int, word int")
    found = line_join._with_earliest(postings).select("word", "id", "of_id", "more").collect()
    assert sorted(tuple(r) for r in found) == [(4, 2, 1, True), (4, 3, 1, True)]


def test_empty_table(spark):
    assert line_join.repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
