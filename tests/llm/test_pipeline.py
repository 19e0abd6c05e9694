"""The corpus pipeline on the small documents table."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline


def test_stages_follow_each_other(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    out = corpus_pipeline.run(spark, sf_small)
    assert out.columns == [*docs.columns, "shard", "slot"]
    ids = [r.doc_id for r in out.select("doc_id").collect()]
    assert 0.3 * docs.count() < len(ids) == len(set(ids))
    assert out.join(docs, ["doc_id", "text"], "left_semi").count() == len(ids)


def test_one_copy_is_kept_whatever_the_ids(spark):
    """Invented texts on repeated, shared and null ids."""
    first, second, third = (" ".join(f"{w}{k}" for k in range(40)) for w in "abc")
    rows = [(1, first), (1, first), (2, first + " more"), (3, first), (3, second), (None, first), (None, third), (None, third), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (3, second), (None, third), (4, None)], key=str)


def test_leaks_are_dropped_by_row(spark, tmp_path):
    """Invented texts; one id stands on a clean and on a leaked text, and a leaked row has no id."""
    question = "A baker sells 12 loaves in the morning and 30 loaves later, so how many loaves are sold on that day in all"
    clean = "The harbour was quiet that evening and the boats lay still while the town slowly went to sleep under the rain"
    spark.createDataFrame([(7, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, clean, "a"), (1, f"Look at this. {question}", "a"), (None, question, "b"), (2, clean, "b"), (2, clean, "b"), (3, None, "c"), (4, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string")
    kept = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([r for r in rows if question not in (r[1] or "")], key=str)


def test_shards_follow_the_mixture(spark):
    """Every part of a shard has both sources at about their share, though one has most rows."""
    rows = [(k if k % 9 else None, f"text {k}", "big" if k % 10 else None) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(rows, key=str)
    shards = defaultdict(list)
    for r in corpus_pipeline.shard(spark, mixed, "").collect():
        shards[r.shard].append((r.slot, r.source, r.text))
    assert sorted(t for s in shards.values() for _, _, t in s) == sorted(t for _, t, _ in rows)
    sizes = [len(s) for s in shards.values()]
    assert max(sizes) - min(sizes) <= 1
    # The small source has a higher weight than its share of rows, so it ends before the other.
    early = late = 0
    for s in shards.values():
        s.sort()
        assert [slot for slot, _, _ in s] == list(range(len(s)))
        half = len(s) // 2
        early += sum(source is None for _, source, _ in s[:half])
        late += sum(source is None for _, source, _ in s[half:])
    assert early > 1.5 * late
