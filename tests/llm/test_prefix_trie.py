"""Shared beginnings of conversations against a plain dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from shiftcast.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def plain(conversations):
    """(conv_id, depth): figures of every prefix, worked out one by one."""
    members = {}
    for c, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((c, len(turns) == d))
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in members}
    out = {}
    for p, own in members.items():
        below = [q for q in members if q[:len(p)] == p]
        ends = ",".join(str(c) for c in sorted(c for c, last in own if last))
        out[min(own)[0], len(p)] = (
            min(members[p[:-1]])[0] if p else None, len(own), len(children[p]), sum(not children[q] for q in below),
            sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q), hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(spark, conversations, parts=3):
    rows = prefix_trie.conversation_prefixes(spark.createDataFrame(conversations, SCHEMA).repartition(parts)).collect()
    out = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("shard_turns", [10, 1_000_000])
def test_every_prefix_is_counted(spark, monkeypatch, shard_turns):
    """Invented turns; small shards make most nodes reach over an edge."""
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    pick = random.Random(5)
    said = [("user", "Hi"), ("bot", "Hello"), ("user", ""), (None, "Hi"), ("user", None), ("bot", "Más\U0001f600")]
    rows = [(c, [pick.choice(said) for _ in range(pick.choice((0, 1, 2, 3, 6)))]) for c in range(120)]
    same = [pick.choice(said) for _ in range(40)]
    rows += [(c, same[:pick.choice((15, 16, 17, 32, 33, 40))]) for c in range(5000, 5030)]
    rows += [(20_000 + 5000 * c, same) for c in range(9)] + [(-7, None), (-8, same[:16] + [("user", "Bye")])]
    assert found(spark, rows) == plain(rows)


def test_no_conversation_has_no_node(spark):
    assert found(spark, []) == {} == found(spark, [(None, [("user", "Hi")])])


def test_turns_are_gathered_in_order(spark):
    """Invented turns with missing numbers, roles and texts."""
    turns = spark.createDataFrame(
        [(1, 2, "bot", "b", 0), (1, None, None, "a", 0), (1, 10, "user", None, 0), (None, 1, "user", "x", 0), (2, 1, "b", "2", 0),
         (2, 1, "b", "1", 0)], "conv_id long, turn int, role string, text string, turns int")
    rows = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.gathered(turns).collect()}
    assert rows == {1: [("", "a"), ("bot", "b"), ("user", "")], 2: [("b", "1"), ("b", "2")]}
