"""The prefix trie against a plain one, on conversations made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from crawlsift.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_trie(rows, ids=()):
    turns = defaultdict(list, {c: [] for c in ids})
    for conv_id, turn, role, text, _ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[c]))
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    return sorted((m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize("stretch, many", [(trie.STRETCH, trie.MANY_CHILDREN), (3, 2)])
def test_trie_equals_a_plain_one(spark, monkeypatch, stretch, many):
    monkeypatch.setattr(trie, "MANY_CHILDREN", many)
    monkeypatch.setattr(trie, "SHARD_ROWS", 200)
    rng = random.Random(3)
    # copies of one conversation, shared beginnings, long ones, and null roles, texts and turns
    rows = [(c, t, "user", f"common {t}", 1) for c in range(40) for t in range(4)]
    rows += [(c, t, rng.choice(["user", None]), rng.choice(["é", "b", None]), 1) for c in range(40, 120) for t in range(rng.randint(1, 12))]
    rows += [(c, t, "user", "same", 1) for c in (7000, 8000) for t in range(c // 1000 * 5)] + [(9000, None, "user", "x", 1)]
    ids = spark.createDataFrame([(c,) for c in {r[0] for r in rows} | {9001}], "conv_id long")
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, stretch).collect()
    assert sorted(map(tuple, got)) == plain_trie(rows, [9001])


def test_no_conversations_give_no_rows(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_minimal_and_unknown_digests_have_none():
    a, b = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    table = trie.SlotTable(a, b)
    assert sorted(table.slots(a, b)) == list(range(5000))
    assert (table.slots(a, b + np.uint64(1)) == -1).all()
