"""The trie against plain dictionaries of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from wattline.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = conversations[c]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for p, own in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(own) - 1) * (len(p[-1][1].encode()) if p else 0)
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    rows = [
        (m[0], len(p), members[p[:-1]][0] if p else -1, len(m), children[p], leaves[p], saved[p], digest(ends[p]))
        for p, m in members.items()
    ]
    return sorted(rows)


def found(rows) -> list[tuple]:
    return sorted(tuple(-1 if x is None else x for x in r) for r in rows.collect())


@pytest.mark.parametrize("band, piece", [(32, 4096), (3, 5), (2, 2)])
def test_equals_dictionaries(spark, monkeypatch, band, piece):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    rnd = random.Random(band)
    turn = lambda: (rnd.choice(["user", "bot", ""]), rnd.choice(["a", "é", "", "long text " * 9]))  # made-up chat turns
    conversations: dict[int, list] = {}
    for c in rnd.sample(range(1000), 150):
        base = rnd.choice(list(conversations.values()) or [[]])
        conversations[c] = base[: rnd.randrange(60)] + [turn() for _ in range(rnd.randrange(1, 12))]
    conversations |= {2000 + c: conversations[min(conversations)] for c in range(40)}
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rnd.shuffle(rows)
    out = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(6))
    assert found(out) == expected(conversations)


def test_ties_nulls_and_no_rows(spark):
    rows = [(1, 0, "b", "y", ""), (1, 0, "a", "z", ""), (1, None, None, "n", ""), (1, 0, "a", "z", ""), (None, 0, "a", "z", "")]
    out = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert found(out) == expected({1: [("", "n"), ("a", "z"), ("a", "z"), ("b", "y")]})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
