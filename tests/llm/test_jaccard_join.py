"""Components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from wattline.llm import jaccard_join
from wattline.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts, size, percent):
    sets = []
    for t in texts:
        w = WORD.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
        k = min(size, len(w))
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, label))]


def made_up(seed: int) -> list[str | None]:
    """Invented texts: near copies by one or more changed words, a chain of small changes, short and odd ones."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdeÉ", k=3))
    texts: list[str | None] = []
    for _ in range(6):
        base = [word() for _ in range(rnd.randrange(5, 150))]
        texts.append(" ".join(base))
        for _ in range(20):
            own = list(base)
            for _ in range(rnd.randrange(4)):
                own[rnd.randrange(len(own))] = word()
            texts.append(rnd.choice([" ", "\n "]).join(own))
    chain = [word() for _ in range(120)]
    for k in range(25):
        chain[4 * k] = word()
        texts.append(" ".join(chain))
    texts += [None, "", "  ", "a", "A", "a b", "a b c", "a a a a a a", "a a a", "x\xa0y", texts[0], texts[0].upper()]
    rnd.shuffle(texts)
    return texts


@pytest.mark.parametrize("size, percent, last_round", [(3, 90, 3), (5, 80, 0.2)])
def test_equals_all_pairs(spark, monkeypatch, size, percent, last_round):
    monkeypatch.setattr(jaccard_join, "LAST_ROUND", last_round)
    texts = made_up(size)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component long")
    rows = sorted(map(tuple, jaccard_join.link_similar(docs.repartition(5), size, percent).collect()))
    assert rows == expected(texts, size, percent)


@pytest.mark.parametrize("most", [1_000_000, 9])
def test_components_of_a_chain(spark, monkeypatch, most):
    monkeypatch.setattr("wattline.llm.components.TASK_EDGES", most)
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 99), (99, 100), (7, 7)], "a long, b long").repartition(8)
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {99: 99, 100: 99}


def test_one_of_each_group(spark):
    """Copies, a near copy, documents without an id or words, and awkward column names."""
    base = " ".join(f"w{i}" for i in range(100))
    texts = [(7, base), (3, base + " more"), (9, base.upper()), (4, "other words entirely here now"), (None, base), (None, base), (5, None), (6, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, `a.b` string")
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.where("text is not null").collect()) == sorted(
        [(3, base + " more"), (4, "other words entirely here now"), (0, base), (0, base)]
    )
    assert sorted(r.doc_id for r in kept.where("text is null").collect()) == [5, 6]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.link_similar(docs).count() == 0
    assert jaccard_join.one_of_each_group(docs).count() == 0
