"""Benchmark passages against a search over every window of every document."""

from __future__ import annotations

import random
import re

from wattline.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item, question in items:
        q = words(question)
        for k in range(max(1, len(q) - window + 1) if q else 0):
            part = q[k : k + window]
            for i in range(len(own) - len(part) + 1):
                if own[i : i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    found.add(item)
    return len(own), len(hit), sorted(found)


def test_equals_brute_force(spark):
    rnd = random.Random(3)
    made_up = lambda n: " ".join(rnd.choices(["Is", "über", "to", "a1", "x-y"], k=n))
    items = [(str(i), made_up(rnd.choice([2, 9, 12, 30]))) for i in range(12)] + [("12", None), ("13", "?!"), ("14", "Is")]
    texts = [made_up(60) for _ in range(40)]
    texts += [f"({t.upper()})...  {items[3][1]}, end" for t in texts[:9]] + [None, "", "...", texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, N_hit string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for limit in (1 << 20, 200):  # one automaton, and several passes
        rows = decontamination.find_benchmark_passages(docs, benchmark, limit=limit).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.n_words, r.n_hit, r.hit_items) == expected(texts[r.doc_id], items)
            for s in r.hit_spans:
                assert words(texts[r.doc_id][s.start : s.end]) == words(texts[r.doc_id])[s.first_word : s.end_word]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("1", "a b")], "item_id string, text string")
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).first().n_hit == 0
    assert decontamination.find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert decontamination.without_contaminated(docs, benchmark).count() == 0


def test_items_without_an_id(spark):
    """Made-up items that lack an id are found like others, each as one item."""
    docs = spark.createDataFrame([(1, "so one two three, then four five six"), (2, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two three"), (None, "four five six"), ("a", None)], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, len(r.hit_items)) for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert found == {1: (6, 2), 2: (0, 0)}
    assert [r.doc_id for r in decontamination.without_contaminated(docs, items).collect()] == [2]
