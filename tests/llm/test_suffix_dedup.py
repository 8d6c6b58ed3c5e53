"""Removed bytes against a search through all windows in order."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wattline.llm import suffix_dedup, suffix_sort


def expected(texts):
    seen, rows = set(), []
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 99):
            window = data[k : k + 100]
            if window in seen:
                gone[k : k + 100] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        rows.append((i, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    return rows


def made_up(seed: int) -> list[str | None]:
    """Invented texts: shared passages in new surroundings, copies, periodic and short texts."""
    rnd = random.Random(seed)
    noise = lambda n: "".join(rnd.choices("abcdefé ", k=n))
    shared = [noise(n) for n in (60, 90, 99, 100, 101, 180, 400)]
    texts: list[str | None] = []
    for _ in range(60):
        texts.append(noise(rnd.randrange(50)) + rnd.choice(shared) + noise(rnd.randrange(150)) + rnd.choice(shared))
    texts += [None, "", "x" * 99, "x" * 100, "x" * 101, "x" * 700, "ab" * 300, ("abc" * 40 + "-") * 6, texts[0], texts[1]]
    texts += [shared[5] * 3, noise(90) * 3, noise(37) * 5 + noise(50)]
    rnd.shuffle(texts)
    return texts


@pytest.mark.parametrize("most", [2000, 3])
def test_equals_search_in_order(spark, monkeypatch, most):
    monkeypatch.setattr(suffix_dedup, "SORTED_STRETCHES", most)
    texts = made_up(most)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start long")
    rows = suffix_dedup.without_repeats(docs.repartition(5)).collect()
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows)
    for a, b in zip(got, expected(texts), strict=True):
        assert a == b


def test_runs_of_many_lengths(spark, monkeypatch):
    """Runs of one character equal each other in part, also where their anchor has too many stretches to sort."""
    monkeypatch.setattr(suffix_dedup, "SORTED_STRETCHES", 3)
    texts = ["-" * n for n in (120, 140, 99, 163, 100, 187, 350)]
    texts += [f"made up {n} " + "-" * n + f" text {n}" for n in (111, 135, 158, 420)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = suffix_dedup.without_repeats(docs.repartition(3)).collect()
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows)
    assert got == expected(texts)


def test_suffix_order():
    rnd = np.random.default_rng(4)
    for n in [*range(1, 30), 500]:
        symbols = rnd.integers(1, 4, n)
        order = sorted(range(n), key=lambda i: symbols[i:].tolist())
        assert np.argsort(suffix_sort.ranks(symbols)).tolist() == order


def test_pipeline_form_keeps_columns(spark):
    docs = spark.createDataFrame([(1, "é" * 80, "a"), (2, "é" * 80, "b"), (3, None, "c")], "doc_id long, text string, lang string")
    rows = suffix_dedup.with_unique_passages(docs)
    assert rows.columns == docs.columns
    assert sorted(r.doc_id for r in rows.collect()) == [1, 3]
    assert suffix_dedup.with_unique_passages(docs.limit(0)).count() == 0


def test_without_ids_and_with_awkward_columns(spark):
    """Documents without an id keep their text; a column name may hold a dot."""
    passage = "a passage that two documents share, long enough to be cut where it comes a second time. " * 3
    docs = spark.createDataFrame([(1, passage, 0), (2, "x " + passage + " y", 0), (None, passage, 0)], "doc_id long, text string, `a.b` int")
    kept = suffix_dedup.with_unique_passages(docs)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert len(texts[2]) < 100 and texts[None] == passage and len(texts) == 3
