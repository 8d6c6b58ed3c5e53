"""Gradients against differences, held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wattline.llm import toxicity

ALPHABET = "abcdefghij"


def made_up(rnd: random.Random, toxic: bool) -> str:
    """Invented words; a toxic text holds a few harsh ones, some of them with unknown endings."""
    word = lambda: "".join(rnd.choices(ALPHABET, k=rnd.randrange(2, 8)))
    text = [word() for _ in range(rnd.randrange(20, 120))]
    for _ in range(3 * toxic):
        text[rnd.randrange(len(text))] = rnd.choice(["zounds", "vermin" + word()])
    return " ".join(text)


@pytest.fixture(scope="module")
def model():
    rnd = random.Random(1)
    labels = [i % 2 for i in range(400)]
    return toxicity.train([made_up(rnd, bool(y)) for y in labels], labels)


def test_gradients():
    rnd = np.random.default_rng(0)
    network = toxicity.Network.fresh()
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    x, y = rnd.random((5, 3, toxicity.INPUTS)), np.array([1.0, 0.0, 1.0])

    def loss():
        p = network.score(x)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, gradient in network.gradients(x, y).items():
        w = network.weights[name].reshape(-1)
        for k in {0, len(w) // 2, len(w) - 1}:
            kept, step = w[k], 1e-3
            w[k] = kept + step
            above = loss()
            w[k] = kept - step
            below = loss()
            w[k] = kept
            assert abs((above - below) / 2 / step - gradient.reshape(-1)[k]) < 1e-3, name


def test_unseen_texts(model):
    rnd = random.Random(2)
    labels = np.array([i % 2 for i in range(200)], bool)
    scores, at = toxicity.scorer(model)([made_up(rnd, bool(y)) for y in labels])
    assert np.mean((scores >= toxicity.THRESHOLD) == labels) > 0.95


def test_a_passage_deep_in_a_long_text_is_found(model):
    rnd = random.Random(3)
    parts = [made_up(rnd, False) for _ in range(500)]
    clean = " ".join(parts)
    parts.insert(400, "zounds verminabc zounds")
    scores, at = toxicity.scorer(model)([clean, " ".join(parts)])
    place = toxicity.words(" ".join(parts)).index("zounds")
    assert scores[0] < toxicity.THRESHOLD <= scores[1] and abs(at[1] - place) <= toxicity.WINDOW


def test_odd_rows(spark, model):
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, "?! 1", "x"), (3, "zounds vermina zounds", "x")],
        "doc_id long, text string, score string",
    )
    rows = toxicity.with_toxicity(docs, model).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.with_toxicity(docs.limit(0), model).count() == 0
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")
    assert toxicity.fit(docs, labels) is None
    assert toxicity.without_toxic(docs, labels).count() == 4


def test_learns_from_long_texts(spark):
    """All clean texts and half of the toxic ones are over SAMPLE_CHARS long."""
    rnd = random.Random(5)
    rows = []
    for i in range(120):
        toxic = i % 2 == 1
        parts = 1 if i % 4 == 1 else 140
        rows.append((i, " ".join(made_up(rnd, toxic) for _ in range(parts)), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert docs.where(f"toxic = 0 and length(text) < {toxicity.SAMPLE_CHARS}").count() == 0
    kept = toxicity.without_toxic(docs.drop("toxic"), docs.select("doc_id", "toxic")).collect()
    assert len(kept) >= 55 and sum(r.doc_id % 2 for r in kept) <= 3
