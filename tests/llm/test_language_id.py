"""Held-out accuracy, and probabilities that add up."""

from __future__ import annotations

import numpy as np

from wattline.llm import language_id


def test_held_out_accuracy(spark, sf01):
    found = language_id.document_languages(spark, sf01).where("held_out")
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert len(rows) > 100
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_grams_are_led_in_by_gaps():
    codes, counts, lettered = language_id.grams(["Ab, c", None, "1!", "d"])
    text = lambda c: "".join(chr(int(c) >> 16 * k & 0xFFFF) for k in (3, 2, 1, 0))
    assert [text(c) for c in codes] == ["   a", "  ab", " ab ", "ab c", "b c ", "    ", "    ", "   d", "  d "]
    assert counts.tolist() == [5, 1, 1, 2] and lettered.tolist() == [True, False, False, True]


def test_probabilities_of_a_context_add_up():
    texts = ["abc abd acd", "bcd bca"]
    codes, n = np.unique(language_id.grams(texts)[0], return_counts=True)
    model = language_id.fit(["x"], np.zeros(len(codes), int), codes.view(np.int64), n)
    letters = sorted({int(c) & 0xFFFF for c in codes})
    for context in {int(c) >> 16 for c in codes}:
        following = np.array([context << 16 | a for a in letters], np.uint64)
        total = np.exp(model.log_probability(following)).sum()
        assert 0.8 < total <= 1.0001  # the rest is kept for unseen letters


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "a"), (2, "", "a"), (3, "123", None), (4, "ab " * 300_000, "a"), (5, "a", None)],
        "doc_id long, text string, score string",
    )
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}
    labelled = spark.createDataFrame(
        [(i, t, lang) for i in range(40) for t, lang in (("ab ba ab", "one"), ("xy yx", "two"), (None, "two"), ("q", None))],
        "doc_id long, text string, lang string",
    )
    model = language_id.train(labelled)
    assert sorted(model.languages) == ["one", "two"]
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "one", 5: "one"}
    assert language_id.train(labelled.limit(0)) is None
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_blocks_keep_every_gram(spark, monkeypatch):
    """A model in many blocks gives what one table gives, and a rare language has a limit too."""
    words = {"one": "abcdefgh", "two": "efghijkl", "rare": "mnopqabc"}  # made-up languages
    rows = []
    for lang, letters in words.items():
        for i in range(3 if lang == "rare" else 60):
            text = " ".join(letters[(i * k) % 7 :] + letters[: (i + k) % 5] for k in range(1, 9))
            rows.append((len(rows), text, lang))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts = [t for _, t, _ in rows[::7]] + [rows[-1][1], "abc xyz", None, "é"]
    whole = language_id.train(labelled)
    assert len(whole.blocks) == 1 and np.isfinite(whole.limits).all()
    monkeypatch.setattr(language_id, "BLOCK_CELLS", 60)
    cut = language_id.train(labelled)
    assert len(cut.blocks) > len(words) and cut.languages == whole.languages
    np.testing.assert_allclose(cut.cross_entropy(texts)[0], whole.cross_entropy(texts)[0], rtol=1e-5)
    np.testing.assert_allclose(cut.limits, whole.limits, rtol=1e-5)
