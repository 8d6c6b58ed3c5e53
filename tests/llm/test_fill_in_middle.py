"""Rearranged texts against a plain loop over a regular expression's tokens."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from wattline.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, seed=42):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    """Invented texts: all kinds of white space, characters of one to four bytes, sentinels, very long words and texts."""
    rnd = random.Random(3)
    parts = ["a", "word", "é", "日本", "😀", " ", "  ", "\n", "\t", "\x0b", "\xa0", " ", "<P>", "\x85"]
    texts = ["".join(rnd.choices(parts[: rnd.choice([5, 12, 14])], k=rnd.randrange(40))) for _ in range(400)]
    long = " ".join("x" * rnd.choice([1, 3, 400]) for _ in range(20_000))
    return [*texts, None, "", " ", "  \n", "x", " x ", long, long, "é" * 100_000, "a " * 300_000]


def test_equals_plain_loop(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in enumerate(texts)], "doc_id long, text string, Output string, `a.b` double")
    out = fim.with_middle_last(docs.repartition(3))
    assert out.columns == ["doc_id", "text", "a.b", "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = {r.doc_id: r for r in out.withColumn("back", fim.restored(out.output, out.form)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(i, text)
        assert r.back == (text or "") and r.text == text
    assert {r.form for r in rows.values()} == {"plain", "spm", "psm"}


def test_index_corrects_every_prediction():
    rnd = np.random.default_rng(1)
    steps = np.where(rnd.random(50_000) < 0.001, 100_000, rnd.integers(1, 12, 50_000))
    firsts = np.array([0, 1, 700, 701, 30_000])
    offsets = np.cumsum(steps)
    for a, b in zip(firsts, [*firsts[1:], len(offsets)]):
        offsets[a:b] -= offsets[a]
    index = fim.RankIndex.fit(offsets, firsts)
    assert (index[np.arange(len(offsets))] == offsets).all()
    assert len(firsts) < len(index.starts) < len(offsets) / 50


def test_document_digests(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = fim.document_middles(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *same, output = expected(r.doc_id, texts[r.doc_id])
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == same
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_null_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (5, None)], "doc_id long, text string")
    rows = fim.with_middle_last(docs).collect()
    assert len(rows) == 3 and len({r for r in rows if r.doc_id is None}) == 1
    assert fim.with_middle_last(docs.limit(0)).count() == 0
