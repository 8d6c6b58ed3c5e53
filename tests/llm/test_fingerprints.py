"""Fingerprints tell equal texts, near texts and where they differ."""

from __future__ import annotations

from wattline.llm import fingerprints as fp

LONG = "\n\n".join("\n".join(f"section {s} paragraph {p} " + "word " * 30 for p in range(4)) for s in range(3))

#: Made-up pairs: text, other text, and the least and greatest likeness to expect.
PAIRS = [
    (LONG, LONG, 1.0, 1.0),
    (LONG, LONG.replace("section 1 paragraph 2", "section 1 paragraph X"), 0.6, 0.999),
    (LONG, "entirely other words here", 0.0, 0.0),
    (None, "", 1.0, 1.0),
    (None, "x", 0.0, 0.0),
    ("a\n\nb", "a\n\n\nb", 0.99, 1.0),
    ("é" * 200_000, "é" * 200_001, 0.5, 1.0),
    ("a\n\nb", "a\nb", 0.99, 1.0),
]


def frame(spark):
    rows = [(i, a, b, "x") for i, (a, b, _, _) in enumerate(PAIRS)]
    pairs = spark.createDataFrame(rows, "doc_id long, text string, other string, fingerprint string")
    return fp.with_fingerprint(fp.with_fingerprint(pairs, "text", "fingerprint"), "other", "changed")


def test_roots_and_likeness(spark):
    rows = frame(spark).select("doc_id", "fingerprint", "changed", fp.likeness("fingerprint", "changed").alias("near"))
    for r in rows.collect():
        a, b, low, high = PAIRS[r.doc_id]
        assert low <= r.near <= high, r.doc_id
        assert (r.fingerprint == r.changed) == ((a or "") == (b or ""))


def test_changed_paragraphs(spark):
    rows = frame(spark).where("doc_id < 2").select("doc_id", fp.changed_paragraphs("fingerprint", "changed").alias("at"))
    found = {r.doc_id: [tuple(x) for x in r["at"]] for r in rows.collect()}
    assert found == {0: [], 1: [(1, 2)]}


def test_empty_table_and_native_plan(spark):
    empty = frame(spark).limit(0)
    assert empty.count() == 0
    plan = frame(spark)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
