"""Best matches against exact whole-number products of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from wattline.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, score string"


def expected(rows, queries, k=5):
    """(query_id, rank, vec_id, score) by Python's unbounded integers."""
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and usable(v)]
    out = []
    for q, a in whole:
        if queries(q):
            scores = [(-max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(a, b)))), i) for i, b in whole if i != q]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, posted", [(1 << 23, 1 << 13), (40, 7)])
def test_equals_all_products(spark, monkeypatch, block, posted):
    monkeypatch.setattr(vector_search, "BLOCK_NUMBERS", block)
    monkeypatch.setattr(vector_search, "POSTED", posted)
    rnd = np.random.default_rng(2)
    dense = [(i, rnd.normal(0, 0.2, 12).tolist()) for i in range(60)]
    sparse = [(i, (rnd.integers(-2, 3, 12) * (rnd.random(12) < 0.3)).astype(float).tolist()) for i in range(60, 120)]
    odd = [(200, None), (201, []), (202, [1.0, None]), (203, [float("nan")] * 12), (204, [float("inf")]), (205, [0.5])]
    odd += [(210 + i, dense[0][1]) for i in range(9)] + [(230, [1e9] * 12), (231, [1e8, -1e9]), (None, [1.0] * 12), (-10, [0.3] * 20)]
    rows = dense + sparse + odd
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(5)
    found = vector_search.top_matches(vectors, vectors.where("vec_id % 5 = 0"))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 5 == 0)


def test_few_repeated_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0], ""), (0, [1.0], ""), (1, [0.5], "")], SCHEMA)
    assert sorted(map(tuple, vector_search.top_matches(few, few.where("vec_id = 0")).collect())) == [(0, 1, 1, 32768)] * 2
    assert vector_search.top_matches(few, few.limit(0)).count() == 0
    assert vector_search.top_matches(few.limit(0), few).count() == 0


def test_stored_embeddings(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    want = expected([(r.vec_id, r.embedding) for r in table], lambda i: i % 50 == 0)
    assert sorted(map(tuple, vector_search.nearest_vectors(spark, odd_dir).collect())) == want
