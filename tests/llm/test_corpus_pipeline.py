"""The stages one after another over a small folder of tables."""

from __future__ import annotations

import corpus_pipeline


def test_run(spark, odd_dir):
    before = spark.read.parquet(f"{odd_dir}/documents.parquet")
    after = corpus_pipeline.run(spark, odd_dir)
    assert after.columns == [*before.columns, "n_tokens", "token_ids", "piece_ends"]
    assert 0.5 * before.count() < after.count() < before.count()
    assert after.select("doc_id").distinct().count() == after.count()
