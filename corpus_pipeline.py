"""Turn raw documents into token ids for training, stage by stage.

Toxic documents go, one document of each group of near copies stays, passages
that occur elsewhere are cut out, documents that hold benchmark passages go, and
the rest is encoded.  Every stage is written to shared storage before the next
one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from wattline.llm import byte_bpe, decontamination, jaccard_join, suffix_dedup, toxicity
from wattline.sources.tables import new_workspace, read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


#: Documents handed to Python at once; whole texts are long, and executors hold several batches side by side.
BATCH_ROWS = 1000


def in_small_batches(stage: Stage) -> Stage:
    """The stage with Arrow batches of ``BATCH_ROWS`` documents."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, tables_dir)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.without_toxic(docs, read_table(spark, tables_dir, "labels"))


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group linked by four fifths of its five-word n-grams."""
    return jaccard_join.one_of_each_group(docs)


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that start in an earlier place too."""
    return suffix_dedup.with_unique_passages(docs)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents with passages of benchmark items."""
    return decontamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


@in_small_batches
def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add token ids to every document."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    return byte_bpe.encode(docs, ranks)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    folder = new_workspace(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
