"""Find the stored vectors with the highest inner products, exactly.

Components are scaled to whole numbers, so scores do not depend on the order of
additions.  Every task turns a batch of vectors into postings, one list of rows
and weights for each component.  A query is a sparse row: term by term, its
weight times a posting list is added to one dense array of scores, from which a
partition selects the best.  Tasks keep the best few of each query over all
their batches, and these are merged in one ranking.

Queries are stored in blocks of bounded size.  One pass over the vectors serves
one block, so neither the driver nor a task ever holds more than a block.

Defined results: vectors that are null or hold a null or non-finite component
take no part; components a vector lacks count 0; equal scores rank by the
smaller vec_id; scores beyond the range of a long stay at its ends.  A vector is
never its own result, nor is another row with the same vec_id; repeated queries
give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.sources.tables import new_workspace, read_table

#: Components are multiplied by this and rounded down.
SCALE = 256

#: Numbers in one block of queries; a block is broadcast as 8 bytes each.
BLOCK_NUMBERS = 1 << 23

#: Vectors turned into postings at once, so that an array of scores stays within a processor's cache.
POSTED = 1 << 13

LONG = np.iinfo(np.int64)

FOUND = "number long, query_id long, vec_id long, score long"


def scaled(ids: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole-number components of the usable vectors, filled up with zeros to one width."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)  # null components become NaN
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.floor(SCALE * values)
    bad = np.bincount(owner[~np.isfinite(values)], minlength=len(sizes)) > 0
    bad |= vectors.is_null().to_numpy(zero_copy_only=False) | ids.is_null().to_numpy(zero_copy_only=False)
    table = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    limit = float(1 << 62)
    table[owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.clip(np.nan_to_num(whole), -limit, limit)
    return pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)[~bad], table[~bad]


class Postings:
    """Vectors by component: which rows have it, and with what weight."""

    def __init__(self, ids: np.ndarray, table: np.ndarray):
        order = np.argsort(ids, kind="stable")  # rows then follow the order of ties
        self.ids, table = ids[order], table[order]
        self.largest = int(np.abs(table).max(initial=0))
        self.lists = []
        for column in np.ascontiguousarray(table.T):
            rows = np.flatnonzero(column)
            self.lists.append((slice(None), column) if len(rows) == len(ids) else (rows, column[rows]))
        self.kinds: dict[type, list] = {}

    def as_kind(self, kind: type) -> list:
        """The lists with weights of a number type."""
        if kind not in self.kinds:
            self.kinds[kind] = [(rows, weights.astype(kind)) for rows, weights in self.lists]
        return self.kinds[kind]

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Inner products of one query with all rows, term by term."""
        most = self.largest * int(np.abs(weights).max(initial=0)) * len(terms)
        kind = np.int32 if most < 1 << 31 else np.int64 if most < 1 << 63 else object
        lists, total = self.as_kind(kind), np.zeros(len(self.ids), kind)
        for term, weight in zip(terms.tolist(), weights.tolist()):
            if term < len(lists):
                rows, own = lists[term]
                total[rows] += own * kind(weight) if kind is not object else own * weight
        return np.clip(total, LONG.min, LONG.max).astype(np.int64) if kind is object else total

    def best(self, query_id: int, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows, ties to the smaller id."""
        scores = self.scores(terms, weights)
        own = slice(*np.searchsorted(self.ids, [query_id, query_id + 1]))
        if own.start < own.stop:
            others = np.ones(len(scores), bool)
            others[own] = False
            ids, scores = self.ids[others], scores[others]
        else:
            ids = self.ids
        if len(scores) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
            chosen = np.concatenate([above, level[: k - len(above)]])
            ids, scores = ids[chosen], scores[chosen]
        return ids, scores.astype(np.int64)


def merged(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, ~scores))[:k]  # ~ turns the order round without overflow
    return ids[order], scores[order]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best of ``vectors`` for each of ``queries``.

    Both have ``vec_id`` and ``embedding``.
    """
    spark = vectors.sparkSession
    folder = new_workspace(spark, "vector-search")
    rows, width = queries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks = -(-rows * max(width or 1, 1) // BLOCK_NUMBERS) or 1
    dealt = queries.select("vec_id", "embedding").repartition(blocks).withColumn("block", F.spark_partition_id())
    dealt.write.partitionBy("block").parquet(f"{folder}/queries")
    for block in range(blocks):
        own = spark.read.schema("vec_id long, embedding array<double>").parquet(f"{folder}/queries/block={block}") if rows else queries
        ids, table = scaled(*(c.combine_chunks() for c in own.select("vec_id", "embedding").toArrow().columns))
        search(vectors, ids, table, k).write.parquet(f"{folder}/found/block={block}")
    found = spark.read.schema(f"{FOUND}, block int").parquet(f"{folder}/found")
    rank = F.row_number().over(Window.partitionBy("block", "number").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The best ``k`` of every task for each query of one block."""
    shared = vectors.sparkSession.sparkContext.broadcast((query_ids, queries))  # BLOCK_NUMBERS at most

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, table = shared.value
        sparse = [(terms := np.flatnonzero(row), row[terms]) for row in table]
        best = [(np.empty(0, np.int64),) * 2 for _ in sparse]
        for batch in batches:
            for start in range(0, len(batch), POSTED):
                postings = Postings(*scaled(*batch.slice(start, POSTED).columns))
                for number, (query_id, row) in enumerate(zip(ids.tolist(), sparse)):
                    new = postings.best(query_id, *row, k)
                    best[number] = merged(*(np.concatenate(c) for c in zip(best[number], new)), k)
        if best:
            sizes = [len(found) for found, _ in best]
            columns = np.repeat(np.arange(len(ids)), sizes), np.repeat(ids, sizes), *map(np.concatenate, zip(*best))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["number", "query_id", "vec_id", "score"])

    return vectors.select("vec_id", "embedding").mapInArrow(find, FOUND)


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best matches among all embeddings for each one whose vec_id is divisible by ``every``."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_matches(vectors, vectors.where(F.col("vec_id") % every == 0), k)
