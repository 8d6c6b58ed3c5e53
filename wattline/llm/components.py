"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.sources.tables import new_workspace

#: A table of edges is cut into tasks of about this many.
TASK_EDGES = 1_000_000


def hung_on_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within one task's edges, link every node to the smallest one it is connected with."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        path = []
        while (parent := above.get(node, node)) != node:
            path.append(node)
            node = parent
        for passed in path:
            above[passed] = node
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                above[max(a, b)] = min(a, b)
    nodes = list(above)
    yield pa.RecordBatch.from_pydict(
        {"a": pa.array(nodes, pa.int64()), "b": pa.array([root(n) for n in nodes], pa.int64())}
    )


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to; from edges (a, b).

    Every task first joins up its own edges.  While components still reach across
    tasks, each node hands its smallest neighbour to its larger ones, then to its
    smaller ones, and tasks join up again; rounds are about the logarithm of the
    longest chain.  Every round is a table in shared storage.  Nodes without
    edges are not returned.
    """
    spark = edges.sparkSession
    folder = new_workspace(spark, "components")
    tasks = -(-edges.count() // TASK_EDGES) or 1

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.select("a", "b").coalesce(tasks).mapInArrow(hung_on_smallest, "a long, b long").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def to_smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))

    def across_tasks(pairs: DataFrame) -> bool:
        """Whether a node hangs on two others, or on one that hangs on a third."""
        ends = pairs.select(F.explode(F.array(F.struct("a", F.lit(1).alias("up")), F.struct(F.col("b").alias("a"), F.lit(0).alias("up")))))
        seen = ends.groupBy("col.a").agg(F.sum("col.up").alias("up"), F.min("col.up").alias("low"))
        return not seen.where("up > 1 or (up = 1 and low = 0)").isEmpty()

    current = stored(edges, "start")
    k = 0
    while tasks > 1 and across_tasks(current.distinct()):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(to_smallest(both), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a != b").distinct(), f"large-{k}")
        small = large.join(to_smallest(large), "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            small.select("a", F.col("m").alias("b"))
        )
        current = stored(small.where("a != b").distinct(), f"small-{k}")
        k += 1
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).distinct()
