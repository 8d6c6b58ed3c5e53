"""Build the prefix trie of conversations: which openings are shared, by how many, and what that saves.

A node is a distinct sequence of first turns.  Its key is made of hashes of its
turns with their positions, joined by exclusive or, so keys come from running
totals that can be taken piece by piece and no conversation has to fit a task.

Totals over subtrees are rolled up by depth bands.  A node adds its values only
to the nodes above it within its band of ``BAND`` levels.  The tops of bands form
a trie of their own, ``BAND`` times less deep, which is completed first in the
same way; its totals then enter the band above each top.  So the number of rounds
is the logarithm of the greatest depth, and no node is copied more than ``BAND``
times in a round.

Defined results: turns follow each other by turn (null first), role and text; a
null role or text is an empty one; repeated rows are turns of their own; rows
without conv_id are left out; conversations without turns are members of the
root; without any conversation there is no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.sources.tables import new_workspace

#: Levels that a node's values climb in one round.
BAND = 32

#: Turns of a conversation whose keys are made in one group.
PIECE = 4096

#: Characters of a text that decide which task sorts a turn; within a task whole texts count.
SORTED_CHARS = 50

VALUES = ("n_leaves", "saved_tokens")


def root() -> Column:
    """The key of the node without turns."""
    return F.struct(*(F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b")))


def stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered_turns(turns: DataFrame, folder: str) -> DataFrame:
    """conv_id, depth (from 1), digest and size of every turn; texts are left behind.

    Turns are sorted across all tasks.  A turn's place is its distance from the
    first turn of its conversation in the same task, plus those in tasks before.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.where("conv_id is not null").select("conv_id", "turn", text("role"), text("text"))
    by_range = rows.repartitionByRange("conv_id", F.asc_nulls_first("turn"), "role", F.substring("text", 1, SORTED_CHARS))
    digest = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    placed = stored(
        by_range.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").select(
            "conv_id",
            digest.alias("digest"),
            F.octet_length("text").cast("long").alias("size"),
            F.spark_partition_id().alias("task"),
            F.monotonically_increasing_id().alias("place"),
        ),
        f"{folder}/placed",
    )
    parts = placed.groupBy("conv_id", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    depth = (F.col("place") - F.col("first") + F.col("before") + 1).alias("depth")
    return placed.join(parts, ["conv_id", "task"]).select("conv_id", depth, "digest", "size")


def paths(turns: DataFrame) -> DataFrame:
    """conv_id, node, up (the node above it) and size for every turn of numbered ones."""
    own = turns.withColumns({c: F.xxhash64(F.lit(c), "depth", "digest") for c in "ab"})
    own = own.withColumn("piece", F.floor((F.col("depth") - 1) / PIECE))
    totals = own.groupBy("conv_id", "piece").agg(*(F.bit_xor(c).alias(f"{c}_piece") for c in "ab"))
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("conv_id", "piece", *(F.coalesce(F.bit_xor(f"{c}_piece").over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"))
    so_far = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = own.join(carried, ["conv_id", "piece"]).withColumns(
        {f"{c}_key": F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}_before")) for c in "ab"}
    )
    above = (F.col(f"{c}_key").bitwiseXOR(F.col(c)).alias(c) for c in "ab")
    return keys.select(
        "conv_id",
        F.struct("depth", *(F.col(f"{c}_key").alias(c) for c in "ab")).alias("node"),
        F.struct((F.col("depth") - 1).alias("depth"), *above).alias("up"),
        "size",
    )


def subtree_totals(lines: DataFrame, own: DataFrame, height: int, folder: str) -> DataFrame:
    """node and the sums of ``VALUES`` over its subtree.

    ``lines`` has level, node and up for every member of every node but the
    root; ``own`` has each node once, with its values and, as conv_id, one member.
    """
    band = Window.partitionBy("conv_id", F.floor((F.col("level") - 1) / BAND)).orderBy("level")
    climbing = lines.withColumn("above", F.collect_list("up").over(band))  # BAND nodes at most, the top first
    nodes = stored(own.join(climbing.select("conv_id", "node", "level", "above"), ["conv_id", "node"], "left"), f"{folder}/{height}")
    carrying = nodes
    if height > BAND:
        is_top = F.coalesce(F.col("level") % BAND == 0, F.lit(True))  # the root has no level
        to_top = nodes.select(F.when(is_top, F.col("node")).otherwise(F.col("above")[0]).alias("node"), *VALUES)
        members = nodes.where(is_top).select("conv_id", "node")
        tops = to_top.groupBy("node").agg(*(F.sum(v).alias(v) for v in VALUES)).join(members, "node")
        upper = climbing.where(F.col("level") % BAND == 0).select(
            "conv_id", (F.col("level") / BAND).cast("long").alias("level"), "node", F.col("above")[0].alias("up")
        )
        whole = subtree_totals(upper, tops, height // BAND, folder)
        carrying = nodes.where(~is_top).unionByName(nodes.where(is_top).drop(*VALUES).join(whole, "node"))
    climbed = carrying.select(F.explode("above").alias("node"), *VALUES)
    return nodes.select("node", *VALUES).unionByName(climbed).groupBy("node").agg(*(F.sum(v).alias(v) for v in VALUES))


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """node and the digest of its conv_ids, ascending and joined by commas.

    Ids are sorted across all tasks; each task joins what it has of a node, and
    these strings are digested one after another.
    """

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[tuple, int, list[str]]] = []
            for *node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if not found or found[-1][0] != node:
                    found.append((node, conv_id, []))
                found[-1][2].append(str(conv_id))
            rows = [(*node, first, ",".join(ids)) for node, first, ids in found]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["depth", "a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *node, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == last:
                    state.update(b",")
                else:
                    if last:
                        done.append((*last, state.hexdigest()))
                    last, state = node, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield row_batch(done)
        if last:
            yield row_batch([(*last, state.hexdigest())])

    def row_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["depth", "a", "b", "ends_sha256"])

    key = ["depth", "a", "b"]
    ids = ends.select("node.*", "conv_id").repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id")
    joined = ids.mapInArrow(join_up, "depth long, a long, b long, first long, ids string")
    hashed = joined.repartition(*key).sortWithinPartitions(*key, "first").mapInArrow(
        digest, "depth long, a long, b long, ends_sha256 string"
    )
    return hashed.select(F.struct(*key).alias("node"), "ends_sha256")


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of numbered turns (conv_id, depth, digest, size).

    ``conversations`` may list conv_ids, so that those without turns count too.
    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (bytes of turns that a shared prefix
    saves, over the subtree) and ends_sha256 (of the conversations ending here).
    """
    folder = new_workspace(turns.sparkSession, "prefix-trie")
    lines = stored(paths(turns), f"{folder}/paths")
    longest = lines.groupBy("conv_id").agg(F.max("node").alias("node"))
    members = longest if conversations is None else conversations.select("conv_id").distinct().join(longest, "conv_id", "left")
    ends = stored(members.select("conv_id", F.coalesce("node", root()).alias("node")), f"{folder}/ends")

    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    top = top.select(root().alias("node"), F.lit(None).cast(lines.schema["up"].dataType).alias("up"), F.lit(0).alias("size"), "conv_id", "n_convs")
    nodes = lines.groupBy("node", "up", "size").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = nodes.unionByName(top)
    children = nodes.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").na.fill(0, ["n_children"]), f"{folder}/nodes")

    own = nodes.select(
        "conv_id",
        "node",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    height = nodes.agg(F.max("node.depth")).first()[0] or 0
    levels = lines.select("conv_id", F.col("node.depth").alias("level"), "node", "up")
    totals = subtree_totals(levels, own, height, f"{folder}/bands")
    parents = nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "node")
        .join(digests_of_ends(ends), "node", "left")
        .join(parents, "up", "left")
        .select(
            "conv_id",
            "node.depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *VALUES,
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie of conversations given as rows of conv_id, turn, role and text; see ``trie``."""
    return trie(numbered_turns(turns, new_workspace(turns.sparkSession, "numbered-turns")))
