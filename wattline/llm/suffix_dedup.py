"""Remove every passage of 100 bytes or more that also starts earlier in the corpus.

A suffix array of the corpus would place equal passages side by side.  Only the
passages that can repeat need to be sorted, and only against those they can
equal.  So each 100-byte window goes by its anchor, the smallest hash of the
shorter strings inside it: equal windows have equal anchors.  Neighbouring
windows with one anchor form a stretch.  Then

* anchors that occur once are left out,
* stretches equal to one of an earlier document are removed whole, and
* what is left of each anchor is sorted with the difference-cover method, and
  adjacent suffixes are compared over 100 bytes.

An anchor with a great many different stretches, such as one in a line that
countless documents begin with, is not sorted in one task: its windows go by
longer anchors instead, in the end by their whole content.  All windows of such an
anchor are equal, so each but the first is a repeat and nothing is left to sort.

Defined results: null and empty texts have 0 bytes and lose none; of equal
passages the one in the smallest ``doc_id``, then at the smallest position,
stays; text cut inside a character loses that character; documents without an id
are not compared and keep their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import suffix_sort
from wattline.llm.batches import slices
from wattline.sources.tables import new_workspace, read_table

LENGTH = 100

#: Bytes of the strings that anchors are chosen from, level by level; the last is the window itself.
ANCHOR_BYTES = (32, 64, LENGTH)

#: An anchor with more different stretches than this goes by longer anchors.
SORTED_STRETCHES = 2000

#: Most windows in one stretch.
STRETCH = 100

#: Bytes worked on at once, to stay within a processor's cache.
CACHED = 1 << 17

FACTOR = 0x9E3779B97F4A7C15

STRETCHES = "anchor long, content long, doc_id long, start long, n long, again boolean, cyclic boolean"
SPANS = "doc_id long, start long, end long"


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def rolling(data: np.ndarray, lengths: set[int]) -> dict[int, np.ndarray]:
    """Hashes of all strings of the given lengths, joined from those of powers of two."""
    power = data.astype(np.uint64) + np.uint64(1)
    size, longest = 1, max(lengths)
    done: dict[int, np.ndarray] = {}
    partial = {n: None for n in lengths}
    while True:
        for n, (h, covered) in ((n, p or (None, 0)) for n, p in partial.items()):
            if n & size:
                if h is None:
                    partial[n] = (power, size)
                else:  # the new part follows the old one
                    joined = h[: len(power) - covered] * np.uint64(pow(FACTOR, size, 1 << 64)) + power[covered:]
                    partial[n] = (joined, covered + size)
        if size * 2 > longest:
            break
        power = power[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + power[size:]
        size *= 2
    for n, (h, _) in partial.items():
        done[n] = mixed(h)
    return done


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def stretches(texts: list[bytes], wanted: list[np.ndarray] | None, size: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share an anchor of ``size`` bytes: text, start, n, anchor, content, cyclic.

    ``wanted`` restricts the windows of each text to ranges (start, end).
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    ends = np.cumsum([len(t) for t in texts])
    hashes = rolling(data, {size, LENGTH})
    whole, part = hashes[LENGTH], hashes[size]
    anchors = sliding_minimum(part, LENGTH - size + 1)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[: len(whole)]
    inside = np.arange(len(whole)) + LENGTH <= ends[owner]
    if wanted is not None:
        marks = np.zeros(len(data) + 1, np.int8)
        for begin, ranges in zip(ends - [len(t) for t in texts], wanted):
            np.add.at(marks, begin + ranges[:, 0], 1)
            np.add.at(marks, begin + ranges[:, 1], -1)
        inside &= np.cumsum(marks)[: len(whole)] > 0
    change = np.ones(len(whole), bool)
    change[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(change)
    sizes = np.diff(np.append(starts, len(whole)))
    if sizes.max() > STRETCH:  # cut long ones
        pieces = -(-sizes // STRETCH)
        offset = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + offset * STRETCH
        sizes = np.minimum(np.repeat(sizes, pieces) - offset * STRETCH, STRETCH)
    # A window can only equal another of its stretch if the anchor occurs in the stretch again after leaving the window.
    leaving = np.append(0, np.cumsum((part[: len(whole)] == anchors)))
    cyclic = leaving[starts + sizes - 1] > leaving[starts]
    keep = inside[starts]
    starts, sizes, cyclic = starts[keep], sizes[keep], cyclic[keep]
    content = mixed(whole[starts] * np.uint64(FACTOR) + whole[starts + sizes - 1])
    if size < LENGTH:  # else all windows of an anchor are equal, however many follow each other
        content += sizes.astype(np.uint64)
    own = owner[starts]
    begin = ends[own] - np.array([len(t) for t in texts])[own]
    return own, starts - begin, sizes, anchors[starts].view(np.int64), content.view(np.int64), cyclic


def find_stretches(docs: DataFrame, size: int) -> DataFrame:
    """All stretches of the texts, or of their ``ranges`` if there is such a column."""
    restricted = "ranges" in docs.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", CACHED):
                ids = part.column("doc_id").to_numpy()
                texts = [(t or "").encode() for t in part.column("text").to_pylist()]
                ranges = None
                if restricted:
                    ranges = [np.array([(r["start"], r["end"]) for r in x]).reshape(-1, 2) for x in part.column("ranges").to_pylist()]
                own, start, n, anchor, content, cyclic = stretches(texts, ranges, size)
                again = pd.DataFrame({"a": own, "b": anchor, "c": content}).duplicated().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor, content, ids[own], start, n, again, cyclic.astype(bool))],
                    names=["anchor", "content", "doc_id", "start", "n", "again", "cyclic"],
                )

    return docs.select("doc_id", "text", *["ranges"] * restricted).mapInArrow(find, STRETCHES)


def sort_stretches(docs: DataFrame, stretches_left: DataFrame) -> DataFrame:
    """Spans of windows that repeat within stretches of one anchor, by their suffix order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text, own in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "own"))):
                    data = text.encode()
                    rows += [
                        (s["anchor"], doc_id, s["start"], s["n"], data[s["start"] : s["start"] + s["n"] + LENGTH - 1])
                        for s in own
                    ]
                types = [pa.int64()] * 4 + [pa.binary()]
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > suffix_sort.LONGEST // 4 and row[0] != waiting[-1][0]:
                    yield spans(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[4])
        if waiting:
            yield spans(waiting)

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        """Repeated windows of whole anchors, as runs in their documents."""
        rows.sort(key=lambda r: (r[1], r[2]))  # positions in the joined text then follow those in the corpus
        sizes = np.array([len(r[4]) for r in rows])
        counts = np.array([r[3] for r in rows])
        begins = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(rows)), counts)
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        text = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
        found = suffix_sort.repeated(text, begins[row] + offset, LENGTH)
        row, offset = row[found], offset[found]
        first = np.ones(len(row), bool)
        first[1:] = (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)
        last = np.append(first[1:], True)[: len(row)]
        ids, starts = (np.array([r[k] for r in rows], np.int64) for k in (1, 2))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids[row[first]]),
                pa.array(starts[row[first]] + offset[first]),
                pa.array(starts[row[last]] + offset[last] + LENGTH),
            ],
            names=["doc_id", "start", "end"],
        )

    names = ["anchor", "doc_id", "start", "n", "bytes"]
    own = stretches_left.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("own"))
    strings = docs.join(own, "doc_id").select("doc_id", "text", "own")
    strings = strings.mapInArrow(cut, "anchor long, doc_id long, start long, n long, bytes binary")
    return strings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, SPANS)


def repeated_spans(docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, end) in bytes of all passages that start earlier too; spans may overlap."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    spans, level = [], docs
    for size in ANCHOR_BYTES:
        every = stored(find_stretches(level, size), f"stretches-{size}")
        often = every.groupBy("anchor").agg(F.count("*").alias("_n"), F.max("cyclic").alias("_c")).where("_n > 1 or _c")
        met = stored(every.join(often.select("anchor"), "anchor", "left_semi"), f"met-{size}")
        firsts = met.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"))
        kinds = firsts.groupBy("anchor").agg(F.count("*").alias("kinds"))
        known = met.join(firsts, ["anchor", "content"]).withColumn("later", F.col("again") | (F.col("doc_id") > F.col("first")))
        known = stored(known.join(kinds, "anchor").where("later or cyclic or kinds > 1"), f"known-{size}")
        end = (F.col("start") + F.col("n") + LENGTH - 1).alias("end")
        spans.append(known.where("later").select("doc_id", "start", end))
        left = known.where("not later")
        if size == LENGTH:  # the first stretch of an anchor repeats its own first window
            spans.append(left.where("n > 1").select("doc_id", (F.col("start") + 1).alias("start"), end))
            break
        spans.append(stored(sort_stretches(docs, left.where(F.col("kinds") <= SORTED_STRETCHES)), f"sorted-{size}"))
        many = left.where(F.col("kinds") > SORTED_STRETCHES)
        if many.isEmpty():
            break
        ranges = many.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", (F.col("start") + F.col("n")).alias("end"))).alias("ranges")
        )
        level = docs.join(ranges, "doc_id")
    result = spans[0]
    for more in spans[1:]:
        result = result.unionByName(more)
    return result


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, and ``kept``, the bytes that stay, for every document."""
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs.where("doc_id is not null"), new_workspace(docs.sparkSession, "suffix-dedup"))
    by_document = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text, found in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                    data = (text or "").encode()
                    kept, at, runs, end = [], 0, 0, -1
                    for s in sorted(found or (), key=lambda s: s["start"]):
                        if s["start"] > end:  # spans that touch are one run
                            runs += 1
                            kept.append(data[at : s["start"]])
                        at = end = max(end, s["end"])
                    kept = b"".join([*kept, data[at:]])
                    rows.append((doc_id, len(data), len(data) - len(kept), runs, kept))
                types = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    return docs.join(by_document, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when repeated passages go, and a digest of what stays."""
    kept = without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def with_unique_passages(docs: DataFrame) -> DataFrame:
    """The documents less their repeated passages, with the same columns; those left without text go."""
    changed = without_repeats(docs).where("n_removed > 0")
    clean = F.udf(lambda b: bytes(b).decode("utf-8", "ignore"), "string")
    texts = changed.select("doc_id", clean("kept").alias("_kept"))
    joined = docs.join(texts, "doc_id", "left").withColumn("text", F.coalesce("_kept", "text"))
    return joined.where("_kept is null or trim(_kept) != ''").select(*(f"`{c}`" for c in docs.columns))
