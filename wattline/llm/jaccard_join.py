"""Link documents whose sets of word n-grams have a high Jaccard similarity.

Two sets can only be similar enough if they share one of their rarest n-grams,
so each document is looked up by a short prefix of its n-grams, rarest first.
Candidates that share one must also pass bounds from the sets' sizes, from the
positions of the shared n-gram, and from how the rest of both sets is spread;
each pair left is compared exactly, once.  Equal sets are one document here.

Only components are asked for, so pairs already connected need no comparison.
Where many near copies meet, one document of each meeting point is compared with
all others first, as long as that connects enough of them to halve the pairs
left open.  No pair is dropped: the rest is compared in the last round.

Defined results: null, empty and wordless texts have empty sets and no links;
texts with fewer words than an n-gram have one, the whole text; documents without
an id are not linked, have no component_id, and stay when one of each group does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.batches import slices
from wattline.llm.components import components
from wattline.sources.tables import new_workspace, read_table

SHINGLE_WORDS = 3
PERCENT = 90

#: N-grams are counted over all documents in 2**COUNTER_BITS counters chosen by hash.
COUNTER_BITS = 20

#: The last round starts when its pairs are at most so many times the prefix entries, or no longer halve.
LAST_ROUND = 3

#: Compared documents are picked by a broadcast list of ids up to this length, else by a join.
LISTED_IDS = 2_000_000

#: Fields of 16 bits that tell how a set is spread over equal ranges of hashes, four to an integer.
FIELDS = 8

SURVEYED = "doc_id long, n_shingles long, signature binary, counts binary"
ENTRIES = "shingle long, position long, doc_id long, n long, spread0 long, spread1 long"


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; letters A-Z count as lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = (total ^ hashes[k : k + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def survey(docs: DataFrame, size: int) -> DataFrame:
    """Size and signature of every document's set, and one row per task with its counts by counter.

    Sets are larger than their texts, so they are made again where they are needed and never stored.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [shingles(t, size) for t in part.column("text").to_pylist()]
                total += np.bincount(counter(np.concatenate(sets)), minlength=len(total))
                yield rows(part.column("doc_id"), list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), [None] * len(sets))
        yield rows([None], [None], [None], [total.tobytes()])

    def rows(*columns) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        names = ("doc_id", "n_shingles", "signature", "counts")
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(measure, SURVEYED)


def added_up(parts: DataFrame) -> np.ndarray:
    """The sum of packed counts, taken in a tree so that no task or driver gets all of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for packed in batch.column("counts"):
                total += np.frombuffer(packed.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    tasks = parts.count()
    while tasks > 1:
        tasks = -(-tasks // 8)
        parts = parts.repartition(tasks).mapInArrow(add, "counts binary")
    return sum((np.frombuffer(r.counts, np.int64) for r in parts.collect()), np.zeros(1 << COUNTER_BITS, np.int64))


def counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def prefix_entries(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """The rarest n-grams of every set, as many as a similar set must share one of: shingle, position, doc_id, n, spread."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)  # 2**COUNTER_BITS numbers

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = shared.value
        for part in (p for batch in batches for p in slices(batch, "text")):
            found = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                own = shingles(text, size)
                n = len(own)
                if not n:
                    continue
                length = n - -(-percent * n // 100) + 1
                first = own[np.lexsort((own, rare[counter(own)]))[:length]]
                fields = np.bincount((own >> np.uint64(61)).astype(np.int64), minlength=FIELDS)
                fields = fields if n < 1 << 15 else np.full(FIELDS, (1 << 15) - 1)  # too long to tell: no bound
                spread = fields.astype("<u2").view(np.int64)
                found.append((first, np.arange(length), *(np.full(length, x) for x in (doc_id, n, *spread))))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0].view(np.int64)), *(pa.array(c.astype(np.int64)) for c in columns[1:])],
                names=["shingle", "position", "doc_id", "n", "spread0", "spread1"],
            )

    return docs.select("doc_id", "text").mapInArrow(entries, ENTRIES)


def may_be_similar(percent: int) -> Column:
    """Whether x and y can belong to similar sets if this is the first n-gram that they share.

    Then all they have in common comes at or after it, which bounds it by the
    positions; sizes and spreads bound it too.  Similar sets pass at their first
    shared n-gram, so it does not matter that they may fail at later ones.
    """
    c = F.col
    needed = percent * (c("x.n") + c("y.n"))  # (100 + percent) times the least common part
    common = F.least(c("x.n") - c("x.position"), c("y.n") - c("y.position"))
    spread = F.lit(0)
    for name in ("spread0", "spread1"):
        for k in range(0, 64, 16):
            spread += F.least(*(F.shiftright(f"{side}.{name}", k).bitwiseAND(F.lit(0xFFFF)) for side in "xy"))
    long = F.greatest("x.n", "y.n") >= 1 << 15
    return (
        (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
        & ((100 + percent) * common >= needed)
        & (long | ((100 + percent) * spread >= needed))
    )


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: tuple[int | None, np.ndarray] = (None, np.empty(0))
        for part in (p for batch in batches for p in slices(batch, "y")):
            similar = []
            for a, x, y in zip(part.column("a").to_pylist(), part.column("x"), part.column("y")):
                if a != recent[0]:  # pairs of one document often follow each other
                    recent = a, shingles(x.as_py(), size)
                both = np.sort(np.concatenate([recent[1], shingles(y.as_py(), size)]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                similar.append(100 * common >= percent * (len(both) - common))
            yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    known = lambda key, name: docs.select(F.col("doc_id").alias(key), F.col("text").alias(name))
    joined = pairs.join(known("b", "y"), "b").join(known("a", "x"), "a")
    return joined.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def similar_components(docs: DataFrame, entries: DataFrame, folder: str, size: int, percent: int) -> DataFrame:
    """``node`` and ``component`` for all linked documents, from the prefix entries of different sets."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    met = entries.groupBy("shingle").agg(F.count("*").alias("_met")).where("_met > 1").select("shingle")
    met = met.hint("merge")  # grows with the corpus
    open_entries = stored(entries.join(met, "shingle").withColumn("component", F.col("doc_id")), "open-0")
    edges = labels = None
    before = float("inf")
    for k in range(1, 100):
        inside = open_entries.groupBy("shingle", "component").agg(F.count("*").alias("own"))
        by_shingle = inside.groupBy("shingle").agg(F.sum("own").alias("all"), F.sum(F.col("own") * F.col("own")).alias("same"))
        pairs, number = by_shingle.agg(F.sum((F.col("all") * F.col("all") - F.col("same")) / 2), F.sum("all")).first()
        if not pairs:
            break
        last = pairs <= LAST_ROUND * number or pairs > before / 2
        before = float(pairs)
        x, y = open_entries.alias("x"), open_entries.alias("y")
        if last:
            order = F.col("x.doc_id") < F.col("y.doc_id")
        else:
            smallest = F.struct("doc_id", *(c for c in open_entries.columns if c not in ("doc_id", "shingle")))
            hubs = open_entries.groupBy("shingle").agg(F.min(smallest).alias("hub")).select("shingle", "hub.*")
            x = hubs.alias("x")
            order = F.col("x.doc_id") != F.col("y.doc_id")
        met_pairs = x.join(y, F.col("x.shingle") == F.col("y.shingle")).where(
            order & (F.col("x.component") != F.col("y.component")) & may_be_similar(percent)
        )
        both = F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")
        candidates = stored(met_pairs.select(*both).distinct(), f"candidates-{k}")
        compared = stored(candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), f"compared-{k}")
        if compared.count() <= LISTED_IDS:
            compared = F.broadcast(compared)
        texts = stored(docs.select("doc_id", "text").join(compared, "doc_id", "left_semi"), f"texts-{k}")
        found = stored(verified(candidates, texts, size, percent), f"edges-{k}")
        edges = found if edges is None else edges.unionByName(found)
        labels = components(edges)
        if last:
            break
        compared_ids = hubs.select("shingle", F.col("doc_id").alias("_hub"))
        rest = open_entries.join(compared_ids, "shingle").where("doc_id != _hub").drop("component", "_hub")
        labelled = rest.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
        ends = labelled.groupBy("shingle").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
        undecided = ends.where("_low < _high").select("shingle")  # else all its documents are connected already
        open_entries = stored(labelled.join(undecided, "shingle"), f"open-{k}")
    return labels if labels is not None else spark.createDataFrame([], "node long, component long")


def link_similar(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for every document."""
    spark = docs.sparkSession
    unnamed = survey(docs.where("doc_id is null"), size).where("counts is null")
    docs = docs.where("doc_id is not null")
    folder = new_workspace(spark, "jaccard-join")
    survey(docs, size).write.parquet(f"{folder}/survey")
    surveyed = spark.read.parquet(f"{folder}/survey")
    counts = added_up(surveyed.where("counts is not null").select("counts"))
    sets = surveyed.where("doc_id is not null").select("doc_id", "n_shingles", "signature")
    equal = sets.where("n_shingles > 0").groupBy("signature").agg(F.min("doc_id").alias("first"))
    different = equal.select(F.col("first").alias("doc_id")).hint("merge")  # grows with the corpus
    prefix_entries(docs, counts, size, percent).join(different, "doc_id", "left_semi").write.parquet(f"{folder}/entries")
    linked = similar_components(docs, spark.read.parquet(f"{folder}/entries"), folder, size, percent)
    firsts = equal.join(linked.withColumnRenamed("node", "first"), "first", "left").select(
        "signature", F.coalesce("component", "first").alias("component")
    )
    placed = sets.join(firsts, "signature", "left")
    return placed.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).unionByName(
        unnamed.select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"))
    )


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents linked by similar sets of three-word n-grams."""
    return link_similar(read_table(spark, tables_dir, "documents"))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest doc_id of their component, with their columns unchanged."""
    first = link_similar(docs, size, percent).where("doc_id = component_id").select("doc_id")
    named = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").select(*(f"`{c}`" for c in docs.columns))
    return named.unionByName(docs.where("doc_id is null"))
