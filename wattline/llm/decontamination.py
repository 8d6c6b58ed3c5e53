"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Words are runs of ASCII letters (case ignored), digits and non-ASCII
characters.  Every ``window`` consecutive words of an item form a pattern; an
item with fewer words is one pattern.  The automaton reads each document once,
word by word, and finds all patterns at once; hits are reported as words and as
character offsets of the original text.

Defined results: null and empty texts and items have no words and no hits;
repeated items each count; an empty benchmark hits nothing; an item without an
id goes by the MD5 digest of its text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import repeat

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from wattline.llm.batches import kept_where, with_text_columns, without
from wattline.sources.tables import read_table

WINDOW = 10

#: Bytes of item texts in one automaton (about 10 nodes a word); more items are scanned for in further passes.
AUTOMATON_BYTES = 1 << 20

#: Maps each byte of UTF-8 text to itself in lower case, or to a blank where no word can be.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

SPAN = StructType([StructField(n, LongType()) for n in ("first_word", "end_word", "start", "end")])
FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("hit_spans", ArrayType(SPAN)),
        StructField("hit_items", ArrayType(StringType())),
    ]
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def original_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words, with the characters they take in the text."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.frombuffer(WORD_BYTES, np.uint8)[data] != 32
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    runs = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    return [
        {
            "first_word": int(a),
            "end_word": int(b),
            "start": int(characters[edges[2 * a]]),
            "end": int(characters[edges[2 * b - 1]]),
        }
        for a, b in runs
    ]


def scanner(items: list[tuple[str, str]], window: int) -> Callable[[list[str | None]], list[list]]:
    """The function that scans texts for the windows of ``items``, given as (id, text)."""
    vocabulary: dict[bytes, int] = {}
    patterns: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for item, text in items:
        ids = tuple(vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(text))
        for k in range(max(1, len(ids) - window + 1) if ids else 0):
            patterns[ids[k : k + window]].add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for pattern, owners in patterns.items():
        automaton.add_word(pattern, (len(pattern), owners))
    automaton.make_automaton()

    def scan(texts: list[str | None]) -> list[list]:
        sizes, spans, found = [], [], []
        for text in texts:
            own = words(text)
            owners: set[str] = set()
            hit = None
            if own and patterns:
                for last, (size, items_here) in automaton.iter(tuple(map(vocabulary.get, own, repeat(0)))):
                    if hit is None:
                        hit = np.zeros(len(own), bool)
                    hit[last + 1 - size : last + 1] = True
                    owners |= items_here
            sizes.append(len(own))
            spans.append([] if hit is None else original_spans(text, hit))
            found.append(sorted(owners))
        return [sizes, spans, found]

    return scan


def item_blocks(benchmark: DataFrame, limit: int) -> list[list[tuple[str, str]]]:
    """The items in blocks of about ``limit`` bytes of text, each small enough to send to every task."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.md5(F.col("text").cast("binary"))).alias("item_id")
    items = benchmark.where("text is not null").select(item_id, "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // limit) or 1
    in_block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return [[tuple(r) for r in items.where(in_block == k).collect()] for k in range(blocks)]


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text", limit: int = AUTOMATON_BYTES
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``hit_spans`` and ``hit_items``.

    ``hit_spans`` are runs of hit words as [first_word, end_word) and as
    characters [start, end) of the text; with more than one block of items the
    runs of different blocks may overlap, and ``n_hit`` counts each word once.
    """
    spark = docs.sparkSession
    result = without(docs, ["n_hit"])
    earlier = []
    for items in item_blocks(benchmark, limit):
        shared = spark.sparkContext.broadcast(items)
        result = with_text_columns(result, FOUND, lambda s=shared: scanner(s.value, window), text)
        earlier.append((f"_spans{len(earlier)}", f"_items{len(earlier)}"))
        result = result.withColumnsRenamed(dict(zip(("hit_spans", "hit_items"), earlier[-1])))
    spans, items = ([F.col(pair[k]) for pair in earlier] for k in (0, 1))
    result = result.withColumns(
        {
            "hit_spans": F.array_sort(F.concat(*spans)),
            "hit_items": F.array_sort(F.array_distinct(F.concat(*items))),
        }
    ).drop(*(name for pair in earlier for name in pair))
    covered = F.aggregate(
        "hit_spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end_word"] - F.greatest(acc["to"], s["first_word"]))).alias("n"),
            F.greatest(acc["to"], s["end_word"]).alias("to"),
        ),
        lambda acc: acc["n"],
    )
    return result.withColumn("n_hit", covered)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and a digest of the items found."""
    found = find_benchmark_passages(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        read_table(spark, tables_dir, "benchmark"),
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "hit_spans",
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no passage of the benchmark occurs, with their columns unchanged."""
    return kept_where(docs, lambda d: find_benchmark_passages(d, benchmark), F.col("n_hit") == 0)
