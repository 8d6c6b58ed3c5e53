"""Rearrange texts for fill-in-the-middle training, and restore them.

A text is cut into prefix, middle and suffix at token boundaries.  Where the
k-th token ends is looked up in a learned index: straight lines through the
boundary offsets of a text, each at most ``MOST_OFF`` characters wrong, and one
byte per boundary for the difference.  The line predicts the offset, the byte
corrects it exactly.

A token is a run of visible characters with the white space before it, or white
space at the end of a text.  All draws come from a digest of seed and document
id, so a repeated or resumed run makes the same choices.

Defined results: a null text is an empty one; empty texts and texts that hold a
sentinel stay plain; a null id draws like an empty one, so its text stays plain
or not by the seed alone; repeated rows are treated alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wattline.llm.batches import slices
from wattline.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Most characters between a predicted and a true offset; the difference fits a byte.
MOST_OFF = 127

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

CUTS = StructType([StructField(c, LongType()) for c in ("n", "first", "second")])


@dataclass
class RankIndex:
    """Boundary offsets of many texts, found by their rank.

    ``starts`` are the ranks at which lines begin, ``base`` and ``slope`` the
    lines, and ``residuals`` what each prediction lacks.
    """

    starts: np.ndarray
    base: np.ndarray
    slope: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, firsts: np.ndarray) -> RankIndex:
        """Lines through ``offsets``; those from one of ``firsts`` to the next belong to one text.

        Each text starts with a line from its first boundary to its last.  Lines
        that are too far off anywhere are halved until none is; a line between
        neighbouring boundaries is exact.
        """
        ends = np.append(firsts[1:], len(offsets))
        done, residuals = [], np.empty(len(offsets), np.int8)
        while len(firsts):
            sizes = ends - firsts
            base = offsets[firsts]
            slope = (offsets[ends - 1] - base) / np.maximum(sizes - 1, 1)
            begin = np.cumsum(sizes) - sizes
            step = np.arange(sizes.sum()) - np.repeat(begin, sizes)
            ranks = np.repeat(firsts, sizes) + step
            off = offsets[ranks] - predicted(np.repeat(base, sizes), np.repeat(slope, sizes), step)
            good = np.maximum.reduceat(np.abs(off), begin) <= MOST_OFF
            kept = np.repeat(good, sizes)
            residuals[ranks[kept]] = off[kept]
            done.append((firsts[good], base[good], slope[good]))
            half = firsts[~good] + sizes[~good] // 2
            firsts, ends = np.concatenate([firsts[~good], half]), np.concatenate([half, ends[~good]])
        starts, base, slope = (np.concatenate(c) for c in zip(*done)) if done else (offsets, offsets, offsets)
        order = np.argsort(starts)
        return cls(starts[order], base[order], slope[order], residuals)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.starts, ranks, "right") - 1
        return predicted(self.base[line], self.slope[line], ranks - self.starts[line]) + self.residuals[ranks]


def predicted(base: np.ndarray, slope: np.ndarray, step: np.ndarray) -> np.ndarray:
    return base + np.floor(slope * step).astype(np.int64)


def boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Character offsets of all token boundaries, and where each text's begin; every text has one at 0."""
    joined = "".join(texts.fill_null("").to_pylist()).encode()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(joined, np.uint8)
    text_ends = np.cumsum(sizes)
    space = SPACES[data]
    last = np.zeros(len(data), bool)
    last[:-1] = ~space[:-1] & space[1:]
    last[text_ends[sizes > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    begins = np.append(0, ends[:-1])[: len(ends)]
    own = np.diff(np.searchsorted(ends, np.append(0, text_ends), "right"))  # tokens of each text
    chars = np.add.reduceat((data & 0xC0) != 0x80, begins, dtype=np.int64) if len(data) else np.empty(0, np.int64)
    total = np.append(0, np.cumsum(chars))
    before = np.cumsum(own) - own
    owner = np.repeat(np.arange(len(own)), own + 1)
    rank = np.arange(len(owner)) - owner  # of the boundary among all token ends
    return total[rank] - total[before][owner], before + np.arange(len(own))


@F.arrow_udf(CUTS)
def cut_offsets(text: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
    """Tokens of a text, and the characters before the smaller and the larger of two cuts drawn as numbers."""
    found = []
    for part in slices(pa.record_batch([text, a, b], names=["text", "a", "b"]), "text"):
        offsets, firsts = boundaries(part.column("text"))
        n = np.diff(np.append(firsts, len(offsets))) - 1
        draws = np.sort([part.column(c).to_numpy(zero_copy_only=False) % (n + 1) for c in "ab"], axis=0)
        index = RankIndex.fit(offsets, firsts)
        found.append((n, *(index[firsts + d] for d in draws)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], CUTS.names)


def draw(seed: int, doc_id: Column, number: int) -> Column:
    """The ``number``-th 32-bit number that belongs to a seed and a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def with_middle_last(
    docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80, text: str = "text"
) -> DataFrame:
    """``docs`` with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``; they replace columns of that name.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of
    these as suffix, prefix, middle (``spm``), the others as prefix, suffix,
    middle (``psm``).  The rest is ``plain``.
    """
    whole = F.coalesce(docs[f"`{text}`"], F.lit(""))
    numbers = [draw(seed, docs["doc_id"], k) for k in (1, 2, 3, 4)]
    plain = (whole == "") | (numbers[2] % 100 >= rate)
    for sentinel in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(whole, F.lit(sentinel))
    form = F.when(plain, "plain").when(numbers[3] % 100 < suffix_first, "spm").otherwise("psm")
    new = ("n", "form", "prefix_chars", "middle_chars", "output")
    others = F.struct(*(docs[f"`{c}`"] for c in docs.columns), F.lit(0).alias("_")).alias("_row")
    cut = docs.select(others, whole.alias("_text"), form.alias("_form"), cut_offsets(whole, *numbers[:2]).alias("_cut"))
    first, second = (F.col(f"_cut.{c}").cast("int") for c in ("first", "second"))
    prefix = F.substring("_text", F.lit(1), first)
    middle = F.substring("_text", first + 1, second - first)
    suffix = F.substring("_text", second + 1, F.char_length("_text") - second)
    moved = F.col("_form") != "plain"
    output = (
        F.when(F.col("_form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .when(F.col("_form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.col("_text"))
    )
    kept = [F.col(f"_row.`{c}`") for c in docs.columns if c.lower() not in new]
    return cut.select(
        *kept,
        F.col("_cut.n").alias("n"),
        F.col("_form").alias("form"),
        F.when(moved, first.cast("long")).alias("prefix_chars"),
        F.when(moved, (second - first).cast("long")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    first, second, middle = (F.element_at(parts, k) for k in (2, 3, 4))
    return (
        F.when(form == "psm", F.concat(first, middle, second))
        .when(form == "spm", F.concat(second, middle, first))
        .otherwise(output)
    )


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text restored from it."""
    docs = with_middle_last(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return docs.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
