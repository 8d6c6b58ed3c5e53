"""Tell the language of texts with interpolated Kneser-Ney character models.

Each language has a model over letters and word gaps, built from the n-grams of
all labelled texts.  Probabilities lie in arrays sorted by the n-gram's hash,
with one column per language, so one search serves all languages.  A text gets
the language of lowest cross-entropy per character.  It is rejected if that
cross-entropy is above what nearly all labelled texts of the language reach.

All n-grams count.  A model too large for one table is cut into blocks by language
and by the last character but one, which an n-gram shares with all shorter ones
that it falls back on, so each block answers for its n-grams alone.

Defined results: a text that is null or has no letter is ``und`` with score 0;
without labelled texts every text is.  A language with a single labelled text has
no rejection limit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructField, StructType

from wattline.llm import pretokens
from wattline.llm.batches import slices, with_text_columns
from wattline.sources.tables import new_workspace, read_table

UNKNOWN = "und"
ORDER = 4
BITS = 16  # of a character in an n-gram's code
GAP = 0x20

#: Most n-grams times languages, and most languages, in one block of the model. N-grams with one last character
#: but one stay together, also if they are more.
BLOCK_CELLS = 4_000_000
BLOCK_LANGUAGES = 8

#: Classes of characters by which the n-grams of a large language are dealt.
PARTS = 256

#: Distinct n-grams that a task gathers before it sends them on.
TASK_GRAMS = 2_000_000

#: Labelled texts of each language held back from the counts to set its rejection limit, out of so many draws.
CALIBRATION_TEXTS = 2000
DRAWS = 1_000_000
ACCEPTED_SHARE = 0.999

#: Characters of evidence at which the score levels off.
EVIDENCE = 25

RESULT = StructType(
    [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
        StructField("cross_entropy", DoubleType()),
        StructField("accepted", BooleanType()),
    ]
)

ENTROPIES = StructType([StructField("entropies", ArrayType(DoubleType()))])


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all n-grams, the number of them per text, and whether each text has a letter.

    Letters are taken in lower case; whatever stands between words is one gap.
    Every text is led in by gaps.
    """
    lead = ORDER - 1
    lowered = [(t or "").lower() for t in texts]
    between = "\n" * lead
    points = np.frombuffer((between + between.join(lowered) + between).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = pretokens.code_point_classes()[points] == pretokens.LETTER
    firsts = np.cumsum([0, *(len(t) + lead for t in lowered)])  # of the gaps before each text, and after the last
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    keep[(firsts[:, None] + np.arange(lead)).ravel()] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    symbols = np.where(letters, (points ^ (points >> BITS)) & 0xFFFF, GAP)[keep].astype(np.uint64)
    codes = symbols[lead:].copy()
    for back in range(1, ORDER):
        codes |= symbols[lead - back : len(symbols) - back] << np.uint64(BITS * back)
    starts = place[firsts]  # the n-gram numbered like a text's first gap ends at its first character
    counts = np.diff(starts) - lead + 1  # up to the gap after it
    ends = np.zeros(len(codes) + 1, np.int64)
    np.add.at(ends, starts[:-1], 1)
    np.add.at(ends, starts[:-1] + counts, -1)
    seen = np.concatenate([[0], np.cumsum(letters)])
    return codes[np.cumsum(ends[:-1]) > 0], counts, seen[firsts[1:]] > seen[firsts[:-1]]


def count_grams(labelled: DataFrame) -> DataFrame:
    """Number of times each n-gram occurs in the texts of each language: lang, gram, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[pd.Series]] = defaultdict(list)
        held = 0

        def send() -> Iterator[pa.RecordBatch]:
            for lang, parts in found.items():
                total = pd.concat(parts).groupby(level=0).sum()
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * len(total), "gram": total.index.to_numpy().view(np.int64), "n": total.to_numpy()}
                )
            found.clear()

        for batch in batches:
            for part in slices(batch, "text"):
                texts = defaultdict(list)
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    texts[lang].append(text)
                for lang, own in texts.items():
                    places, codes = pd.factorize(grams(own)[0])
                    found[lang].append(pd.Series(np.bincount(places, minlength=len(codes)), codes))
                    held += len(codes)
                    if len(found[lang]) >= 8:
                        held -= sum(map(len, found[lang]))
                        found[lang] = [pd.concat(found[lang]).groupby(level=0).sum()]
                        held += len(found[lang][0])
                if held > TASK_GRAMS:
                    yield from send()
                    held = 0
        yield from send()

    return (
        labelled.select("lang", "text")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )


def hashed(codes: np.ndarray) -> np.ndarray:
    """Spread codes over all 64-bit integers, one to one."""
    h = codes.astype(np.uint64)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


class HashArray:
    """Rows of values found by the hash of their code."""

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        keys = hashed(codes)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.float32)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the codes, and which of them exist."""
        keys = hashed(codes)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.values[at], self.keys[at] == keys


@dataclass
class Totals:
    """What the blocks of a model share: all characters, their counts by language, and n-grams met once and twice by order."""

    codes: np.ndarray
    counts: np.ndarray
    once: np.ndarray
    twice: np.ndarray


@dataclass
class Block:
    """Log probabilities by order, and log weights of the lower order by context."""

    languages: list[str]
    seen: list[HashArray]
    weights: list[HashArray]
    unseen: np.ndarray

    def log_probability(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """One row per n-gram, one column per language."""
        if not order:
            return np.broadcast_to(self.unseen, (len(codes), len(self.languages)))
        result, there = self.seen[order - 1].find(codes)
        if not there.all():
            rest = codes[~there]
            weight, known = self.weights[order - 1].find(rest >> np.uint64(BITS))
            shorter = rest & np.uint64((1 << BITS * (order - 1)) - 1)
            result[~there] = np.where(known[:, None], weight, 0) + self.log_probability(shorter, order - 1)
        return result


@dataclass
class Model:
    """Blocks with the positions of their languages and the parts of the n-grams they answer for."""

    languages: list[str]
    blocks: list[tuple[Broadcast, list[int], list[int]]]
    limits: np.ndarray

    def read(self, block: Broadcast) -> Block:
        """A block; one of several is read from the local copy each time, so that one at a time is in memory."""
        path = getattr(block, "_path", None)  # none if Spark encrypts its files
        return block.value if len(self.blocks) == 1 or path is None else block.load_from_path(path)

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean negative log probability per text and language, characters, and whether there are letters."""
        codes, counts, lettered = grams(texts)
        places, distinct = pd.factorize(codes)
        part = part_of(distinct)
        sums = np.zeros((len(texts), len(self.languages)))
        for block, columns, parts in self.blocks:
            own = np.isin(part, parts)
            table = np.zeros((len(distinct), len(columns)), np.float32)
            table[own] = self.read(block).log_probability(distinct[own])
            sums[:, columns] += np.add.reduceat(table[places], np.cumsum(counts) - counts, axis=0)
        return -sums / counts[:, None], counts, lettered


def part_of(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(BITS)).astype(np.int64) % PARTS


def fit(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray, totals: Totals | None = None) -> Block:
    """Interpolated Kneser-Ney models from n-gram counts, ``lang`` given by position in ``languages``.

    ``totals`` are those of the whole model if the counts are only a part of it.
    """
    codes, row = np.unique(gram.view(np.uint64), return_inverse=True)
    counts = np.zeros((len(codes), len(languages)))
    np.add.at(counts, (row, lang), n)
    levels = [(codes, counts)]
    for order in range(ORDER - 1, 0, -1):
        shorter, suffix = np.unique(codes & np.uint64((1 << BITS * order) - 1), return_inverse=True)
        follows = np.zeros((len(shorter), len(languages)))
        np.add.at(follows, suffix, counts > 0)  # in how many contexts the shorter one occurs
        codes, counts = shorter, follows
        levels.append((codes, counts))
    if totals:
        levels[-1] = totals.codes, totals.counts
    letters = len(levels[-1][0]) + 1
    below = np.full((1, len(languages)), 1 / letters)
    shorter = np.zeros(1, np.uint64)
    seen, weights = [], []
    for order, (codes, counts) in enumerate(reversed(levels)):
        suffix = np.searchsorted(shorter, codes & np.uint64((1 << BITS * order) - 1))
        once, twice = (totals.once[order], totals.twice[order]) if totals else ((counts == k).sum(axis=0) for k in (1, 2))
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        contexts, context = np.unique(codes >> np.uint64(BITS), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, context, counts)
        np.add.at(kinds, context, counts > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
        below = np.maximum(counts - discount, 0) / np.maximum(total, 1)[context] + weight[context] * below[suffix]
        seen.append(HashArray(codes, np.log(below)))
        weights.append(HashArray(contexts, np.log(weight)))
        shorter = codes
    return Block(languages, seen, weights, np.full(len(languages), -np.log(letters), np.float32))


def block_plan(sizes: dict[str, dict[int, int]]) -> list[tuple[list[str], list[int]]]:
    """Languages and parts of every block, from the number of n-grams by language and part."""
    plan: list[tuple[list[str], list[int]]] = []
    together, held = [], 0
    for lang, parts in sorted(sizes.items()):
        size = sum(parts.values())
        if size > BLOCK_CELLS:
            own, filled = [], 0
            for part, n in sorted(parts.items()):
                if own and filled + n > BLOCK_CELLS:
                    plan.append(([lang], own))
                    own, filled = [], 0
                own.append(part)
                filled += n
            # n-grams of parts that the language lacks fall back on its single characters
            plan.append(([lang], own + [p for p in range(PARTS) if p not in parts]))
            continue
        if together and (len(together) == BLOCK_LANGUAGES or (held + size) * (len(together) + 1) > BLOCK_CELLS):
            plan.append((together, list(range(PARTS))))
            together, held = [], 0
        together.append(lang)
        held += size
    return plan + ([(together, list(range(PARTS)))] if together else [])


def shared_totals(counted: DataFrame, languages: list[str]) -> Totals:
    """Totals over all blocks; only numbers by language and character reach the driver."""
    place = {x: i for i, x in enumerate(languages)}
    once, twice = np.zeros((2, ORDER, len(languages)))
    level = counted.select("lang", "gram", "n")
    for order in range(ORDER - 1, -1, -1):
        for r in level.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("a"), F.count_if(F.col("n") == 2).alias("b")).collect():
            once[order, place[r.lang]], twice[order, place[r.lang]] = r.a, r.b
        if order:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1)).alias("gram")
            level = level.groupBy("lang", shorter).agg(F.count("*").alias("n"))
    single = level.toArrow()
    codes, row = np.unique(single["gram"].to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(codes), len(languages)))
    counts[row, [place[x] for x in single["lang"].to_pylist()]] = single["n"].to_numpy()
    return Totals(codes, counts, once, twice)


def train(labelled: DataFrame) -> Model | None:
    """Models for every value of ``lang``, from doc_id, text and lang of all labelled texts."""
    spark = labelled.sparkSession
    folder = new_workspace(spark, "language-id")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = labelled.where("lang is not null and text is not null")
    rows = rows.select("lang", "text", F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(DRAWS)).alias("draw"))
    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("draw"))
    share = DRAWS * F.least(F.lit(0.1), CALIBRATION_TEXTS / F.count("*"))
    # at least one text of each language is held back, and at least one is not
    held_back = F.least(F.max(lettered), F.greatest(F.min(lettered) + 1, share))
    shares = stored(rows.groupBy("lang").agg(F.coalesce(held_back, F.lit(0)).alias("held_back")), "shares")
    rows = rows.join(F.broadcast(shares), "lang")  # one row per language
    part = F.shiftright("gram", BITS).bitwiseAND(F.lit(PARTS - 1)).alias("part")
    counted = stored(count_grams(rows.where("draw >= held_back")).select("*", part), "counts")
    sizes: dict[str, dict[int, int]] = defaultdict(dict)
    for r in counted.groupBy("lang", "part").agg(F.count("*").alias("grams")).collect():
        sizes[r.lang][r.part] = r.grams
    if not sizes:
        return None
    languages, plan = sorted(sizes), block_plan(sizes)
    totals = shared_totals(counted, languages) if len(plan) > 1 else None
    blocks = []
    for own, parts in plan:
        columns = [languages.index(x) for x in own]
        table = counted.where(F.col("lang").isin(own) & F.col("part").isin(parts)).toArrow()
        lang = pc.index_in(table["lang"], pa.array(own)).to_numpy()
        whole = totals and Totals(totals.codes, totals.counts[:, columns], totals.once[:, columns], totals.twice[:, columns])
        block = fit(own, lang, table["gram"].to_numpy(), table["n"].to_numpy(), whole)
        blocks.append((spark.sparkContext.broadcast(block), columns, parts))
    model = Model(languages, blocks, np.full(len(languages), np.inf))

    def entropies(texts: list[str | None]) -> list[list]:
        found, _, ok = model.cross_entropy(texts)
        return [[x.tolist() if y else None for x, y in zip(found, ok)]]

    scored = with_text_columns(rows.where("draw < held_back").select("lang", "text"), ENTROPIES, lambda: entropies, keep_text=False)
    own = F.get("entropies", F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1)
    for r in scored.groupBy("lang").agg(F.percentile(own, ACCEPTED_SHARE).alias("limit")).where("limit is not null").collect():
        model.limits[languages.index(r.lang)] = r.limit
    return model


def predictor(model: Model | None) -> Callable[[list[str | None]], list[list]]:
    """The function that gives the columns of RESULT for a list of texts."""

    def predict(texts: list[str | None]) -> list[list]:
        if model is None:
            return [[UNKNOWN] * len(texts), [0.0] * len(texts), [None] * len(texts), [False] * len(texts)]
        entropy, sizes, lettered = model.cross_entropy(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        evidence = np.minimum(sizes, EVIDENCE)[:, None]
        score = 1 / np.exp((lowest[:, None] - entropy) * evidence).sum(axis=1)
        return [
            [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
            np.where(lettered, score, 0.0),
            [float(x) if ok else None for x, ok in zip(lowest, lettered)],
            lettered & (lowest <= model.limits[best]),
        ]

    return predict


def identify(docs: DataFrame, model: Model | None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with lang_pred, score, cross_entropy and accepted."""
    return with_text_columns(docs, RESULT, lambda: predictor(model), text, keep_text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the four fifths that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model, keep_text=False)
