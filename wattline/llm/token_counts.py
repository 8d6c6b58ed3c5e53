"""Count the tokens of texts by byte-pair merging, without producing token ids.

A piece of text starts as one symbol per byte.  The adjacent pair of lowest
rank is popped from a heap and merged in a linked list until no pair is left;
its count is the initial symbols minus the merges.  Counts are kept per
distinct piece, so that repeated words cost one lookup.

Defined results: null and empty texts count 0; a special string of the
vocabulary inside a text counts 1, as the tokenizers library has it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wattline.llm import pair_merging, pretokens
from wattline.llm.batches import with_text_columns
from wattline.sources.tables import read_table

#: Distinct pieces remembered by a Python worker before it starts anew.
REMEMBERED = 500_000

VOCABULARY = "byte_bpe_50k.json"


class PieceCounts(dict):
    """Token count of a piece, merged on first sight."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.pairs, self.byte_ids = pair_merging.pairs_from_merges(tokenizer_json)

    def __missing__(self, piece: str) -> int:
        symbols = [self.byte_ids[b] for b in piece.encode()]
        self[piece] = count = len(symbols) - pair_merging.merge(symbols, self.pairs)
        return count


def special_strings(tokenizer_json: str) -> list[str]:
    """Strings that the vocabulary takes out of a text before splitting it."""
    added = json.loads(tokenizer_json)["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
        raise ValueError("special tokens that depend on their surroundings are not supported")
    return sorted((t["content"] for t in added), key=len, reverse=True)


_workers: dict[int, PieceCounts] = {}


def counter(tokenizer_json: str) -> Callable[[list[str | None]], list[np.ndarray]]:
    """The function that counts the tokens of a list of texts; its cache outlives a task."""
    key = hash(tokenizer_json)
    counts = _workers.get(key) or _workers.setdefault(key, PieceCounts(tokenizer_json))
    specials = special_strings(tokenizer_json)
    pattern = re.compile("|".join(map(re.escape, specials))) if specials else None

    def count(texts: list[str | None]) -> list[np.ndarray]:
        parts, owner = [], []
        totals = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if not text:
                continue
            if pattern and any(s in text for s in specials):
                found = pattern.split(text)
                totals[i] = len(found) - 1
            else:
                found = [text]
            parts += found
            owner += [i] * len(found)
        if parts:
            if len(counts) > REMEMBERED:
                counts.clear()
            pieces, per_part = pretokens.split(parts)
            tokens = np.fromiter(map(counts.__getitem__, pieces), np.int64, len(pieces))
            ends = np.cumsum(per_part)
            running = np.concatenate([[0], np.cumsum(tokens)])
            np.add.at(totals, owner, running[ends] - running[ends - per_part])
        return [totals]

    return count


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of each whole text.

    ``tokenizer_json`` is the content of a byte-level BPE ``tokenizer.json``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file
    new = StructType([StructField("n_tokens", LongType())])
    return with_text_columns(docs, new, lambda: counter(shared.value), text, keep_text=False)


def document_token_counts(
    spark: SparkSession, tables_dir: str, limit: int = 512, tokenizers: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    return count_tokens(docs, tokenizer_json).withColumn("over_limit", F.col("n_tokens") > limit)
