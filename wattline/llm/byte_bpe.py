"""Encode texts to byte-level BPE token ids and decode them back.

Texts are split into pieces by ``pretokens``; each distinct piece is merged
once and its ids are kept.  Next to the ids stands where every piece ends in
them and in the text's bytes, so any range of ids can be decoded and placed in
the text without decoding what precedes it.

Defined results: null and empty texts have no ids and decode to no bytes.
Special strings inside a text are ordinary text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from wattline.llm import pair_merging, pretokens
from wattline.llm.batches import with_text_columns
from wattline.sources.tables import read_table

#: Distinct pieces remembered by a Python worker before it starts anew.
REMEMBERED = 200_000

VOCABULARY = "byte_bpe_50k.tiktoken"

ENCODED = StructType(
    [
        StructField("n_tokens", LongType()),
        StructField("token_ids", BinaryType()),
        StructField("piece_ends", BinaryType()),
    ]
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a ``.tiktoken`` file: base64 of the bytes, a blank, the rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class PieceIds(dict):
    """Ids of a piece as little-endian unsigned 32-bit integers, merged on first sight."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.pairs = pair_merging.pairs_from_ranks(ranks)
        self.ranks = ranks
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is None:
            symbols = [self.byte_ids[b] for b in data]
            pair_merging.merge(symbols, self.pairs)
            ids = [s for s in symbols if s >= 0]
        else:
            ids = [whole]
        self[piece] = packed = np.array(ids, "<u4").tobytes()
        return packed


_workers: dict[int, PieceIds] = {}


def encoder(ranks: dict[bytes, int]) -> Callable[[list[str | None]], list[list]]:
    """The function that encodes a list of texts; its cache outlives a task."""
    key = hash(frozenset(ranks.items()))
    known = _workers.get(key) or _workers.setdefault(key, PieceIds(ranks))

    def encode(texts: list[str | None]) -> list[list]:
        if len(known) > REMEMBERED:
            known.clear()
        pieces, counts = pretokens.split([t or "" for t in texts])
        packed = list(map(known.__getitem__, pieces))
        ends = np.cumsum(counts).tolist()
        sizes, ids, piece_ends = [], [], []
        for first, last in zip([0, *ends], ends):
            own = packed[first:last]
            ids.append(b"".join(own))
            sizes.append(len(ids[-1]) // 4)
            piece_ends.append((np.cumsum(np.fromiter(map(len, own), np.uint32, len(own))) // 4).astype("<u4").tobytes())
        return [sizes, ids, piece_ends]

    return encode


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, ``token_ids`` and ``piece_ends``.

    Both binary columns hold little-endian unsigned 32-bit integers: the ids,
    and for each piece the number of ids up to its end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary file
    return with_text_columns(docs, ENCODED, lambda: encoder(shared.value), text, keep_text)


def decoder(ranks: dict[bytes, int]) -> Callable[[bytes | None], bytes]:
    """The function that turns packed ids back into the bytes of their text."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return lambda packed: b"".join(map(tokens.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its packed ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decoded(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restore = decoder(shared.value)
        for part in parts:
            yield part.map(restore)

    return encoded.withColumn(to, decoded(ids))


def round_trip(ranks: dict[bytes, int]) -> Callable[[list[str | None]], list[list]]:
    """The function that encodes texts, decodes the ids, and returns counts and digests of both."""
    encode_texts, restore = encoder(ranks), decoder(ranks)

    def digests(texts: list[str | None]) -> list[list]:
        sizes, ids, _ = encode_texts(texts)
        return [sizes, [sha256(i).hexdigest() for i in ids], [sha256(restore(i)).hexdigest() for i in ids]]

    return digests


def document_token_ids(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    shared = spark.sparkContext.broadcast(ranks)  # one vocabulary file
    new = StructType(
        [
            StructField("n_tokens", LongType()),
            StructField("ids_sha256", StringType()),
            StructField("decoded_sha256", StringType()),
        ]
    )
    return with_text_columns(docs, new, lambda: round_trip(shared.value), keep_text=False)
