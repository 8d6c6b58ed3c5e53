"""Token ids and counts against the public tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from wattline.llm import byte_bpe, pretokens, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FOLDER = os.environ["TOKENIZER_DIR"]

#: Made-up fragments that meet every branch of the split pattern.
FRAGMENTS = ["'", "s", "t", "re", "ve", "ll", " ", "\n", "\t", "a", "é", "1", "²", "!", " ", "　", "\x1c", "漢", "😀", "<|endoftext|>", "the"]


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    rnd = random.Random(7)
    mixed = ["".join(rnd.choices(FRAGMENTS, k=rnd.randrange(30))) for _ in range(3000)]
    return [*mixed, None, "", " ", "a" * 9000, " " * 4000, "'" * 500, "ab" * 20000, mixed[0]]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, odd_texts):
    ranks = byte_bpe.read_ranks(os.path.join(FOLDER, byte_bpe.VOCABULARY))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(
        [(i, t, 1.5) for i, t in enumerate(odd_texts)], "doc_id long, text string, N_Tokens double"
    )
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        text = odd_texts[r.doc_id] or ""
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert r.n_tokens == len(ids) and bytes(r.decoded) == text.encode()
        ends = np.frombuffer(r.piece_ends, "<u4")
        assert (ends[-1] if len(ends) else 0) == len(ids)


def test_counts_equal_tokenizers(spark, odd_texts):
    with open(os.path.join(FOLDER, token_counts.VOCABULARY), encoding="utf-8") as f:
        content = f.read()
    library = Tokenizer.from_str(content)
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in odd_texts]
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, content).collect()}
    assert [got[i] for i in range(len(odd_texts))] == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    ranks = byte_bpe.read_ranks(os.path.join(FOLDER, byte_bpe.VOCABULARY))
    assert byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).count() == 0


def test_pieces_end_with_their_text():
    pieces, counts = pretokens.split(["a  b", "", "it's \n"])
    assert pieces == ["a", " ", " b", "it", "'s", " \n"]
    assert counts.tolist() == [3, 0, 3]
