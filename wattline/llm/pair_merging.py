"""Byte-pair merging with a heap of candidate pairs over a linked list of symbols."""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush

#: Symbol ids stay below 2**ID_BITS, so a pair of ids, or a rank with the merged id, fits one integer.
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1


def pairs_from_ranks(ranks: dict[bytes, int]) -> dict[int, int]:
    """Every pair of tokens whose joined bytes are a token too, with that token's rank."""
    pairs = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[left << ID_BITS | right] = rank << ID_BITS | rank
    return pairs


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def pairs_from_merges(tokenizer_json: str) -> tuple[dict[int, int], list[int]]:
    """Pairs by rank from a byte-level ``tokenizer.json``, and the id of each single byte."""
    model = json.loads(tokenizer_json)["model"]
    vocab = model["vocab"]
    pairs = {}
    for rank, merge in enumerate(model["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        pairs[vocab[left] << ID_BITS | vocab[right]] = rank << ID_BITS | vocab[left + right]
    return pairs, [vocab[c] for c in byte_alphabet()]


def merge(symbols: list[int], pairs: dict[int, int]) -> int:
    """Merge adjacent pairs, lowest rank first and leftmost among equals; return how many merged.

    ``symbols`` is changed in place: a merged pair leaves its new id at the left
    position and -1 at the right one.
    """
    end = len(symbols)
    after = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    find = pairs.get
    heap = [
        (found, i)
        for i in range(end - 1)
        if (found := find(symbols[i] << ID_BITS | symbols[i + 1])) is not None
    ]
    heapify(heap)
    merges = 0
    while heap:
        found, i = heappop(heap)
        j = after[i]
        if symbols[i] < 0 or j >= end or find(symbols[i] << ID_BITS | symbols[j]) != found:
            continue  # one of the two has merged with another neighbour since
        symbols[i], symbols[j] = found & ID_MASK, -1
        merges += 1
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            if (new := find(symbols[i] << ID_BITS | symbols[k])) is not None:
                heappush(heap, (new, i))
        h = before[i]
        if h >= 0 and (new := find(symbols[h] << ID_BITS | symbols[i])) is not None:
            heappush(heap, (new, h))
    return merges
