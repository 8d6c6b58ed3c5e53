"""Order the suffixes of a byte string with the difference-cover method, in array operations."""

from __future__ import annotations

import numpy as np

#: Longest string: three ranks have to fit one 64-bit integer.
LONGEST = (1 << 20) - 8


def ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank of the suffix at every position, from 1; symbols are positive and below LONGEST.

    Suffixes at positions 1 and 2 modulo 3 are named by their first three
    symbols and, if names repeat, ordered by the string of names.  The others
    follow from one symbol and the rank after it, and are merged in by counting
    the smaller suffixes of either kind.
    """
    n = len(symbols)
    if n < 3:
        order = sorted(range(n), key=lambda i: symbols[i:].tolist())
        result = np.empty(n, np.int64)
        result[order] = np.arange(1, n + 1)
        return result
    s = np.concatenate([symbols.astype(np.int64), np.zeros(3, np.int64)])
    base = np.int64(max(int(s.max()), n) + 2)
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)  # with a position past the end if n = 1 modulo 3
    sample = np.concatenate([ones, twos])
    names, name = np.unique((s[sample] * base + s[sample + 1]) * base + s[np.minimum(sample + 2, n)], return_inverse=True)
    order_of = ranks(name + 1) if len(names) < len(sample) else name + 1
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = order_of

    zeros = np.arange(0, n, 3)
    own = s[zeros] * base + rank[zeros + 1]
    smaller = np.empty(len(zeros), np.int64)
    smaller[np.argsort(own, kind="stable")] = np.arange(len(zeros))
    ones, twos = ones[ones < n], twos
    with_one = np.sort(s[ones] * base + rank[ones + 1])
    pair = lambda i: (s[i] * base + s[i + 1]) * base + rank[i + 2]
    with_two = np.sort(pair(twos))
    result = np.empty(n, np.int64)
    result[zeros] = smaller + np.searchsorted(with_one, own) + np.searchsorted(with_two, pair(zeros)) + 1
    rest = np.concatenate([ones, twos])
    among = np.empty(len(rest), np.int64)
    among[np.argsort(rank[rest])] = np.arange(len(rest))
    zeros_by_one, zeros_by_two = np.sort(own), np.sort(pair(zeros))
    below = np.concatenate(
        [np.searchsorted(zeros_by_one, s[ones] * base + rank[ones + 1]), np.searchsorted(zeros_by_two, pair(twos))]
    )
    result[rest] = among + below + 1
    return result


def repeated(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which ``starts`` begin ``length`` bytes that also begin at a smaller one of them.

    ``text`` holds bytes, with ``length`` of them after every start.
    """
    order = starts[np.argsort(ranks(text.astype(np.int64) + 1)[starts])]
    same = np.arange(len(order) - 1)
    for k in range(length):  # adjacent suffixes drop out at their first difference
        same = same[text[order[same] + k] == text[order[same + 1] + k]]
    equal = np.zeros(len(order), bool)
    equal[same + 1] = True
    group = np.flatnonzero(~equal)
    first = np.repeat(np.minimum.reduceat(order, group), np.diff(np.append(group, len(order)))) if len(order) else order
    return np.isin(starts, order[order != first])
