"""Split texts into byte-level BPE pieces with array operations instead of a regular expression.

A piece is a contraction ('s 't 're 've 'm 'll 'd), or a run of letters, of
numbers or of other characters with at most one blank before it, or white
space.  White space before a visible character leaves its last character to
what follows.  Every character gets a class from a code-point table; what the
pattern looks ahead for is folded into the class with shifted comparisons.  A
class stands for a function from the state before a character to the state
after it.  Composing such functions is associative, so all blocks of a text
are composed side by side, their results scanned by doubling, and each block
then replayed from its known first state.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

# Classes of characters.
LETTER, NUMBER, OTHER, SPACE_INSIDE, BLANK_LAST, SPACE_LAST, SHORT, LONG, BREAK = range(9)
# States after a character.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, PREFIX, CLOSED, ONE_LEFT, TWO_LEFT = range(8)
STATES = 8

#: Characters composed one after another within each block.
BLOCK = 128

#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE_INSIDE for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
        np.uint8,
        sys.maxunicode + 1,
    )
    table[WHITE_SPACE] = SPACE_INSIDE
    return table


@cache
def transitions() -> tuple[np.ndarray, np.ndarray]:
    """By class and state before: the state after, and whether the character begins a piece."""
    after = np.empty((9, STATES), np.uint8)
    begins = np.ones((9, STATES), bool)
    for kind, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS), (SPACE_INSIDE, IN_SPACE)):
        after[kind] = run
        begins[kind, run] = False
        if kind != SPACE_INSIDE:
            begins[kind, PREFIX] = False
    after[BLANK_LAST], after[SPACE_LAST], after[BREAK] = PREFIX, CLOSED, CLOSED
    for kind, left in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):  # an apostrophe inside a piece is an ordinary character
        after[kind] = left
        after[kind, [IN_OTHERS, PREFIX]] = IN_OTHERS
        begins[kind, [IN_OTHERS, PREFIX]] = False
    after[LETTER, [ONE_LEFT, TWO_LEFT]] = [CLOSED, ONE_LEFT]
    begins[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    return after, begins


def classify(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """The class of every character; ``breaks`` are the positions between texts."""
    kinds = code_point_classes()[points]
    kinds[breaks] = BREAK
    space = kinds == SPACE_INSIDE
    visible_next = np.zeros(len(kinds), bool)
    visible_next[:-1] = ~space[1:] & (kinds[1:] != BREAK)
    last = space & visible_next
    kinds[last] = np.where(points[last] == 0x20, BLANK_LAST, SPACE_LAST)
    quotes = np.flatnonzero(points == 0x27)
    if len(quotes):
        padded = np.append(points, [0, 0])
        first, second = padded[quotes + 1], padded[quotes + 2]
        kinds[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
        long = np.zeros(len(quotes), bool)
        for pair in ("re", "ve", "ll"):
            long |= (first == ord(pair[0])) & (second == ord(pair[1]))
        kinds[quotes[long]] = LONG
    return kinds


def scan(kinds: np.ndarray) -> np.ndarray:
    """Whether each character begins a piece."""
    after, begins = transitions()
    blocks = -(-len(kinds) // BLOCK)
    steps = np.full(blocks * BLOCK, BREAK, np.uint8)
    steps[: len(kinds)] = kinds
    steps = np.ascontiguousarray(steps.reshape(blocks, BLOCK).T).astype(np.uint16) * STATES
    flat = after.ravel()
    whole = np.tile(np.arange(STATES, dtype=np.uint8), (blocks, 1))  # the function of each block
    for step in steps:
        whole = flat[step[:, None] + whole]
    shift = 1
    while shift < blocks:  # inclusive scan: afterwards whole[b] covers blocks 0 to b
        whole[shift:] = np.take_along_axis(whole[shift:], whole[:-shift], axis=1)
        shift *= 2
    state = np.full(blocks, CLOSED, np.uint8)
    state[1:] = whole[:-1, CLOSED]
    found = np.empty((BLOCK, blocks), bool)
    starts = begins.ravel()
    for k, step in enumerate(steps):
        at = step + state
        found[k] = starts[at]
        state = flat[at]
    return found.T.ravel()[: len(kinds)]


def split(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """All pieces of the texts in order, and the number of pieces of each text."""
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds = classify(points, breaks)
    bounds = np.flatnonzero(scan(kinds))  # a break begins a piece too, and so ends the one before it
    starts, ends = bounds[:-1], bounds[1:]
    inside = kinds[starts] != BREAK
    starts, ends = starts[inside], ends[inside]
    counts = np.diff(np.searchsorted(starts, breaks), prepend=0)
    return [joined[a:b] for a, b in zip(starts.tolist(), ends.tolist())], counts
