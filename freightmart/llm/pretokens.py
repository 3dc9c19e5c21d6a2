"""Splits text into the pieces that byte-level BPE merges within, with array operations instead of a regex.

The pieces are those of the pattern
`'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

LETTER, NUMBER, OTHER, BLANK, SPACE, OUTSIDE = range(6)

#: Code points with the Unicode property White_Space, the plain blank aside.
WHITE_SPACE = [
    *range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]

# An apostrophe begins a contraction only where no piece that takes punctuation is open. Four states tell:
# FREE and TAKEN (an apostrophe here would begin a piece, or go on with one), QUOTE (an apostrophe has begun
# one) and HALF (and the first of two letters has followed). A character is a function from state to state,
# held in one byte, two bits a state.
FREE, TAKEN, QUOTE, HALF = range(4)


def _function(*after: int) -> int:
    return sum(state << 2 * i for i, state in enumerate(after))


TO_FREE = _function(FREE, FREE, FREE, FREE)
TO_TAKEN = _function(TAKEN, TAKEN, TAKEN, TAKEN)
APOSTROPHE = _function(QUOTE, TAKEN, TAKEN, TAKEN)
FIRST_OF_TWO = _function(FREE, FREE, HALF, FREE)

#: THEN[f, g]: first f, then g.
_f, _g = np.divmod(np.arange(1 << 16), 256)
THEN = sum(((_g >> (2 * ((_f >> 2 * i) & 3))) & 3) << 2 * i for i in range(4)).astype(np.uint8)


@cache
def _classes() -> np.ndarray:
    kind = {"L": LETTER, "N": NUMBER}
    table = np.array([kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], dtype=np.uint8)
    table[WHITE_SPACE] = SPACE
    table[0x20] = BLANK
    return table


def _states_before(functions: np.ndarray, width: int = 256) -> np.ndarray:
    """The state before each character: a scan by blocks, as composing functions is associative."""
    blocks = -(-len(functions) // width)
    scan = np.full(blocks * width, TO_FREE, dtype=np.uint8)
    scan[: len(functions)] = functions
    scan = np.ascontiguousarray(scan.reshape(blocks, width).T)
    for i in range(1, width):
        scan[i] = THEN[scan[i - 1].astype(np.uint16) << 8 | scan[i]]
    enter, state = [], FREE
    for whole in scan[-1].tolist():
        enter.append(state)
        state = whole >> 2 * state & 3
    enter = np.array(enter, dtype=np.uint8)
    before = np.vstack([enter, scan[:-1] >> 2 * enter & 3])
    return before.T.reshape(-1)[: len(functions)]


def split(data: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The pieces of several texts laid end to end, and the index of each text's first piece (one more for the end).

    `data` has their UTF-8 bytes; text i runs from `starts[i]` to `starts[i + 1]`.
    """
    if not len(data):
        return [], np.zeros(len(starts), dtype=np.int64)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    texts = np.searchsorted(lead, starts)
    texts = np.unique(texts[texts < len(points)])

    kind = _classes()[points]
    before, after = np.empty_like(kind), np.empty_like(kind)
    before[1:], after[:-1] = kind[:-1], kind[1:]
    before[texts] = after[-1] = OUTSIDE
    after[texts[1:] - 1] = OUTSIDE
    white = kind >= BLANK
    opens = np.where(
        white,
        (before != BLANK) & (before != SPACE) | (after < BLANK),
        (before != BLANK) & (before != kind))

    if (points == 0x27).any():
        following = np.append(points[1:], 0)
        following[texts[1:] - 1] = 0
        two = ((points == ord("r")) | (points == ord("v"))) & (following == ord("e")) | (points == ord("l")) & (following == ord("l"))
        functions = np.array([TO_FREE, TO_FREE, TO_TAKEN, TO_TAKEN, TO_FREE], dtype=np.uint8)[kind]
        functions[two] = FIRST_OF_TWO
        functions[points == 0x27] = APOSTROPHE
        functions[texts] = np.array([_function(*[f & 3] * 4) for f in range(256)], dtype=np.uint8)[functions[texts]]
        state = _states_before(functions)
        state[texts] = FREE
        one = np.isin(points, [ord(c) for c in "stmd"])
        ends = (state == QUOTE) & one | (state == HALF)
        opens &= ~(ends | (state == QUOTE) & two)
        opens[1:] |= ends[:-1]
    opens[texts] = True

    at = lead[opens]
    # 0xFF never occurs in UTF-8.
    return np.insert(data, at[1:], 0xFF).tobytes().split(b"\xff"), np.searchsorted(at, starts)
