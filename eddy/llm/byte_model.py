"""A byte-level language model by context-tree weighting.

Every byte is coded as eight binary decisions.  For each decision there is a context tree
over the bytes before: its root knows no context, each level one byte more.  Each node has
a Krichevsky-Trofimov estimate, and the tree weights all depths by how well they code the
training bytes.

A gram is a byte with its whole context, as one 64-bit code: the nearest byte first, the
byte itself last.  So the grams of a subtree are neighbours in sorted order.  Subtrees are
weighted apart from each other; only the levels above them, which have at most 2^24 nodes
at any size, are brought together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Never part of UTF-8: stands before a text and after it.
EDGE = 0xFF
#: Context bytes of the levels that are brought together.
TOP = 2
#: Context bytes that fit into a code.
DEEPEST = 7

_SYMBOLS = np.arange(256)
#: For each of the eight decisions: its node among 255, and its outcome, by byte value.
NODES = np.array([(1 << k) - 1 + (_SYMBOLS >> (8 - k)) for k in range(8)], np.uint64)
BITS = np.array([_SYMBOLS >> (7 - k) & 1 for k in range(8)])
_BYTE, _LOW = np.uint64(8), np.uint64(255)


def depth_for(size: int) -> int:
    """Context bytes for a corpus of so many bytes: one more each time it is 32 times as large."""
    return min(DEEPEST, max(TOP + 1, int(np.log(size + 1) / np.log(32))))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, shifted by six for small arguments."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1.0)


@dataclass
class Level:
    """The nodes of one depth, sorted by code: the context, then the decision's node.

    ``below`` is the log probability that the next level gives to a node's training bits,
    ``whole`` the weighted one.  ``one`` and ``rest`` serve for prediction: the probability
    of a one from this depth and those above, and the weight left to deeper ones.
    """

    codes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    own: np.ndarray
    whole: np.ndarray
    one: np.ndarray | None = None
    rest: np.ndarray | None = None


def level(codes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> Level:
    """Sum up the rows of each node and weight it against the next level, if there is one."""
    codes, place = np.unique(codes, return_inverse=True)
    zeros, ones = (np.bincount(place, x, len(codes)).astype(float) for x in (zeros, ones))
    own = log_kt(zeros, ones)
    if below is None:
        return Level(codes, zeros, ones, own, own)
    own = np.log(0.5) + own
    return Level(codes, zeros, ones, own, np.logaddexp(own, np.log(0.5) + np.bincount(place, below, len(codes))))


def parents(codes: np.ndarray) -> np.ndarray:
    """The nodes without the farthest byte of their contexts."""
    return codes >> np.uint64(16) << _BYTE | codes & _LOW


def leaves(grams: np.ndarray, times: np.ndarray) -> Level:
    """The deepest level, from the codes of grams and how often each occurs."""
    symbols = (grams & _LOW).astype(np.int64)
    bits = BITS[:, symbols]
    return level((grams & ~_LOW | NODES[:, symbols]).ravel(), (times * (1 - bits)).ravel(), (times * bits).ravel(), None)


def raised(deepest: Level, steps: int) -> list[Level]:
    """The given level and so many above it, the highest first."""
    found = [deepest]
    for _ in range(steps):
        x = found[0]
        found.insert(0, level(parents(x.codes), x.zeros, x.ones, x.whole))
    return found


def predict(levels: list[Level], above: Level | None, last: bool) -> None:
    """Set ``one`` and ``rest`` from the highest level down; ``last`` if the deepest is among them."""
    for x in levels:
        stop = np.ones(len(x.codes)) if last and x is levels[-1] else np.exp(x.own - x.whole)
        one, rest = 0.0, 1.0
        if above is not None:
            place = np.searchsorted(above.codes, parents(x.codes))
            one, rest = above.one[place], above.rest[place]
        x.one = one + rest * stop * (x.ones + 0.5) / (x.zeros + x.ones + 1.0)
        x.rest = rest * (1 - stop)
        above = x


def gram_logs(grams: np.ndarray, levels: list[Level], depth: int) -> np.ndarray:
    """Log10 probability of each gram's byte after its context; ``levels`` are all, from the root."""
    symbols, total = (grams & _LOW).astype(np.int64), np.zeros(len(grams))
    for k in range(8):
        one, open_ = np.full(len(grams), 0.5), np.arange(len(grams))
        for d in range(depth, -1, -1):  # the deepest node that training has seen; below it every bit is even
            x = levels[d]
            if not len(open_) or not len(x.codes):
                continue
            context = grams[open_] >> np.uint64(8 * (depth - d)) & ~_LOW if d else np.zeros(len(open_), np.uint64)
            node = context | NODES[k][symbols[open_]]
            place = np.minimum(np.searchsorted(x.codes, node), len(x.codes) - 1)
            seen = x.codes[place] == node
            one[open_[seen]] = x.one[place[seen]] + 0.5 * x.rest[place[seen]]
            open_ = open_[~seen]
        total += np.log10(np.where(BITS[k][symbols], one, 1 - one))
    return total


def text_grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all grams of the texts and their ends, and where each text begins among them."""
    edge = bytes([EDGE])
    data = bytes(8) + b"".join(edge * depth + x + edge for x in texts)
    lengths = np.array([len(x) + 1 for x in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    before = np.ndarray(len(data) - 8, "<u8", data, strides=(1,))  # the eight bytes before each byte, the nearest on top
    codes = before >> np.uint64(8 * (8 - depth)) << _BYTE | np.frombuffer(data, np.uint8, offset=8)
    edges = (starts + depth * np.arange(len(texts)))[:, None] + np.arange(depth)
    return np.delete(codes, edges), starts
