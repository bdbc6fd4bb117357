"""Suffix arrays by two-stage sorting, for many short strings at once.

Suffixes smaller than their successor are sorted directly. The order of all others follows
from them: scanning the buckets of suffixes by first byte in order, the suffix that starts
one byte earlier comes next in its own bucket. Whole buckets are scanned at once in numpy.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 7  # symbols of 9 bits in a sort key
END = 0


class Fragments:
    """Strings joined into one text of symbols: byte + 1, with an END after each string."""

    def __init__(self, strings: list[bytes]):
        sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        self.ends = np.cumsum(sizes) - 1
        self.starts = self.ends - sizes + 1
        self.text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + 1
        self.text[self.ends] = END
        self.left = np.repeat(self.ends, sizes) - np.arange(len(self.text))  # symbols before the END
        ahead = np.concatenate([self.text, np.zeros(SYMBOLS, np.int64)])
        n = len(self.text)
        self.keys = np.zeros(n, np.int64)
        for k in range(SYMBOLS):
            self.keys = (self.keys << 9) + np.where(self.left >= k, ahead[k:k + n], END)

    def key(self, at: np.ndarray, depth: int) -> np.ndarray:
        """The symbols from `depth` on of the suffixes at `at`, zero beyond their END."""
        inside = depth <= self.left[at]
        return np.where(inside, self.keys[np.where(inside, at + depth, 0)], 0)


def sort_directly(fragments: Fragments, at: np.ndarray) -> np.ndarray:
    """The suffixes at `at` in order, comparing a few symbols more each time while any are tied."""
    order = at[np.argsort(fragments.keys[at], kind="stable")]
    key, depth = fragments.keys[order], 0
    group = np.cumsum(np.append(0, key[1:] != key[:-1]))
    open_ = np.arange(len(order))
    while len(open_):
        depth += SYMBOLS
        tied = np.append(False, group[1:] == group[:-1])
        tied[:-1] |= tied[1:]
        tied &= fragments.left[order[open_]] >= depth
        open_, group = open_[tied], group[tied]
        if not len(open_):
            break
        key = fragments.key(order[open_], depth)
        by = np.lexsort((key, group))
        order[open_], key, group = order[open_][by], key[by], group[by]
        group = np.cumsum(np.append(0, (key[1:] != key[:-1]) | (group[1:] != group[:-1])))
    return order


def suffix_array(fragments: Fragments) -> np.ndarray:
    """The positions of all suffixes in order; suffixes equal up to their END are neighbours."""
    text = fragments.text
    n = len(text)
    differs = np.flatnonzero(text[:-1] != text[1:])
    next_differs = differs[np.minimum(np.searchsorted(differs, np.arange(n)), len(differs) - 1)] if len(differs) else np.zeros(n, np.int64)
    smaller = text[next_differs] < text[np.minimum(next_differs + 1, n - 1)]
    smaller[fragments.ends] = False
    direct = sort_directly(fragments, np.flatnonzero(smaller))
    bounds = np.searchsorted(text[direct], np.arange(258))
    waiting: dict[int, list[np.ndarray]] = {END: [fragments.ends]}
    result = []
    for symbol in range(257):
        scanned = waiting.pop(symbol, [])
        wave = np.concatenate(scanned) if scanned else np.zeros(0, np.int64)
        induced = [wave]
        while symbol != END and len(wave):  # runs of one symbol induce within their own bucket
            wave = wave[wave > 0] - 1
            wave = wave[(text[wave] == symbol) & ~smaller[wave]]
            induced.append(wave)
        bucket = np.concatenate([*induced, direct[bounds[symbol]:bounds[symbol + 1]]])
        result.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > symbol) & ~smaller[before]]
        before = before[np.argsort(text[before], kind="stable")]
        symbols, first = np.unique(text[before], return_index=True)
        for s, part in zip(symbols.tolist(), np.split(before, first[1:])):
            waiting.setdefault(s, []).append(part)
    return np.concatenate(result)


def share_prefix(fragments: Fragments, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at a and b, both at least `length` long, have a common prefix of that length."""
    common = np.ones(len(a), bool)
    for depth in range(0, length, SYMBOLS):
        live = np.flatnonzero(common)
        spare = 9 * max(0, depth + SYMBOLS - length)
        common[live] = (fragments.keys[a[live] + depth] >> spare) == (fragments.keys[b[live] + depth] >> spare)
    return common


def repeated_starts(fragments: Fragments, length: int, place: np.ndarray) -> np.ndarray:
    """Positions whose next `length` symbols also start at a position of smaller `place`."""
    order = suffix_array(fragments)
    order = order[fragments.left[order] >= length]
    if not len(order):
        return order
    first = np.flatnonzero(np.append(True, ~share_prefix(fragments, order[:-1], order[1:], length)))
    earliest = np.minimum.reduceat(place[order], first)
    return order[place[order] > np.repeat(earliest, np.diff(np.append(first, len(order))))]
