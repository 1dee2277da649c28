"""Suffix arrays by induced sorting, vectorised for shards of a few megabytes.

Suffixes are classified as smaller or larger than the one that follows them. The leftmost ones
of each smaller run are sorted first: their substrings get names, and the string of names is
sorted recursively. The order of all other suffixes then follows from theirs in one pass over
the symbols upwards and one downwards.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 258
#: Ranks of leftmost suffixes, at most every other symbol, are packed in 21 bits.
LONGEST = 1 << 22
_PACKED = 7
_PAD = 511


def _refine(rank: np.ndarray, tied: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Order the tied rows by `following`; a rank is the number of rows before the first of its kind.

    Returns the rows that are still tied.
    """
    sort = np.argsort(following)
    order, then = tied[sort], following[sort]
    own, at = rank[order], np.arange(len(order))
    part = np.r_[True, then[1:] != then[:-1]][:len(order)]
    group = part & np.r_[True, own[1:] != own[:-1]][:len(order)]
    begins = np.maximum.accumulate(np.where(part, at, 0))
    rank[order] = own + begins - np.maximum.accumulate(np.where(group, at, 0))
    return order[~(part & np.r_[part[1:], True])]


def _sort_names(rank: np.ndarray, tied: np.ndarray, known: int, reach: int) -> None:
    """Rank the suffixes of a string of names, of which `known` names are compared so far.

    Each level joins three names into one, until all differ or `reach` names are compared.
    """
    if known < reach and len(tied):
        later = np.r_[rank + 1, np.zeros(2 * known, np.int64)]
        following = (rank[tied] << 42) | (later[tied + known] << 21) | later[tied + 2 * known]
        _sort_names(rank, _refine(rank, tied, following), 3 * known, reach)


def _leftmost_ranks(text: np.ndarray, leftmost: np.ndarray, reach: int) -> np.ndarray:
    """Ranks of the leftmost smaller suffixes among themselves."""
    length = np.diff(leftmost, append=len(text) - 1) + 1
    rank, tied = np.zeros(len(leftmost), dtype=np.int64), np.arange(len(leftmost))
    ended = []
    padded = np.r_[text, np.zeros(_PACKED, text.dtype)].astype(np.int64)
    for first in range(0, int(length.max()) + 1, _PACKED):
        over = length[tied] < first  # its end has been compared
        ended.append(tied[over])
        tied = tied[~over]
        if not len(tied):
            break
        at, left = leftmost[tied] + first, length[tied] - first
        packed = np.zeros(len(tied), dtype=np.int64)
        for k in range(_PACKED):
            # A substring that ends is larger than one that goes on, so the padding is the largest symbol.
            packed = (packed << 9) | np.where(left > k, padded[np.minimum(at + k, len(padded) - 1)], _PAD)
        if first:
            packed = (rank[tied] << 21) | np.unique(packed, return_inverse=True)[1]
        tied = _refine(rank, tied, packed)
    _sort_names(rank, np.concatenate([*ended, tied]), 1, reach)
    return rank


def _induce(text: np.ndarray, wanted: np.ndarray, given: list[np.ndarray], upwards: bool) -> list[np.ndarray]:
    """Place the wanted suffixes behind the given ones that follow them, symbol by symbol.

    `given` holds the suffixes already sorted for each symbol, in the direction of the pass; the
    result, in the same form, holds only the placed ones.
    """
    waiting: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]
    placed = [np.zeros(0, np.int64)] * SYMBOLS
    for symbol in range(SYMBOLS) if upwards else range(SYMBOLS - 1, -1, -1):
        parts, front = [], np.concatenate([np.zeros(0, np.int64), *waiting[symbol]])
        while len(front):  # runs of one symbol lead back to the same place
            parts.append(front)
            before = front[front > 0] - 1
            front = before[wanted[before] & (text[before] == symbol)]
        placed[symbol] = np.concatenate([np.zeros(0, np.int64), *parts])
        before = np.concatenate([placed[symbol], given[symbol]])
        before = before[before > 0] - 1
        before = before[wanted[before] & (text[before] != symbol)]
        if not len(before):
            continue
        to = text[before]
        order = np.argsort(to, kind="stable")
        before, to = before[order], to[order]
        cuts = np.flatnonzero(np.r_[True, to[1:] != to[:-1], True])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            waiting[to[a]].append(before[a:b])
    return placed


def suffix_array(text: np.ndarray, reach: int) -> np.ndarray:
    """The starts of all suffixes in their order.

    `text` holds symbols under SYMBOLS, and its last one is 0 and stands nowhere else. Suffixes that
    agree in their first `reach` symbols may be in any order.
    """
    text = text.astype(np.int16)
    n = len(text)
    if n >= LONGEST:
        raise ValueError(f"a shard has {n} symbols, but at most {LONGEST - 1} can be sorted")
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    step = np.sign(np.diff(text))
    at = np.where(step != 0, np.arange(n - 1), n - 1)
    smaller = np.r_[step, 1][np.minimum.accumulate(at[::-1])[::-1]] > 0
    smaller = np.r_[smaller, True]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ordered = leftmost[np.argsort(_leftmost_ranks(text, leftmost, reach // 2 + 1), kind="stable")]

    def by_symbol(suffixes: np.ndarray) -> list[np.ndarray]:
        return np.split(suffixes, np.searchsorted(text[suffixes], np.arange(1, SYMBOLS)))

    larger = _induce(text, ~smaller, by_symbol(ordered), upwards=True)
    rest = _induce(text, smaller, [x[::-1] for x in larger], upwards=False)
    last = np.array([n - 1])  # the end sign precedes all and follows no suffix that induces it
    return np.concatenate([last, *[part for pair in zip(larger, (x[::-1] for x in rest), strict=True) for part in pair]])
