"""Periodic runs: stretches in which a text says the same words over and over.

Texts are compressed by a grammar, and runs are found on its rules instead of on the texts. The
grammar pairs symbols that often stand together (Re-Pair): each pass replaces every pair that is
more frequent than the pairs it overlaps, until no pair occurs twice; what is left is paired in order.
Every run lies within some rule and crosses the boundary between its two halves, so runs across that
boundary are looked for once for each rule and then hold wherever the rule was used. Of what the rules
of one run report, the longest is the whole run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dailymart.llm.words import mixed, text_bytes, word_hashes, word_places

#: A run has at least so many periods and so many words.
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Places tried at once, which bounds the memory that a very long text takes.
PLACES_AT_ONCE = 1 << 20

_PRIMES = (np.uint64(2_147_483_647), np.uint64(2_147_483_629))
_BASES = (1_103_515_245, 1_234_567_891)


@lru_cache(maxsize=4)
def _powers(which: int, bits: int) -> np.ndarray:
    """The first 2^bits powers of a base modulo a prime."""
    prime, powers = _PRIMES[which], np.ones(1, np.uint64)
    for k in range(bits):
        powers = np.concatenate([powers, powers * np.uint64(pow(_BASES[which], 1 << k, int(prime))) % prime])
    return powers


class EqualStretches:
    """How far the words from two places on, or up to them, agree; by hashes of whole stretches."""

    def __init__(self, words: np.ndarray):
        bits = int(len(words)).bit_length()
        self._sides = []
        for which, prime in enumerate(_PRIMES):
            powers = _powers(which, bits)
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(words % prime * powers[:len(words)] % prime, out=sums[1:])
            self._sides.append((prime, powers, sums))

    def _same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        same = np.ones(len(a), dtype=bool)
        for prime, powers, sums in self._sides:
            same &= (sums[a + length] - sums[a]) % prime * powers[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return same

    def after(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The number of equal words from a and from b > a on, at most `most`."""
        return self._longest(lambda n: self._same(a, b, n), most)

    def before(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The number of equal words just before a and just before b > a, at most `most`."""
        return self._longest(lambda n: self._same(a - n, b - n, n), most)

    @staticmethod
    def _longest(same, most: np.ndarray) -> np.ndarray:
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            yes = same(middle)
            low, high = np.where(yes, middle, low), np.where(yes, high, middle - 1)
        return low


@dataclass
class Grammar:
    """Where each rule was used: its number, and where its left half, its right half and what follows begin."""

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def _frequent_pairs(pairs: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs a pass replaces, and a number for each kind of pair.

    A pair goes when it is more frequent than both pairs it overlaps. In a row of one symbol all
    pairs are equal, and every second one goes.
    """
    _, kind, count = np.unique(np.where(inside, pairs, -1), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.lexsort((mixed(np.arange(len(count), dtype=np.uint64)), count))] = np.arange(len(count))
    rank[count < 2] = -1
    weight = np.where(inside, rank[kind], -1)
    place = np.arange(len(pairs))
    repeats = np.zeros(len(pairs), dtype=bool)
    repeats[1:] = (kind[1:] == kind[:-1]) & inside[1:] & inside[:-1]
    since = place - np.maximum.accumulate(np.where(repeats, 0, place))
    taken = (weight >= 0) & (since % 2 == 0)
    taken[1:] &= repeats[1:] | (weight[:-1] < weight[1:])
    taken[:-1] &= repeats[1:] | (weight[1:] < weight[:-1])
    return taken, kind


def compress(words: np.ndarray, text: np.ndarray) -> Grammar:
    """The grammar of some texts' words, given as numbers from 0 on with each word's text."""
    symbol, start = words.astype(np.int64), np.arange(len(words))
    symbols, in_order = int(symbol.max(initial=0)) + 1, False
    used: list[tuple[np.ndarray, ...]] = []
    while len(symbol) > 1:
        inside = text[start[1:]] == text[start[:-1]]
        if not inside.any():
            break
        if not in_order:
            taken, kind = _frequent_pairs(symbol[:-1] * symbols + symbol[1:], inside)
            in_order = not taken.any()
        if in_order:
            first = np.concatenate([[True], ~inside])
            place = np.arange(len(symbol))
            since = place - np.maximum.accumulate(np.where(first, place, 0))
            taken, kind = inside & (since[:-1] % 2 == 0), place[:-1]
        at = np.flatnonzero(taken)
        _, rule = np.unique(kind[at], return_inverse=True)
        rule += symbols
        ends = np.append(start[1:], len(words))
        used.append((rule, start[at], start[at + 1], ends[at + 1]))
        symbols = int(rule.max()) + 1
        symbol[at] = rule
        left = np.ones(len(symbol), dtype=bool)
        left[at + 1] = False
        symbol, start = symbol[left], start[left]
    if not used:
        return Grammar(*[np.zeros(0, np.int64)] * 4)
    return Grammar(*(np.concatenate(x) for x in zip(*used, strict=True)))


def _ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each group of `counts` members, the group and the number of each member, from 0 on."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def _crossing_runs(words: np.ndarray, equal: EqualStretches, start: np.ndarray, middle: np.ndarray,
                   end: np.ndarray) -> tuple[np.ndarray, ...]:
    """(rule, start, end, period) of the runs within each rule that reach its boundary.

    Half of such a run stands on one side of the boundary, with at least two periods and three words,
    so the two words next to the boundary come again one period on.
    """
    pair = words[:-1] * (int(words.max()) + 1) + words[1:]
    found = []
    for side, room in ((1, end - middle), (-1, middle - start)):
        most = np.where(room >= LEAST_WORDS // 2, np.minimum(room // 2, (end - start) // LEAST_PERIODS), 0)
        most[end - start < LEAST_WORDS] = 0
        cuts = np.append(np.searchsorted(np.cumsum(most), np.arange(0, int(most.sum()), PLACES_AT_ONCE)), len(most))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            rule, period = _ranges(most[a:b])
            rule, period = rule + a, period + 1
            near = middle[rule] - (0 if side > 0 else 2)
            again = pair[near] == pair[near + side * period]
            found.append((rule[again], period[again], middle[rule[again]] - (0 if side > 0 else period[again])))
    rule, period, at = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
    low = at - equal.before(at, at + period, at - start[rule])
    high = at + period + equal.after(at, at + period, end[rule] - at - period)
    whole = high - low >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return rule[whole], low[whole], high[whole], period[whole]


def find_runs(words: np.ndarray, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The runs in some texts' words as rows of (start, end, period), by start and period."""
    none = np.zeros((0, 3), np.int64)
    grammar = compress(words, text)
    rules, first = np.unique(grammar.rule, return_index=True)
    if not len(rules):
        return none
    start = grammar.start[first]
    rule, low, high, period = _crossing_runs(words, EqualStretches(hashes), start, grammar.middle[first], grammar.end[first])
    if not len(rule):
        return none
    # A rule's runs stand wherever the rule was used.
    uses = np.flatnonzero(np.isin(grammar.rule, rules[np.unique(rule)]))
    uses = uses[np.argsort(grammar.rule[uses], kind="stable")]
    begin = np.searchsorted(grammar.rule[uses], rules[rule])
    which, number = _ranges(np.searchsorted(grammar.rule[uses], rules[rule], side="right") - begin)
    moved = grammar.start[uses[begin[which] + number]] - start[rule[which]]
    runs = np.stack([low[which] + moved, high[which] + moved, period[which]], axis=1)
    # Of one period's runs, those within another are parts of it. Of one stretch's periods, the smallest counts.
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    span = np.int64(len(words) + 1)
    reach = np.maximum.accumulate(runs[:, 2] * span + runs[:, 1])
    runs = runs[np.concatenate([[True], reach[1:] > reach[:-1]])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept_text(chunk: np.ndarray, texts_at: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray,
               kept: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The kept words joined by single spaces, as bytes of all texts in a row and each text's length."""
    start, end, text = start[kept], end[kept], text[kept]
    edges = np.zeros(len(chunk) + 2, np.int8)
    edges[start] += 1
    np.subtract.at(edges, end, 1)
    inside = np.cumsum(edges, dtype=np.int8)[:-1].astype(bool)
    between = end[:-1][text[1:] == text[:-1]]  # white space follows all but a text's last word
    inside[between] = True
    body = np.append(chunk, np.uint8(0))
    body[between] = 0x20
    sums = np.concatenate([[0], np.cumsum(inside)])
    return body[inside].tobytes(), np.diff(sums[texts_at])


def _runs_of_texts(texts: pa.Array) -> pa.Array:
    n_words, n_runs, runs, sizes, bodies = [], [], [np.zeros((0, 3), np.int64)], [], []
    _, data_ends = text_bytes(texts)
    for (first, last, chunk, start, end, bounds), (_, _, hashes, _) in zip(word_places(texts), word_hashes(texts), strict=True):
        counts = np.diff(bounds)
        text = np.repeat(np.arange(last - first), counts)
        _, words = np.unique(hashes, return_inverse=True)
        found = find_runs(words, hashes, text) if len(words) else np.zeros((0, 3), np.int64)
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, found[:, 0] + found[:, 2], 1)
        np.subtract.at(edges, found[:, 1], 1)
        body, size = _kept_text(chunk, data_ends[first:last + 1] - data_ends[first], start, end, text, np.cumsum(edges[:-1]) == 0)
        of_text = text[found[:, 0]]
        runs.append(np.stack([found[:, 0] - bounds[of_text], found[:, 1] - found[:, 0], found[:, 2]], axis=1))
        n_runs.append(np.bincount(of_text, minlength=last - first))
        n_words.append(counts)
        sizes.append(size)
        bodies.append(body)
    ends = [np.cumsum(np.concatenate([[0], *x])).astype(np.int32) for x in (n_runs, sizes)]
    columns = np.concatenate(runs).T
    one = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=["start", "length", "period"])
    kept = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends[1]), pa.py_buffer(b"".join(bodies)))
    counts = pa.array(np.concatenate(n_words) if n_words else np.zeros(0, np.int64), pa.int64())
    return pa.StructArray.from_arrays([counts, pa.ListArray.from_arrays(pa.array(ends[0]), one), kept], names=["n_words", "runs", "collapsed"])


def word_runs(text: Column) -> Column:
    """The periodic runs of a text's words, and the text without their repetitions.

    Words are what ASCII white space separates, numbered from 0. A run is a stretch of at least
    LEAST_PERIODS times its smallest period and LEAST_WORDS words in which words one period apart are equal, and which no
    neighbouring word extends. Gives a struct of `n_words`, `runs` (start, length and period, by start and period) and
    `collapsed`: the words but for those that some run holds after its first period, joined by single spaces. NULL and
    empty texts have no words and no runs, and collapse to an empty text.
    """
    return F.arrow_udf(_runs_of_texts, "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")(text)
