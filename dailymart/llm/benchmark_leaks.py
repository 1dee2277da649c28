"""Finding benchmark passages in texts by spaced-seed hashing.

A seed is a mask over a run of words that ignores some of them. A text and a benchmark item
that agree in the words a mask looks at have the same hash there, so a passage is found even
when words of it were replaced. Around each hit the two are laid side by side, and an item
counts as leaked when enough of its words stand in the text, or enough of them close together.

Benchmark items are sent to the tasks in blocks of at most `BLOCK_WORDS` words; a larger
benchmark takes more passes over the texts, not more memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart.llm.mixing import word_count
from dailymart.llm.near_duplicates import text_key
from dailymart.llm.words import mixed, word_hashes
from dailymart.sources.storage import shared_dir

#: 1: the word must agree; 0: it is ignored. Together they miss few placements of replaced words.
SEEDS = ("1101100101", "1110010011", "1010110110")
BLOCK_WORDS = 1_000_000
FILTER_BITS = 24
#: A passage of a longer item counts when this many of STRETCH words in a row agree.
STRETCH_MATCHES, STRETCH = 13, 16
#: Words left out or put in shift the rest of a passage by up to this many words at once.
SHIFT = 3
#: Items of this many words may have one replaced; shorter ones must stand in a text as they are.
WORDS_FOR_CHANGE = 6


def _run(n: int) -> int:
    """Words in a row that an item of n words, shorter than a mask, keeps in a text: half of them when one is replaced."""
    return n if n < WORDS_FOR_CHANGE else n // 2


def _stands_close(same: np.ndarray, shortest: int) -> bool:
    """Whether enough of an item's words agree, by the places in the item that do in one part of a text."""
    n = len(same)
    if n < shortest:
        return same.sum() >= n - (n >= WORDS_FOR_CHANGE)
    sums = np.concatenate([[0], np.cumsum(same)])
    width = min(n, STRETCH)
    return (sums[width:] - sums[:-width]).max() >= STRETCH_MATCHES


def _seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """The hash of every run of words under a mask; runs across texts are the caller's to drop."""
    n = max(0, len(words) - len(seed) + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k, use in enumerate(seed):
        if use == "1":
            total = total * np.uint64(0xD1342543DE82EF95) + words[k:k + n]
    return mixed(total ^ np.uint64(len(seed) * 1_000_003 + int(seed, 2)))


class SeedIndex:
    """The seed hashes of a block of items, with each item's words."""

    def __init__(self, items: list[str | None], seeds: tuple[str, ...]):
        self.items: list[np.ndarray] = []
        for _, _, hashes, bounds in word_hashes(pa.array(items, pa.string()), keep_punctuation=False):
            self.items.extend(hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))
        self.shortest = min(map(len, seeds))
        runs = {_run(len(words)) for words in self.items if 0 < len(words) < self.shortest}
        self.tables = []
        for seed in (*seeds, *("1" * n for n in sorted(runs))):
            keys, owner, place = [np.zeros(0, np.uint64)], [], []
            for i, words in enumerate(self.items):
                if seed in seeds if len(words) >= self.shortest else len(words) and len(seed) == _run(len(words)):
                    found = _seed_hashes(words, seed)
                    keys.append(found)
                    owner.extend([i] * len(found))
                    place.extend(range(len(found)))
            key = np.concatenate(keys)
            order = np.argsort(key, kind="stable")
            maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
            maybe[key >> np.uint64(64 - FILTER_BITS)] = True
            self.tables.append((seed, np.packbits(maybe), key[order], np.array(owner, dtype=np.int64)[order],
                                np.array(place, dtype=np.int64)[order]))

    def hits(self, words: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int, int]]:
        """(text, item, diagonal) of every seed hit; the diagonal is where the item would begin."""
        found = set()
        for seed, maybe, key, owner, place in self.tables:
            hashes = _seed_hashes(words, seed)
            slot = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            at = np.flatnonzero((maybe[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1)
            low = np.searchsorted(key, hashes[at], side="left")
            high = np.searchsorted(key, hashes[at], side="right")
            text = np.searchsorted(bounds, at, side="right") - 1
            for p, a, b, t in zip(at.tolist(), low.tolist(), high.tolist(), text.tolist(), strict=True):
                if a < b and p + len(seed) <= bounds[t + 1]:
                    found.update((t, int(owner[k]), p - int(place[k])) for k in range(a, b))
        return found


def _find(index: SeedIndex, names: list, kind: pa.DataType, overlap: float) -> Callable[[pa.Array], pa.Array]:
    def find(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, _, words, bounds in word_hashes(texts, keep_punctuation=False):
            diagonals = defaultdict(list)
            for text, item, begin in index.hits(words, bounds):
                diagonals[text, item].append(begin)
            for (text, item), begins in sorted(diagonals.items()):
                wanted = index.items[item]
                best, at = np.zeros(len(wanted), dtype=bool), None
                near, before, close = best.copy(), min(begins), False
                for begin in sorted(begins):
                    low, high = max(begin, bounds[text]), min(begin + len(wanted), bounds[text + 1])
                    same = words[low:high] == wanted[low - begin:high - begin]
                    # Words replaced or left out shift the rest, so near diagonals add up.
                    best[low - begin:high - begin] |= same
                    at = low - bounds[text] if at is None else at
                    if not close:
                        near[:] &= begin - before <= SHIFT
                        near[low - begin:high - begin] |= same
                        before, close = begin, _stands_close(near, index.shortest)
                if close or len(wanted) >= index.shortest and best.sum() >= overlap * len(wanted):
                    out[first + text].append({"item_id": names[item], "n_matched": int(best.sum()),
                                              "n_words": len(wanted), "at": int(at)})
        return pa.array(out, pa.list_(pa.struct([("item_id", kind), ("n_matched", pa.int32()),
                                                 ("n_words", pa.int32()), ("at", pa.int32())])))

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", overlap: float = 0.6,
               seeds: tuple[str, ...] = SEEDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add `leaks` to each document: the benchmark items of which it holds at least `overlap` or a long passage.

    Words are compared without case of ASCII punctuation between them. A leak has the item's id,
    the item's words and how many of them the text holds, and the word where the item would begin
    by the first hit. NULL and empty texts have no leaks. Items of a few words are reported too, though a text
    may hold them by chance; `n_words` tells them apart. An existing column `leaks` is replaced.
    """
    numbers = isinstance(benchmark.schema[item_id].dataType, T.IntegralType)
    items = benchmark.select(F.col(item_id).cast("bigint" if numbers else "string").alias("item_id"),
                             F.lower(item_text).alias("text"), word_count(F.col(item_text)).alias("n")).where("n > 0")
    blocks = max(1, -(-(items.agg(F.sum("n")).first()[0] or 0) // block_words))
    own = [c for c in docs.columns if c != "leaks"]

    def leaks(block: int) -> Column:
        dealt = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").distinct()
        rows = sorted(dealt.collect(), key=lambda r: (r["text"], r["item_id"] is None, r["item_id"]))
        find = _find(SeedIndex([r["text"] for r in rows], seeds), [r["item_id"] for r in rows],
                     pa.int64() if numbers else pa.string(), overlap)
        kind = "bigint" if numbers else "string"
        return F.arrow_udf(find, f"array<struct<item_id:{kind},n_matched:int,n_words:int,at:int>>")(F.lower(F.col(text)))

    if blocks == 1:
        return docs.select(*own, leaks(0).alias("leaks"))
    shared_dir(docs.sparkSession)
    keyed = docs.select(text_key(F.col(text)).alias("_key"), text)
    parts = [keyed.select("_key", leaks(b).alias("leaks")).where("size(leaks) > 0").dropDuplicates(["_key"]).checkpoint()
             for b in range(blocks)]
    found = reduce(DataFrame.union, parts).groupBy("_key").agg(F.flatten(F.collect_list("leaks")).alias("leaks"))
    return (docs.select(*own, text_key(F.col(text)).alias("_key")).join(found, "_key", "left")
            .select(*own, F.coalesce("leaks", F.array()).alias("leaks")))
