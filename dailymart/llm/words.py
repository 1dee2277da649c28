"""Hashes of the words of many texts at once, on the bytes of an Arrow string array."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
#: Small parts share one table of powers.
LEAST_BITS = 16


def _separators(keep_punctuation: bool) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    if keep_punctuation:
        table[[0x20, *range(0x09, 0x0E)]] = True
    else:
        table[:128] = [not chr(b).isalnum() for b in range(128)]
    return table


_SEPARATORS = {kind: _separators(kind) for kind in (True, False)}
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2^64, and their inverses."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(n, base, dtype=np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


@lru_cache(maxsize=1)
def _usual_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for parts of under 2**bits bytes. A worker keeps the last ones, so they are no more than its parts need."""
    return _powers(1 << bits)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's first byte and the end; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), ends


class Fingerprints:
    """Hashes of any parts of some bytes, each in constant time from running sums."""

    def __init__(self, data: np.ndarray):
        usual = len(data) < 2 * CHUNK_BYTES
        power, self._inverse = _usual_powers(max(LEAST_BITS, len(data).bit_length())) if usual else _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * power[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._inverse[start])


def word_places(texts: pa.Array, keep_punctuation: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, word starts, word ends, bounds) for runs of texts of about CHUNK_BYTES.

    Words of row `first + i` are those from `bounds[i]` to `bounds[i + 1]`. They are separated by
    ASCII white space, or without `keep_punctuation` by every ASCII character that is neither
    letter nor digit.
    """
    data, ends = text_bytes(texts)
    separator = _SEPARATORS[keep_punctuation]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, side="right")) - 1)
        chunk = data[ends[first]:ends[last]]
        starts_at = ends[first:last + 1] - ends[first]
        inside = np.zeros(len(chunk) + 2, dtype=bool)
        np.logical_not(separator[chunk], out=inside[1:-1])
        new_text = np.zeros(len(chunk) + 1, dtype=bool)
        new_text[starts_at] = True
        start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_text[:-1]))
        end = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_text[1:])) + 1
        yield first, last, chunk, start, end, np.searchsorted(start, starts_at)
        first = last


def word_hashes(texts: pa.Array, keep_punctuation: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, word hashes, bounds) for the runs of texts of `word_places`."""
    for first, last, chunk, start, end, bounds in word_places(texts, keep_punctuation):
        yield first, last, Fingerprints(chunk)(start, end) if len(chunk) else np.zeros(0, np.uint64), bounds


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, and their bounds.

    A text of fewer words has one shingle, its whole run; a text without words has none.
    """
    counts = np.diff(bounds)
    end = np.repeat(bounds[1:], counts)
    at = np.arange(len(hashes))
    total = np.zeros(len(hashes), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        part = padded[k:k + len(hashes)] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        part[at + k >= end] = 0
        total += part
    first = np.repeat(bounds[:-1], counts)
    whole = (at + width <= end) | (at == first)
    kept = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    return mixed(total[whole]), np.concatenate([[0], np.cumsum(kept)])


def byte_runs(texts: pa.Array, size: int = 4 * CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, each text's first byte and the end) for runs of texts of about `size` bytes."""
    data, ends = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, side="right")) - 1)
        yield first, last, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last
