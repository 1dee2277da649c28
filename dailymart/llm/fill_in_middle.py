"""Fill-in-the-middle training texts: a text is cut twice, and its middle goes to the end.

Cuts fall between units (words, or single characters), found on the bytes of a text, while what
is reported counts characters. An index of exceptions converts between the two: it records only
characters of several bytes, so a span of ASCII needs no table, just a subtraction.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailymart.llm.words import byte_runs

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ADDED = ("n_units", "form", "prefix_chars", "middle_chars", "output")


class OffsetIndex:
    """Byte offsets and character numbers of UTF-8 bytes, converted into each other.

    For each character of several bytes it holds where the character begins, in bytes and in
    characters, and how many bytes over one all such characters up to it have.
    """

    def __init__(self, data: np.ndarray):
        self._bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self._bytes]
        self._excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)])
        self._chars = self._bytes - self._excess[:-1]

    def to_chars(self, offsets: np.ndarray) -> np.ndarray:
        """Numbers of the characters that begin at these byte offsets."""
        return offsets - self._excess[np.searchsorted(self._bytes, offsets)]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        """Byte offsets at which these characters begin."""
        return chars + self._excess[np.searchsorted(self._chars, chars)]


def _word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where units begin: runs of ASCII letters, and every other character by itself."""
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    begins = ~letter & ((data & 0xC0) != 0x80)
    after_letter = np.concatenate([[False], letter[:-1]])
    after_letter[ends[:-1][ends[:-1] < len(data)]] = False
    return np.flatnonzero(begins | (letter & ~after_letter))


def _cut(by_word: bool) -> Callable[..., pa.Array]:
    """Cut each text after `one` and `two` units, modulo their number and one, and put it together in its form."""
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def cut(texts: pa.Array, forms: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        draws = np.stack([one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False)])
        form, output = forms.to_pylist(), []
        counts, chars = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)), np.int64)
        for first, last, data, ends in byte_runs(texts):
            index = OffsetIndex(data)
            text_chars = index.to_chars(ends)
            if by_word:
                starts = np.append(_word_starts(data, ends), len(data))
                bounds = np.searchsorted(starts[:-1], ends)
            else:
                bounds = text_chars
            units = np.diff(bounds)
            places = np.sort(draws[:, first:last] % (units + 1), axis=0) + bounds[:-1]
            # After the last unit of a text comes the end of the text: there the next text begins, if it has units.
            cuts = np.minimum(starts[places] if by_word else index.to_bytes(places), ends[1:])
            counts[first:last] = units
            low, high = index.to_chars(cuts)
            chars[:, first:last] = low - text_chars[:-1], high - low
            raw = data.tobytes()
            for i, a, b, c, d in zip(range(first, last), ends[:-1].tolist(), *cuts.tolist(), ends[1:].tolist(), strict=True):
                if form[i] == "psm":
                    output.append(b"".join((marks[0], raw[a:b], marks[1], raw[c:d], marks[2], raw[b:c])))
                elif form[i] == "spm":
                    output.append(b"".join((marks[1], raw[c:d], marks[0], raw[a:b], marks[2], raw[b:c])))
                else:
                    output.append(raw[a:d])
        plain = np.array([f == "plain" for f in form], dtype=bool)
        return pa.StructArray.from_arrays(
            [pa.array(counts), pa.array(chars[0], mask=plain), pa.array(chars[1], mask=plain), pa.array(output, pa.binary()).cast(pa.string())],
            names=["n_units", "prefix_chars", "middle_chars", "output"])

    return cut


def draws(key: Column, seed: str = "1:") -> list[Column]:
    """Four repeatable 32-bit numbers for each key, from a hash of the seed and the key; NULL counts as empty."""
    digits = F.sha2(F.concat(F.lit(seed), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def move_middles(docs: DataFrame, key: str, text: str = "text", unit: str = "word",
                 plain_percent: int = 10, suffix_first_percent: int = 20, seed: str = "1:") -> DataFrame:
    """Add to each text its form for training on filling in the middle, and the text in that form.

    `form` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain: the text as it is, for
    `plain_percent` of texts, empty and NULL ones and those that hold a mark themselves. `suffix_first_percent` of the
    others are spm. `n_units` counts units: with `unit` "word" runs of ASCII letters and all other characters one by
    one, with "char" characters. `prefix_chars` and `middle_chars` are lengths in characters, NULL if plain; `output`
    is the text in its form, empty for NULL. What is drawn depends on `seed` and `key` alone, so rows of equal key and
    text come out equal. Existing columns of these names are replaced.
    """
    if unit not in ("word", "char"):
        raise ValueError(f"unit must be word or char, not {unit}")
    body = F.coalesce(F.col(text), F.lit(""))
    one, two, whether, which = draws(F.col(key), seed)
    marked = F.contains(body, F.lit(PREFIX)) | F.contains(body, F.lit(SUFFIX)) | F.contains(body, F.lit(MIDDLE))
    form = (F.when((body == "") | marked | (whether % 100 >= 100 - plain_percent), "plain")
            .when(which % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cut = F.arrow_udf(_cut(unit == "word"), "struct<n_units:bigint,prefix_chars:bigint,middle_chars:bigint,output:string>")
    own = [F.col(c) for c in docs.columns if c not in ADDED]
    formed = docs.select(*own, form.alias("form"), cut(F.col(text), form, one, two).alias("_cut"))
    return formed.select(*own, "_cut.n_units", "form", "_cut.prefix_chars", "_cut.middle_chars", "_cut.output")


def restore(output: Column, form: Column) -> Column:
    """The text that `move_middles` made an output from. No part holds a mark, so the marks tell where each begins."""
    def between(start: str, end: str | None) -> Column:
        rest = F.split_part(output, F.lit(start), F.lit(2))
        return F.split_part(rest, F.lit(end), F.lit(1)) if end else rest

    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
            .otherwise(output))
