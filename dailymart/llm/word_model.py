"""Perplexity of texts under an n-gram model of the words of trusted text.

This is an interpolated modified Kneser-Ney model. The chance of a word after another comes from how often trusted
text has the pair, mixed with the chance of the word alone. That comes from how many different words it follows,
mixed with the chance of its spelling under a model of characters. Each mixture can be written as the lower chance
times a factor, so the logarithm of a text's chance is a sum: the spelling of its words, and a gain for each word and
each pair that trusted text has. The gains are a table as large as the trusted text needs, with which the words and
pairs of all texts are joined. The start of a text counts as a word before its first, and the end as its last word.

The most common words and pairs are in nearly every text. Their gains are sent to the tasks, so that no task of the
join gets all texts; so is a filter that drops most of what trusted text never has. Neither changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailymart.llm.perplexity import KINDS, ORDER, SYMBOLS, TextModel, discount
from dailymart.llm.words import Fingerprints, mixed, word_places
from dailymart.sources.storage import fresh_folder

COMMON = 500_000
FILTER_BITS = 27
#: Short texts vary more, so this many words of usual text are added to each one.
USUAL_WORDS = 20

_SPACE = int(KINDS[ord(" ")])
_END = np.uint64(0x2545F4914F6CDD1D)
_START = np.uint64(0x1B873593CC9E2D51)
_PAIR = np.uint64(0xD1342543DE82EF95)


class WordModel(NamedTuple):
    """(key, gain, n) of all words and pairs of trusted text, and the spelling.

    `left` is the logarithm of the share left to spelling, `start` the gain of the start of a text.
    """

    gains: DataFrame
    left: float
    start: float
    spelling: TextModel


def _spelled(chunk: np.ndarray, start: np.ndarray, end: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The logarithm of each word's chance by its characters and the space after it."""
    size = end - start + 1
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first, size)
    kinds = KINDS[np.append(chunk, 32)[np.repeat(start, size) + place]]
    kinds[first + size - 1] = _SPACE
    code = np.zeros(len(kinds), dtype=np.int64)
    for back in range(ORDER - 1, -1, -1):
        code = code * SYMBOLS + np.where(place >= back, np.roll(kinds, back), _SPACE)
    return np.add.reduceat(logs[code].astype(float), first) if len(first) else np.zeros(0)


def _words(texts: pa.Array, logs: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, row of each word, word, spelling) for runs of texts; the end of a text with words counts as a word."""
    nothing = float(logs[sum(_SPACE * SYMBOLS ** k for k in range(ORDER))])
    for first, _, chunk, start, end, bounds in word_places(texts):
        if len(start):
            filled = np.flatnonzero(np.diff(bounds))
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            last = bounds[filled + 1]
            yield (first, np.insert(row, last, filled), np.insert(Fingerprints(chunk)(start, end), last, _END),
                   np.insert(_spelled(chunk, start, end, logs), last, nothing))


def _pairs(row: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word in its text, and the keys of these pairs."""
    before = np.roll(word, 1)
    before[np.diff(row, prepend=-1) > 0] = _START
    return before, mixed(before * _PAIR + word)


def _count(logs: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of words with their counts, and each word's spelling in a row without `before`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, row, word, spelling in _words(batch.column(0), logs):
                before, pair = _pairs(row, word)
                _, two, n = np.unique(pair, return_index=True, return_counts=True)
                _, one = np.unique(word, return_index=True)
                single = np.arange(len(two) + len(one)) >= len(two)
                both = np.concatenate([two, one])
                yield pa.record_batch([
                    pa.array(before[both].view(np.int64), mask=single), pa.array(word[both].view(np.int64)),
                    pa.array(np.concatenate([n, np.zeros(len(one), np.int64)]), mask=single),
                    pa.array(spelling[both].astype(np.float32), mask=~single)], names=["before", "word", "n", "spelling"])

    return count


def _stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table, written once as Parquet: it is read several times, and takes less room than a checkpoint."""
    path = fresh_folder(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def train(trusted: DataFrame, spelling: TextModel, text: str = "text") -> WordModel:
    """Count the pairs of words of all trusted text. Without any, spelling alone gives the chances."""
    counts = _stored(trusted.select(text).mapInArrow(_count(spelling.logs), "before bigint, word bigint, n bigint, spelling float")
                     .groupBy("before", "word").agg(F.sum("n").alias("n"), F.max("spelling").alias("spelling")), "word-pairs")
    pairs = counts.where("before IS NOT NULL").drop("spelling")
    cut = discount(pairs)
    contexts = pairs.groupBy(F.col("before").alias("word")).agg(F.sum(cut).alias("spare"), F.sum("n").alias("total"))
    # A word counts once for each different word that it follows, so one that only stands in a fixed phrase is rare elsewhere.
    follows = counts.groupBy("word").agg(F.count("before").alias("kinds"), F.sum("n").alias("n"), F.max("spelling").alias("spelling"))
    words = _stored(follows.join(contexts, "word", "full"), "words")
    known = words.where("kinds > 0")
    word_cut = discount(known, "kinds")
    total, spare = known.agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum(word_cut), F.lit(0.0))).first()
    left = spare / total if total else 1.0
    chance = (F.col("kinds") - word_cut) / max(1, total) + left * F.exp("spelling")
    # Each word but the end has one after it, so what it leaves to the chances of single words counts with the word.
    passed_on = F.coalesce(F.log(F.col("spare") / F.col("total")), F.lit(0.0))
    single = known.select(F.col("word").alias("key"), (F.log(chance) - F.log(F.lit(left)) - F.col("spelling") + passed_on).alias("gain"), "n")
    double = (pairs.join(words.select(F.col("word").alias("before"), "spare"), "before")
              .join(known.select("word", chance.alias("p")), "word")
              .select(_pair_key(F.col("before"), F.col("word")).alias("key"),
                      F.log1p((F.col("n") - cut) / (F.col("spare") * F.col("p"))).alias("gain"), "n"))
    gains = _stored(single.union(double).select("key", F.col("gain").cast("float"), "n"), "word-gains")
    start = words.where(F.col("word") == int(_START.view(np.int64))).select(passed_on).first()
    return WordModel(gains, float(np.log(left)), start[0] if start else 0.0, spelling)


def _pair_key(word: Column, following: Column) -> Column:
    def key(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (np.asarray(x).view(np.uint64) for x in (a, b))
        return pa.array(mixed(a * _PAIR + b).view(np.int64))

    key.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}
    return F.arrow_udf(key, "bigint")(word, following)


def _filter(gains: DataFrame) -> np.ndarray:
    """A bit for the first FILTER_BITS bits of every key."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
    parts = (gains.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toArrow())
    bits = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for part, own in zip(parts["part"].to_pylist(), parts["bits"], strict=True):
        bits[(part - 1) * 4096:part * 4096] = np.frombuffer(own.as_buffer(), dtype=np.uint8)
    return bits


def score(docs: DataFrame, model: WordModel, text: str = "text", common_keys: int = COMMON) -> DataFrame:
    """Add `loss`, the negative logarithm of each text's chance, and `n_words`, and leave out the text.

    The end of a text counts as a word. Both are NULL for texts without words.
    """
    common = model.gains.orderBy(F.desc("n"), "key").limit(common_keys).select("key", "gain").toArrow().sort_by("key")
    keys, gains = (common[c].to_numpy() for c in ("key", "gain"))
    bits, logs, left, start = _filter(model.gains), model.spelling.logs, model.left, model.start

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy(zero_copy_only=False)
            for first, row, word, spelling in _words(batch.column(1), logs):
                key, of = np.concatenate([word, _pairs(row, word)[1]]), np.concatenate([row, row])
                slot = (key >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                maybe = np.flatnonzero((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)
                key, of = key[maybe].view(np.int64), of[maybe]
                near = np.minimum(np.searchsorted(keys, key), max(0, len(keys) - 1))
                known = keys[near] == key if len(keys) else np.zeros(len(key), dtype=bool)
                rows = row[-1] + 1
                sure = np.bincount(row, spelling + left, rows) + np.bincount(of[known], gains[near[known]], rows) + start
                n = np.bincount(row, minlength=rows)
                some = np.flatnonzero(n)
                key, of = key[~known], of[~known]
                # What is known of a text already has the text's name for its key, so that such rows are spread as well.
                name = names[first + np.concatenate([some, of])]
                open_keys = np.arange(len(name)) >= len(some)
                yield pa.record_batch([
                    pa.array(name), pa.array(np.concatenate([name[:len(some)], key])),
                    pa.array(np.concatenate([sure[some], np.zeros(len(of))]), mask=open_keys),
                    pa.array(np.concatenate([n[some], np.zeros(len(of), np.int64)]), mask=open_keys)],
                    names=["name", "key", "sure", "n"])

    name = F.xxhash64(text)
    parts = docs.select(name.alias("name"), text).mapInArrow(count, "name bigint, key bigint, sure double, n bigint")
    gain = F.when(F.col("sure").isNull(), F.col("gain"))
    # Copies of a text add up, and are divided by their number.
    found = (parts.join(model.gains.select("key", "gain"), "key", "left").groupBy(F.col("name").alias("_name"))
             .agg((-F.sum(F.coalesce("sure", gain, F.lit(0.0))) / F.count("n")).alias("loss"),
                  (F.sum("n") / F.count("n")).cast("long").alias("n_words")))
    own = [c for c in docs.columns if c not in ("loss", "n_words", text)]
    return docs.select(*own, name.alias("_name")).join(found, "_name", "left").drop("_name")


def perplexity(usual: float) -> Column:
    """The perplexity of a scored text, by the usual loss of a word."""
    return F.exp((F.col("loss") + USUAL_WORDS * usual) / (F.col("n_words") + USUAL_WORDS))
