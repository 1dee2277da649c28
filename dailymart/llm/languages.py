"""Languages of words and texts by a linear-chain conditional random field.

Each word is labelled with a language from its letters (the word itself as a lexicon entry, its
beginnings and endings, and its inner n-grams) and from its neighbours, through learned
weights of one language following another. Forward-backward gives each word's probabilities, so
code-switched text gets the right language in each part; a text's language is the one with
the most words. The model is fitted on the driver from a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailymart.llm.sampling import sample_per_label

UNKNOWN = "und"
#: Words of one chain. Longer texts are several chains, which bounds time and memory per word.
CHAIN = 64
LONGEST_TRAINING_TEXT = 50_000
#: Chains of words that the model is fitted on, of each language.
TRAINING_CHAINS = 1000
#: Bounds on the memory of a task: distinct words whose scores it keeps, words that it scores at once, texts and chains that it labels at once.
KNOWN_WORDS = 100_000
WORDS_AT_ONCE = 2048
TEXTS_AT_ONCE = 250
CHAINS_AT_ONCE = 1024

NOT_LETTERS = regex.compile(r"\P{L}+")


def features(word: str) -> list[str]:
    """The features of a lower-case word: lexicon entry, affixes and trigrams."""
    bound = f"<{word}>"
    return [bound, bound[:4], bound[-4:], *[bound[i:i + 3] for i in range(len(word))]]


def chain_marginals(scores: np.ndarray, used: np.ndarray, transitions: np.ndarray,
                    pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward over many chains at once.

    `scores` is (chains, words, labels), `used` marks real words, which come first in a chain.
    Returns each word's label probabilities and, if asked for, the expected number of times that
    each label follows each other one.
    """
    step = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    length = local.shape[1]
    for t in range(1, length):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (local[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(used[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1)
    both = ahead * back
    both /= both.sum(axis=2, keepdims=True)
    if not pairs:
        return both, None
    expected = np.zeros_like(step)
    for t in range(1, length):
        joint = ahead[:, t - 1, :, None] * step * (local[:, t] * back[:, t])[:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        expected += joint[used[:, t]].sum(axis=0)
    return both, expected


def _switched(texts: dict[str, list[list[str]]], seed: int = 3) -> Iterator[tuple[list[str], list[int]]]:
    """Training chains with their labels; every other one goes on in another language midway."""
    rng = np.random.default_rng(seed)
    pieces = {i: [words[a:a + CHAIN // 2] for words in texts[name] for a in range(0, len(words), CHAIN // 2)]
              for i, name in enumerate(sorted(texts))}
    for i, own in pieces.items():
        others = [j for j in pieces if j != i and pieces[j]]
        for k, piece in enumerate(own):
            if k % 2 and others:
                j = int(rng.choice(others))
                after = pieces[j][int(rng.integers(len(pieces[j])))]
                yield piece + after, [i] * len(piece) + [j] * len(after)
            else:
                yield piece, [i] * len(piece)


class LanguageModel:
    """Feature weights and transitions, fitted by gradient ascent on the chains' likelihood."""

    def __init__(self, texts: dict[str, list[str]], steps: int = 25, chains: int = TRAINING_CHAINS, penalty: float = 1e-6):
        self.names = sorted(texts)
        cleaned = {name: [clean_words(t) for t in texts[name]] for name in self.names}
        rows = list(_switched(cleaned))
        picked: dict[int, list] = {}
        for i in np.random.default_rng(4).permutation(len(rows)):
            own = picked.setdefault(rows[i][1][0], [])
            if len(own) < chains:
                own.append(rows[i])
        rows = list(chain.from_iterable(own for _, own in sorted(picked.items())))
        kinds = {w for words, _ in rows for w in words}
        seen = Counter(chain.from_iterable(map(features, kinds)))
        common = {f"<{w}>" for w, n in Counter(chain.from_iterable(words for words, _ in rows)).items() if n > 2}
        self.index = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n > 2 or f in common))}
        self.weights = np.zeros((len(self.index) + 1, len(self.names)), dtype=np.float32)
        self.transitions = np.zeros((len(self.names), len(self.names)), dtype=np.float32)
        if rows and len(self.names) > 1:
            self._fit(rows, steps, penalty)

    def rows_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The weight rows of all words' features, one after the other, and where each word's begin.

        Unknown features have the last row, which stays zero.
        """
        zero, get = len(self.index), self.index.get
        found = [[get(f, zero) for f in features(w)] for w in words]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.array(list(chain.from_iterable(found)), dtype=np.int64), np.cumsum(sizes) - sizes

    def scores(self, words: list[str]) -> np.ndarray:
        """Each word's sum of weights for every language."""
        out = np.zeros((len(words), len(self.names)), dtype=np.float32)
        for low in range(0, len(words), WORDS_AT_ONCE):
            flat, starts = self.rows_of(words[low:low + WORDS_AT_ONCE])
            out[low:low + WORDS_AT_ONCE] = np.add.reduceat(self.weights[flat], starts, axis=0)
        return out

    def _fit(self, rows: list[tuple[list[str], list[int]]], steps: int, penalty: float) -> None:
        kinds = sorted({w for words, _ in rows for w in words})
        number = {w: i for i, w in enumerate(kinds)}
        flat, starts = self.rows_of(kinds)
        owner = np.repeat(np.arange(len(kinds)), np.diff([*starts, len(flat)]))
        used = np.zeros((len(rows), CHAIN), dtype=bool)
        word, label = np.zeros((len(rows), CHAIN), dtype=np.int64), np.zeros((len(rows), CHAIN), dtype=np.int64)
        for i, (words, labels) in enumerate(rows):
            used[i, :len(words)] = True
            word[i, :len(words)] = [number[w] for w in words]
            label[i, :len(words)] = labels
        n, truth = len(self.names), np.eye(len(self.names), dtype=np.float32)[label]
        follows = used[:, 1:]
        seen = np.bincount((label[:, :-1] * n + label[:, 1:])[follows], minlength=n * n).reshape(n, n)
        total, speed = used.sum(), [[np.zeros_like(p), np.zeros_like(p)] for p in (self.weights, self.transitions)]
        for step in range(1, steps + 1):
            emitted = np.add.reduceat(self.weights[flat], starts, axis=0)
            likely, expected = chain_marginals(emitted[word], used, self.transitions, pairs=True)
            wrong = (truth - likely)[used]
            by_kind = np.stack([np.bincount(word[used], wrong[:, k], len(kinds)) for k in range(n)], axis=1)
            slope = np.stack([np.bincount(flat, by_kind[owner, k], len(self.weights)) for k in range(n)], axis=1)
            slope[-1] = 0
            slopes = (slope / total - penalty * self.weights, (seen - expected) / total - penalty * self.transitions)
            for values, change, (mean, square) in zip((self.weights, self.transitions), slopes, speed, strict=True):
                mean += 0.1 * (change - mean)  # Adam
                square += 0.01 * (change * change - square)
                values += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)


def clean_words(text: str | None) -> list[str]:
    """The lower-case words of a text with at least one letter, each without its marks and digits."""
    return [letters for word in (text or "").lower().split() if (letters := NOT_LETTERS.sub("", word))]


def _label(model: LanguageModel) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """For each text its language, that language's mean probability, and the words in each language."""

    def batch(texts: pa.Array, known: dict[str, int], scores: list[np.ndarray]) -> pa.Array:
        words, counts = [], np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            own = text.as_py()
            own = own.lower().split() if own else []
            words.extend(own)
            counts[i] = len(own)
        new = list({w for w in words if w not in known})
        # Marks and digits are taken off each distinct word, not each text; what has no letters has no language.
        parts = [NOT_LETTERS.sub("", w) for w in new]
        found = model.scores(parts)
        found[[not p for p in parts]] = np.nan
        scores.append(found)
        for i, w in enumerate(new, len(known)):
            known[w] = i
        table = np.concatenate(scores)
        scores[:] = [table]
        emitted = table[np.array(list(map(known.__getitem__, words)), dtype=np.int64)]
        lettered = ~np.isnan(emitted[:, 0])
        text_of = np.repeat(np.arange(len(texts)), counts)[lettered]
        emitted = emitted[lettered]
        counts = np.bincount(text_of, minlength=len(texts))
        chains = -(-counts // CHAIN)
        first_chain, first_word = np.cumsum(chains) - chains, np.cumsum(counts) - counts
        place = np.arange(len(emitted)) - first_word[text_of]
        row, column = first_chain[text_of] + place // CHAIN, place % CHAIN
        sums = np.zeros((len(texts), len(model.names)))
        for low in range(0, int(chains.sum()), CHAINS_AT_ONCE):  # chains are in order, so each part is a slice
            a, b = np.searchsorted(row, [low, low + CHAINS_AT_ONCE])
            part = np.zeros((min(CHAINS_AT_ONCE, int(chains.sum()) - low), CHAIN, len(model.names)), dtype=np.float32)
            used = np.zeros(part.shape[:2], dtype=bool)
            part[row[a:b] - low, column[a:b]] = emitted[a:b]
            used[row[a:b] - low, column[a:b]] = True
            likely = chain_marginals(part, used, model.transitions)[0][row[a:b] - low, column[a:b]]
            for k in range(len(model.names)):
                sums[:, k] += np.bincount(text_of[a:b], likely[:, k], len(texts))
        best = sums.argmax(axis=1)
        score = np.where(counts > 0, sums.max(axis=1) / np.maximum(counts, 1), 0.0)
        names = [model.names[k] if n else UNKNOWN for k, n in zip(best, counts, strict=True)]
        shares = pa.ListArray.from_arrays(pa.array(np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32)),
                                          pa.array(sums.ravel()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1)), shares],
                                          names=["lang", "score", "words"])

    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        scores: list[np.ndarray] = [np.zeros((0, len(model.names)), np.float32)]
        for texts in batches:
            parts = []
            for low in range(0, len(texts), TEXTS_AT_ONCE):
                if len(known) > KNOWN_WORDS:  # words are scored again when met again
                    known.clear()
                    scores[:] = [np.zeros((0, len(model.names)), np.float32)]
                parts.append(batch(texts.slice(low, TEXTS_AT_ONCE), known, scores))
            yield pa.concat_arrays(parts)

    return label


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 300) -> LanguageModel:
    """Fit the model on about `per_language` texts of each language, none over LONGEST_TRAINING_TEXT characters.

    Of each language's texts, at most TRAINING_CHAINS pieces of up to CHAIN words are used.
    Without any labelled text the model knows no language.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.length("text").between(1, LONGEST_TRAINING_TEXT))
    texts: dict[str, list[str]] = {}
    for row in sample_per_label(usable, "lang", "text", per_language).collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel(texts)


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct for each text: its `lang`, its `score` (0 to 1), and `words` in each of the model's languages.

    Texts that are NULL or have no letters are `und` with score 0.
    """
    if not model.names:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.array().cast("array<double>").alias("words"))

    label = _label(model)

    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return label(batches)

    languages.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(languages, "struct<lang:string,score:double,words:array<double>>")(text)
