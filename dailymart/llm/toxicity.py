"""Toxicity scores from a classifier that is regularised by counterfactuals.

A classifier fitted on labelled texts alone learns that texts naming some groups are toxic,
because insults often name them. Here each labelled text that names a group is also seen with
the term swapped for the others of its kind ("women" for "men"), and the fit is penalised for
the change of its score. Neutral mentions of a group then hardly move a score.

The model is a logistic regression on whether a text has a word, or a word with a certain
beginning. Only features that differ significantly between the classes take part, and the
terms' own. It is fitted on the driver from a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms for groups of people, by kind; terms of a kind are swapped for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender"),
    ("gay", "lesbian", "straight", "bisexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("african", "european", "american", "mexican", "chinese", "arab"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf"),
    ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
LONGEST_TRAINING_TEXT = 50_000
MARKS = re.compile(r"^\W+|\W+$")


def features(word: str) -> list[str]:
    """A lower-case word without outer marks, and its beginnings of 3 to 5 letters."""
    word = MARKS.sub("", word)
    return [f"={word}", *[word[:k] for k in (3, 4, 5) if len(word) > k]] if word else []


def words_of(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def swapped(words: set[str], terms: tuple[tuple[str, ...], ...]) -> Iterator[set[str]]:
    """The words of a text with each identity term swapped for each other one of its kind."""
    forms: dict[str, set[str]] = {}  # a term may stand with and without a comma
    for word in words:
        forms.setdefault(MARKS.sub("", word), set()).add(word)
    for kind in terms:
        for term in kind:
            if term in forms:
                for other in kind:
                    if other != term:
                        yield (words - forms[term]) | {other}


class ToxicityModel:
    """Feature weights and a bias; `weigh` gives the features of a word that have a weight."""

    def __init__(self, texts: dict[int, list[str]], share: float, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                 fairness: float = 10.0, penalty: float = 2e-4, steps: int = 300, significance: float = 4.0):
        rows = [(words_of(t), int(label)) for label in sorted(texts) for t in texts[label]]
        label = np.array([y for _, y in rows], dtype=float)
        sets = [set(chain.from_iterable(map(features, words))) for words, _ in rows]
        counts = [Counter(chain.from_iterable(s for s, y in zip(sets, label, strict=True) if y == k)) for k in (0, 1)]
        n = np.array([max(1, (label == k).sum()) for k in (0, 1)])
        own = {f"={t}" for kind in terms for t in kind}
        names = []
        for name in sorted(counts[0].keys() | counts[1].keys()):
            a, b = counts[0][name], counts[1][name]
            p = (a + b + 1) / (n.sum() + 2)
            z = (b / n[1] - a / n[0]) / np.sqrt(p * (1 - p) * (1 / n).sum())
            if name in own or (a + b > 4 and abs(z) > significance):
                names.append(name)
        self.index = {name: i for i, name in enumerate(names)}
        self.weights = np.zeros(len(names))
        # Classes are sampled evenly, so the bias is set back to how often texts are toxic.
        rate = (label.sum() + 1) / (len(label) + 2)
        self.shift = np.log(share / (1 - share)) - np.log(rate / (1 - rate)) if 0 < share < 1 else 0.0
        self.bias = np.log(rate / (1 - rate))
        if len(rows) and names:
            changes = [self._rows([self._ids(words), self._ids(other)]) for words, _ in rows for other in swapped(words, terms)]
            self._fit(self._rows([self._ids(w) for w, _ in rows]), label, changes, fairness, penalty, steps)

    def weigh(self, word: str) -> tuple[int, ...]:
        return tuple(i for i in map(self.index.get, features(word)) if i is not None)

    def _ids(self, words: set[str]) -> list[int]:
        return sorted({i for w in words for i in self.weigh(w)})

    @staticmethod
    def _rows(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return (np.repeat(np.arange(len(ids)), [len(x) for x in ids]), np.array(list(chain.from_iterable(ids)), dtype=np.int64))

    def _fit(self, texts: tuple, label: np.ndarray, changes: list[tuple], fairness: float, penalty: float, steps: int) -> None:
        row, column = texts
        # Each change is the difference of two texts' features: +1 where only the first has one, -1 for the second.
        pair = np.repeat(np.arange(len(changes)), [len(c[1]) for c in changes])
        feature = np.concatenate([c[1] for c in changes]) if changes else np.zeros(0, np.int64)
        sign = 1.0 - 2.0 * np.concatenate([c[0] for c in changes]) if changes else np.zeros(0)
        width = len(self.weights)
        mean, square = np.zeros(width + 1), np.zeros(width + 1)
        for step in range(1, steps + 1):
            raw = np.bincount(row, self.weights[column], len(label)) + self.bias
            wrong = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label
            slope = np.bincount(column, wrong[row], width) / len(label) + penalty * self.weights
            if changes:
                moved = np.bincount(pair, sign * self.weights[feature], len(changes))
                slope += fairness * np.bincount(feature, sign * moved[pair], width) / len(changes)
            change = np.append(slope, wrong.mean())
            mean += 0.1 * (change - mean)  # Adam
            square += 0.01 * (change * change - square)
            move = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            self.weights -= move[:-1]
            self.bias -= move[-1]

    def score(self, ids: set[int]) -> float:
        raw = self.bias + self.shift + self.weights[list(ids)].sum()
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def _score(model: ToxicityModel) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    class Weighed(dict):
        """The weighted features of each word met so far."""

        def __missing__(self, word: str) -> tuple[int, ...]:
            if len(self) > 500_000:  # a bound on memory; words are looked up again when met again
                self.clear()
            found = self[word] = model.weigh(word)
            return found

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weighed = Weighed()
        for texts in batches:
            yield pa.array([model.score(set(chain.from_iterable(filter(None, map(weighed.__getitem__, words_of(t.as_py()))))))
                            for t in texts], pa.float64())

    return score


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", share: float = 0.1, **options) -> ToxicityModel:
    """Fit the model on labelled texts (0 or 1), of which there must be few enough for the driver.

    `sampling.sample_per_label` picks such a sample. Longer texts than LONGEST_TRAINING_TEXT characters
    are left out; `share` is how often texts are toxic outside the sample.
    """
    rows = labelled.select(text, label).where(F.col(label).isin(0, 1) & (F.length(text) <= LONGEST_TRAINING_TEXT)).collect()
    return ToxicityModel({k: sorted(r[0] for r in rows if r[1] == k) for k in (0, 1)}, share, **options)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """How likely each text is toxic, from 0 to 1; a NULL text counts as empty."""
    run = _score(model)

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run(batches)

    scores.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scores, "double")(text)

