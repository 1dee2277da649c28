"""Scoring many words at once."""

import tracemalloc

import numpy as np

from dailymart.llm.languages import LanguageModel


def test_memory_of_scoring_is_bounded():
    # Made-up texts of two languages.
    model = LanguageModel({"en": ["the house and the garden"] * 9, "de": ["das haus und der garten"] * 9})
    words = [f"garden{i}" for i in range(60_000)]
    tracemalloc.start()
    scores = model.scores(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000
    assert np.array_equal(scores[-3:], model.scores(words[-3:]))
    assert model.scores([]).shape == (0, 2)
