"""Nearest vectors by inner product, against all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from dailymart.llm import vector_search


def all_pairs(rows, asks, k, scale):
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for i, v in usable:
        if asks(i):
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j) for j, w in usable if j != i)
            yield from ((i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:k]))


# Longer vectors need more exact arithmetic: 24, 53 and up to 63 bits.
@pytest.mark.parametrize("stretch", [0.3, 3_000.0, 1e5])
def test_nearest_equal_all_pairs(spark, monkeypatch, stretch):
    monkeypatch.setattr(vector_search, "QUERY_BYTES", 2000)
    monkeypatch.setattr(vector_search, "SAMPLE", 40)
    pick = random.Random(5)
    centres = [[pick.gauss(0, stretch) for _ in range(6)] for _ in range(7)]
    rows = [(i, [x + pick.gauss(0, 0.1 * stretch) for x in pick.choice(centres)]) for i in range(700)]
    rows += [(i, rows[1][1]) for i in range(700, 1000)]  # many copies of one vector
    rows += [(1000, None), (1010, []), (1020, [None] * 6), (1030, [math.nan] * 6), (1040, [math.inf] * 6), (1050, [0.0] * 6), (1060, [1.0])]
    pick.shuffle(rows)
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int").repartition(5)
    got = vector_search.nearest(vectors, F.col("vec_id") % 10 == 0)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(all_pairs(rows, lambda i: i % 10 == 0, 10, 1024))


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.5, -1.0]), (3, [-1.0, -1.0])], "vec_id long, embedding array<float>")
    got = vector_search.nearest(vectors, F.col("vec_id") == 1, scale=2)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, 0), (1, 2, 3, -6)]
    assert vector_search.nearest(vectors.limit(0), F.lit(True)).count() == 0
    assert vector_search.nearest(vectors, F.lit(None).cast("boolean")).count() == 0
