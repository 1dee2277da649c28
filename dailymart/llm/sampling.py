"""Bounded, repeatable samples of labelled rows for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label: str, by: str, most: int) -> DataFrame:
    """About `most` rows of each label, never over `most` times the number of labels in all.

    Rows are picked by a hash of `by`, so a rerun picks the same ones; rows without a label are
    left out. Labels are counted on the driver: they are few, as for languages or classes.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(by), F.lit(1_000_000))
    picked = F.lit(False)
    for value, n in sorted(counts.items()):
        picked = picked | ((F.col(label) == F.lit(value)) & (place < min(1.0, most / n) * 1_000_000))
    return rows.where(picked).orderBy(F.xxhash64(by), by).limit(most * max(1, len(counts)))
