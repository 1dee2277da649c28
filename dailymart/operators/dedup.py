"""Keep-first deduplication.

Spark's `dropDuplicates` keeps an arbitrary row of each key, but the feeds need
the first copy by file order. The order is an explicit column (`row_label`, or
`(ds, row_label)` across days), so a `row_number` window over the key picks it
deterministically; the filter on rank 1 sits right above the window so Spark
plans it as a group limit and sorts only what it must.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ordering tuple, all columns unchanged."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def dedup_file_lines(orders: DataFrame) -> DataFrame:
    """Remove repeated lines inside each daily file: first copy by row label per (ds, uniq_id)."""
    return keep_first(orders, ["ds", "uniq_id"], ["row_label"])
