"""Surrogate ids without a single-task global sort.

A global `row_number()` runs in one task. Instead, rows are split into buckets
whose order agrees with the wanted order (for example the first day and a range
of the natural key); bucket sizes are counted, a cumulative sum over that small
table gives each bucket's offset, and a `row_number` inside each bucket adds the
rest. The bucket table has one row per (day, key range), so it stays tiny while
the numbering itself runs in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a natural-key range inside one bucket.
KEY_RANGE = 1 << 20


def key_range(key: str) -> Column:
    """A bucket column that is monotone in the key."""
    return F.floor(F.col(key) / F.lit(KEY_RANGE)).cast("bigint")


def sequential_ids(df: DataFrame, order: Sequence[str | Column], buckets: Sequence[Column],
                   start: DataFrame | None = None, id_name: str = "id",
                   per: Sequence[str] = ()) -> DataFrame:
    """Gap-free ids start+1, start+2, ... in `order`.

    `buckets` must be monotone in `order` (sorting by buckets then order equals
    sorting by order). `start` is an optional one-row frame with a column
    `start` (NULL read as 0), typically the largest existing id. With `per`,
    numbering restarts at 1 for every value of those columns (no `start` then),
    so one group's ids do not depend on which other groups are present; without
    `buckets`, each group is then numbered in one task.
    """
    if per and not buckets:
        return df.withColumn(id_name, F.row_number().over(Window.partitionBy(*per).orderBy(*order)).cast("bigint"))
    bucket_names = [f"_b{i}" for i in range(len(buckets))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(buckets, bucket_names)])
    if per:
        counts = keyed.groupBy(*per, *bucket_names).agg(F.count(F.lit(1)).alias("_n"))
        running = Window.partitionBy(*per).orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
        within = Window.partitionBy(*per, *bucket_names).orderBy(*order)
        numbered = keyed.withColumn("_rn", F.row_number().over(within))
        return (numbered.join(offsets, [*per, *bucket_names], "inner")
                .withColumn(id_name, (F.col("_offset") + F.col("_rn")).cast("bigint"))
                .drop("_rn", "_offset", *bucket_names))
    counts = keyed.groupBy(*bucket_names).agg(F.count(F.lit(1)).alias("_n"))
    if start is not None:
        # The start joins the count table as a bucket that sorts before every other one.
        sentinel = start.select(*[F.lit(None).cast(counts.schema[n].dataType).alias(n)
                                  for n in bucket_names],
                                F.coalesce(F.col("start"), F.lit(0)).cast("bigint").alias("_n"))
        counts = counts.unionByName(sentinel)
    running = Window.orderBy(*[F.col(n).asc_nulls_first() for n in bucket_names]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
               .where(F.col(bucket_names[0]).isNotNull()).drop("_n"))
    within = Window.partitionBy(*bucket_names).orderBy(*order)
    numbered = keyed.withColumn("_rn", F.row_number().over(within))
    return (numbered.join(offsets, bucket_names, "inner")
            .withColumn(id_name, (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_rn", "_offset", *bucket_names))


def max_id(dim: DataFrame, column: str = "id") -> DataFrame:
    """One row with the largest id of a table as `start`."""
    return dim.agg(F.max(column).cast("bigint").alias("start"))
