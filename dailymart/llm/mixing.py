"""Mixing sources to target weights by weighted fair queueing.

Documents of each source stand in a queue in a fixed shuffled order. A document's
virtual finish time is the number of words its source has served once the document is
through, divided by the source's weight. Serving documents of all sources in the order of
that time, until the budget of words is spent, gives each source its weighted share; what
small sources cannot use goes to the others. A queue may be served more than once, which
repeats documents of small sources.

No task ever holds a whole source: running totals are made in hash ranges of about
`ROWS_PER_RANGE` documents and joined up by the ranges' sums, and only the range of virtual
time in which the budget runs out is sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailymart.sources.storage import shared_dir

ROWS_PER_RANGE = 20_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_shares(queues: DataFrame, share: float, passes: int) -> DataFrame:
    """Each source's target: its weighted part of `share` times all words.

    `queues` has (source, source_size, weight). No target exceeds `passes` times the source's
    size; the excess is shared by weight among the rest. With V the virtual time at which the
    budget is spent, a target is min(passes * source_size, V * weight). The total served by
    time V is the least of the lines "the first i sources to run dry, and V times the weight
    of the others", so V is the largest of their solutions. One row per source passes
    through one task here.
    """
    most = F.col("source_size") * passes
    dry_first = Window.orderBy(most / F.col("weight"), "source")
    lines = (queues
             .withColumn("_dry", F.sum(most).over(dry_first.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_rest", F.sum("weight").over(dry_first.rowsBetween(0, Window.unboundedFollowing)))
             .withColumn("_all", F.sum("source_size").over(Window.partitionBy())))
    solved = lines.withColumn(
        "_v", (F.col("_all") * share - F.coalesce("_dry", F.lit(0))) / F.col("_rest"))
    end = F.max("_v").over(Window.partitionBy())
    return (solved.withColumn("finish", end)
            .withColumn("target", F.least(most.cast("double"), F.col("finish") * F.col("weight")))
            .select("source", "source_size", "weight", "target", "finish"))


def mix(docs: DataFrame, weights: DataFrame, size: Column, order_by: list[str],
        source: str = "source", share: float = 1.5, passes: int = 2) -> DataFrame:
    """Add to each document how many words of it the mix takes.

    `weights` has one row (source, weight) for each source, NULL included; weights are above 0.
    `size` counts a document's words. `order_by` names the columns whose hash shuffles the
    documents; rows equal in all of them are taken or left together. The mix holds `share`
    times all words, and no document more than `passes` times.

    Adds `size`, `source_size`, `target` (the words its source should give) and `taken` (size
    times the number of times that the document is taken); existing columns of these names are
    replaced. Empty documents take 0 words, and an empty table gives an empty table.
    """
    shared_dir(docs.sparkSession)
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    place = F.xxhash64(*[F.col(c) for c in order_by])
    sized = docs.select(*own, size.alias("size"), place.alias("_place"))

    n = docs.count()
    bits = max(0, math.ceil(math.log2(max(1, n / ROWS_PER_RANGE))))
    queue = (sized.where("size > 0").select(F.col(source).alias("source"), "size", "_place",
                                            F.shiftright("_place", 64 - bits).alias("_range") if bits
                                            else F.lit(0).cast("long").alias("_range"))
             .checkpoint())

    ranges = queue.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("source").alias("_s"), F.col("_range").alias("_r"),
                           F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    sizes = queue.groupBy("source").agg(F.sum("size").alias("_n"))
    shares = source_shares(
        weights.join(sizes.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
        .select("source", F.coalesce("_n", F.lit(0)).alias("source_size"), F.col("weight").cast("double")),
        share, passes).checkpoint()

    within = Window.partitionBy("source", "_range").orderBy("_place").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    served = (queue.withColumn("_served", F.sum("size").over(within))
              .join(ranges, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
              .drop("_s", "_r")
              .join(shares.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
              .select("source", "size", "_place", "finish", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("_pass"),
                      (F.col("_before") + F.col("_served")).alias("_at"), "source_size", "weight")
              .withColumn("_time", (F.col("_pass") * F.col("source_size") + F.col("_at")) / F.col("weight")))

    last = _last_served(served, 1 << bits, share)
    cut = (served.where(F.col("_time") <= last).groupBy("source")
           .agg(F.max(F.struct("_pass", "_place")).alias("_cut"))
           .withColumnRenamed("source", "_c"))
    found = (shares.join(cut, F.col("source").eqNullSafe(F.col("_c")), "left")
             .select(F.col("source").alias("_s"), "source_size", "target", "_cut").checkpoint())  # lets Spark split a large source
    times = F.when(F.col("_cut").isNull() | (F.col("size") == 0), 0).otherwise(
        F.col("_cut._pass") + (F.col("_place") <= F.col("_cut._place")).cast("int"))
    return (sized.join(found, F.col(source).eqNullSafe(F.col("_s")), "left")
            .select(*own, "size", "source_size", "target", (F.col("size") * times).alias("taken")))


def _last_served(served: DataFrame, slices: int, share: float) -> float:
    """The virtual finish time of the last document served before the budget is spent.

    Virtual time up to the expected end is cut into equal ranges. The later a range, the fewer
    sources are still served in it, so the last ones hold no more than their part of the
    documents: their rows are sorted, and those before them only summed.
    """
    sliced = served.withColumn("_slice", F.floor(F.col("_time") / F.col("finish") * slices))
    total = sliced.agg(
        F.sum(F.when(F.col("_pass") == 0, F.col("size"))).alias("words"),
        F.sum(F.when(F.col("_slice") < slices - 1, F.col("size"))).alias("before"),
        F.max(F.when(F.col("_slice") < slices - 1, F.col("_time"))).alias("time")).first()
    if total["words"] is None:
        return 0.0
    running = Window.orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    end = (sliced.where(F.col("_slice").between(slices - 1, slices)).select("_time", "size")
           .withColumn("_sum", F.sum("size").over(running) + (total["before"] or 0))
           .where(F.col("_sum") <= total["words"] * share).agg(F.max("_time")).first()[0])
    return end if end is not None else (total["time"] or 0.0)
