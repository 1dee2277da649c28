"""Streaming versions of the deduplication, gate and report jobs.

Each function takes a streaming DataFrame (any file or table stream with the
feed's columns), runs it over everything available into a folder holding its
checkpoint and change log, and returns the current result as a batch DataFrame.
Running it again with the same folder resumes from the checkpoint: batches
already committed are not read again, and a batch cut off halfway is replayed
into the same change-log folder.

State is keyed: the first copy per line key, the distinct (day, customer) pairs
and the running totals per date. Retention keeps none: its log holds what each batch
adds per (week, customer, item). None of it is ever collected to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart import schemas
from dailymart.functions.columns import signed_amount
from dailymart.operators import retention
from dailymart.operators.staging import split_repeats
from dailymart.schemas import GATE_MIN_CUSTOMERS_EXCLUSIVE
from dailymart.streaming.changelog import BATCH_COLUMN, ChangeLog, run_available


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing anywhere below `folder`, oldest first, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(folder))


def first_copies(stream: DataFrame, key: str = "uniq_id", order: tuple[str, ...] = ("ds", "row_label")) -> DataFrame:
    """Streaming aggregation keeping, per key, the copy with the smallest `order` tuple.

    The state holds one row per key, so a repeat arriving any number of days later
    finds the kept copy and cannot replace it unless it sorts first.
    """
    rest = [c for c in stream.columns if c != key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first")
    # Repeats within a batch are few, so lines are brought together as they are, not sorted to combine them first.
    return stream.repartition(key).groupBy(key).agg(first).select(key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)])


def _schema_of(df: DataFrame, columns) -> T.StructType:
    return T.StructType([df.schema[c] for c in columns])


def order_dedup(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """One row per uniq_id: its first copy by (ds, row_label), all columns unchanged."""
    kept = first_copies(stream)
    columns = [c for c in stream.columns]
    log = ChangeLog(spark, f"{folder}/changes", ["uniq_id"], _schema_of(kept, columns))
    run_available(kept.select(*columns), log.write_batch, f"{folder}/checkpoint")
    # Few keys come again in a later batch; all other lines are final as they were written.
    alone, again = split_repeats(log.changes())
    current = log.current(again)
    return current if alone is None else current.unionByName(alone.select(*current.columns))


def activity_counts(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Per (day of the kept copy's date_time, action_id): actions, distinct customers, quantity."""
    kept = order_dedup(spark, stream, folder)
    return kept.groupBy(F.to_date("date_time").alias("day"), "action_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").cast("bigint").alias("quantity"))


def gate_counts(spark: SparkSession, stream: DataFrame, folder: str,
                threshold: int = GATE_MIN_CUSTOMERS_EXCLUSIVE) -> DataFrame:
    """Exact distinct customers per ds, kept by deduplicating (ds, customer_id) pairs in state."""
    counts = (stream.select("ds", "customer_id").dropDuplicates(["ds", "customer_id"])
              .groupBy("ds").agg(F.count(F.lit(1)).alias("distinct_customers")))
    log = ChangeLog(spark, f"{folder}/changes", ["ds"],
                    T.StructType([T.StructField("ds", T.DateType()),
                                  T.StructField("distinct_customers", T.LongType())]))
    run_available(counts, log.write_batch, f"{folder}/checkpoint")
    return log.current().select("ds", "distinct_customers",
                                (F.col("distinct_customers") > threshold).alias("passed"))


def daily_revenue(spark: SparkSession, staged: DataFrame, folder: str) -> DataFrame:
    """Running lines and net revenue per order date; a late line updates its own date's row."""
    totals = staged.groupBy(F.to_date("date_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(signed_amount()).cast("decimal(20,2)").alias("net_revenue"))
    log = ChangeLog(spark, f"{folder}/changes", ["order_date"],
                    T.StructType([T.StructField("order_date", T.DateType()), T.StructField("lines", T.LongType()),
                                  T.StructField("net_revenue", T.DecimalType(20, 2))]))
    run_available(totals, log.write_batch, f"{folder}/checkpoint")
    return log.current()


STEP1 = T.StructType([
    T.StructField("period_id", T.IntegerType()), T.StructField("customer_id", T.LongType()),
    T.StructField("item_id", T.LongType()), T.StructField("order_count", T.LongType()),
    T.StructField("refunded_orders", T.LongType()), T.StructField("payment_amount", T.DecimalType(20, 2)),
])


def step1_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STEP1.fields])


def retention_stream(spark: SparkSession, staged: DataFrame, folder: str) -> DataFrame:
    """Weekly retention per item kept current as staged lines arrive.

    The sink stores what each batch adds to the per (week, customer, item) counts, by week.
    Their sums over all batches are the counts so far, from which it recomputes and publishes
    the retention rows of exactly the (week, item) pairs that the batch changed.
    """
    keys = ["period_id", "customer_id", "item_id"]
    added = ChangeLog(spark, f"{folder}/state", keys, STEP1, partition_by=["period_id"])
    published = ChangeLog(spark, f"{folder}/published", ["period_id", "item_id"], schemas.RETENTION)

    def sink(lines: DataFrame, batch_id: int) -> None:
        added.write_batch(step1_columns(retention.customer_period_orders(lines)), batch_id)
        changes = added.changes()
        new = changes.where(F.col(BATCH_COLUMN) == batch_id)
        weeks = [r["period_id"] for r in new.select("period_id").distinct().collect()]
        if weeks:
            sums = [F.sum(c).alias(c) for c in STEP1.fieldNames() if c not in keys]
            current = step1_columns(changes.where(F.col("period_id").isin(weeks)).groupBy(*keys).agg(*sums))
            affected = current.join(new.select("period_id", "item_id").distinct(), ["period_id", "item_id"], "left_semi")
            rows = retention.retention_from_customer_orders(affected, ["period_id"], "weekly")
            published.write_batch(rows, batch_id)

    columns = ("date_time", "customer_id", "item_id", "status", "payment_amount")
    run_available(staged.select(*columns), sink, f"{folder}/checkpoint", output_mode="append")
    return published.current()
