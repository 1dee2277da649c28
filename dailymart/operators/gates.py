"""Completeness audit and test-data gates of a business day.

A day may load only when all four of its files landed (non-empty, under their
exact names) and both the order and the activity feed show more than three
distinct customers. Days are one row each, so every frame here is bounded by the
length of the calendar, never by the feed volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailymart.schemas import FEEDS, GATE_MIN_CUSTOMERS_EXCLUSIVE


class GateFailed(RuntimeError):
    """Raised when a day's gate rejects it, so nothing of that day is loaded."""


def expected_file_name(ds: Column, feed: Column) -> Column:
    """'{ds}_{feed}_inc.csv' with ds formatted as yyyy-MM-dd."""
    return F.concat(F.date_format(ds, "yyyy-MM-dd"), F.lit("_"), feed, F.lit("_inc.csv"))


def business_days(landed_files: DataFrame) -> DataFrame:
    """One row per day from the smallest to the largest non-NULL ds of the listing."""
    bounds = landed_files.where(F.col("ds").isNotNull()).agg(
        F.min("ds").alias("lo"), F.max("ds").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("ds"))


def matching_landings(landed_files: DataFrame) -> DataFrame:
    """Listing rows that are one of the four feeds under their exact expected name."""
    return landed_files.where(
        F.col("feed").isin(*FEEDS)
        & F.col("ds").isNotNull()
        & (F.col("file_name") == expected_file_name(F.col("ds"), F.col("feed"))))


def increment_completeness(landed_files: DataFrame) -> DataFrame:
    """Per day and feed: whether a non-empty file landed, how often it landed, and when last.

    Zero-byte files count as landings but not as present; stray files are ignored.
    """
    grid = business_days(landed_files).select(
        "ds", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))
    seen = matching_landings(landed_files).groupBy("ds", "feed").agg(
        F.count(F.lit(1)).alias("landings"),
        F.max("landed_at").alias("last_landed_at"),
        F.max((F.col("size_bytes") > 0).cast("int")).alias("_present"))
    return grid.join(seen, ["ds", "feed"], "left").select(
        "ds", "feed",
        F.coalesce(F.col("_present") == 1, F.lit(False)).alias("present"),
        F.coalesce("landings", F.lit(0)).cast("bigint").alias("landings"),
        F.col("last_landed_at").cast("timestamp_ntz").alias("last_landed_at"))


def distinct_customers_per_day(feed: DataFrame, name: str) -> DataFrame:
    """Exact distinct customer_id per ds of a feed; repeated rows do not change it."""
    return feed.groupBy("ds").agg(F.count_distinct("customer_id").alias(name))


def daily_gate_report(landed_files: DataFrame, orders: DataFrame, activity: DataFrame,
                      threshold: int = GATE_MIN_CUSTOMERS_EXCLUSIVE) -> DataFrame:
    """One row per business day: complete, order and activity customers, accepted."""
    present = (increment_completeness(landed_files)
               .groupBy("ds").agg(F.count_if("present").alias("_feeds")))
    report = (present
              .join(distinct_customers_per_day(orders, "order_customers"), "ds", "left")
              .join(distinct_customers_per_day(activity, "activity_customers"), "ds", "left"))
    complete = F.col("_feeds") == len(FEEDS)
    oc = F.coalesce("order_customers", F.lit(0)).cast("bigint")
    ac = F.coalesce("activity_customers", F.lit(0)).cast("bigint")
    return report.select(
        "ds", complete.alias("complete"), oc.alias("order_customers"),
        ac.alias("activity_customers"),
        (complete & (oc > threshold) & (ac > threshold)).alias("accepted"))


def accepted_days(gate_report: DataFrame) -> DataFrame:
    """The accepted days of a gate report, one `ds` column."""
    return gate_report.where("accepted").select("ds")


def _day(ds) -> Column:
    return F.lit(ds if isinstance(ds, dt.date) else dt.date.fromisoformat(str(ds)))


def customer_gate(feed: DataFrame, ds, threshold: int = GATE_MIN_CUSTOMERS_EXCLUSIVE,
                  count_name: str = "distinct_customers") -> DataFrame:
    """One row (ds, distinct customers of that day's file, passed); (ds, 0, false) when empty."""
    n = feed.where(F.col("ds") == _day(ds)).agg(
        F.count_distinct("customer_id").cast("bigint").alias(count_name))
    return n.select(_day(ds).alias("ds"), count_name,
                    (F.col(count_name) > threshold).alias("passed"))


def exact_timestamp_gate(feed: DataFrame, ds, threshold: int = GATE_MIN_CUSTOMERS_EXCLUSIVE) -> DataFrame:
    """The gate in its literal form: only lines stamped exactly at midnight of ds count."""
    midnight = _day(ds).cast("timestamp_ntz")
    return customer_gate(feed.where(F.col("date_time") == midnight), ds, threshold,
                         count_name="midnight_customers")


def require_passed(verdict: DataFrame, what: str) -> None:
    """Raise GateFailed unless the one-row verdict passed; only the verdict reaches Spark's driver."""
    row = verdict.select("passed").first()
    if row is None or not row["passed"]:
        raise GateFailed(f"{what} gate rejected the day")
