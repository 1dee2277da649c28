"""Customer retention per item and period.

Step 1 groups staged lines by (period, customer, item): `order_count` counts
lines (refunds included), `refunded_orders` the exact 'refunded' lines, and
`payment_amount` sums the signed amounts. Step 2 groups those by (period, item):
a customer with one line is new, with more than one returning, and a class with
no customers contributes 0 revenue (so revenue is NULL only when every group is
in that class and all its amounts are NULL).

Both steps are hash aggregations with map-side partial aggregation; the skewed
reseller account collapses to one row per (period, item) before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailymart.functions.columns import customer_type, is_refund, iso_week, iso_year, signed_amount


def weekly_period() -> dict[str, Column]:
    """period_id: ISO week number without the year, so equal weeks of different years merge."""
    return {"period_id": iso_week("date_time")}


def iso_year_week_period() -> dict[str, Column]:
    """period_year and period_id: the ISO week-year kept in the key."""
    return {"period_year": iso_year("date_time"), "period_id": iso_week("date_time")}


def monthly_period() -> dict[str, Column]:
    """period_id: year * 100 + month, for example 202406."""
    return {"period_id": (F.year("date_time") * 100 + F.month("date_time")).cast("int")}


def customer_period_orders(lines: DataFrame, period: dict[str, Column] | None = None) -> DataFrame:
    """Step 1: per period, customer and item, the line count, refund count and signed amount."""
    period = period if period is not None else weekly_period()
    cols = [c.alias(name) for name, c in period.items()]
    grouped = lines.select(*cols, "customer_id", "item_id", "status", "payment_amount").groupBy(
        *period.keys(), "customer_id", "item_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(is_refund()).alias("refunded_orders"),
        F.sum(signed_amount()).alias("payment_amount"))
    return grouped.withColumn("client_type", customer_type("order_count"))


def customer_week_orders(lines: DataFrame) -> DataFrame:
    """Step 1 over ISO weeks, in the report's column order and types."""
    step = customer_period_orders(lines)
    return step.select("period_id", "customer_id", "item_id", "order_count", "refunded_orders",
                       F.col("payment_amount").cast("decimal(20,2)").alias("payment_amount"),
                       "client_type")


def retention_from_customer_orders(step1: DataFrame, period_keys: Sequence[str], period_name: str) -> DataFrame:
    """Step 2: per period and item, new/returning/refunding customers and their revenue."""
    new = F.col("order_count") == 1
    returning = F.col("order_count") > 1
    zero = F.lit(0).cast("decimal(20,2)")
    grouped = step1.groupBy(*period_keys, "item_id").agg(
        F.count_if(new).alias("new_customers_count"),
        F.count_if(returning).alias("returning_customers_count"),
        F.count_if(F.col("refunded_orders") > 0).alias("refunded_customer_count"),
        F.sum(F.when(new, F.col("payment_amount")).otherwise(zero)).alias("new_customers_revenue"),
        F.sum(F.when(returning, F.col("payment_amount")).otherwise(zero)).alias("returning_customers_revenue"),
        F.sum("refunded_orders").cast("bigint").alias("customers_refunded"))
    leading = [k for k in period_keys if k != "period_id"]
    return grouped.select(
        *leading,
        "new_customers_count", "returning_customers_count", "refunded_customer_count",
        F.lit(period_name).alias("period_name"), F.col("period_id").cast("int").alias("period_id"),
        "item_id",
        F.col("new_customers_revenue").cast("decimal(30,2)").alias("new_customers_revenue"),
        F.col("returning_customers_revenue").cast("decimal(30,2)").alias("returning_customers_revenue"),
        "customers_refunded")


def customer_retention(lines: DataFrame) -> DataFrame:
    """Weekly retention per item over all given staged lines."""
    return retention_from_customer_orders(customer_period_orders(lines), ["period_id"], "weekly")


def retention_by_iso_year(lines: DataFrame) -> DataFrame:
    """Weekly retention with the ISO week-year in both grouping keys."""
    step1 = customer_period_orders(lines, iso_year_week_period())
    result = retention_from_customer_orders(step1, ["period_year", "period_id"], "weekly")
    return result.select("period_year", "period_id", "item_id", *[
        c for c in result.columns if c not in ("period_year", "period_id", "item_id")])


def retention_monthly(lines: DataFrame) -> DataFrame:
    """Retention with calendar months as the period."""
    return retention_from_customer_orders(
        customer_period_orders(lines, monthly_period()), ["period_id"], "monthly")
