"""Data-quality audits: keys, required columns, foreign keys, domains, file headers.

Parquet enforces no key or NOT NULL constraint, so each constraint is a query that
returns its violations. Every audit aggregates before it joins, so only one row per
offending key crosses a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailymart.functions.columns import fits_decimal, is_refund, text_length
from dailymart.operators.dedup import keep_first
from dailymart.schemas import (
    ACTIVITY_FEED, CUSTOMER_NAME_LIMIT, FILE_TARGET_COLUMNS, MART_NAME_LIMIT, ORDER_FEED,
    STAGING_NAME_LIMIT,
)


def repeated_keys(df: DataFrame, table_name: str, key: str = "uniq_id",
                  ignore: Sequence[str] = ("row_label",)) -> DataFrame:
    """Keys found in more than one row: rows, distinct days and distinct variants of the row."""
    content = [c for c in df.columns if c not in ignore]
    variants = df.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
    return (variants.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count_distinct("ds").alias("day_count"),
        F.count(F.lit(1)).alias("variants"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table_name).alias("table_name"), key, "row_count", "day_count", "variants"))


def unique_violations(orders: DataFrame, activity: DataFrame) -> DataFrame:
    return repeated_keys(orders, "order_log").unionByName(repeated_keys(activity, "activity_log"))


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column with its NULL count, zero counts included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_count").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint"))


def null_violations(staged: DataFrame, fact: DataFrame) -> DataFrame:
    return null_counts(staged, "staged_orders", ["uniq_id", "date_time", "city_id", "customer_id", "item_id"]) \
        .unionByName(null_counts(fact, "f_sales", ["date_id", "item_id", "customer_id", "city_id"]))


def orphan_keys(fact: DataFrame, d_city: DataFrame, d_item: DataFrame, d_customer: DataFrame,
                calendar: DataFrame) -> DataFrame:
    """Keys of the fact and of the customers that have no parent row, with the number of rows that use them.

    The keys of all relations are counted as one stream and compared with all parents at once; NULL keys are no orphans.
    """
    def keys(df: DataFrame, **relations: str) -> DataFrame:
        pairs = [F.struct(F.lit(name.replace('__', '.')).alias("relation"), F.col(c).cast("bigint").alias("key_id"))
                 for name, c in relations.items()]
        return df.select(F.explode(F.array(*pairs)).alias("_k")).select("_k.*").where(F.col("key_id").isNotNull())

    used = keys(fact, f_sales__city_id="city_id", f_sales__item_id="item_id", f_sales__customer_id="customer_id",
                f_sales__date_id="date_id").union(keys(d_customer, d_customer__city_id="city_id"))
    parents = (keys(d_city, f_sales__city_id="city_id", d_customer__city_id="city_id").union(keys(d_item, f_sales__item_id="item_id"))
               .union(keys(d_customer, f_sales__customer_id="customer_id")).union(keys(calendar, f_sales__date_id="date_id")))
    counts = used.groupBy("relation", "key_id").agg(F.count(F.lit(1)).alias("child_rows"))
    return counts.join(parents, ["relation", "key_id"], "left_anti")


# (column, limit text, violation predicate) of every length and precision rule.
def _domain_rules():
    rules = [("payment_amount", "decimal(10,2)", ~fits_decimal("payment_amount", 10, 2))]
    for c in ("city_name", "item_name", "first_name", "last_name"):
        rules.append((c, str(STAGING_NAME_LIMIT), text_length(c) > STAGING_NAME_LIMIT))
    for c in ("city_name", "item_name"):
        rules.append((c, str(MART_NAME_LIMIT), text_length(c) > MART_NAME_LIMIT))
    for c in ("first_name", "last_name"):
        rules.append((c, str(CUSTOMER_NAME_LIMIT), text_length(c) > CUSTOMER_NAME_LIMIT))
    return rules


def domain_violations(orders: DataFrame) -> DataFrame:
    """One row per rule with the number of offending lines (first copy per uniq_id)."""
    lines = keep_first(orders, ["uniq_id"], ["ds", "row_label"])
    rules = _domain_rules()
    counts = lines.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"r{i}")
                         for i, (_, _, pred) in enumerate(rules)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("limit_text"),
                 F.col(f"r{i}").cast("bigint").alias("violations"))
        for i, (c, t, _) in enumerate(rules)])).alias("_r")
    return counts.select(stacked).select("_r.*")


def file_schema_check(landed_files: DataFrame) -> DataFrame:
    """Each non-empty order or activity landing's header against the staging columns, by name."""
    files = (landed_files.where(F.col("feed").isin(ORDER_FEED, ACTIVITY_FEED) & (F.col("size_bytes") > 0))
             .dropDuplicates(["file_name", "landed_at"]))
    target = F.when(F.col("feed") == ORDER_FEED, F.array(*[F.lit(c) for c in FILE_TARGET_COLUMNS[ORDER_FEED]])) \
        .otherwise(F.array(*[F.lit(c) for c in FILE_TARGET_COLUMNS[ACTIVITY_FEED]]))
    body = F.slice("header", 2, F.greatest(F.size("header") - 1, F.lit(0)))
    t = files.select("file_name", "landed_at", "feed", target.alias("_target"), body.alias("_body"))
    missing = F.filter("_target", lambda x: ~F.array_contains(F.col("_body"), x))
    unknown = F.filter("_body", lambda x: ~F.array_contains(F.col("_target"), x))
    shared_in_header = F.filter("_body", lambda x: F.array_contains(F.col("_target"), x))
    shared_in_target = F.filter("_target", lambda x: F.array_contains(F.col("_body"), x))
    checked = t.select("file_name", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), "feed",
                       missing.alias("missing"), unknown.alias("unknown"),
                       (shared_in_header != shared_in_target).alias("reordered"))
    status_only = (F.col("feed") == ORDER_FEED) & (F.col("missing") == F.array(F.lit("status")))
    return checked.withColumn("loadable", (F.size("unknown") == 0) & ((F.size("missing") == 0) | status_only))


def cross_day_key_conflicts(orders: DataFrame) -> DataFrame:
    """Line keys found under more than one ds."""
    per_day = orders.select("uniq_id", "ds").distinct()
    return per_day.groupBy("uniq_id").agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"),
        F.count(F.lit(1)).alias("day_count")).where(F.col("day_count") > 1)


def off_day_lines(orders: DataFrame) -> DataFrame:
    """Per file day: lines (first copy per key), late and ahead lines, largest lateness in days."""
    lines = keep_first(orders, ["ds", "uniq_id"], ["row_label"])
    day = F.to_date("date_time")
    late = day < F.col("ds")
    return lines.groupBy("ds").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
        F.count_if(day > F.col("ds")).alias("ahead_lines"),
        F.coalesce(F.max(F.when(late, F.datediff("ds", day))), F.lit(0)).cast("int").alias("max_days_late"))


def status_values_audit(orders: DataFrame) -> DataFrame:
    """Every delivered status value with its rows, days and whether it negates the amount."""
    return orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("ds").alias("day_count")
    ).withColumn("negates", is_refund("status"))


def late_file_arrivals(landed_files: DataFrame) -> DataFrame:
    """Files first landed later than the day after their ds, or landed more than once."""
    files = landed_files.where(F.col("ds").isNotNull()).groupBy("file_name").agg(
        F.min_by("ds", "landed_at").alias("ds"), F.min_by("feed", "landed_at").alias("feed"),
        F.min("landed_at").cast("timestamp_ntz").alias("first_landed_at"),
        F.max("landed_at").cast("timestamp_ntz").alias("last_landed_at"),
        F.count(F.lit(1)).alias("landings"))
    due = F.date_add("ds", 1)
    days_late = F.greatest(F.datediff(F.to_date("first_landed_at"), due), F.lit(0)).cast("int")
    return files.where((F.to_date("first_landed_at") > due) | (F.col("landings") > 1)) \
        .withColumn("days_late", days_late)


def distinct_customer_count(orders: DataFrame) -> DataFrame:
    """Exact daily volume of each order file: rows, distinct line keys, distinct customers."""
    return orders.groupBy("ds").agg(
        F.count(F.lit(1)).alias("file_rows"), F.count_distinct("uniq_id").alias("distinct_lines"),
        F.count_distinct("customer_id").alias("distinct_customers"))


def first_day_name_conflicts(lines: DataFrame, city_dim: DataFrame, item_dim: DataFrame,
                             customer_dim: DataFrame) -> DataFrame:
    """New keys with more than one distinct non-NULL name on their first day."""
    from dailymart.operators.dimensions import unseen

    specs = (("city", "city_id", F.col("city_name"), city_dim),
             ("item", "item_id", F.col("item_name"), item_dim),
             ("customer", "customer_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")),
              customer_dim))
    parts = []
    for dimension, key, name, prior in specs:
        new = unseen(lines, prior, key)
        per_day = new.groupBy(key, "ds").agg(F.collect_set(name).alias("_names"))
        first = per_day.groupBy(key).agg(F.min("ds").alias("first_ds"),
                                         F.min_by("_names", "ds").alias("_names"))
        parts.append(first.where(F.size("_names") > 1).select(
            F.lit(dimension).alias("dimension"), F.col(key).cast("bigint").alias("key_id"),
            "first_ds", F.array_sort("_names").alias("names")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


