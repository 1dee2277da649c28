"""Staging of the four feeds for a set of accepted days.

Orders: of the rows sharing a `uniq_id`, the one with the smallest
`(ds, row_label)` is kept. A kept line whose amount does not fit decimal(10,2)
goes to quarantine (`amount_overflow`), and so does the first copy of every later
day that re-sends the key (`earlier_day`); later copies inside the kept copy's own
day are plain repeats. A missing `status` column in a day's file header means
every line of that file was shipped; a present but blank status becomes NULL.

All of it is one shuffle on `uniq_id`: a single window yields the rank and the
previous copy's day, and both the staged lines and the quarantine read it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailymart.functions.columns import fits_decimal, nullif_blank
from dailymart.operators.dedup import keep_first
from dailymart.operators.gates import matching_landings
from dailymart.schemas import ORDER_FEED, STAGED_ORDERS

STAGED = "staged"
AMOUNT_OVERFLOW = "amount_overflow"
EARLIER_DAY = "earlier_day"
SAME_DAY_REPEAT = "same_day_repeat"
# So many repeated keys fit into every task's memory as hashes.
REPEATS_APART = 4_000_000


def for_days(feed: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of the given days. `days` has one row per calendar day, so it is broadcast."""
    return feed.join(F.broadcast(days.select("ds").distinct()), "ds", "left_semi")


def order_header_defaults(landed_files: DataFrame) -> DataFrame:
    """Per ds: whether the day's order file (its latest landing) lacks a `status` column."""
    latest = (matching_landings(landed_files)
              .where(F.col("feed") == ORDER_FEED)
              .groupBy("ds").agg(F.max_by("header", "landed_at").alias("header")))
    return latest.select("ds", (~F.array_contains("header", "status")).alias("status_missing"))


def classify_order_lines(orders: DataFrame, days: DataFrame, landed_files: DataFrame,
                         claimed: DataFrame | None = None) -> DataFrame:
    """Order rows of `days` with a `_role`: staged, amount_overflow, earlier_day or same_day_repeat.

    The status default of each day is applied here, before any other use.
    `claimed` holds the `uniq_id`s that earlier days, loaded before, already took
    (staged or quarantined as overflow); such a key's first copy in `days` is an
    earlier_day line, exactly as if all days were classified together.
    """
    rows = for_days(orders, days).join(
        F.broadcast(order_header_defaults(landed_files)), "ds", "left")
    if claimed is not None:
        taken = claimed.select("uniq_id").distinct().withColumn("_claimed", F.lit(True))
        rows = rows.join(taken, "uniq_id", "left")
    else:
        rows = rows.withColumn("_claimed", F.lit(None).cast("boolean"))
    status = F.when(F.coalesce("status_missing", F.lit(False)), F.lit("shipped")).otherwise(
        nullif_blank("status"))
    w = Window.partitionBy("uniq_id").orderBy("ds", "row_label")
    ranked = (rows.withColumn("status", status).drop("status_missing")
              .withColumn("_rank", F.row_number().over(w))
              .withColumn("_prev_ds", F.lag("ds").over(w)))
    first_of_day = (F.col("_rank") == 1) | (F.col("_prev_ds") != F.col("ds"))
    role = (F.when(F.col("_claimed") & first_of_day, F.lit(EARLIER_DAY))
            .when(F.col("_claimed"), F.lit(SAME_DAY_REPEAT))
            .when((F.col("_rank") == 1) & fits_decimal("payment_amount", 10, 2), F.lit(STAGED))
            .when(F.col("_rank") == 1, F.lit(AMOUNT_OVERFLOW))
            .when(F.col("_prev_ds") != F.col("ds"), F.lit(EARLIER_DAY))
            .otherwise(F.lit(SAME_DAY_REPEAT)))
    return ranked.withColumn("_role", role).drop("_rank", "_prev_ds", "_claimed")


def with_outcomes(classified: DataFrame) -> DataFrame:
    """Each day's first line of every key, with its role as its `outcome`."""
    return classified.where(F.col("_role") != SAME_DAY_REPEAT).withColumnRenamed("_role", "outcome")


def first_lines(orders: DataFrame, without_status: Column) -> DataFrame:
    """Each day's first line of every key, with the outcome that it has when no other day is loaded.

    Days stay apart, so a filter on `ds` reaches the scan. `without_status` says which lines come from a file without that column.
    """
    return first_outcomes(keep_first(orders, ["ds", "uniq_id"], ["row_label"]), without_status)


def first_outcomes(lines: DataFrame, without_status: Column) -> DataFrame:
    """Lines that are the first of their key, with their status default and outcome."""
    status = F.when(without_status, F.lit("shipped")).otherwise(nullif_blank("status"))
    outcome = F.when(fits_decimal("payment_amount", 10, 2), STAGED).otherwise(AMOUNT_OVERFLOW)
    return lines.withColumns({"status": status, "outcome": outcome})


def split_repeats(rows: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """(rows whose `uniq_id` no other row has, the rest); the first is None when too many keys come again to tell them apart cheaply.

    Only hashes of the keys are shuffled for it. Keys of equal hash count as repeated, which is always safe.
    """
    key = F.xxhash64("uniq_id")
    repeated = rows.groupBy(key.alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1").select("_key").persist()
    if repeated.count() > REPEATS_APART:
        repeated.unpersist()
        return None, rows
    again = F.broadcast(repeated)
    return rows.join(again, key == F.col("_key"), "left_anti"), rows.join(again, key == F.col("_key"), "left_semi")


def sharing_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose `uniq_id` may be among `keys`, to shuffle fewer of them for a join; all rows when there are too many keys."""
    if keys.count() > REPEATS_APART:
        return rows
    return rows.join(F.broadcast(keys.select(F.xxhash64("uniq_id").alias("_key"))), F.xxhash64("uniq_id") == F.col("_key"), "left_semi")


def order_outcomes(orders: DataFrame, days: DataFrame, landed_files: DataFrame,
                   deal: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Each day's first line of every key with its outcome, as `with_outcomes` gives it; lines without a repeat stay where they are.

    `deal` places the others, which were brought together by key.
    """
    alone, rest = split_repeats(for_days(orders, days))
    found = deal(with_outcomes(classify_order_lines(rest, days, landed_files)))
    if alone is None:
        return found
    headers = F.broadcast(order_header_defaults(landed_files))
    single = first_outcomes(alone.join(headers, "ds", "left"), F.coalesce("status_missing", F.lit(False)))
    return found.unionByName(single.select(*found.columns))


def action_outcomes(activity: DataFrame, deal: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """`classify_actions`, with rows whose action comes once left where they are; `deal` places the others."""
    alone, rest = split_repeats(activity)
    found = deal(classify_actions(rest))
    return found if alone is None else found.unionByName(alone.withColumn("outcome", F.lit(STAGED)))


def classify_actions(activity: DataFrame) -> DataFrame:
    """Each day's first row of every action, staged or kept out because an earlier day has the action."""
    first = keep_first(activity, ["ds", "uniq_id"], ["row_label"])
    taken = F.min("ds").over(Window.partitionBy("uniq_id")) < F.col("ds")
    return first.withColumn("outcome", F.when(taken, EARLIER_DAY).otherwise(STAGED))


def staged_lines(classified: DataFrame) -> DataFrame:
    """The staged order lines in the staging schema, plus the `row_label` they came from.

    The label orders a key's lines within a day, which the dimensions need to pick
    a new key's first name.
    """
    kept = classified.where(F.col("_role") == STAGED)
    return kept.select(*[
        F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGED_ORDERS.fields], "row_label")


def staged_columns(lines: DataFrame) -> DataFrame:
    """Staged lines with exactly the staging table's columns."""
    return lines.select(*STAGED_ORDERS.fieldNames())


def order_quarantine(classified: DataFrame) -> DataFrame:
    """Lines staging keeps out, with the reason; same-day repeats are not listed."""
    return classified.where(F.col("_role").isin(AMOUNT_OVERFLOW, EARLIER_DAY)).select(
        "uniq_id", "ds", "row_label", F.col("_role").alias("reason"))


def stage_activity(activity: DataFrame, days: DataFrame, claimed: DataFrame | None = None) -> DataFrame:
    """Activity rows of `days`, first copy per uniq_id by (ds, row_label), values unchanged.

    Keys in `claimed` (staged by earlier days loaded before) are left out.
    """
    rows = for_days(activity, days)
    if claimed is not None:
        rows = rows.join(claimed.select("uniq_id"), "uniq_id", "left_anti")
    kept = keep_first(rows, ["uniq_id"], ["ds", "row_label"])
    return kept.select("uniq_id", "ds", "date_time", "action_id", "customer_id", "quantity")


def stage_research(research: DataFrame, days: DataFrame) -> DataFrame:
    """Research rows of `days` as given; the table has no key, so repeats are kept."""
    return for_days(research, days).select(
        "ds", "date_id", "category_id", "geo_id", "sales_qty", "sales_amt")


def latest_price_day(prices: DataFrame, days: DataFrame) -> DataFrame:
    """One row: the latest of `days` that has price rows (empty when none has)."""
    with_prices = for_days(prices.select("ds"), days)
    return with_prices.agg(F.max("ds").alias("ds")).where(F.col("ds").isNotNull())


def stage_prices(prices: DataFrame, days: DataFrame) -> DataFrame:
    """The snapshot of the latest accepted day with prices: distinct (product_name, price)."""
    snapshot = prices.join(F.broadcast(latest_price_day(prices, days)), "ds", "left_semi")
    return snapshot.select("product_name", "price").distinct()
