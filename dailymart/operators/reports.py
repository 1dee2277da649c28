"""Reports over the staged feeds: revenue, refunds, customers, cities, prices, research.

Every report is a declarative aggregation or join over staged frames; per-key
reductions happen before joins, so a customer holding a large share of the lines
reaches any shuffle as a handful of partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailymart.functions.columns import is_refund, iso_week, iso_year, signed_amount


def _net(amount="payment_amount"):
    return F.sum(signed_amount("status", amount))


def item_refund_rate(lines: DataFrame, item_dimension: DataFrame) -> DataFrame:
    """Per item: lines, exact 'refunded' lines, their share and amount, and the dimension name."""
    per_item = lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_refund()).alias("refund_lines"),
        F.sum(F.when(is_refund(), F.col("payment_amount"))).cast("decimal(20,2)").alias("refunded_amount"))
    names = item_dimension.select("item_id", "item_name")
    return per_item.join(names, "item_id", "left").select(
        "item_id", "item_name", "lines", "refund_lines",
        (F.col("refund_lines") / F.col("lines")).cast("double").alias("refund_rate"), "refunded_amount")


def weekly_net_revenue_by_city(lines: DataFrame) -> DataFrame:
    return lines.groupBy(iso_year().alias("iso_year"), iso_week().alias("iso_week"), "city_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("customers"),
        _net().cast("decimal(20,2)").alias("net_revenue"))


def customer_order_summary(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(
        F.min("date_time").alias("first_order_at"), F.max("date_time").alias("last_order_at"),
        F.count(F.lit(1)).alias("lines"), F.count_distinct("item_id").alias("items"),
        F.count_if(is_refund()).alias("refund_lines"), _net().cast("decimal(20,2)").alias("net_revenue"))


def top_customers_by_revenue(lines: DataFrame, top: int = 10) -> DataFrame:
    """The `top` customers by net revenue per ISO week; ties go to the smaller customer id."""
    per_week = lines.groupBy(iso_year().alias("iso_year"), iso_week().alias("iso_week"), "customer_id").agg(
        _net().cast("decimal(20,2)").alias("net_revenue")).where(F.col("net_revenue").isNotNull())
    w = Window.partitionBy("iso_year", "iso_week").orderBy(F.col("net_revenue").desc(), F.col("customer_id"))
    ranked = per_week.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("iso_year", "iso_week", F.col("rank").cast("int"), "customer_id", "net_revenue")


def customer_city_history(lines: DataFrame) -> DataFrame:
    """Periods in a city per customer, ordered by (date_time, city_id).

    A customer may own a large share of all lines, so the ordered scan is split by
    calendar day: each (customer, day) bucket is ordered on its own, and only
    one boundary row per bucket is compared across buckets.
    """
    base = lines.select("customer_id", "date_time", "city_id", F.to_date("date_time").alias("_day"))
    in_bucket = Window.partitionBy("customer_id", "_day").orderBy("date_time", "city_id")
    marked = base.withColumn("_prev", F.lag("city_id").over(in_bucket))
    buckets = base.groupBy("customer_id", "_day").agg(
        F.max(F.struct("date_time", "city_id")).alias("_last"))
    across = Window.partitionBy("customer_id").orderBy("_day")
    prev_bucket = buckets.select("customer_id", "_day",
                                 F.lag(F.col("_last.city_id")).over(across).alias("_bucket_prev"))
    starts_cond = F.when(F.col("_prev").isNull(),
                         F.col("_bucket_prev").isNull() | (F.col("_bucket_prev") != F.col("city_id"))) \
        .otherwise(F.col("_prev") != F.col("city_id"))
    starts = (marked.join(prev_bucket, ["customer_id", "_day"], "left").where(starts_cond)
              .select("customer_id", "_day", F.col("date_time").alias("valid_from"), "city_id"))
    # The end of a period is the next start: inside its bucket, or the first start of a later bucket.
    start_order = Window.partitionBy("customer_id", "_day").orderBy("valid_from", "city_id")
    with_next = starts.withColumn("_next", F.lead("valid_from").over(start_order))
    firsts = starts.groupBy("customer_id", "_day").agg(F.min("valid_from").alias("_first"))
    next_bucket = firsts.select("customer_id", "_day",
                                F.lead("_first").over(across).alias("_next_bucket"))
    return (with_next.join(next_bucket, ["customer_id", "_day"], "left")
            .select("customer_id", "valid_from", "city_id",
                    F.coalesce("_next", "_next_bucket").alias("valid_to")))


def ignored_item_renames(lines: DataFrame, item_dimension: DataFrame) -> DataFrame:
    """Feed item names that differ from the name the item dimension keeps."""
    names = lines.where(F.col("item_name").isNotNull()).groupBy("item_id", "item_name").agg(
        F.min("ds").alias("first_ds"), F.count(F.lit(1)).alias("lines"))
    dim = item_dimension.select("item_id", F.col("item_name").alias("kept_name"))
    return names.join(dim, "item_id").where(~F.col("item_name").eqNullSafe(F.col("kept_name"))).select(
        "item_id", F.col("item_name").alias("feed_name"), "kept_name", "first_ds", "lines")


def ignored_customer_renames(lines: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Feed name pairs that differ from the prior customer dimension's pair."""
    pairs = (lines.where(F.col("first_name").isNotNull() | F.col("last_name").isNotNull())
             .groupBy("customer_id", "first_name", "last_name")
             .agg(F.min("ds").alias("first_ds"), F.count(F.lit(1)).alias("lines")))
    dim = customer_dim.select("customer_id", F.col("first_name").alias("kept_first_name"),
                              F.col("last_name").alias("kept_last_name"))
    same = F.col("first_name").eqNullSafe(F.col("kept_first_name")) & \
        F.col("last_name").eqNullSafe(F.col("kept_last_name"))
    return pairs.join(dim, "customer_id").where(~same).select(
        "customer_id", F.col("first_name").alias("feed_first_name"), F.col("last_name").alias("feed_last_name"),
        "kept_first_name", "kept_last_name", "first_ds", "lines")


def price_snapshot_changes(prices: DataFrame) -> DataFrame:
    """Days on which a product's lowest listed price differs from its previous snapshot day."""
    daily = prices.groupBy("product_name", "ds").agg(F.min("price").alias("price"))
    w = Window.partitionBy("product_name").orderBy("ds")
    return (daily.withColumn("previous_ds", F.lag("ds").over(w))
            .withColumn("previous_price", F.lag("price").over(w))
            .where(F.col("previous_ds").isNotNull() & (F.col("price") != F.col("previous_price")))
            .select("product_name", "ds", "previous_ds", "previous_price", "price"))


def activity_action_daily(activity: DataFrame) -> DataFrame:
    return activity.groupBy("ds", "action_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").cast("bigint").alias("quantity"))


def refunds_without_purchase(lines: DataFrame) -> DataFrame:
    """Refund lines with no purchase of the same customer, item, quantity and absolute amount
    at or before the refund's time.

    Purchases are reduced to their earliest time per match key first; a refund is
    matched when that earliest time is not later than its own.
    """
    key = ["customer_id", "item_id", "quantity", "_amount"]
    purchases = (lines.where(~is_refund()).select("customer_id", "item_id", "quantity",
                                                  F.col("payment_amount").alias("_amount"), "date_time")
                 .groupBy(*key).agg(F.min("date_time").alias("_first_purchase")))
    refunds = lines.where(is_refund()).withColumn("_amount", F.abs("payment_amount"))
    matched = refunds.join(purchases, key, "left")
    return matched.where(F.col("_first_purchase").isNull() | (F.col("_first_purchase") > F.col("date_time"))) \
        .select("uniq_id", "ds", "date_time", "customer_id", "item_id", "quantity", "payment_amount")


def purchase_activity_reconciliation(activity: DataFrame, lines: DataFrame) -> DataFrame:
    acts = activity.where(F.col("action_id") == 3).groupBy(
        F.to_date("date_time").alias("day"), "customer_id").agg(
        F.count(F.lit(1)).alias("purchase_actions"), F.sum("quantity").cast("bigint").alias("activity_qty"))
    orders = lines.where(~is_refund()).groupBy(F.to_date("date_time").alias("day"), "customer_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("quantity").cast("bigint").alias("order_qty"))
    return acts.join(orders, ["day", "customer_id"], "full").select(
        "day", "customer_id", F.coalesce("purchase_actions", F.lit(0)).alias("purchase_actions"),
        "activity_qty", F.coalesce("order_lines", F.lit(0)).alias("order_lines"), "order_qty")


def research_category_weekly(research: DataFrame) -> DataFrame:
    rows = research.where(F.col("date_id").isNotNull() & F.col("category_id").isNotNull())
    return rows.groupBy(iso_year("date_id").alias("iso_year"), iso_week("date_id").alias("iso_week"),
                        "category_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("geo_id").alias("geos"),
        F.sum("sales_qty").cast("bigint").alias("sales_qty"),
        F.sum("sales_amt").cast("decimal(24,2)").alias("sales_amt"))


def research_reconciliation(research: DataFrame, lines: DataFrame) -> DataFrame:
    res = research.where(F.col("date_id").isNotNull() & F.col("geo_id").isNotNull()).groupBy(
        F.to_date("date_id").alias("day"), "geo_id").agg(
        F.sum("sales_qty").cast("bigint").alias("research_qty"),
        F.sum("sales_amt").cast("decimal(24,2)").alias("research_amt"))
    orders = lines.groupBy(F.to_date("date_time").alias("day"), F.col("city_id").alias("geo_id")).agg(
        F.sum("quantity").cast("bigint").alias("order_qty"), _net().cast("decimal(20,2)").alias("order_amt"))
    return res.join(orders, ["day", "geo_id"], "full").select(
        "day", "geo_id", "research_qty", "research_amt", "order_qty", "order_amt")


def unit_price_vs_list(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Average paid unit price per (ds, item name) against that day's listed price range."""
    paid = (lines.where(~is_refund() & F.col("item_name").isNotNull() & F.col("payment_amount").isNotNull()
                        & (F.col("quantity") > 0))
            .groupBy("ds", "item_name").agg(
                F.count(F.lit(1)).alias("lines"), F.sum("payment_amount").alias("_paid"),
                F.sum("quantity").alias("_qty")))
    listed = prices.groupBy("ds", F.col("product_name").alias("item_name")).agg(
        F.min("price").alias("list_min"), F.max("price").alias("list_max"))
    return paid.join(listed, ["ds", "item_name"]).select(
        "ds", "item_name", "lines", (F.col("_paid").cast("double") / F.col("_qty").cast("double")).alias(
            "paid_unit_price"), "list_min", "list_max")


def daily_new_customers(lines: DataFrame, customer_dim: DataFrame) -> DataFrame:
    per_day = lines.select("ds", "customer_id").distinct()
    first = per_day.groupBy("customer_id").agg(F.min("ds").alias("_first"))
    known = customer_dim.select("customer_id").distinct().withColumn("_known", F.lit(True))
    flagged = per_day.join(first, "customer_id").join(known, "customer_id", "left")
    new = F.col("_first") == F.col("ds")
    return flagged.groupBy("ds").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(new).alias("new_customers"),
        F.count_if(new & F.coalesce("_known", F.lit(False))).alias("new_in_prior_dim")
    ).withColumn("returning_customers", F.col("customers") - F.col("new_customers"))


def normal_name(c):
    """Leading and trailing Unicode white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def city_name_variants(lines: DataFrame) -> DataFrame:
    names = lines.where(F.col("city_name").isNotNull()).groupBy("city_id", "city_name").agg(
        F.count(F.lit(1)).alias("_n"))
    per_city = names.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("exact_names"),
        F.count_distinct(normal_name(F.col("city_name"))).alias("normal_names"),
        F.min_by("city_name", F.struct(-F.col("_n"), F.col("city_name"))).alias("most_common_name"),
        F.sum("_n").cast("bigint").alias("lines"))
    return per_city.where(F.col("exact_names") > 1)


def weekly_repeat_buyers(lines: DataFrame) -> DataFrame:
    """Buyers per Monday-based week and how many of them also bought the week before."""
    buyers = lines.where(~is_refund()).select(
        F.trunc(F.to_date("date_time"), "week").alias("week_start"), "customer_id").distinct()
    earlier = buyers.select(F.date_add("week_start", 7).alias("week_start"), "customer_id",
                            F.lit(True).alias("_before"))
    flagged = buyers.join(earlier, ["week_start", "customer_id"], "left")
    return flagged.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.coalesce("_before", F.lit(False))).alias("repeat_buyers"))


# Relative standard deviation of the distinct-count sketches (well inside a 5% error bound).
SKETCH_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10000


def approx_daily_distinct_customers(orders: DataFrame) -> DataFrame:
    return orders.groupBy("ds").agg(
        F.approx_count_distinct("customer_id", SKETCH_RSD).cast("double").alias("customers_est"))


def approx_weekly_item_customers(lines: DataFrame) -> DataFrame:
    return lines.groupBy(iso_year().alias("iso_year"), iso_week().alias("iso_week"), "item_id").agg(
        F.approx_count_distinct("customer_id", SKETCH_RSD).cast("double").alias("customers_est"))


def approx_item_amount_quantiles(lines: DataFrame) -> DataFrame:
    rows = lines.where(~is_refund() & F.col("payment_amount").isNotNull())
    q = F.percentile_approx("payment_amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "item_id", "lines", F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"))
