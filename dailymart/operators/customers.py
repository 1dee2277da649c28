"""What customers do over time: cohorts, segments, cities, paths to a purchase, and goods that come back.

All windows run over rows that are first reduced to one per customer and day (or month), so an account
with a tenth of all lines is no longer than the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailymart.functions.columns import is_refund

SCORES = 5
#: Ranges of values that are counted apart when all customers are ranked.
RANGES = 200

MATCH_KEY = ("customer_id", "item_id", "quantity", "_amount")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per month of the first purchase and later month: how many of the cohort bought again."""
    months = (lines.where(~is_refund()).select("customer_id", F.trunc("date_time", "month").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counts = months.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(F.count("*").alias("customers"))
    # All of a cohort buys in its own month.
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("month"))
    return counts.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        size.alias("cohort_size"), "customers", (F.col("customers") / size).alias("retention_rate"))


def score_bounds(df: DataFrame, value: str) -> list:
    """The least value that earns each score from 2 on; None where no value does.

    A value's score is one more than the whole part of SCORES times the share of rows with a smaller value. Values are
    counted once each, in ranges of about equal size, so no task sorts them all.
    """
    total = df.count()
    counts = df.groupBy(value).agg(F.count("*").alias("n")).withColumn("_place", F.col(value).cast("double"))
    edges = sorted(set(counts.approxQuantile("_place", [i / RANGES for i in range(1, RANGES)], 1 / RANGES))) if total else []
    counts = counts.withColumn("_range", F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e < F.col("_place"))) if edges else F.lit(0))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over RANGES rows
    ranges = counts.groupBy("_range").agg(F.sum("n").alias("_n")).withColumn("_below", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_below") + F.coalesce(F.sum("n").over(within), F.lit(0))
    ranked = counts.join(F.broadcast(ranges.drop("_n")), "_range").select(value, below.alias("_b"))
    return list(ranked.agg(*[F.min(F.when(SCORES * F.col("_b") >= k * total, F.col(value))) for k in range(1, SCORES)]).first())


def customer_segments(summary: DataFrame) -> DataFrame:
    """Scores from 1 to SCORES for how recently, how often and for how much each customer bought."""
    at = F.col("last_order_at")  # without a time zone, so that no clock change alters the order
    seconds = F.unix_date(F.to_date(at)) * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.expr("extract(SECOND FROM last_order_at)")
    values = summary.select("customer_id", seconds.alias("recency"),
                            (F.col("lines") - F.col("refund_lines")).alias("frequency"),
                            F.coalesce("net_revenue", F.lit(0)).alias("monetary")).checkpoint()

    def score(value: str) -> Column:
        total = F.lit(1)
        for bound in score_bounds(values, value):
            if bound is not None:
                total = total + (F.col(value) >= F.lit(bound)).cast("int")
        return total.alias(f"{value}_score")

    return values.select("customer_id", *[score(v) for v in ("recency", "frequency", "monetary")])


def cities_by_day(lines: DataFrame) -> DataFrame:
    """Each customer's last city on each day with lines (the largest on ties)."""
    last = F.max(F.struct("date_time", "city_id")).alias("_last")
    return lines.groupBy("customer_id", F.to_date("date_time").alias("day")).agg(last).select("customer_id", "day", "_last.city_id")


def city_periods(cities: DataFrame) -> DataFrame:
    """The periods that each customer spent in a city, from `cities_by_day`; the last one is open."""
    days = Window.partitionBy("customer_id").orderBy("day")
    opened = cities.withColumn("_before", F.lag("city_id").over(days)).where(~F.col("_before").eqNullSafe(F.col("city_id")))
    return opened.select("customer_id", F.col("day").alias("valid_from"), "city_id", F.lead("day").over(days).alias("valid_to"))


def purchase_paths(lines: DataFrame, actions: DataFrame) -> DataFrame:
    """Per customer and purchase day, the actions since the purchase day before; without a day, those that led to none."""
    bought = (lines.where(~is_refund()).groupBy("customer_id", F.to_date("date_time").alias("day"))
              .agg(F.count("*").alias("order_lines")))
    kinds = {"views": 5, "clicks": 1, "errors": 2}
    did = actions.groupBy("customer_id", F.to_date("date_time").alias("day")).agg(
        F.count("*").alias("actions"), *[F.count_if(F.col("action_id") == k).alias(name) for name, k in kinds.items()])
    days = bought.join(did, ["customer_id", "day"], "full")
    onwards = Window.partitionBy("customer_id").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    led_to = F.first(F.when(F.col("order_lines").isNotNull(), F.col("day")), ignorenulls=True).over(onwards)
    return days.withColumn("purchase_day", led_to).groupBy("customer_id", "purchase_day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("order_lines", "actions", *kinds)],
        F.min(F.when(F.col("actions") > 0, F.col("day"))).alias("first_action_day"))


def refund_matching(lines: DataFrame) -> DataFrame:
    """Each refund with the purchase that it reverses: the latest one that fits and no refund before it took.

    Purchases and refunds of one customer, item, quantity and amount nest like brackets: a refund closes the last open
    purchase. So both stand at the same depth, one right after the other.
    """
    refund = is_refund()
    events = lines.select("uniq_id", "customer_id", "item_id", "quantity", "date_time", refund.alias("_refund"),
                          F.when(refund, F.abs("payment_amount")).otherwise(F.col("payment_amount")).alias("_amount"))
    fits = F.col("quantity").isNotNull() & F.col("_amount").isNotNull()
    in_order = Window.partitionBy(*MATCH_KEY).orderBy("date_time", "_refund", "uniq_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    open_now = F.sum(F.when(F.col("_refund"), -1).otherwise(1)).over(so_far)
    placed = events.where(fits).withColumn("_open", open_now).withColumn("_least", F.least(F.min("_open").over(so_far), F.lit(0)))
    # A refund that finds nothing open lowers the least count so far, and takes no place.
    least_before = F.coalesce(F.lag("_least").over(in_order), F.lit(0))
    placed = placed.withColumn("_alone", F.col("_refund") & (F.col("_least") < least_before))
    depth = F.col("_open") - F.col("_least") + F.col("_refund").cast("int")
    at_depth = Window.partitionBy(*MATCH_KEY, "_alone", "_depth").orderBy("date_time", "_refund", "uniq_id")
    paired = placed.withColumn("_depth", depth).withColumn("_with", F.lag(F.struct("uniq_id", "date_time")).over(at_depth))
    purchase = F.when(~F.col("_alone"), F.col("_with"))
    matched = paired.where("_refund").select("uniq_id", "customer_id", "date_time", purchase.alias("_with"))
    rest = events.where(F.col("_refund") & ~fits).select("uniq_id", "customer_id", "date_time", F.lit(None).alias("_with"))
    return matched.unionByName(rest).select("uniq_id", "customer_id", F.col("_with.uniq_id").alias("purchase_uniq_id"),
                                            F.date_diff(F.to_date("date_time"), F.to_date("_with.date_time")).alias("days_kept"))
