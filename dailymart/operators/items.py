"""What items sell together, and how many of each will."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailymart.functions.columns import is_refund

#: Items of one customer that are paired in one row.
BLOCK = 256
#: Weeks whose mean is tried as a forecast, most first; and how many weeks are forecast.
WINDOWS = (52, 26, 13)
AHEAD = 4


def also_bought(lines: DataFrame, most: int = 10) -> DataFrame:
    """For each item, the other items that most of its buyers also bought; ties go to the smaller id.

    A customer's items are cut into blocks and dealt out as pairs of blocks, so one who buys everything does not
    keep a single task busy. Counts are added up before they are shuffled.
    """
    bought = lines.where(~is_refund()).select("customer_id", "item_id").distinct()
    buyers = bought.groupBy("item_id").agg(F.count("*").alias("buyers"))
    items = bought.groupBy("customer_id").agg(F.sort_array(F.collect_list("item_id")).alias("items")).where(F.size("items") > 1)
    starts = F.sequence(F.lit(1), F.size("items"), F.lit(BLOCK))
    blocks = (items.withColumn("a", F.explode(starts)).withColumn("b", F.explode(F.filter(starts, lambda s: s >= F.col("a"))))
              .select(F.slice("items", F.col("a"), BLOCK).alias("left"), F.slice("items", F.col("b"), BLOCK).alias("right"))
              .repartition(F.xxhash64("left", "right")))
    pairs = (blocks.select(F.explode("left").alias("x"), "right").select("x", F.explode("right").alias("y")).where("x < y")
             .groupBy("x", "y").agg(F.count("*").alias("common_customers")))
    both = pairs.select(F.explode(F.array(F.struct(F.col("x").alias("item_id"), F.col("y").alias("other_item_id")),
                                          F.struct(F.col("y").alias("item_id"), F.col("x").alias("other_item_id")))).alias("p"),
                        "common_customers").select("p.*", "common_customers")
    best = Window.partitionBy("item_id").orderBy(F.desc("common_customers"), "other_item_id")
    return (both.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most).join(buyers, "item_id")
            .select("item_id", "position", "other_item_id", "common_customers", (F.col("common_customers") / F.col("buyers")).alias("share")))


def weekly_sales(lines: DataFrame) -> DataFrame:
    """Units sold per item and week, which starts on Monday; refunds do not count."""
    return lines.where(~is_refund()).groupBy("item_id", F.date_trunc("week", "date_time").cast("date").alias("week_start")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("sold"))


def _mean_sales(sales: DataFrame, start: dt.date, weeks: int) -> DataFrame:
    """Each item's mean weekly sales over the `weeks` before `start`; items without a sale then have 0."""
    recent = F.col("week_start") >= F.lit(start - dt.timedelta(weeks=weeks))
    total = F.coalesce(F.sum(F.when(recent, F.col("sold"))), F.lit(0))
    return sales.where(F.col("week_start") < F.lit(start)).groupBy("item_id").agg(F.greatest(total / weeks, F.lit(0.0)).alias("forecast_quantity"))


def _each_week(forecast: DataFrame, start: dt.date) -> DataFrame:
    weeks = F.array(*[F.lit(start + dt.timedelta(weeks=i)) for i in range(AHEAD)])
    return forecast.select("item_id", F.explode(weeks).alias("week_start"), "forecast_quantity")


def mean_forecast(sales: DataFrame, start: dt.date, weeks: int) -> DataFrame:
    """The mean of the last `weeks` as the forecast of every week from `start`."""
    return _each_week(_mean_sales(sales, start, weeks), start)


def forecast_error(forecast: DataFrame, sales: DataFrame) -> float:
    """The mean squared difference between a forecast and what was sold."""
    squared = F.pow(F.col("forecast_quantity") - F.coalesce("sold", F.lit(0)), 2)
    return forecast.join(sales, ["item_id", "week_start"], "left").agg(F.avg(squared)).first()[0] or 0.0


def demand_forecast(sales: DataFrame, start: dt.date) -> DataFrame:
    """How many units of each item will sell in each of the AHEAD weeks from `start`, a Monday.

    The forecast is the mean of the latest weeks. How many weeks is decided by what would have forecast the last
    AHEAD weeks before `start` best; only sales before `start` are looked at.
    """
    known, trial = sales.where(F.col("week_start") < F.lit(start)), start - dt.timedelta(weeks=AHEAD)
    errors = {w: forecast_error(mean_forecast(known, trial, w), known) for w in WINDOWS}
    return mean_forecast(known, start, min(errors, key=errors.get))
