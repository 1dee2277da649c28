"""Jobs on customers and items over the staged lines of a landing folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailymart.operators import customers, items, reports
from dailymart.plans.context import LandingContext
from dailymart.plans.warehouse import CITY_HISTORY, Warehouse
from dailymart.sources import storage


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(LandingContext(spark, root).staged_lines)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    storage.shared_dir(spark)
    return customers.customer_segments(reports.customer_order_summary(LandingContext(spark, root).staged_lines))


def purchase_paths(spark: SparkSession, root: str) -> DataFrame:
    context = LandingContext(spark, root)
    return customers.purchase_paths(context.staged_lines, context.staged_activity)


def refund_matching(spark: SparkSession, root: str) -> DataFrame:
    return customers.refund_matching(LandingContext(spark, root).staged_lines)


def also_bought_items(spark: SparkSession, root: str) -> DataFrame:
    return items.also_bought(LandingContext(spark, root).staged_lines)


def demand_forecast(spark: SparkSession, root: str, start: dt.date | None = None) -> DataFrame:
    """Units of each item in the four weeks from `start`, by default the last four weeks of the data.

    Where the sales are known, the view `demand_forecast_error` has the mean squared error beside that of the mean of 52 weeks.
    """
    storage.shared_dir(spark)
    sales = items.weekly_sales(LandingContext(spark, root).staged_lines).checkpoint()
    if start is None:
        last = sales.agg(F.max("week_start")).first()[0]
        if last is None:
            return spark.createDataFrame([], "item_id long, week_start date, forecast_quantity double")
        start = last - dt.timedelta(weeks=items.AHEAD)
    forecast = items.demand_forecast(sales, start)
    usual = items.mean_forecast(sales, start, items.WINDOWS[0])
    errors = [(start, items.forecast_error(forecast, sales), items.forecast_error(usual, sales))]
    spark.createDataFrame(errors, "start date, error double, error_of_mean double").createOrReplaceTempView("demand_forecast_error")
    return forecast


def customer_city_periods(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Load every accepted day; the days from and to which each customer's city was valid."""
    house = Warehouse(spark, root, warehouse_root or storage.fresh_folder(spark, "city-history"))
    house.load(house.accepted_days(), skip_loaded=True)
    return house.table(CITY_HISTORY)
