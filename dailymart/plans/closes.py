"""Revenue as the warehouse knew it at each month-end close.

The order files known at a close are staged as they were then. Every close is a state of the store, and later
loads leave it readable, so a report of the past can be made again after late files have changed the present.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailymart import schemas
from dailymart.functions.columns import signed_amount
from dailymart.operators import gates, staging
from dailymart.plans.warehouse import Warehouse, staged_orders
from dailymart.sources import storage


def month_after(at: dt.datetime | dt.date) -> dt.date:
    return (dt.date(at.year, at.month, 28) + dt.timedelta(days=4)).replace(day=1)


def stage_closes(house: Warehouse) -> dict[dt.date, int]:
    """Stage what had landed before each close, and give the load that holds each close's state.

    A day is staged once all its files have landed, and again when its order file lands again. Only the listing
    of files, a few for each day, comes to Spark's driver.
    """
    files = gates.matching_landings(house.landing.landed_files).select("ds", "feed", "landed_at", "size_bytes").collect()
    bounds = house.landing.landed_files.agg(F.min("landed_at"), F.max("landed_at")).first()
    if bounds[0] is None:
        return {}
    real = {d for d, r in house.gate_rows().items()
            if min(r["order_customers"], r["activity_customers"]) > schemas.GATE_MIN_CUSTOMERS_EXCLUSIVE}
    closes, close, since = {}, month_after(bounds[0]), dt.datetime.min
    while close <= month_after(bounds[1]):
        until = dt.datetime.combine(close, dt.time())
        known = [f for f in files if f["landed_at"] < until]
        feeds: dict[dt.date, set] = {}
        for f in known:
            if f["size_bytes"] > 0:
                feeds.setdefault(f["ds"], set()).add(f["feed"])
        complete = {d for d, own in feeds.items() if len(own) == len(schemas.FEEDS)} & real
        again = {f["ds"] for f in known if f["feed"] == schemas.ORDER_FEED and f["landed_at"] >= since}
        before = house.store.state()
        days = sorted(complete & (again | (complete - set(house.loaded_days(before)))))
        if days:
            state = before.next()
            listed = house.spark.createDataFrame([(d,) for d in days], "ds date")
            found = staging.classify_order_lines(house.landing.orders.where(F.col("ds").isin(days)), listed,
                                                 house.landing.landed_files.where(F.col("landed_at") < F.lit(until)))
            house.orders.change(state, staging.with_outcomes(found), days)
            house.store.commit(state)
        closes[close] = house.store.state().load
        close, since = month_after(close), until
    return closes


def revenue_at_close(spark: SparkSession, root: str, staging_root: str | None = None) -> DataFrame:
    """Lines and revenue of each order month, as known at each close."""
    house = Warehouse(spark, root, staging_root or storage.fresh_folder(spark, "closes"))
    parts = [staged_orders(house.orders.read(house.store.state(load))).groupBy(
        F.lit(close).alias("closed_on"), F.trunc("date_time", "month").alias("order_month")).agg(
        F.count("*").alias("lines"), F.sum(signed_amount()).cast("decimal(20,2)").alias("net_revenue"))
        for close, load in stage_closes(house).items()]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame(
        [], "closed_on date, order_month date, lines long, net_revenue decimal(20,2)")
