"""Retention maintained day by day from a stored per-week customer state.

The state holds, per week, customer and item, the line count, the refund count and the signed
amount: the first step of the retention report, whose values simply add up across days. Folding a day
reads only that day's staged lines and stores what they add to each week. Once `DAYS_KEPT_APART` days have
gathered, the next fold adds them to the weeks that they fall into, so a week is written anew a few times, not for
every day. A fold takes effect in one step with the note that the day is in the state (`day_store`), so a fold that stops
leaves nothing behind and folding a day again changes nothing. The published retention is the second step over the state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart.functions.columns import in_days, is_refund, iso_week, signed_amount
from dailymart.operators import retention
from dailymart.sources.day_store import DayStore, StoreState
from dailymart.streaming.reports import STEP1

STEP1_KEYS = ["period_id", "customer_id", "item_id"]
TABLE = "customer_weeks"
FOLDED = "folded"
# The store deals rows by `ds`, here the Monday of a week.
STATE = T.StructType([*STEP1.fields, T.StructField("ds", T.DateType())])
# What the latest days add to their weeks, by business day.
RECENT = "recent_days"
RECENT_DAYS = T.StructType([*STEP1.fields, T.StructField("week", T.DateType()), T.StructField("ds", T.DateType())])
DAYS_KEPT_APART = 20


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _summed(df: DataFrame, *more: str) -> DataFrame:
    """One row per key, and per value of the columns `more`."""
    return df.groupBy(*more, *STEP1_KEYS).agg(*[F.sum(c).alias(c) for c in ("order_count", "refunded_orders", "payment_amount")])


def orders_by_day(lines: DataFrame) -> DataFrame:
    """What each business day (`folded_ds`) adds to each week (`ds`, its Monday), customer and item."""
    added = lines.select("*", F.col("ds").alias("folded_ds")).groupBy(
        "folded_ds", F.date_trunc("week", "date_time").cast("date").alias("ds"), iso_week("date_time").alias("period_id"),
        "customer_id", "item_id").agg(
        F.count("*").alias("order_count"), F.count_if(is_refund()).alias("refunded_orders"), F.sum(signed_amount()).alias("payment_amount"))
    return _typed(added, T.StructType([*STATE.fields, T.StructField("folded_ds", T.DateType())]))


class RetentionState:
    """The stored per-week customer state under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = DayStore(spark, root)

    def folded_days(self, state: StoreState | None = None) -> set[dt.date]:
        return {dt.date.fromisoformat(e["ds"]) for e in (state or self.store.state()).log}

    def fold(self, orders: DataFrame, days: list[dt.date], files_per_week: int = 1) -> bool:
        """Fold what `days` add (`orders_by_day`) into the state; False when all were folded before."""
        before = self.store.state()
        new = sorted(set(days) - self.folded_days(before))
        if not new:
            return False
        state = before.next()
        added = orders.where(in_days(new, "folded_ds"))
        apart = state.days.get(RECENT, {})
        if len(apart) + len(new) <= DAYS_KEPT_APART:
            # The store's `ds` is the business day here, and the week a column like others.
            self.store.write_days(state, RECENT, added.withColumnsRenamed({"ds": "week", "folded_ds": "ds"}), new, dealt=True)
        else:
            added = _typed(added, STATE)
            if apart:
                added = added.unionByName(self._recent(before))
                state.drop(RECENT, list(apart))
            weeks = [r["ds"] for r in added.select("ds").distinct().collect()]
            both = self.store.read_days(before, TABLE, STATE, weeks).unionByName(added)
            self.store.write_days(state, TABLE, _typed(_summed(both, "ds"), STATE), weeks, files_per_week, ("customer_id", "item_id"))
        state.log += [{"ds": d.isoformat(), "status": FOLDED} for d in new]
        self.store.commit(state)
        return True

    def _recent(self, state: StoreState) -> DataFrame:
        """What the days that are still kept apart add to their weeks."""
        return _typed(self.store.read_days(state, RECENT, RECENT_DAYS).drop("ds").withColumnRenamed("week", "ds"), STATE)

    def customer_weeks(self) -> DataFrame:
        """The state now: one row per week number, customer and item."""
        state = self.store.state()
        return _typed(_summed(self.store.read_days(state, TABLE, STATE).unionByName(self._recent(state))), STEP1)

    def published(self) -> DataFrame:
        """Retention over the state; weeks of equal number count together, whatever their year."""
        return retention.retention_from_customer_orders(self.customer_weeks(), ["period_id"], "weekly")
