"""Shared derivations of one landing folder: gate report, accepted days, staged lines.

Every report reads the staged lines the same way, so the derivation lives here
once. Frames are lazy; nothing is computed until a job's result is used.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dailymart.operators import gates, staging
from dailymart.operators.calendar import calendar_for_listing
from dailymart.sources.tables import Landing


class LandingContext:
    """Derived frames of one landing folder, optionally restricted to some days."""

    def __init__(self, spark: SparkSession, root: str, days: DataFrame | None = None):
        self.spark = spark
        self.landing = Landing(spark, root)
        self._days = days

    @cached_property
    def gate_report(self) -> DataFrame:
        lf = self.landing
        return gates.daily_gate_report(lf.landed_files, lf.orders, lf.activity)

    @cached_property
    def accepted_days(self) -> DataFrame:
        days = gates.accepted_days(self.gate_report)
        if self._days is not None:
            days = days.join(self._days.select("ds"), "ds", "left_semi")
        return days

    @cached_property
    def classified_orders(self) -> DataFrame:
        lf = self.landing
        return staging.classify_order_lines(lf.orders, self.accepted_days, lf.landed_files)

    @cached_property
    def staged_lines(self) -> DataFrame:
        """Staged order lines with their row label."""
        return staging.staged_lines(self.classified_orders)

    @cached_property
    def order_quarantine(self) -> DataFrame:
        return staging.order_quarantine(self.classified_orders)

    @cached_property
    def staged_activity(self) -> DataFrame:
        return staging.stage_activity(self.landing.activity, self.accepted_days)

    @cached_property
    def staged_research(self) -> DataFrame:
        return staging.stage_research(self.landing.research, self.accepted_days)

    @cached_property
    def staged_prices(self) -> DataFrame:
        return staging.stage_prices(self.landing.prices, self.accepted_days)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar_for_listing(self.landing.landed_files)
