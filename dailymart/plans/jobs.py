"""Jobs over a landing folder: each takes (spark, root) and returns a DataFrame.

`root` is a folder with the landing tables (see `dailymart.sources.tables`).
Jobs that have a business-day parameter take it as a keyword with a default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailymart.operators import dimensions, facts, gates, quality, reports, retention, staging
from dailymart.operators.dedup import dedup_file_lines
from dailymart.plans import warehouse as wh
from dailymart.plans.incremental import RetentionState, orders_by_day
from dailymart.plans.context import LandingContext
from dailymart import schemas
from dailymart.sources import csv_files, storage
from dailymart.sources.tables import Landing

# Day used by the single-day gates when none is given.
DEFAULT_GATE_DAY = dt.date(2024, 6, 19)


# --- gates and audits of the landing folder -------------------------------------------------

def increment_completeness(spark: SparkSession, root: str) -> DataFrame:
    return gates.increment_completeness(Landing(spark, root).landed_files)


def daily_gate_report(spark: SparkSession, root: str) -> DataFrame:
    return LandingContext(spark, root).gate_report


def order_gate(spark: SparkSession, root: str, ds: dt.date = DEFAULT_GATE_DAY) -> DataFrame:
    return gates.customer_gate(Landing(spark, root).orders, ds)


def activity_gate(spark: SparkSession, root: str, ds: dt.date = DEFAULT_GATE_DAY) -> DataFrame:
    return gates.customer_gate(Landing(spark, root).activity, ds)


def filter_exact_timestamp_gate(spark: SparkSession, root: str, ds: dt.date = DEFAULT_GATE_DAY) -> DataFrame:
    return gates.exact_timestamp_gate(Landing(spark, root).orders, ds)


# --- staging -----------------------------------------------------------------------------

def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    return dedup_file_lines(Landing(spark, root).orders)


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    return staging.staged_columns(LandingContext(spark, root).staged_lines)


def order_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return LandingContext(spark, root).order_quarantine


def stage_activity(spark: SparkSession, root: str) -> DataFrame:
    return LandingContext(spark, root).staged_activity


def stage_research(spark: SparkSession, root: str) -> DataFrame:
    return LandingContext(spark, root).staged_research


def stage_prices(spark: SparkSession, root: str) -> DataFrame:
    return LandingContext(spark, root).staged_prices


# --- dimensions --------------------------------------------------------------------------

def city_dimension(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    dim, _ = dimensions.city_dimension(ctx.staged_lines, ctx.landing.city_dim)
    return dim.select("id", "city_id", "city_name")


def item_dimension(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    dim, _ = dimensions.item_dimension(ctx.staged_lines, ctx.landing.item_dim)
    return dim.select("id", "item_id", "item_name")


def customer_dimension_insert(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    added, _ = dimensions.customer_dimension_insert(ctx.staged_lines, ctx.landing.customer_dim)
    return added.select("id", "customer_id", "first_name", "last_name", "city_id")


def customer_dimension_update(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    return dimensions.customer_dimension_update(ctx.staged_lines, ctx.landing.customer_dim).drop("city_at")


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    return dimensions.surrogate_keys(ctx.staged_lines, ctx.landing.customer_dim)


def dimension_quarantine(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    lines, lf = ctx.staged_lines, ctx.landing
    _, city_q = dimensions.city_dimension(lines, lf.city_dim)
    _, item_q = dimensions.item_dimension(lines, lf.item_dim)
    _, cust_q = dimensions.customer_dimension_insert(lines, lf.customer_dim)
    return city_q.unionByName(item_q).unionByName(cust_q).drop("first_ds", "first_label")


def latest_city(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.latest_city(LandingContext(spark, root).staged_lines)


def unseen_keys(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    lf = ctx.landing
    return dimensions.unseen_keys(ctx.staged_lines, lf.city_dim, lf.item_dim, lf.customer_dim)


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    return LandingContext(spark, root).calendar


# --- fact and retention ------------------------------------------------------------------

def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    return facts.fact_columns(facts.sales_fact(ctx.staged_lines, ctx.calendar))


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    return facts.total_revenue(facts.signed_lines(ctx.staged_lines, ctx.calendar))


def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    return facts.daily_sales_summary(facts.signed_lines(ctx.staged_lines, ctx.calendar))


def customer_week_orders(spark: SparkSession, root: str) -> DataFrame:
    return retention.customer_week_orders(LandingContext(spark, root).staged_lines)


def customer_retention(spark: SparkSession, root: str, view_name: str | None = "f_customer_retention") -> DataFrame:
    """Weekly retention per item; also exposed as a temporary view over the latest staging."""
    result = retention.customer_retention(LandingContext(spark, root).staged_lines)
    if view_name:
        result.createOrReplaceTempView(view_name)
    return result


def retention_by_iso_year(spark: SparkSession, root: str) -> DataFrame:
    return retention.retention_by_iso_year(LandingContext(spark, root).staged_lines)


def retention_monthly(spark: SparkSession, root: str) -> DataFrame:
    return retention.retention_monthly(LandingContext(spark, root).staged_lines)


# --- audits ------------------------------------------------------------------------------

def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    lf = Landing(spark, root)
    return quality.unique_violations(lf.orders, lf.activity)


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    fact = facts.sales_fact(ctx.staged_lines, ctx.calendar)
    return quality.null_violations(ctx.staged_lines, fact)


def _star_schema(lines: DataFrame, lf: Landing):
    d_city, _ = dimensions.city_dimension(lines, lf.city_dim)
    d_item, _ = dimensions.item_dimension(lines, lf.item_dim)
    added, _ = dimensions.customer_dimension_insert(lines, lf.customer_dim)
    updated = dimensions.customer_dimension_update(lines, lf.customer_dim)
    d_customer = updated.select(*dimensions.CUSTOMER_COLUMNS).unionByName(added.select(*dimensions.CUSTOMER_COLUMNS))
    return d_city, d_item, d_customer


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    storage.shared_dir(spark)
    lines = ctx.staged_lines.checkpoint()  # the dimensions and the fact all read them
    d_city, d_item, d_customer = _star_schema(lines, ctx.landing)
    return quality.orphan_keys(facts.signed_lines(lines, ctx.calendar), d_city, d_item, d_customer, ctx.calendar)


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.domain_violations(Landing(spark, root).orders)


def file_schema_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_schema_check(Landing(spark, root).landed_files)


def cross_day_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.cross_day_key_conflicts(Landing(spark, root).orders)


def off_day_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.off_day_lines(Landing(spark, root).orders)


def status_values_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.status_values_audit(Landing(spark, root).orders)


def late_file_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_file_arrivals(Landing(spark, root).landed_files)


def distinct_customer_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_customer_count(Landing(spark, root).orders)


def first_day_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    lf = ctx.landing
    return quality.first_day_name_conflicts(ctx.staged_lines, lf.city_dim, lf.item_dim, lf.customer_dim)


# --- reports -----------------------------------------------------------------------------

def _item_dimension(ctx: LandingContext) -> DataFrame:
    dim, _ = dimensions.item_dimension(ctx.staged_lines, ctx.landing.item_dim)
    return dim


def item_refund_rate(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    return reports.item_refund_rate(ctx.staged_lines, _item_dimension(ctx))


def ignored_item_renames(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    return reports.ignored_item_renames(ctx.staged_lines, _item_dimension(ctx))


def ignored_customer_renames(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    return reports.ignored_customer_renames(ctx.staged_lines, ctx.landing.customer_dim)


def weekly_net_revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_net_revenue_by_city(LandingContext(spark, root).staged_lines)


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_order_summary(LandingContext(spark, root).staged_lines)


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers_by_revenue(LandingContext(spark, root).staged_lines)


def customer_city_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_city_history(LandingContext(spark, root).staged_lines)


def price_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_snapshot_changes(Landing(spark, root).prices)


def activity_action_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.activity_action_daily(LandingContext(spark, root).staged_activity)


def refunds_without_purchase(spark: SparkSession, root: str) -> DataFrame:
    return reports.refunds_without_purchase(LandingContext(spark, root).staged_lines)


def purchase_activity_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    return reports.purchase_activity_reconciliation(ctx.staged_activity, ctx.staged_lines)


def research_category_weekly(spark: SparkSession, root: str) -> DataFrame:
    return reports.research_category_weekly(LandingContext(spark, root).staged_research)


def research_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    return reports.research_reconciliation(ctx.staged_research, ctx.staged_lines)


def unit_price_vs_list(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    return reports.unit_price_vs_list(ctx.staged_lines, ctx.landing.prices)


def daily_new_customers(spark: SparkSession, root: str) -> DataFrame:
    ctx = LandingContext(spark, root)
    return reports.daily_new_customers(ctx.staged_lines, ctx.landing.customer_dim)


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_name_variants(LandingContext(spark, root).staged_lines)


def weekly_repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_repeat_buyers(LandingContext(spark, root).staged_lines)


def approx_daily_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_daily_distinct_customers(Landing(spark, root).orders)


def approx_weekly_item_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_weekly_item_customers(LandingContext(spark, root).staged_lines)


def approx_item_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_item_amount_quantiles(LandingContext(spark, root).staged_lines)


# --- warehouse loads ---------------------------------------------------------------------

def _warehouse(spark: SparkSession, root: str, warehouse_root: str | None, purpose: str) -> wh.Warehouse:
    """A warehouse over `root`; a fresh folder under the shared checkpoint folder when none is named."""
    return wh.Warehouse(spark, root, warehouse_root or storage.fresh_folder(spark, purpose))


def table_definitions(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Create the staging, mart and quarantine tables empty unless they exist; one row per table."""
    return _warehouse(spark, root, warehouse_root, "tables").define_tables()


def daily_refresh(spark: SparkSession, root: str, ds: dt.date | None = None,
                  warehouse_root: str | None = None) -> DataFrame:
    """Refresh the warehouse for one day (default: the latest accepted day); the day's fact rows."""
    house = _warehouse(spark, root, warehouse_root, "daily-refresh")
    day = ds or house.latest_accepted_day()
    if day is None:
        raise wh.DayRejected("the landing folder has no accepted day")
    wh.daily_refresh(house, day)
    return facts.fact_columns(house.table("f_sales", days=[day]))


def backfill(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None,
             warehouse_root: str | None = None, days_per_batch: int = 31) -> DataFrame:
    """Load a date range (default: the seven days ending at the latest accepted day); the final d_customer."""
    house = _warehouse(spark, root, warehouse_root, "backfill")
    end = end or house.latest_accepted_day()
    start = start or end - dt.timedelta(days=6)
    wh.backfill(house, start, end, days_per_batch)
    return house.table("d_customer").select(*dimensions.CUSTOMER_COLUMNS)


def full_rebuild(spark: SparkSession, root: str, warehouse_root: str | None = None,
                 days_per_batch: int | None = None) -> DataFrame:
    """Load every day of the landing listing in date order; rows per written table.

    By default all days form one set-based batch; a number of days per batch
    trades speed for finer resume points.
    """
    house = _warehouse(spark, root, warehouse_root, "full-rebuild")
    listed = sorted(house.gate_rows())
    if listed:
        wh.backfill(house, listed[0], listed[-1], days_per_batch)
    return house.row_counts()


# --- CSV increments ----------------------------------------------------------------------

def _order_file_headers(orders: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per ds of the order feed: the header of its latest non-empty landing, or the canonical one."""
    canonical = F.array(*[F.lit(c) for c in ("",) + schemas.ORDER_COLUMNS])
    latest = (landed_files.where((F.col("feed") == schemas.ORDER_FEED) & (F.size("header") > 0))
              .groupBy("ds").agg(F.max_by("header", "landed_at").alias("header")))
    days = orders.select("ds").distinct()
    return days.join(latest, "ds", "left").select(
        "ds", F.coalesce("header", canonical).alias("header"),
        F.concat(F.date_format("ds", "yyyy-MM-dd"), F.lit(f"_{schemas.ORDER_FEED}_inc.csv")).alias("file_name"))


def csv_increment_scan(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the order feed as daily CSV files with their own headers and read them back by name."""
    lf = Landing(spark, root)
    folder = folder or storage.fresh_folder(spark, "order-increments")
    headers = _order_file_headers(lf.orders, lf.landed_files)
    csv_files.write_order_increments(lf.orders, headers, folder, schemas.ORDER_FEED)
    return csv_files.read_increments(spark, folder, schemas.ORDER_FEED, headers.select("file_name", "header"),
                                     schemas.ORDER_LOG)


def headerless_price_scan(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the price feed as daily headerless CSV files and read them back, naming the columns."""
    prices = Landing(spark, root).prices
    folder = folder or storage.fresh_folder(spark, "price-increments")
    csv_files.write_daily_csv(prices, folder, schemas.PRICE_FEED, list(schemas.PRICE_COLUMNS),
                              header=False, label=None)
    return csv_files.read_headerless(spark, folder, schemas.PRICE_FEED, schemas.PRICE_LIST_FILE)


def incremental_retention(spark: SparkSession, root: str, state_root: str | None = None,
                          days_per_fold: int = 1) -> DataFrame:
    """Stage once, fold the accepted days in date order into the per-week state; the retention.

    Each fold reads only its days' staged partitions, and takes effect before the next.
    """
    folder = state_root or storage.fresh_folder(spark, "incremental-retention")
    house = wh.Warehouse(spark, root, f"{folder}/warehouse")
    days, files = house.accepted_days(), house.files_per_day(schemas.ORDER_FEED)
    storage.replace_days(LandingContext(spark, root).staged_lines, f"{folder}/staged_orders", files_per_day=files, spread_by=("uniq_id",))
    orders = orders_by_day(spark.read.parquet(f"{folder}/staged_orders"))
    state = RetentionState(spark, f"{folder}/retention")
    for i in range(0, len(days), days_per_fold):
        state.fold(orders, days[i:i + days_per_fold], files)
    return state.published()
