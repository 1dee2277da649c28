"""Each job whose result SQL can state is compared with its DuckDB query, as multisets.

Runs on the smallest sample and on the small copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

from dailymart.plans import jobs
from dailymart.plans import reference_sql as sql
from tests.oracle import compare, duckdb_for

# Job name -> the reference query that states its result.
CASES = {
    "increment_completeness": sql.INCREMENT_COMPLETENESS_SQL,
    "daily_gate_report": sql.DAILY_GATE_REPORT_SQL,
    "order_gate": sql.ORDER_GATE_SQL,
    "activity_gate": sql.ACTIVITY_GATE_SQL,
    "filter_exact_timestamp_gate": sql.FILTER_EXACT_TIMESTAMP_GATE_SQL,
    "dedup_keep_first": sql.DEDUP_KEEP_FIRST_SQL,
    "stage_orders": sql.STAGE_ORDERS_SQL,
    "order_quarantine": sql.ORDER_QUARANTINE_SQL,
    "stage_activity": sql.STAGE_ACTIVITY_SQL,
    "stage_research": sql.STAGE_RESEARCH_SQL,
    "stage_prices": sql.STAGE_PRICES_SQL,
    "city_dimension": sql.CITY_DIMENSION_SQL,
    "item_dimension": sql.ITEM_DIMENSION_SQL,
    "customer_dimension_insert": sql.CUSTOMER_DIMENSION_INSERT_SQL,
    "customer_dimension_update": sql.CUSTOMER_DIMENSION_UPDATE_SQL,
    "surrogate_keys": sql.SURROGATE_KEYS_SQL,
    "dimension_quarantine": sql.DIMENSION_QUARANTINE_SQL,
    "latest_city": sql.LATEST_CITY_SQL,
    "unseen_keys": sql.UNSEEN_KEYS_SQL,
    "total_revenue": sql.TOTAL_REVENUE_SQL,
    "daily_sales_summary": sql.DAILY_SALES_SUMMARY_SQL,
    "customer_week_orders": sql.CUSTOMER_WEEK_ORDERS_SQL,
    "customer_retention": sql.CUSTOMER_RETENTION_SQL,
    "retention_by_iso_year": sql.RETENTION_BY_ISO_YEAR_SQL,
    "retention_monthly": sql.RETENTION_MONTHLY_SQL,
    "unique_violations": sql.UNIQUE_VIOLATIONS_SQL,
    "null_violations": sql.NULL_VIOLATIONS_SQL,
    "domain_violations": sql.DOMAIN_VIOLATIONS_SQL,
    "file_schema_check": sql.FILE_SCHEMA_CHECK_SQL,
    "cross_day_key_conflicts": sql.CROSS_DAY_KEY_CONFLICTS_SQL,
    "off_day_lines": sql.OFF_DAY_LINES_SQL,
    "status_values_audit": sql.STATUS_VALUES_AUDIT_SQL,
    "late_file_arrivals": sql.LATE_FILE_ARRIVALS_SQL,
    "distinct_customer_count": sql.DISTINCT_CUSTOMER_COUNT_SQL,
    "first_day_name_conflicts": sql.FIRST_DAY_NAME_CONFLICTS_SQL,
    "item_refund_rate": sql.ITEM_REFUND_RATE_SQL,
    "ignored_item_renames": sql.IGNORED_ITEM_RENAMES_SQL,
    "ignored_customer_renames": sql.IGNORED_CUSTOMER_RENAMES_SQL,
    "weekly_net_revenue_by_city": sql.WEEKLY_NET_REVENUE_BY_CITY_SQL,
    "customer_order_summary": sql.CUSTOMER_ORDER_SUMMARY_SQL,
    "top_customers_by_revenue": sql.TOP_CUSTOMERS_BY_REVENUE_SQL,
    "customer_city_history": sql.CUSTOMER_CITY_HISTORY_SQL,
    "price_snapshot_changes": sql.PRICE_SNAPSHOT_CHANGES_SQL,
    "activity_action_daily": sql.ACTIVITY_ACTION_DAILY_SQL,
    "refunds_without_purchase": sql.REFUNDS_WITHOUT_PURCHASE_SQL,
    "purchase_activity_reconciliation": sql.PURCHASE_ACTIVITY_RECONCILIATION_SQL,
    "research_category_weekly": sql.RESEARCH_CATEGORY_WEEKLY_SQL,
    "research_reconciliation": sql.RESEARCH_RECONCILIATION_SQL,
    "unit_price_vs_list": sql.UNIT_PRICE_VS_LIST_SQL,
    "daily_new_customers": sql.DAILY_NEW_CUSTOMERS_SQL,
    "weekly_repeat_buyers": sql.WEEKLY_REPEAT_BUYERS_SQL,
    "csv_increment_scan": sql.CSV_INCREMENT_SCAN_SQL,
    "headerless_price_scan": sql.HEADERLESS_PRICE_SCAN_SQL,
}

# Whole-warehouse loads, slower, checked on the smallest sample only.
LOADS = {
    "backfill": sql.BACKFILL_SQL,
    "full_rebuild": sql.FULL_REBUILD_SQL,
    "incremental_retention": sql.CUSTOMER_RETENTION_SQL,
}


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(CASES))
def test_job_matches_sql(spark, sample, job):
    root = _root(sample)
    ok, msg = compare(getattr(jobs, job)(spark, root), duckdb_for(root), CASES[job])
    assert ok, msg


@pytest.mark.parametrize("job", sorted(LOADS))
def test_load_matches_sql(spark, job):
    root = _root("sf0.001")
    ok, msg = compare(getattr(jobs, job)(spark, root), duckdb_for(root), LOADS[job])
    assert ok, msg
