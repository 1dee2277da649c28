"""Jobs on customers and items against their reference SQL, or against a plain search where SQL cannot say the result."""

import datetime as dt
import os
import random

import pytest

from dailymart.operators import customers, items
from dailymart.plans import closes, customer_jobs
from dailymart.plans import customer_sql as sql
from tests.oracle import compare, duckdb_for

CASES = {
    customer_jobs.cohort_retention: sql.COHORT_RETENTION_SQL,
    customer_jobs.customer_segments: sql.CUSTOMER_SEGMENTS_SQL,
    customer_jobs.also_bought_items: sql.ALSO_BOUGHT_ITEMS_SQL,
    customer_jobs.purchase_paths: sql.PURCHASE_PATHS_SQL,
    customer_jobs.customer_city_periods: sql.CUSTOMER_CITY_PERIODS_SQL,
    closes.revenue_at_close: sql.REVENUE_AT_CLOSE_SQL,
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", CASES, ids=lambda j: j.__name__)
def test_job_matches_sql(spark, sample, job):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    ok, msg = compare(job(spark, root), duckdb_for(root), CASES[job])
    assert ok, msg


def test_refunds_take_the_latest_purchase_that_is_left(spark):
    pick, day = random.Random(6), dt.datetime(2024, 3, 1)
    rows = [(f"u{i:03}", pick.randint(1, 2), 7, pick.choice([1, 1, 2, None]), pick.choice([5, 5, -5, None]),
             day + dt.timedelta(hours=pick.randint(0, 60)), pick.choice(["refunded", "shipped", None])) for i in range(400)]
    lines = spark.createDataFrame(rows, "uniq_id string, customer_id long, item_id long, quantity long, payment_amount int, date_time timestamp_ntz, status string")
    want, taken = {}, set()
    for key, customer, _, quantity, amount, at, _ in sorted((r for r in rows if r[6] == "refunded"), key=lambda r: (r[5], r[0])):
        fits = [(p[5], p[0]) for p in rows if p[6] != "refunded" and None not in (quantity, amount) and p[0] not in taken
                and (p[1], p[3], p[4]) == (customer, quantity, abs(amount)) and p[5] <= at]
        when, purchase = max(fits, default=(None, None))
        taken.add(purchase)
        want[key] = (customer, purchase, when and (at.date() - when.date()).days)
    got = customers.refund_matching(lines).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want
    assert sum(v[1] is not None for v in want.values()) > 40


def test_items_of_one_who_buys_everything_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(items, "BLOCK", 4)
    bought = [(1, i) for i in range(15)] + [(2, 3), (2, 14), (2, 3), (3, 99)]
    lines = spark.createDataFrame([(c, i, None) for c, i in bought], "customer_id long, item_id long, status string")
    got = [tuple(r) for r in items.also_bought(lines).where("item_id in (3, 99)").orderBy("position").collect()]
    assert got == [(3, 1, 14, 2, 1.0), *((3, k + 2, i, 1, 0.5) for k, i in enumerate([0, 1, 2, 4, 5, 6, 7, 8, 9]))]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_forecasts_are_about_as_good_as_the_yearly_mean(spark, sample):
    forecast = customer_jobs.demand_forecast(spark, os.path.join(os.environ["TEST_DATA_DIR"], sample))
    assert forecast.where("forecast_quantity IS NULL OR forecast_quantity < 0").isEmpty()
    assert forecast.count() == forecast.select("item_id", "week_start").distinct().count() > 0
    error = spark.table("demand_forecast_error").first()
    assert error["error"] <= 1.1 * error["error_of_mean"]
