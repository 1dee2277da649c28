"""Properties of the warehouse load: order of days, reruns, rejected days and resume."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dailymart.plans import warehouse as wh

TABLES = ("staged_orders", "order_quarantine", "staged_activity", "staged_research", "f_sales",
          "staged_prices", "d_city", "d_item", "d_customer", "dimension_quarantine")


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _house(spark):
    return wh.Warehouse(spark, _root(), tempfile.mkdtemp(prefix="dailymart-wh-"))


def _snapshot(house):
    out = {}
    for t in TABLES:
        df = house.table(t)
        out[t] = _rows(df.select(*sorted(df.columns)))
    return out


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def last_days(spark):
    house = _house(spark)
    accepted = sorted(d for d, r in house.gate_rows().items() if r["accepted"])
    return accepted[-5:]


def test_days_one_by_one_equal_one_batch(spark, last_days):
    daily = _house(spark)
    for d in last_days:
        wh.daily_refresh(daily, d)
    batch = _house(spark)
    batch.load(last_days)
    assert _snapshot(daily) == _snapshot(batch)


def test_rerun_changes_nothing(spark, last_days):
    house = _house(spark)
    house.load(last_days)
    before = _snapshot(house)
    wh.daily_refresh(house, last_days[-1])
    wh.daily_refresh(house, last_days[1])
    assert _snapshot(house) == before


def test_days_out_of_order_equal_date_order(spark, last_days):
    shuffled = _house(spark)
    for d in (last_days[3], last_days[0], last_days[4], last_days[2], last_days[1]):
        shuffled.load([d])
    ordered = _house(spark)
    ordered.load(last_days)
    got, want = _snapshot(shuffled), _snapshot(ordered)
    # Ids of new keys may differ with the order; names, cities and all other tables may not.
    for t in TABLES:
        if t in ("d_city", "d_item", "d_customer", "f_sales"):
            assert _rows(shuffled.table(t).drop("id")) == _rows(ordered.table(t).drop("id")), t
        else:
            assert got[t] == want[t], t


def test_rejected_day_writes_nothing(spark):
    house = _house(spark)
    rejected = sorted(d for d, r in house.gate_rows().items() if not r["accepted"])
    assert rejected, "the sample has rejected days"
    with pytest.raises(wh.DayRejected):
        wh.daily_refresh(house, rejected[0])
    assert house.store.state().load == 0


def test_backfill_resumes_without_loading_a_day_twice(spark, last_days):
    house = _house(spark)
    wh.backfill(house, last_days[0], last_days[2], days_per_batch=2)
    wh.backfill(house, last_days[0], last_days[-1], days_per_batch=2)
    log = house.table("load_log").where(F.col("status") == wh.LOADED)
    counts = {r["ds"]: r["count"] for r in log.groupBy("ds").count().collect()}
    assert set(last_days) <= set(counts)
    assert all(n == 1 for n in counts.values())
    one = _house(spark)
    one.load(last_days)
    assert _snapshot(house) == _snapshot(one)


def test_days_that_land_after_the_first_load_get_date_ids(spark, last_days):
    house = _house(spark)
    listing = house.landing.landed_files
    house.landing.use_table("landed_files", listing.where(F.col("ds") < last_days[-1]))
    house.load(last_days[-2:-1])
    later = wh.Warehouse(spark, _root(), house.store.root)
    wh.daily_refresh(later, last_days[-1])
    new = later.table("f_sales").where(F.col("ds") == last_days[-1])
    assert new.where("date_id IS NOT NULL").count() > 0
    assert later.table("d_calendar").count() == len(later.gate_rows())


def test_table_definitions_create_once(spark):
    house = _house(spark)
    first = {r.table_name: r.created for r in house.define_tables().collect()}
    again = {r.table_name: r.created for r in house.define_tables().collect()}
    assert first["staged_orders"] and first["f_sales"] and first["d_calendar"]
    assert not any(again.values())
    assert house.table("staged_orders").count() == 0
    assert house.table("d_calendar").count() == len(house.gate_rows())
