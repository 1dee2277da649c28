"""How stored days change: corrected, emptied, withdrawn, stopped midway. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailymart import schemas
from dailymart.operators import staging
from dailymart.plans import warehouse as wh

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3, 4)]
NAMED = {"d_city": "city_dim", "d_item": "item_dim", "d_customer": "customer_dim"}


def line(key, day, label, customer, item=7, amount=5, when=None, status="shipped"):
    return (day, label, key, dt.datetime.combine(when or day, dt.time(9)), 3, "Town", customer, f"n{customer}", "x", item, f"item{item}", 1, amount, status)


def usual(day):
    """Four lines of four customers, which is enough for a day to pass the gates."""
    return [line(f"{day.day}-{c}", day, c, c) for c in range(4)]


def house(spark, root, orders, days=DAYS):
    """A warehouse whose landing tables are given; all files of `days` have landed."""
    own = wh.Warehouse(spark, "unused", root)
    listing = [(f"{d}_{feed}_inc.csv", d, feed, ["", *schemas.ORDER_COLUMNS], 9, dt.datetime(2024, 4, 1)) for d in days for feed in schemas.FEEDS]
    empty = {t: spark.createDataFrame([], s) for t, s in (
        ("city_dim", schemas.D_CITY), ("item_dim", schemas.D_ITEM), ("customer_dim", schemas.D_CUSTOMER),
        ("research_log", schemas.STAGED_RESEARCH))}
    actions = [(d, c, f"{d.day}-{c}", dt.datetime.combine(d, dt.time()), 5, c, None) for d in days for c in range(4)]
    tables = empty | {
        "order_log": spark.createDataFrame(orders, "ds date, row_label long, uniq_id string, date_time timestamp_ntz, city_id long, "
                                           "city_name string, customer_id long, first_name string, last_name string, item_id long, "
                                           "item_name string, quantity long, payment_amount int, status string")
        .withColumn("payment_amount", F.col("payment_amount").cast("decimal(12,2)")),
        "activity_log": spark.createDataFrame(actions, "ds date, row_label long, uniq_id string, date_time timestamp_ntz, action_id long, customer_id long, quantity long"),
        "price_list": spark.createDataFrame([(d, "item7", d.day) for d in days], "ds date, product_name string, price int").withColumn("price", F.col("price").cast("decimal(10,2)")),
        "landed_files": spark.createDataFrame(listing, "file_name string, ds date, feed string, header array<string>, size_bytes long, landed_at timestamp_ntz")}
    for name, df in tables.items():
        own.landing.use_table(name, df)
    return own


def rows(own, table, *columns):
    return sorted(map(tuple, own.table(table).select(*columns).collect()), key=repr)


def contents(own):
    return {t: rows(own, t, *own.table(t).columns) for t in [*wh.TABLES, "d_calendar"]}


def staged_days(own):
    return sorted({r[0] for r in rows(own, "staged_orders", "ds")})


def test_keys_change_hands_as_days_come_and_go(spark, scratch_dir):
    large = 10 ** 9
    orders = [x for d in DAYS for x in usual(d)] + [line("a", d, 8, 1, amount=d.day) for d in DAYS[1:]] + [line("b", DAYS[0], 8, 2, amount=large), line("b", DAYS[2], 8, 2)]
    own = house(spark, scratch_dir, orders)
    own.load([DAYS[3]])
    assert ("a", DAYS[3]) in rows(own, "staged_orders", "uniq_id", "ds")
    summary = own.load([DAYS[1]])
    assert summary["moved"] == [DAYS[3]]
    assert rows(own, "order_quarantine", "uniq_id", "ds", "reason") == [("a", DAYS[3], "earlier_day")]
    own.load([DAYS[0], DAYS[2]])
    assert rows(own, "order_quarantine", "uniq_id", "ds", "reason") == [
        ("a", DAYS[2], "earlier_day"), ("a", DAYS[3], "earlier_day"), ("b", DAYS[0], "amount_overflow"), ("b", DAYS[2], "earlier_day")]
    everything = contents(own)
    once = house(spark, f"{scratch_dir}-once", orders)
    once.load(DAYS)
    assert contents(once) == everything
    untouched = own.store.state().days["order_lines"][DAYS[3]]
    own.withdraw(DAYS[:1])
    assert ("b", DAYS[2]) in rows(own, "staged_orders", "uniq_id", "ds")
    assert own.store.state().days["order_lines"][DAYS[3]] == untouched
    without = house(spark, f"{scratch_dir}-without", orders)
    without.load(DAYS[1:])
    left = contents(own)
    assert {t: v for t, v in left.items()} == contents(without)
    assert own.withdraw(DAYS[:1])["withdrawn"] == []
    own.load(DAYS[:1])
    assert contents(own) == everything


def test_lines_dated_ahead_of_the_calendar_get_their_date_later(spark, scratch_dir):
    orders = [x for d in DAYS for x in usual(d)] + [line("ahead", DAYS[0], 9, 1, when=DAYS[3])]
    early = house(spark, scratch_dir, orders, DAYS[:2])
    early.load(DAYS[:1])
    assert early.table("f_sales").where("date_id IS NULL").count() == 1
    later = house(spark, scratch_dir, orders)
    later.load([DAYS[3]])
    assert later.table("f_sales").where("date_id IS NULL").count() == 0


def test_only_repeated_keys_are_compared(spark, scratch_dir):
    orders = [x for d in DAYS for x in usual(d)] + [line("a", d, 8, 1) for d in DAYS] + [line("big", DAYS[0], 9, 1, amount=10 ** 9)]
    own = house(spark, scratch_dir, orders)
    given, days = own.landing.orders, spark.createDataFrame([(d,) for d in DAYS], "ds date")
    alone, rest = staging.split_repeats(given)
    assert (alone.count(), {r["uniq_id"] for r in rest.collect()}) == (17, {"a"})
    columns = ("uniq_id", "ds", "row_label", "status", "outcome")
    found, want = (sorted(map(tuple, df.select(*columns).collect())) for df in (
        staging.order_outcomes(given, days, own.landing.landed_files),
        staging.with_outcomes(staging.classify_order_lines(given, days, own.landing.landed_files))))
    assert found == want


def test_only_lines_with_a_changed_key_are_looked_up(spark):
    stored, changed = (spark.createDataFrame([(k,) for k in keys], "uniq_id string") for keys in ("abcd", "cde"))
    assert sorted(r[0] for r in staging.sharing_keys(stored, changed).collect()) == ["c", "d"]
