"""Operators on small rows built here, including the odd cases the feeds contain."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from dailymart.functions.columns import fits_decimal, iso_week, iso_year, is_refund, signed_amount
from dailymart.operators import dimensions, staging
from dailymart.operators.dedup import keep_first
from dailymart.operators.keys import key_range, sequential_ids


def test_refund_sign_is_exact(spark):
    rows = [("refunded", Decimal("5.00")), ("Refunded", Decimal("5.00")), (" refunded", Decimal("5.00")),
            (None, Decimal("5.00")), ("refunded", Decimal("-3.00")), ("refunded", None), ("", Decimal("1.00"))]
    df = spark.createDataFrame(rows, "status string, payment_amount decimal(10,2)")
    got = [(r[0], r[1]) for r in df.select(is_refund(), signed_amount()).collect()]
    assert got == [(True, Decimal("-5.00")), (False, Decimal("5.00")), (False, Decimal("5.00")),
                   (False, Decimal("5.00")), (True, Decimal("3.00")), (True, None), (False, Decimal("1.00"))]
    assert df.select(signed_amount()).schema[0].dataType.simpleString() == "decimal(10,2)"


def test_iso_week_and_year_at_year_edges(spark):
    days = [dt.date(2024, 12, 30), dt.date(2021, 1, 3), dt.date(2025, 1, 1), dt.date(2024, 6, 19)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [(r[0], r[1]) for r in df.select(iso_week("d"), iso_year("d")).collect()]
    assert got == [(1, 2025), (53, 2020), (1, 2025), (25, 2024)]


def test_fits_decimal_bounds(spark):
    rows = [(Decimal("99999999.99"),), (Decimal("100000000.00"),), (Decimal("-100000000.00"),), (None,)]
    df = spark.createDataFrame(rows, "a decimal(12,2)")
    assert [r[0] for r in df.select(fits_decimal("a", 10, 2)).collect()] == [True, False, False, True]


def test_keep_first_takes_smallest_label(spark):
    rows = [("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 5, "x"), ("j", 5, "x")]
    df = spark.createDataFrame(rows, "uniq_id string, row_label bigint, v string")
    got = sorted((r.uniq_id, r.v) for r in keep_first(df, ["uniq_id"], ["row_label"]).collect())
    assert got == [("j", "x"), ("k", "a")]


def test_sequential_ids_equal_a_global_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("grp"), (F.col("id") * 7919 % 100003).alias("key"))
    got = sequential_ids(df, ["grp", "key"], [F.col("grp"), key_range("key")],
                         start=spark.createDataFrame([(41,)], "start bigint"))
    brute = df.withColumn("want", F.row_number().over(Window.orderBy("grp", "key")) + 41)
    joined = got.join(brute, ["grp", "key"])
    assert joined.count() == 5000
    assert joined.where(F.col("id") != F.col("want")).count() == 0


def _orders(spark, rows):
    cols = ("ds date, row_label bigint, uniq_id string, date_time timestamp_ntz, city_id bigint, "
            "city_name string, customer_id bigint, first_name string, last_name string, item_id bigint, "
            "item_name string, quantity bigint, payment_amount decimal(12,2), status string")
    return spark.createDataFrame(rows, cols)


def _line(ds, label, key, amount="1.00", status="shipped", customer=7, city=1, when=None, first="Ann"):
    when = when or dt.datetime.combine(ds, dt.time(12))
    return (ds, label, key, when, city, "C", customer, first, "Lee", 9, "thing", 1, Decimal(amount), status)


def _listing(spark, days, with_status=True):
    header = ["", "uniq_id", "date_time", "city_id", "city_name", "customer_id", "first_name", "last_name",
              "item_id", "item_name", "quantity", "payment_amount"] + (["status"] if with_status else [])
    rows = [(f"{d.isoformat()}_user_order_log_inc.csv", d, "user_order_log", header, 10,
             dt.datetime.combine(d, dt.time(23))) for d in days]
    return spark.createDataFrame(
        rows, "file_name string, ds date, feed string, header array<string>, size_bytes bigint, "
              "landed_at timestamp_ntz")


def test_classify_roles_across_days(spark):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    orders = _orders(spark, [
        _line(d1, 1, "a"), _line(d1, 2, "a"),            # same-day repeat
        _line(d2, 1, "a"), _line(d2, 2, "a"),            # re-sent a day later, twice
        _line(d1, 3, "big", amount="123456789.00"),      # does not fit decimal(10,2)
        _line(d2, 3, "big"),                             # later copy of an overflow key
        _line(d1, 4, "blank", status=""),
    ])
    days = spark.createDataFrame([(d1,), (d2,)], "ds date")
    roles = staging.classify_order_lines(orders, days, _listing(spark, [d1, d2]))
    got = sorted((r.uniq_id, r.ds.day, r.row_label, r._role, r.status) for r in roles.collect())
    assert got == [
        ("a", 1, 1, "staged", "shipped"), ("a", 1, 2, "same_day_repeat", "shipped"),
        ("a", 2, 1, "earlier_day", "shipped"), ("a", 2, 2, "same_day_repeat", "shipped"),
        ("big", 1, 3, "amount_overflow", "shipped"), ("big", 2, 3, "earlier_day", "shipped"),
        ("blank", 1, 4, "staged", None),
    ]


def test_classify_with_claimed_keys_matches_classifying_together(spark):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    orders = _orders(spark, [_line(d1, 1, "a"), _line(d2, 1, "a"), _line(d2, 2, "a"), _line(d2, 3, "b")])
    listing = _listing(spark, [d1, d2])
    together = staging.classify_order_lines(orders, spark.createDataFrame([(d1,), (d2,)], "ds date"), listing)
    claimed = spark.createDataFrame([("a",)], "uniq_id string")
    later = staging.classify_order_lines(orders, spark.createDataFrame([(d2,)], "ds date"), listing, claimed)
    want = sorted((r.uniq_id, r.row_label, r._role) for r in together.where(F.col("ds") == d2).collect())
    assert sorted((r.uniq_id, r.row_label, r._role) for r in later.collect()) == want


def test_missing_status_column_means_shipped(spark):
    d1 = dt.date(2024, 1, 5)
    orders = _orders(spark, [_line(d1, 1, "a", status=None)])
    roles = staging.classify_order_lines(orders, spark.createDataFrame([(d1,)], "ds date"),
                                         _listing(spark, [d1], with_status=False))
    assert [r.status for r in roles.collect()] == ["shipped"]


def test_customer_city_merge_keeps_the_latest_line(spark):
    current = spark.createDataFrame(
        [(1, 7, "Ann", "Lee", 10, dt.datetime(2024, 3, 5, 12)), (2, 8, "Bo", "Ng", 20, None)],
        "id bigint, customer_id bigint, first_name string, last_name string, city_id bigint, "
        "city_at timestamp_ntz")
    d = dt.date(2024, 3, 6)
    lines = _orders(spark, [
        _line(d, 1, "x", customer=7, city=11, when=dt.datetime(2024, 3, 1)),   # late line, older than stored
        _line(d, 2, "y", customer=8, city=21, when=dt.datetime(2024, 3, 6, 1)),
        _line(d, 3, "z", customer=8, city=22, when=dt.datetime(2024, 3, 6, 1)),  # tie: larger city wins
    ])
    got = {r.customer_id: r.city_id for r in dimensions.merge_customer_cities(current, lines).collect()}
    assert got == {7: 10, 8: 22}


def test_new_key_takes_its_first_name_and_quarantines_long_names(spark):
    d = dt.date(2024, 3, 6)
    lines = _orders(spark, [
        _line(d, 2, "p", customer=50, first="Later"),
        _line(d, 1, "q", customer=50, first=None),                       # first line has no name
        _line(d, 1, "r", customer=51, first="Averyveryverylongname"),    # 21 characters
    ])
    prior = spark.createDataFrame([(1, 7, "Ann", "Lee", 10)],
                                  "id bigint, customer_id bigint, first_name string, last_name string, city_id bigint")
    added, quarantined = dimensions.customer_dimension_insert(lines, prior)
    assert [(r.id, r.customer_id, r.first_name) for r in added.collect()] == [(2, 50, None)]
    assert [(r.key_id, r.max_length) for r in quarantined.collect()] == [(51, 21)]
