"""Audits, the fact and the calendar on a few rows made up for the tests, with the results written out."""

import calendar
import datetime as dt

from dailymart.operators import quality, reports
from dailymart.operators.calendar import CALENDAR_COLUMNS, calendar_between


def test_orphans_of_every_relation_are_found(spark):
    fact = spark.createDataFrame([(1, 7, 100, 20240301)] * 3 + [(2, 8, 200, 20240301), (1, 7, 100, None), (1, 7, 100, 20240302)],
                                 "city_id long, item_id long, customer_id long, date_id int")
    d_city, d_item = spark.createDataFrame([(1,), (None,)], "city_id long"), spark.createDataFrame([(7,)], "item_id long")
    d_customer = spark.createDataFrame([(100, 1), (300, 9), (301, None)], "customer_id long, city_id long")
    days = spark.createDataFrame([(20240301,)], "date_id int")
    got = quality.orphan_keys(fact, d_city, d_item, d_customer, days)
    assert sorted(map(tuple, got.collect())) == [
        ("d_customer.city_id", 9, 1), ("f_sales.city_id", 2, 1), ("f_sales.customer_id", 200, 1),
        ("f_sales.date_id", 20240302, 1), ("f_sales.item_id", 8, 1)]


def test_every_calendar_column(spark):
    def row(d):
        iso, quarter = d.isocalendar(), (d.month - 1) // 3
        first = dt.date(d.year, 3 * quarter + 1, 1)
        last = dt.date(d.year, 3 * quarter + 3, calendar.monthrange(d.year, 3 * quarter + 3)[1])
        monday = d - dt.timedelta(d.weekday())
        suffix = {1: "st", 2: "nd", 3: "rd"}.get(d.day % 10, "th") if d.day not in (11, 12, 13) else "th"
        return (int(f"{d:%Y%m%d}"), d, (d - dt.date(1970, 1, 1)).days * 86400, f"{d.day}{suffix}", f"{d:%A}", d.isoweekday(), d.day,
                (d - first).days + 1, d.timetuple().tm_yday, (d.day - 1) // 7 + 1, iso.week, f"{iso.year:04}-W{iso.week:02}-{iso.weekday}",
                d.month, f"{d:%B}", f"{d:%b}", quarter + 1, ("First", "Second", "Third", "Fourth")[quarter], d.year, monday,
                monday + dt.timedelta(6), d.replace(day=1), d.replace(day=calendar.monthrange(d.year, d.month)[1]), first, last,
                dt.date(d.year, 1, 1), dt.date(d.year, 12, 31), f"{d:%m%Y}", f"{d:%m%d%Y}", d.weekday() >= 5)

    start, end = dt.date(2023, 12, 20), dt.date(2025, 1, 10)
    got = sorted(map(tuple, calendar_between(spark, start, end).collect()))
    want = [row(start + dt.timedelta(i)) for i in range((end - start).days + 1)]
    names = [name for name, _ in CALENDAR_COLUMNS]
    suffix = names.index("day_suffix")
    assert [r[:suffix] + r[suffix + 1:] for r in got] == [r[:suffix] + r[suffix + 1:] for r in want]
    assert all(w[suffix].endswith(g[suffix]) for g, w in zip(got, want, strict=True))


def test_city_spellings_and_estimates(spark):
    lines = spark.createDataFrame([(1, "Rome", 1), (1, "Rome", 2), (1, " ROME", 3), (2, "Oslo", 4), (3, "Bonn", 1), (3, "Köln", 1)],
                                  "city_id long, city_name string, customer_id long")
    got = {r["city_id"]: r for r in reports.city_name_variants(lines).collect()}
    assert {k: (r["exact_names"], r["normal_names"], r["most_common_name"], r["lines"]) for k, r in got.items()} == {
        1: (2, 1, "Rome", 3), 3: (2, 2, "Bonn", 2)}
    days = spark.range(30_000).selectExpr("date'2024-03-01' + int(id % 3) AS ds", "if(id % 3 = 0, id % 2, id) AS customer_id")
    estimates = {r["ds"].day: r["customers_est"] for r in reports.approx_daily_distinct_customers(days).collect()}
    assert estimates[1] == 2 and all(abs(estimates[d] - 10_000) < 500 for d in (2, 3))
