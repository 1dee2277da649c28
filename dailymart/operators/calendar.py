"""The calendar dimension, generated rather than loaded.

One row per day with 29 descriptive columns; only `date_id` (yyyyMMdd as an int)
and `date_actual` are read by other tables. The frame is one row per day, so it is
small enough to broadcast to any fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark SQL expression of every calendar column over the date `d`, in table order.
CALENDAR_COLUMNS = (
    ("date_id", "cast(date_format(d, 'yyyyMMdd') as int)"),
    ("date_actual", "d"),
    ("epoch", "unix_date(d) * 86400L"),
    ("day_suffix", "concat(day(d), case when day(d) in (1, 21, 31) then 'st' "
                   "when day(d) in (2, 22) then 'nd' when day(d) in (3, 23) then 'rd' else 'th' end)"),
    ("day_name", "date_format(d, 'EEEE')"),
    ("day_of_week", "weekday(d) + 1"),
    ("day_of_month", "day(d)"),
    ("day_of_quarter", "datediff(d, trunc(d, 'quarter')) + 1"),
    ("day_of_year", "dayofyear(d)"),
    ("week_of_month", "cast((day(d) - 1) div 7 + 1 as int)"),
    ("week_of_year", "weekofyear(d)"),
    ("week_of_year_iso", "format_string('%04d-W%02d-%d', year(date_add(trunc(d, 'week'), 3)), "
                         "weekofyear(d), weekday(d) + 1)"),
    ("month_actual", "month(d)"),
    ("month_name", "date_format(d, 'MMMM')"),
    ("month_name_abbreviated", "date_format(d, 'MMM')"),
    ("quarter_actual", "quarter(d)"),
    ("quarter_name", "elt(quarter(d), 'First', 'Second', 'Third', 'Fourth')"),
    ("year_actual", "year(d)"),
    ("first_day_of_week", "trunc(d, 'week')"),
    ("last_day_of_week", "date_add(trunc(d, 'week'), 6)"),
    ("first_day_of_month", "trunc(d, 'month')"),
    ("last_day_of_month", "last_day(d)"),
    ("first_day_of_quarter", "trunc(d, 'quarter')"),
    ("last_day_of_quarter", "last_day(add_months(trunc(d, 'quarter'), 2))"),
    ("first_day_of_year", "trunc(d, 'year')"),
    ("last_day_of_year", "make_date(year(d), 12, 31)"),
    ("mmyyyy", "date_format(d, 'MMyyyy')"),
    ("mmddyyyy", "date_format(d, 'MMddyyyy')"),
    ("weekend_indr", "weekday(d) >= 5"),
)


def calendar_from_days(days: DataFrame, column: str = "ds") -> DataFrame:
    """Calendar rows for the distinct dates of a one-column frame."""
    d = days.select(F.col(column).cast("date").alias("d")).distinct()
    return d.select(*[F.expr(expr).alias(name) for name, expr in CALENDAR_COLUMNS])


def calendar_between(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar rows from start to end inclusive."""
    n = (end - start).days + 1
    days = spark.range(max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("ds"))
    return calendar_from_days(days)


def calendar_for_listing(landed_files: DataFrame) -> DataFrame:
    """The calendar over the business days of a landing listing (smallest to largest ds)."""
    from dailymart.operators.gates import business_days

    return calendar_from_days(business_days(landed_files))
