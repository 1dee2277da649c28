"""Column expressions of the warehouse's business rules.

Each function returns a Spark Column built from built-in functions, so the
expressions stay inside whole-stage code generation.
"""

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

REFUNDED = "refunded"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_refund(status="status") -> Column:
    """True only for the exact status 'refunded'; other spellings and NULL are purchases."""
    return F.coalesce(_col(status) == F.lit(REFUNDED), F.lit(False))


def signed_amount(status="status", amount="payment_amount") -> Column:
    """The amount negated for refund lines, unchanged otherwise; NULL stays NULL.

    Unary minus keeps the decimal type, so the staged decimal(10,2) is preserved.
    """
    return F.when(is_refund(status), -_col(amount)).otherwise(_col(amount))


def net_amount(status="status", amount="payment_amount") -> Column:
    """Alias of signed_amount used where the sum is read as net revenue."""
    return signed_amount(status, amount)


def iso_week(ts="date_time") -> Column:
    """ISO-8601 week number (1 to 53) of a timestamp or date, without the year."""
    return F.weekofyear(_col(ts)).cast("int")


def iso_year(ts="date_time") -> Column:
    """ISO-8601 week-based year: 2024-12-30 belongs to week 1 of 2025."""
    return F.year(F.date_add(F.date_trunc("week", _col(ts)).cast("date"), 3)).cast("int")


def customer_type(order_count="order_count") -> Column:
    """'returning' for more than one line of an item in the period, else 'new'."""
    return F.when(_col(order_count) > 1, F.lit("returning")).otherwise(F.lit("new"))


def fits_decimal(amount, precision: int, scale: int) -> Column:
    """True when the value is NULL or fits decimal(precision, scale) without rounding loss."""
    bound = Decimal(10) ** (precision - scale)
    return _col(amount).isNull() | (F.abs(_col(amount)) < F.lit(bound).cast(f"decimal({precision + 1},0)"))


def text_length(c) -> Column:
    """Length in Unicode characters, spaces included; NULL for NULL."""
    return F.char_length(_col(c))


def nullif_blank(c) -> Column:
    """'' becomes NULL; every other value, spaces included, is kept as given."""
    return F.when(_col(c) == F.lit(""), F.lit(None).cast("string")).otherwise(_col(c))


def first_by_order(value, *order) -> Column:
    """Value of the row with the smallest ordering tuple in the group (map-side combinable)."""
    return F.min_by(_col(value), F.struct(*[_col(o) for o in order]))


def last_by_order(value, *order) -> Column:
    """Value of the row with the largest ordering tuple in the group."""
    return F.max_by(_col(value), F.struct(*[_col(o) for o in order]))


def in_days(days: Iterable[dt.date], column: str = "ds") -> Column:
    """Whether a date column is one of `days`, as literals that reach the scans; one expression however many days."""
    listed = ", ".join(f"DATE'{d.isoformat()}'" for d in sorted(days))
    return F.expr(f"{column} IN ({listed})") if listed else F.lit(False)
