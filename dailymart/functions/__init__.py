"""Column expressions shared by the operators; all are built-in Spark functions."""

from dailymart.functions.columns import (
    customer_type,
    first_by_order,
    fits_decimal,
    iso_week,
    iso_year,
    is_refund,
    last_by_order,
    net_amount,
    nullif_blank,
    signed_amount,
    text_length,
)

__all__ = [
    "customer_type", "first_by_order", "fits_decimal", "iso_week", "iso_year", "is_refund",
    "last_by_order", "net_amount", "nullif_blank", "signed_amount", "text_length",
]
