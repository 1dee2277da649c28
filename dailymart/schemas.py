"""Table schemas of the staging and mart layers.

Money keeps the warehouse's declared precision; ids are widened to bigint so
that every key of the landing tables fits without a cast.
"""

from pyspark.sql import types as T

ORDER_FEED = "user_order_log"
ACTIVITY_FEED = "user_activity_log"
RESEARCH_FEED = "customer_research"
PRICE_FEED = "price_log"
# The four feeds of a business day, in the order the files are listed.
FEEDS = (ORDER_FEED, ACTIVITY_FEED, RESEARCH_FEED, PRICE_FEED)

# Column limits declared by the staging and mart tables.
STAGING_NAME_LIMIT = 100
MART_NAME_LIMIT = 50
CUSTOMER_NAME_LIMIT = 15
STAGED_AMOUNT_TYPE = "decimal(10,2)"
# Customers with this many distinct customers or fewer in a day mark test data.
GATE_MIN_CUSTOMERS_EXCLUSIVE = 3


def _struct(*fields):
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Columns of an order file after its row-label column, in the canonical order.
ORDER_COLUMNS = (
    "uniq_id", "date_time", "city_id", "city_name", "customer_id", "first_name",
    "last_name", "item_id", "item_name", "quantity", "payment_amount", "status",
)
ACTIVITY_COLUMNS = ("uniq_id", "date_time", "action_id", "customer_id", "quantity")
RESEARCH_COLUMNS = ("date_id", "category_id", "geo_id", "sales_qty", "sales_amt")
PRICE_COLUMNS = ("product_name", "price")

# An order file as landed: row label and ds, money at the feed's precision.
ORDER_LOG = _struct(
    ("ds", T.DateType(), False),
    ("row_label", T.LongType(), False),
    ("uniq_id", T.StringType(), False),
    ("date_time", T.TimestampNTZType(), False),
    ("city_id", T.LongType(), False),
    ("city_name", T.StringType(), True),
    ("customer_id", T.LongType(), False),
    ("first_name", T.StringType(), True),
    ("last_name", T.StringType(), True),
    ("item_id", T.LongType(), False),
    ("item_name", T.StringType(), True),
    ("quantity", T.LongType(), True),
    ("payment_amount", T.DecimalType(12, 2), True),
    ("status", T.StringType(), True),
)

# The two columns of a headerless price file.
PRICE_LIST_FILE = _struct(
    ("product_name", T.StringType(), True),
    ("price", T.DecimalType(10, 2), True),
)

STAGED_ORDERS = _struct(
    ("uniq_id", T.StringType(), False),
    ("ds", T.DateType(), False),
    ("date_time", T.TimestampNTZType(), False),
    ("city_id", T.LongType(), False),
    ("city_name", T.StringType(), True),
    ("customer_id", T.LongType(), False),
    ("first_name", T.StringType(), True),
    ("last_name", T.StringType(), True),
    ("item_id", T.LongType(), False),
    ("item_name", T.StringType(), True),
    ("quantity", T.LongType(), True),
    ("payment_amount", T.DecimalType(10, 2), True),
    ("status", T.StringType(), True),
)

STAGED_ACTIVITY = _struct(
    ("uniq_id", T.StringType(), False),
    ("ds", T.DateType(), False),
    ("date_time", T.TimestampNTZType(), False),
    ("action_id", T.LongType(), False),
    ("customer_id", T.LongType(), False),
    ("quantity", T.LongType(), True),
)

STAGED_RESEARCH = _struct(
    ("ds", T.DateType(), False),
    ("date_id", T.TimestampNTZType(), True),
    ("category_id", T.LongType(), True),
    ("geo_id", T.LongType(), True),
    ("sales_qty", T.LongType(), True),
    ("sales_amt", T.DecimalType(14, 2), True),
)

STAGED_PRICES = _struct(
    ("product_name", T.StringType(), False),
    ("price", T.DecimalType(10, 2), False),
)

ORDER_QUARANTINE = _struct(
    ("uniq_id", T.StringType(), False),
    ("ds", T.DateType(), False),
    ("row_label", T.LongType(), False),
    ("reason", T.StringType(), False),
)

D_CITY = _struct(
    ("id", T.LongType(), False),
    ("city_id", T.LongType(), True),
    ("city_name", T.StringType(), True),
)

D_ITEM = _struct(
    ("id", T.LongType(), False),
    ("item_id", T.LongType(), False),
    ("item_name", T.StringType(), True),
)

D_CUSTOMER = _struct(
    ("id", T.LongType(), False),
    ("customer_id", T.LongType(), False),
    ("first_name", T.StringType(), True),
    ("last_name", T.StringType(), True),
    ("city_id", T.LongType(), True),
)

F_SALES = _struct(
    ("id", T.LongType(), False),
    ("date_id", T.IntegerType(), True),
    ("item_id", T.LongType(), False),
    ("customer_id", T.LongType(), False),
    ("city_id", T.LongType(), False),
    ("quantity", T.LongType(), True),
    ("payment_amount", T.DecimalType(10, 2), True),
)

DIMENSION_QUARANTINE = _struct(
    ("dimension", T.StringType(), False),
    ("key_id", T.LongType(), False),
    ("name", T.StringType(), True),
    ("limit_chars", T.IntegerType(), False),
    ("max_length", T.IntegerType(), True),
)

RETENTION = _struct(
    ("new_customers_count", T.LongType(), True),
    ("returning_customers_count", T.LongType(), True),
    ("refunded_customer_count", T.LongType(), True),
    ("period_name", T.StringType(), False),
    ("period_id", T.IntegerType(), True),
    ("item_id", T.LongType(), True),
    ("new_customers_revenue", T.DecimalType(30, 2), True),
    ("returning_customers_revenue", T.DecimalType(30, 2), True),
    ("customers_refunded", T.LongType(), True),
)

# Target columns that a landed file's header is checked against, by feed.
FILE_TARGET_COLUMNS = {ORDER_FEED: ORDER_COLUMNS, ACTIVITY_FEED: ACTIVITY_COLUMNS}
