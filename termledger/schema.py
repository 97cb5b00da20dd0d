"""Declared schemas of the raw feeds and of the typed ledger tables.

Nothing is inferred: feeds are read with these schemas and ledger tables are
cast to them before they are written.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
WIDE_MONEY = T.DecimalType(38, 4)

# Longest allowed names and codes, and the range of a 16-bit quantity.
NAME_MAX = 50
CODE_MAX = 3
QTY_MIN = -32768
QTY_MAX = 32767

SHORT_TERM = 14
LONG_TERM = 21


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw feeds, as delivered.
TERRITORIES = _struct(
    ("territory_id", T.LongType()),
    ("name", T.StringType()),
    ("country_region_code", T.StringType()),
    ("modified_date", T.TimestampNTZType()),
)
HOLIDAY_CALENDAR = _struct(
    ("holiday_id", T.LongType()),
    ("holiday_date", T.DateType()),
)
CUSTOMER_ACCOUNTS = _struct(
    ("customer_id", T.LongType()),
    ("territory_id", T.LongType()),
    ("modified_date", T.TimestampNTZType()),
)
PRODUCT_CATALOG = _struct(
    ("product_id", T.LongType()),
    ("name", T.StringType()),
    ("modified_date", T.TimestampNTZType()),
)
ORDER_HEADERS = _struct(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("territory_id", T.LongType()),
    ("total_due", MONEY),
    ("order_date", T.TimestampNTZType()),
    ("quoted_due_date", T.TimestampNTZType()),
    ("modified_date", T.TimestampNTZType()),
)
ORDER_LINES = _struct(
    ("detail_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("order_qty", T.IntegerType()),
    ("unit_price", MONEY),
    ("line_total", MONEY),
    ("modified_date", T.TimestampNTZType()),
)
PAYMENT_RECEIPTS = _struct(
    ("receipt_id", T.LongType()),
    ("order_id", T.LongType()),
    ("paid_date", T.DateType()),
    ("recorded_at", T.TimestampNTZType()),
)

CUSTOMER_PAYMENTS = _struct(
    ("payment_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_id", T.LongType()),
    ("paid_date", T.DateType()),
    ("amount", MONEY),
)
CREDIT_LIMITS = _struct(
    ("limit_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("valid_from", T.DateType()),
    ("credit_limit", MONEY),
)

# Feeds that single jobs read beside those of the ledger.
OTHER_FEEDS: dict[str, T.StructType] = {"customer_payments": CUSTOMER_PAYMENTS, "credit_limits": CREDIT_LIMITS}

FEEDS: dict[str, T.StructType] = {
    "territories": TERRITORIES,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "product_catalog": PRODUCT_CATALOG,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "payment_receipts": PAYMENT_RECEIPTS,
}

# Typed ledger tables.
LEDGER_ORDER = _struct(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("territory_id", T.LongType()),
    ("total_due", MONEY),
    ("order_date", T.DateType()),
    ("term_days", T.IntegerType()),
    ("due_date", T.DateType()),
    ("date_paid", T.DateType()),
)
LEDGER_LINE = _struct(
    ("detail_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("order_qty", T.ShortType()),
    ("unit_price", MONEY),
    ("line_total", MONEY),
)
LEDGER_TERRITORY = TERRITORIES
LEDGER_CUSTOMER = CUSTOMER_ACCOUNTS
LEDGER_PRODUCT = PRODUCT_CATALOG
LEDGER_HOLIDAY = _struct(
    ("holiday_id", T.LongType()),
    ("holiday_date", T.DateType()),
)
VIOLATION = _struct(
    ("table_name", T.StringType()),
    ("row_key", T.LongType()),
    ("rule", T.StringType()),
    ("column_name", T.StringType()),
)

LEDGER_COLUMNS = [f.name for f in LEDGER_ORDER.fields]
