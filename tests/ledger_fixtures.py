"""A small hand-checked ledger and its holiday list, in the typed ledger schema."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from termledger.schema import LEDGER_HOLIDAY, LEDGER_LINE, LEDGER_ORDER, LEDGER_PRODUCT

D = dt.date

HOLIDAYS = [D(2013, 5, 3), D(2011, 6, 14), D(2011, 6, 15), D(2011, 6, 24)]

# order_id, customer_id, order_date, date_paid, total_due, expected term, expected due date
ORDERS = [
    (1, 1, D(2011, 5, 31), D(2011, 6, 15), 100, 14, D(2011, 6, 16)),
    (2, 1, D(2011, 7, 5), D(2011, 7, 23), 200, 21, D(2011, 7, 26)),
    (3, 1, D(2011, 10, 3), D(2011, 10, 28), 400, 21, D(2011, 10, 24)),
    (4, 2, D(2011, 6, 10), D(2011, 6, 30), 50, 14, D(2011, 6, 27)),
    (5, 2, D(2011, 7, 5), D(2011, 7, 23), 70, 14, D(2011, 7, 19)),
    (6, 2, D(2011, 10, 3), D(2011, 10, 17), 30, 14, D(2011, 10, 17)),
    (7, 3, D(2011, 6, 4), None, 80, 14, D(2011, 6, 20)),
    (8, 3, D(2011, 9, 12), D(2011, 9, 20), 120, 21, D(2011, 10, 3)),
    (9, 3, D(2011, 10, 3), D(2011, 10, 10), 100, 14, D(2011, 10, 17)),
    (10, 4, D(2011, 6, 6), D(2011, 6, 20), 10, 14, D(2011, 6, 20)),
    (11, 4, D(2011, 7, 5), None, 20, 14, D(2011, 7, 19)),
    (12, 5, D(2011, 6, 6), D(2011, 6, 10), 60, 14, D(2011, 6, 20)),
    (13, 5, D(2011, 10, 3), D(2011, 10, 17), 60, 14, D(2011, 10, 17)),
    (14, 6, D(2011, 6, 20), D(2011, 6, 21), 90, 14, D(2011, 7, 4)),
    (15, 6, D(2011, 7, 5), D(2011, 7, 19), 90, 14, D(2011, 7, 19)),
    (16, 6, D(2011, 12, 28), None, 500, 14, D(2012, 1, 11)),
]

PRODUCTS = [(10, "Bolt"), (20, "Gear"), (30, "Ring")]

# detail_id, order_id, product_id, order_qty, unit_price, line_total
LINES = [
    (1, 1, 10, 1, 10, 10),
    (2, 1, 20, 3, 30, 90),
    (3, 2, 10, 2, 10, 20),
    (4, 2, 20, 6, 30, 180),
    (5, 4, 10, 5, 10, 50),
    (6, 16, 20, 20, 25, 500),
]


def holidays_df(spark, days=HOLIDAYS):
    return spark.createDataFrame([(i + 1, d) for i, d in enumerate(days)], LEDGER_HOLIDAY)


def orders_df(spark, rows=ORDERS):
    data = [(o, c, None, Decimal(v), d, None, None, p) for o, c, d, p, v, _, _ in rows]
    return spark.createDataFrame(data, LEDGER_ORDER)


def products_df(spark):
    stamp = dt.datetime(2011, 1, 1)
    return spark.createDataFrame([(i, n, stamp) for i, n in PRODUCTS], LEDGER_PRODUCT)


def lines_df(spark):
    data = [(d, o, p, q, Decimal(u), Decimal(t)) for d, o, p, q, u, t in LINES]
    return spark.createDataFrame(data, LEDGER_LINE)
