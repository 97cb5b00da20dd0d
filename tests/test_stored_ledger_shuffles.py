"""Storing the ledger: how often whole orders and lines are shuffled on the way, and that all of them arrive."""

import contextlib
import datetime as dt
import io
import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from ledger_fixtures import LINES, ORDERS, PRODUCTS
from termledger.operators.load import load_ledger
from termledger.plans import runs
from termledger.schema import FEEDS
from termledger.sources.feeds import Feeds
from termledger.sources.ledger import StoredLedger

STAMP = dt.datetime(2011, 1, 1)


def shuffles_with(df, column):
    """How many shuffles in the plan of `df` carry `column`."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    carried = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", out.getvalue(), re.MULTILINE)
    return sum(f"{column}#" in columns for columns in carried)


@pytest.fixture()
def feeds(spark):
    rows = {
        "territories": [],
        "holiday_calendar": [],
        "customer_accounts": [(c, None, STAMP) for c in {o[1] for o in ORDERS}],
        "product_catalog": [(p, name, STAMP) for p, name in PRODUCTS],
        # Each order and line comes twice, first with an amount that was corrected later.
        "order_headers": [
            (o, c, None, Decimal(v + wrong), dt.datetime.combine(day, dt.time()), None, STAMP - dt.timedelta(days=wrong))
            for o, c, day, _, v, _, _ in ORDERS for wrong in (1, 0)
        ],
        "order_lines": [(d, o, p, q, Decimal(u), Decimal(t + wrong), STAMP - dt.timedelta(days=wrong)) for d, o, p, q, u, t in LINES for wrong in (1, 0)],
        "payment_receipts": [(o, o, paid, STAMP) for o, _, _, paid, _, _, _ in ORDERS if paid],
    }
    return Feeds(**{name: spark.createDataFrame(rows[name], schema) for name, schema in FEEDS.items()})


@pytest.fixture()
def large_tables(spark):
    """Joins are planned as for tables that are too large to broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_stored_lines_are_not_shuffled_again_for_the_write(spark, feeds, tmp_path, monkeypatch):
    ledger = StoredLedger(spark, str(tmp_path / "ledger"))
    runs.store_orders(feeds, ledger)
    shuffles, write = [], DataFrameWriter.parquet

    def counted(self, *args, **options):
        shuffles.append(shuffles_with(self._df, "line_total"))
        write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    runs.store_lines(feeds, ledger)
    # Once to pick each line's current version, and once to find its order.
    assert len(shuffles) == 1 and shuffles[0] <= 2
    stored = ledger.lines().select("detail_id", "order_id", "product_id", "order_qty", "unit_price", "line_total")
    assert sorted(map(tuple, stored.collect())) == LINES
    assert {r.detail_id for r in ledger.lines("2011-07-01", "2011-09-30").collect()} == {3, 4}


def test_loaded_orders_are_shuffled_once_by_order_and_once_by_customer(feeds, large_tables):
    orders = load_ledger(feeds).orders
    assert shuffles_with(orders, "total_due") == 2
    got = sorted((r.order_id, r.customer_id, r.order_date, r.date_paid, int(r.total_due)) for r in orders.collect())
    assert got == [o[:5] for o in ORDERS]
