"""One customer with a third of all orders: results stay exact and the hot join is split."""

import contextlib
import datetime as dt
import io
import random
from decimal import Decimal

from sequential_model import backfill as model_backfill
from termledger.operators import terms
from termledger.schema import LEDGER_HOLIDAY, LEDGER_ORDER

D = dt.date
HOLIDAYS = {D(2021, 4, 5), D(2021, 12, 24), D(2022, 6, 30)}


def skewed_orders(n=6000, seed=3):
    rng = random.Random(seed)
    rows = []
    for oid in range(1, n + 1):
        customer = 1 if oid % 3 == 0 else rng.randint(2, 400)
        # The hot customer's orders share one quarter, so one join key holds a third of the rows.
        span = 80 if customer == 1 else 700
        day = D(2021, 4, 1) + dt.timedelta(days=rng.randint(0, span))
        paid = None if rng.random() < 0.05 else day + dt.timedelta(days=rng.randint(5, 30))
        rows.append((oid, customer, day, paid))
    return rows


def test_backfill_with_a_hot_customer(spark):
    rows = skewed_orders()
    orders = spark.createDataFrame(
        [(o, c, None, Decimal(10), d, None, None, p) for o, c, d, p in rows], LEDGER_ORDER
    ).repartition(8)
    hol = spark.createDataFrame([(i, d) for i, d in enumerate(sorted(HOLIDAYS))], LEDGER_HOLIDAY)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # The calendar stays broadcast by hint; every other join is a sort-merge join.
        out = terms.backfill_terms(orders, hol)
        got = {r.order_id: (r.term_days, r.due_date) for r in out.collect()}
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            out.explain()
        plan = text.getvalue()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == model_backfill(rows, HOLIDAYS)
    assert "skew=true" in plan, plan
