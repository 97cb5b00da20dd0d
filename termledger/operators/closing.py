"""Quarter closings: what each stored ledger says, and what changed since the one before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termledger.functions.dates import quarter_index_of, quarter_start_of_index
from termledger.schema import WIDE_MONEY

CLOSING = "closing_date"
_RESTATED_BY = ["total_due", "term_days", "due_date"]


def closing_dates(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last day of every quarter from that of `first` on, as far as `last`."""
    ends = (quarter_start_of_index(q + 1) - dt.timedelta(days=1) for q in range(quarter_index_of(first), quarter_index_of(last) + 1))
    return [day for day in ends if first <= day <= last]


def closing_report(ledgers: DataFrame, closings: list[dt.date]) -> DataFrame:
    """One row per closing: orders, open and past-due value, and orders that came late or were restated.

    `ledgers` holds the ledger of every closing, told apart by `closing_date`.
    An order has at most one row for each closing, and each is compared with the
    one before it, so every row is moved once.
    """
    calendar = ledgers.sparkSession.createDataFrame([(c, p, n) for c, p, n in zip(closings, [None, *closings], [*closings[1:], None])], f"{CLOSING} date, before date, next date")
    by_order = Window.partitionBy("order_id").orderBy(CLOSING)
    state = F.struct(CLOSING, *_RESTATED_BY)
    rows = ledgers.select("order_id", CLOSING, "order_date", "date_paid", *_RESTATED_BY)
    compared = rows.withColumns({"then": F.lag(state).over(by_order), "seen_next": F.lead(CLOSING).over(by_order)})
    known = compared.join(F.broadcast(calendar), CLOSING)
    was = F.coalesce(F.col("then")[CLOSING] == F.col("before"), F.lit(False))
    day, value = F.col(CLOSING), F.col("total_due")
    is_open = (F.col("order_date") <= day) & (F.col("date_paid").isNull() | (F.col("date_paid") > day))
    same = F.lit(True)
    for column in _RESTATED_BY:
        same = same & F.col(column).eqNullSafe(F.col("then")[column])
    sums = known.groupBy(CLOSING, "next").agg(
        F.count("*").alias("order_count"),
        F.sum(F.when(is_open, value)).alias("open_value"),
        F.sum(F.when(is_open & (F.col("due_date") < day), value)).alias("past_due_value"),
        F.count_if(~was & (F.col("order_date") <= F.col("before"))).alias("late_orders"),
        F.count_if(was & ~same).alias("restated_orders"),
        F.count_if(~F.col("seen_next").eqNullSafe(F.col("next"))).alias("gone"),
    )
    # An order that is gone is restated by the closing in which it is missing. These are a few rows for each closing.
    names = ["order_count", "open_value", "past_due_value", "late_orders"]
    missing = F.struct(F.col("next").alias(CLOSING), *[F.lit(None).alias(n) for n in names], F.col("gone").alias("restated_orders"))
    parts = sums.select(F.inline(F.array(F.struct(CLOSING, *names, "restated_orders"), missing)))
    totals = parts.groupBy(CLOSING).agg(*[F.sum(n).alias(n) for n in [*names, "restated_orders"]])
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    money = lambda name: F.coalesce(name, F.lit(0)).cast(WIDE_MONEY).alias(name)
    return calendar.join(totals, CLOSING, "left").select(
        CLOSING, count("order_count"), money("open_value"), money("past_due_value"), count("late_orders"), count("restated_orders")
    )
