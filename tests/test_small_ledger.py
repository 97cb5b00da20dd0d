import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledger_fixtures import ORDERS, holidays_df, lines_df, orders_df, products_df
from termledger.operators import refresh, reports, terms

D = dt.date
BEGIN, END = "2011-04-01", "2011-12-31"


def backfilled(spark):
    return terms.backfill_terms(orders_df(spark), holidays_df(spark))


def test_backfill_terms_and_due_dates(spark):
    got = {r.order_id: (r.term_days, r.due_date) for r in backfilled(spark).collect()}
    assert got == {o: (t, d) for o, _, _, _, _, t, d in ORDERS}


def test_extended_customers_now_and_stored(spark):
    bf = backfilled(spark)
    customers = spark.createDataFrame([(c,) for c in range(1, 7)], "customer_id long")
    now = {r.customer_id for r in reports.extended_term_customers(bf, customers, BEGIN, END).collect()}
    stored = {r.customer_id for r in reports.stored_extended_term_customers(bf, BEGIN, END).collect()}
    assert now == stored == {1, 3}
    q4_now = {r.customer_id for r in reports.extended_term_customers(bf, customers, "2011-10-01", END).collect()}
    assert q4_now == {1}


def test_correction_separates_recomputed_from_stored_terms(spark):
    bf = backfilled(spark)
    later = spark.createDataFrame(
        [(900, 2, D(2011, 7, 27), dt.datetime(2011, 12, 28))], "receipt_id long, order_id long, paid_date date, recorded_at timestamp_ntz"
    )
    corrected = refresh.payment_corrections_apply(bf, later)
    customers = spark.createDataFrame([(c,) for c in range(1, 7)], "customer_id long")
    q4 = ("2011-10-01", END)
    assert reports.extended_term_customers(corrected, customers, *q4).count() == 0
    assert {r.customer_id for r in reports.stored_extended_term_customers(corrected, *q4).collect()} == {1}
    refreshed = terms.refresh_quarter(corrected, holidays_df(spark), "2011-10-01")
    assert reports.stored_extended_term_customers(refreshed, *q4).count() == 0
    # The refresh is what a full backfill over the corrected paid dates gives.
    full = terms.backfill_terms(corrected.withColumn("term_days", F.lit(None)), holidays_df(spark))
    assert sorted(refreshed.collect()) == sorted(full.collect())


def test_overdue_payments(spark):
    got = {tuple(r) for r in reports.overdue_payments(backfilled(spark), BEGIN, END).collect()}
    assert got == {(1, 3, 4), (2, 4, 3), (2, 5, 4)}


def _dec(x):
    return None if x is None else Decimal(str(x))


def test_customer_statistics_rows_in_order(spark):
    out = reports.customer_statistics(backfilled(spark), lines_df(spark), products_df(spark), BEGIN, END).collect()
    got = [tuple(r) for r in out]
    expected = [
        (1, _dec("2100"), 9, _dec("-1.2857"), None, None, None),
        (1, None, None, None, 20, "Gear", 9),
        (1, None, None, None, 10, "Bolt", 3),
        (2, _dec("450"), 9, _dec("-2.8666"), None, None, None),
        (2, None, None, None, 10, "Bolt", 5),
        (3, _dec("900"), 9, _dec("7.5333"), None, None, None),
        (4, _dec("60"), 4, _dec("0.0000"), None, None, None),
        (5, _dec("240"), 4, _dec("5.0000"), None, None, None),
        (6, _dec("360"), 4, _dec("6.5000"), None, None, None),
    ]
    assert got == expected


def test_customer_statistics_corrected_values(spark):
    out = reports.customer_summary(backfilled(spark), BEGIN, END, corrected=True).collect()
    got = {r.customer_id: (r.orders_value, r.number_of_orders) for r in out}
    expected = {1: (700, 3), 2: (150, 3), 3: (300, 3), 4: (30, 2), 5: (120, 2), 6: (180, 2)}
    assert {k: (int(v), n) for k, (v, n) in got.items()} == expected


def test_product_statistics_rows_in_order(spark):
    out = reports.product_statistics(backfilled(spark), lines_df(spark), products_df(spark), BEGIN, END).collect()
    got = [tuple(r) for r in out]
    expected = [
        (10, "Bolt", 2, _dec("26.6666"), None, None, None),
        (10, None, None, None, 2, 5, 1),
        (10, None, None, None, 1, 3, 2),
        (20, "Gear", 9, _dec("256.6666"), None, None, None),
        (20, None, None, None, 6, 20, 1),
        (20, None, None, None, 1, 9, 2),
    ]
    assert got == expected


def test_order_receivable_index_is_exact(spark):
    got = {r.order_id: r.receivable_index for r in reports.order_receivable_index(backfilled(spark), BEGIN, END).collect()}
    assert got[3] == Decimal("-1600.0000")
    assert got[7] is None
    assert 16 not in got


def test_customer_summary_fails_on_zero_total(spark):
    import pytest

    rows = [(1, 1, D(2011, 5, 31), D(2011, 6, 1), 0, 14, None)]
    bf = terms.backfill_terms(orders_df(spark, rows), holidays_df(spark))
    with pytest.raises(Exception):
        reports.customer_summary(bf, BEGIN, END).collect()


def test_rollforward_of_the_small_ledger(spark):
    got = [tuple(r) for r in reports.receivables_rollforward(backfilled(spark)).orderBy("quarter_start").collect()]
    # Quarter, opening, new orders, payments, closing.
    assert got == [
        (D(2011, 4, 1), 0, 390, 310, 80),
        (D(2011, 7, 1), 80, 500, 480, 100),
        (D(2011, 10, 1), 100, 1090, 590, 600),
    ]


def test_statements_end_at_the_open_value(spark):
    ledger = backfilled(spark)
    got = reports.customer_statements(ledger, "2011-07-01", "2011-09-30").orderBy("customer_id", "entry_date", "entry_type").collect()
    opening = {r.customer_id: r.balance for r in got if r.entry_type == "opening"}
    assert sum(opening.values()) == 80
    last = opening | {c: opening[c] + sum(r.amount for r in got if r.customer_id == c and r.order_id) for c in opening}
    assert sum(last.values()) == 100
    assert all(r.amount > 0 for r in got if r.entry_type == "order") and all(r.amount < 0 for r in got if r.entry_type == "payment")


def test_impact_of_changed_terms(spark):
    got = {tuple(r) for r in reports.term_change_impact(backfilled(spark)).collect()}
    # Customers 1 and 3 are extended in the third quarter; customer 3 loses the term in the fourth.
    assert got == {(D(2011, 7, 1), 21, 2, 320, 0, 0, 0), (D(2011, 10, 1), 14, 1, 100, 0, 0, 0)}


def test_days_sales_outstanding_by_territory(spark):
    orders = orders_df(spark).withColumn("territory_id", F.when(F.col("customer_id") == 3, 7).cast("long"))
    territories = spark.createDataFrame([(7, "North"), (8, "South")], "territory_id long, name string")
    got = {tuple(r) for r in reports.days_sales_outstanding_by_territory(orders, territories).where("territory_id = 7").collect()}
    assert got == {
        (D(2011, 4, 1), 7, "North", 80, 80, 91),
        (D(2011, 7, 1), 7, "North", 120, 80, Decimal("61.3333")),
        (D(2011, 10, 1), 7, "North", 100, 80, Decimal("73.6")),
    }
