"""Planted violations: each check must find what was planted, and nothing on clean rows."""

import datetime as dt
from decimal import Decimal

from termledger.operators import checks
from termledger.operators.load import load_ledger
from termledger.sources.feeds import feeds_from_frames

TS = dt.datetime(2021, 1, 1)
D = dt.date


def clean_frames(spark):
    return {
        "territories": spark.createDataFrame([(1, "North", "NTH", TS)], "territory_id long, name string, country_region_code string, modified_date timestamp_ntz"),
        "holiday_calendar": spark.createDataFrame([(1, D(2021, 1, 1)), (2, D(2021, 12, 25)), (3, None)], "holiday_id long, holiday_date date"),
        "customer_accounts": spark.createDataFrame([(1, 1, TS), (2, None, TS)], "customer_id long, territory_id long, modified_date timestamp_ntz"),
        "product_catalog": spark.createDataFrame([(10, "Bolt", TS), (20, "Gear", TS)], "product_id long, name string, modified_date timestamp_ntz"),
        "order_headers": spark.createDataFrame(
            [(100, 1, 1, Decimal("10.0000"), TS, TS, TS), (101, 2, None, Decimal("5.0000"), TS, TS, TS)],
            "order_id long, customer_id long, territory_id long, total_due decimal(19,4), order_date timestamp_ntz, quoted_due_date timestamp_ntz, modified_date timestamp_ntz",
        ),
        "order_lines": spark.createDataFrame(
            [(1000, 100, 10, 3, Decimal("1.0000"), Decimal("3.0000"), TS)],
            "detail_id long, order_id long, product_id long, order_qty int, unit_price decimal(19,4), line_total decimal(19,4), modified_date timestamp_ntz",
        ),
        "payment_receipts": spark.createDataFrame(
            [(1, 100, D(2021, 1, 10), TS)], "receipt_id long, order_id long, paid_date date, recorded_at timestamp_ntz"
        ),
    }


def feeds(spark, **changes):
    frames = clean_frames(spark)
    for name, extra in changes.items():
        frames[name] = frames[name].unionByName(spark.createDataFrame(extra, frames[name].schema))
    return feeds_from_frames(frames)


def test_clean_feeds_report_nothing(spark):
    f = feeds(spark)
    assert checks.primary_key_violations(f).count() == 0
    assert checks.foreign_key_orphans(f).count() == 0
    assert checks.column_violations(f).count() == 0
    assert checks.ledger_integrity_report(f).count() == 0
    assert load_ledger(f).quarantine.count() == 0


def test_repeated_order_key(spark):
    f = feeds(spark, order_headers=[(100, 1, 1, Decimal("10.0000"), TS, TS, TS)])
    got = [tuple(r) for r in checks.primary_key_violations(f).collect()]
    assert got == [("order_headers", 100, 2)]


def test_orphan_line_product(spark):
    f = feeds(spark, order_lines=[(1001, 100, 99, 1, None, None, TS)])
    got = [tuple(r) for r in checks.foreign_key_orphans(f).collect()]
    assert got == [("order_lines", 1001, "product_id", 99)]
    q = [tuple(r) for r in load_ledger(f).quarantine.collect()]
    assert q == [("order_lines", 1001, "orphan", "product_id")]


def test_null_territory_is_not_an_orphan(spark):
    f = feeds(spark, customer_accounts=[(3, None, TS)])
    assert checks.foreign_key_orphans(f).count() == 0


def test_repeated_holiday_dates_and_nulls(spark):
    f = feeds(spark, holiday_calendar=[(4, D(2021, 1, 1)), (5, None)])
    got = {(r.holiday_date, r.row_count) for r in checks.holiday_date_duplicates(f.holiday_calendar).collect()}
    assert got == {(D(2021, 1, 1), 2), (None, 2)}
    report = {tuple(r) for r in checks.ledger_integrity_report(f).collect()}
    assert report == {("holiday_calendar", i, "duplicate", "holiday_date") for i in (1, 4, 3, 5)}


def test_column_rules(spark):
    f = feeds(
        spark,
        order_headers=[(102, 1, 1, None, TS, TS, TS)],
        product_catalog=[(30, "x" * 51, TS), (31, "Ö" * 50, TS)],
        order_lines=[(1002, 100, 10, 40000, None, None, TS)],
    )
    got = {tuple(r) for r in checks.column_violations(f).collect()}
    assert got == {
        ("order_headers", 102, "total_due", "not_null"),
        ("product_catalog", 30, "name", "too_long"),
        ("order_lines", 1002, "order_qty", "out_of_range"),
    }
    ledger = load_ledger(f)
    assert {r.order_id for r in ledger.orders.collect()} == {100, 101}
    assert {r.detail_id for r in ledger.lines.collect()} == {1000}


def test_revised_header_takes_latest_version_and_its_validity(spark):
    later = TS + dt.timedelta(days=3)
    f = feeds(spark, order_headers=[(101, 99, None, Decimal("5.0000"), TS, TS, later)])
    ledger = load_ledger(f)
    assert {r.order_id for r in ledger.orders.collect()} == {100}
    assert [tuple(r) for r in ledger.quarantine.collect()] == [("order_headers", 101, "orphan", "customer_id")]
