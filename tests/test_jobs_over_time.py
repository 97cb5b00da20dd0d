"""Jobs that look at the ledger as it was known on earlier dates, and the reports of every quarter."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from termledger.functions.dates import as_date
from termledger.operators import closing
from termledger.operators.load import load_ledger
from termledger.operators.terms import backfill_terms
from termledger.plans import jobs, runs
from termledger.sources.feeds import read_feeds
from termledger.sources.ledger import StoredLedger


@pytest.fixture()
def sample(data_root):
    return os.path.join(data_root, "sf0.001")


def test_quarterly_reports_equal_single_reports(spark, sample, tmp_path):
    target = str(tmp_path / "reports")
    listed = {(r.quarter_start.isoformat(), r.report_name): (r.row_count, r.control_total) for r in jobs.quarterly_reports(spark, sample, target=target).collect()}
    assert len(listed) == 5 * 14
    begin, end = "2022-07-01", "2022-09-30"
    for name, column in (("overdue_payments", "overdue_days"), ("customer_statistics", "order_qty"), ("product_statistics", "order_qty"), ("extended_term_customers", None), ("stored_extended_term_customers", None)):
        single = getattr(jobs, name)(spark, sample, begin, end)
        rows = spark.read.parquet(f"{target}/{name}").where(F.col("quarter_start") == begin).select(single.columns)
        left, right = multiset_diff(spark_rows(rows), spark_rows(single))
        assert not left and not right, name
        assert listed[begin, name] == (single.count(), single.agg(F.sum(column)).first()[0] if column else None)
    others = lambda: {f for f in spark.read.parquet(f"{target}/overdue_payments").inputFiles() if begin not in f}
    before = others()
    again = jobs.quarterly_reports(spark, sample, quarter=begin, target=target).collect()
    assert {(r.quarter_start.isoformat(), r.report_name): (r.row_count, r.control_total) for r in again} == {k: v for k, v in listed.items() if k[0] == begin}
    assert others() == before


def test_quarterly_statistics_read_the_lines_once(spark, sample, tmp_path, monkeypatch):
    feeds = read_feeds(spark, sample)
    ledger = runs.store_ledger(feeds, StoredLedger(spark, str(tmp_path / "ledger")), with_terms=True)
    stage = runs.stage

    def stage_and_hide_lines(rows, purpose):
        staged = stage(rows, purpose)
        os.rename(tmp_path / "ledger" / "lines", tmp_path / "hidden-lines")
        return staged

    monkeypatch.setattr(runs, "stage", stage_and_hide_lines)
    listed = runs.write_quarterly_reports(ledger, ledger.table("customers"), ledger.table("products"), str(tmp_path / "reports"))
    assert listed.where("report_name LIKE '%_statistics' AND control_total > 0").count() == 2 * 14


def test_closings_go_on_after_a_stop_and_equal_the_known_ledger(spark, sample, tmp_path):
    feeds, target = read_feeds(spark, sample), str(tmp_path / "closings")
    days = closing.closing_dates(as_date("2023-12-31"), as_date("2024-06-30"))
    assert [d.isoformat() for d in days] == ["2023-12-31", "2024-03-31", "2024-06-30"]
    runs.close_quarters(feeds, target, days[:2])
    # No closing needs the quoted due date, so it is not carried from one to the next.
    assert "quoted_due_date" not in spark.read.parquet(f"{target}/state/2024-03-31/headers").columns
    kept = os.listdir(f"{target}/ledger/closing_date=2024-03-31")
    ledgers = runs.close_quarters(feeds, target, days)
    assert os.listdir(f"{target}/ledger/closing_date=2024-03-31") == kept
    plain = {}
    for day in days:
        known = load_ledger(jobs.known_feeds(feeds, day))
        plain[day] = {r.order_id: r for r in backfill_terms(known.orders, known.holidays).collect()}
        stored = {r.order_id: r for r in ledgers.where(F.col("closing_date") == day).drop("closing_date").collect()}
        assert stored == plain[day]
    for day, before, row in zip(days, [None, *days], sorted(closing.closing_report(ledgers, days).collect())):
        now, then = plain[day], plain.get(before, {})
        unpaid = [o for o in now.values() if o.order_date <= day and (o.date_paid is None or o.date_paid > day)]
        assert tuple(row) == (
            day,
            len(now),
            sum((o.total_due for o in unpaid), Decimal(0)),
            sum((o.total_due for o in unpaid if o.due_date < day), Decimal(0)),
            sum(before is not None and k not in then and o.order_date <= before for k, o in now.items()),
            sum(k not in now or (o.total_due, o.term_days, o.due_date) != (now[k].total_due, now[k].term_days, now[k].due_date) for k, o in then.items()),
        )


def test_collection_forecast_adds_up_and_comes_near(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    as_of = "2024-06-30"
    forecast = jobs.cash_collection_forecast(spark, path, as_of)
    rows = forecast.collect()
    assert len(rows) == 14 and all(r.expected_value >= 0 for r in rows)
    known = load_ledger(jobs.known_feeds(read_feeds(spark, path), as_of)).orders
    assert sum(r.expected_value for r in rows) == known.where("date_paid IS NULL AND order_date <= DATE '2024-06-30'").agg(F.sum("total_due")).first()[0]
    from termledger.operators.collections import forecast_error

    found = forecast_error(forecast, known, jobs.term_backfill(spark, path), as_of).first()
    assert found.absolute_error <= Decimal("0.75") * found.paid_value


def test_unpaid_shares_count_open_orders_only_up_to_their_age(spark):
    """Made-up orders: of four, one is paid on day 2 and one on day 5; one is three days old and open."""
    from termledger.operators.collections import unpaid_shares

    aged = spark.createDataFrame([(0, 2, True), (0, 3, False), (0, 5, True), (0, 9, False)], "habit int, age int, paid boolean")
    assert {r.age: round(r.unpaid, 9) for r in unpaid_shares(aged).collect()} == {2: 0.75, 3: 0.75, 5: 0.375, 9: 0.375}


def test_delay_forecast_does_not_see_later_payments(spark, data_root):
    """Hiding every payment recorded after the scoring date changes no term and no forecast."""
    path = os.path.join(data_root, "sf0.001")
    feeds = read_feeds(spark, path)
    since = "2024-04-01"
    shown = jobs.payment_delay_ledger(feeds, since)
    hidden = jobs.payment_delay_ledger(feeds.replace(payment_receipts=jobs.known_feeds(feeds, since).payment_receipts), since)
    left, right = multiset_diff(spark_rows(shown), spark_rows(hidden))
    assert not left and not right


def test_history_gives_back_the_ledger_of_any_moment(spark, sample):
    from termledger.functions.dates import lit_timestamp_ntz

    feeds = read_feeds(spark, sample)
    history = jobs.ledger_history(spark, sample)
    columns = ["order_id", "customer_id", "territory_id", "total_due", "order_date", "date_paid"]
    for day in ("2021-02-10", "2023-05-31", "2024-12-31"):
        moment = lit_timestamp_ntz(as_date(day)) + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND")
        then = history.where((F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment)))
        left, right = multiset_diff(spark_rows(then.select(columns)), spark_rows(load_ledger(jobs.known_feeds(feeds, day)).orders.select(columns)))
        assert not left and not right, (day, left, right)
    # A span ends because something changes: the next one of the order differs.
    rows = {(r.order_id, r.known_from): tuple(r)[1:6] for r in history.collect()}
    assert all(rows.get((r.order_id, r.known_to)) != tuple(r)[1:6] for r in history.collect())


def test_policies_agree_with_the_ledger_and_on_the_orders(spark, sample):
    rows = jobs.term_policy_comparison(spark, sample, policies=((14, 21), (30, 45), (14, 21))).collect()
    usual = {r.quarter_start: r for r in rows if r.base_days == 14}
    other = {r.quarter_start: r for r in rows if r.base_days == 30}
    assert len(rows) == 28 and all((usual[q].order_count, usual[q].orders_value) == (other[q].order_count, other[q].orders_value) for q in usual)
    mix = {r.quarter_start: r.extended_value for r in jobs.quarterly_term_mix(spark, sample).collect()}
    assert {q: r.extended_value for q, r in usual.items()} == mix
    assert sum(r.overdue_count for r in other.values()) < sum(r.overdue_count for r in usual.values())
