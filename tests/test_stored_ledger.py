"""The stored ledger: reports read only their quarters, corrections write only what changes, stopped runs go on."""

import contextlib
import io
import os
import re

import pytest

from compare import multiset_diff, spark_rows
from termledger.functions.dates import as_date
from termledger.operators.load import load_ledger
from termledger.operators.versions import current_versions, split_at
from termledger.plans import jobs, runs
from termledger.sources.feeds import read_feeds
from termledger.sources.ledger import StoredLedger


def same(a, b):
    left, right = multiset_diff(spark_rows(a.select(*b.columns)), spark_rows(b))
    assert not left and not right, (left, right)


def files_by_quarter(ledger):
    """The data files of each stored quarter; a quarter that was written again has new ones."""
    root = os.path.join(ledger.root, "orders")
    return {q[14:]: {f for f in os.listdir(os.path.join(root, q)) if f.endswith(".parquet")} for q in os.listdir(root) if "=" in q}


def quarters_read(df):
    """First and last quarter that each scan of the stored ledger opens, from the filters on its partitions."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    scans = [line for line in out.getvalue().splitlines() if "PartitionFilters: [" in line and "order_quarter" in line]
    return {tuple(re.search(rf"order_quarter#\d+ {sign} ([\d-]+)", line).group(1) for sign in (">=", "<=")) for line in scans}


@pytest.fixture()
def sample(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def feeds(spark, sample):
    return read_feeds(spark, sample)


@pytest.fixture()
def ledger(spark, tmp_path):
    return StoredLedger(spark, str(tmp_path / "ledger"))


def test_reports_read_only_the_quarters_they_need(spark, sample):
    second = ("2023-04-01", "2023-06-30")
    for report in (jobs.overdue_payments, jobs.customer_summary, jobs.territory_receivables, jobs.customer_statistics, jobs.product_statistics):
        assert quarters_read(report(spark, sample, *second)) == {("2023-04-01", "2023-04-01")}
    assert quarters_read(jobs.extended_term_customers(spark, sample, *second)) == {("2023-01-01", "2023-04-01")}
    assert quarters_read(jobs.product_totals(spark, sample)) == {("2023-01-01", "2023-10-01")}


def test_a_ledger_is_stored_once_until_its_feeds_change(spark, data_root, tmp_path):
    import shutil

    copy = str(tmp_path / "feeds")
    shutil.copytree(os.path.join(data_root, "sf0.001"), copy)
    first = runs.stored_ledger(spark, copy, read_feeds(spark, copy)).root
    assert runs.stored_ledger(spark, copy, read_feeds(spark, copy)).root == first
    os.utime(os.path.join(copy, "payment_receipts.parquet"), (1, 1))
    assert runs.stored_ledger(spark, copy, read_feeds(spark, copy)).root != first


def test_a_load_writes_every_table_and_every_rejected_row(spark, feeds, ledger):
    for _ in range(2):
        runs.store_ledger(feeds, ledger)
        loaded = load_ledger(feeds)
        same(ledger.orders(), loaded.orders)
        same(ledger.lines(), loaded.lines)
        same(ledger.table("quarantine"), loaded.quarantine)
        for name in ("customers", "territories", "products", "holidays"):
            same(ledger.table(name), getattr(loaded, name))


def test_a_load_refuses_feeds_with_violations_when_asked(feeds, ledger):
    with pytest.raises(ValueError, match="integrity violations"):
        runs.store_ledger(feeds, ledger, refuse_violations=True)
    assert ledger.has("violations") and not ledger.has("orders")
    assert "reported_at" in ledger.table("violations").columns


def test_backfill_resumes_after_a_stop(spark, sample, feeds, ledger):
    holidays = load_ledger(feeds).holidays
    runs.store_orders(feeds, ledger, with_terms=False)
    assert runs.resume_backfill(ledger, holidays, quarters_per_step=3, max_steps=2) == 2
    open_orders = ledger.orders().where("due_date IS NULL")
    assert open_orders.agg({"order_date": "min"}).first()[0] >= as_date("2022-10-01")
    assert runs.resume_backfill(ledger, holidays, quarters_per_step=3) > 0
    same(ledger.orders(), jobs.term_backfill(spark, sample))
    before = files_by_quarter(ledger)
    assert runs.resume_backfill(ledger, holidays) == 0 and files_by_quarter(ledger) == before


def early_ledger(feeds, ledger):
    early, late = split_at(feeds.payment_receipts, "recorded_at", "2024-06-30 23:59:59")
    runs.store_orders(feeds.replace(payment_receipts=early), ledger)
    return late


def test_a_correction_writes_only_the_quarters_it_changes(feeds, ledger):
    late = early_ledger(feeds, ledger)
    before = files_by_quarter(ledger)
    written = runs.correct_payments(ledger, late)
    after = files_by_quarter(ledger)
    assert written and len(written) < len(before)
    assert {q for q in after if after[q] != before[q]} == {q.isoformat() for q in written}
    assert runs.correct_payments(ledger, late) == []


def test_a_stopped_refresh_gives_the_same_result_when_run_again(spark, sample, feeds, ledger, monkeypatch):
    late = early_ledger(feeds, ledger)
    holidays = load_ledger(feeds).holidays
    whole = StoredLedger.replace_quarters

    def stop_half_way(self, orders, quarters, newest_first=False):
        assert newest_first
        whole(self, orders, sorted(quarters)[len(quarters) // 2 :], newest_first)
        raise KeyboardInterrupt

    monkeypatch.setattr(StoredLedger, "replace_quarters", stop_half_way)
    with pytest.raises(KeyboardInterrupt):
        runs.refresh_payments(ledger, holidays, late)
    monkeypatch.undo()
    runs.refresh_payments(ledger, holidays, late)
    same(ledger.orders(), jobs.term_backfill(spark, sample))


def test_late_orders_apply_again_without_change(spark, sample, feeds, ledger):
    early, late = split_at(feeds.order_headers, "modified_date", "2024-03-31 23:59:59")
    early_feeds = feeds.replace(order_headers=early)
    runs.store_orders(early_feeds, ledger)
    loaded = load_ledger(early_feeds)
    args = current_versions(early, "order_id"), late, loaded.customers.select("customer_id"), feeds.payment_receipts, loaded.holidays
    assert runs.refresh_orders(ledger, *args)
    same(ledger.orders(), jobs.term_backfill(spark, sample))
    assert runs.refresh_orders(ledger, *args) == []


def test_a_quarter_that_loses_all_orders_is_empty(spark, ledger):
    import datetime as dt

    from termledger.schema import LEDGER_ORDER

    orders = lambda *days: spark.createDataFrame([(k, 1, None, None, d, 14, d, None) for k, d in enumerate(days)], LEDGER_ORDER)
    spring, autumn = dt.date(2024, 4, 5), dt.date(2024, 10, 5)
    ledger.write_orders(orders(spring, autumn))
    ledger.replace_quarters(orders(spring), [dt.date(2024, 4, 1), dt.date(2024, 10, 1)])
    assert [r.order_date for r in ledger.orders().collect()] == [spring]
    assert ledger.orders("2024-10-01").count() == 0
