"""Jobs over the raw feeds stored below one folder.

Each job takes a SparkSession and the folder holding the seven feeds
(`<path>/<feed>.parquet`), loads and backfills the ledger as it needs, and
returns its result as a lazy DataFrame. Parameters default to the standard
reporting ranges of the ledger (orders from 2021 to mid-2024).
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termledger.operators import approx, checks, closing, collections, credit, history, maintenance, reconcile, refresh, reports, terms
from termledger.operators.load import Ledger, load_ledger
from termledger.operators.payments import current_payment_dates as _current_payment_dates
from termledger.operators.versions import current_versions, split_at
from termledger.plans import runs
from termledger.sources.feeds import Feeds, read_feed, read_feeds
from termledger.functions.calendar import calendar_span
from termledger.functions.dates import as_date, lit_date, previous_quarter_bounds, require_quarter_start
from termledger.sources.ledger import StoredLedger
from termledger.sources.store import stage, work_folder

REPORT_BEGIN, REPORT_END = "2023-01-01", "2023-12-31"
LAST_QUARTER_BEGIN, LAST_QUARTER_END = "2024-04-01", "2024-06-30"
RECEIPT_CUTOFF = "2024-06-30 23:59:59"
HEADER_CUTOFF = "2024-03-31 23:59:59"
FIRST_QUARTER = "2021-01-01"


def _ledger(feeds: Feeds) -> Ledger:
    return load_ledger(feeds)


def _without_payments(feeds: Feeds) -> Ledger:
    """The loaded ledger for jobs that use no paid dates; receipts are not read."""
    return load_ledger(feeds, with_payments=False)


def _stored(spark: SparkSession, path: str) -> StoredLedger:
    """The backfilled ledger of these feeds. It is stored once; reports read the quarters they need from it."""
    return runs.stored_ledger(spark, path, read_feeds(spark, path))


def _stored_with_lines(spark: SparkSession, path: str) -> tuple[StoredLedger, DataFrame]:
    """The stored ledger including lines, and the valid products."""
    feeds = read_feeds(spark, path)
    return runs.with_lines(runs.stored_ledger(spark, path, feeds), feeds), _ledger(feeds).products


def _stored_before(spark: SparkSession, path: str, cutoff) -> tuple[Ledger, StoredLedger, DataFrame]:
    """The ledger as stored from receipts recorded up to `cutoff`, and the later receipts."""
    feeds = read_feeds(spark, path)
    early, late = split_at(feeds.payment_receipts, "recorded_at", cutoff)
    early_feeds = feeds.replace(payment_receipts=early)
    return _ledger(early_feeds), runs.stored_ledger(spark, path, early_feeds, f"receipts up to {cutoff}"), late


def _copy(spark: SparkSession, ledger: StoredLedger) -> StoredLedger:
    """A copy of the stored orders for a job that changes them."""
    own = StoredLedger(spark, work_folder(spark, "ledger-copy"))
    own.write_orders(ledger.orders())
    return own


def _backfilled(feeds: Feeds) -> DataFrame:
    """Backfilled orders of feeds that only one job reads."""
    ledger = load_ledger(feeds)
    return stage(terms.backfill_terms(stage(ledger.orders, "ledger-orders"), ledger.holidays), "backfill")


def known_feeds(feeds: Feeds, as_of) -> Feeds:
    """The feeds as they stood at the end of the day `as_of`: no order or receipt recorded later."""
    end = F.date_add(lit_date(as_of), 1).cast("timestamp_ntz")
    return feeds.replace(
        order_headers=feeds.order_headers.where(F.col("modified_date") < end),
        payment_receipts=feeds.payment_receipts.where(F.col("recorded_at") < end),
    )


# Loading -----------------------------------------------------------------


def ledger_load(spark: SparkSession, path: str) -> DataFrame:
    """Valid current orders as typed ledger rows, paid dates from receipts, terms empty; all ledger tables are written."""
    return runs.store_ledger(read_feeds(spark, path), StoredLedger(spark, work_folder(spark, "ledger-load"))).orders()


def ledger_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rows the load rejects, with the rule each breaks."""
    return _ledger(read_feeds(spark, path)).quarantine


def load_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Load the feeds and account for every delivered row: repeated, superseded, rejected or loaded."""
    feeds = read_feeds(spark, path)
    return reconcile.load_reconciliation(feeds, runs.store_ledger(feeds, StoredLedger(spark, work_folder(spark, "ledger-load"))))


def order_header_upsert(spark: SparkSession, path: str, cutoff=HEADER_CUTOFF) -> DataFrame:
    """Merge the headers recorded after `cutoff` into the current table and write it."""
    old, batch = split_at(read_feeds(spark, path).order_headers, "modified_date", cutoff)
    return runs.merge_changes(old, batch, "order_id", work_folder(spark, "current-headers"))


def order_line_upsert(spark: SparkSession, path: str, cutoff=HEADER_CUTOFF) -> DataFrame:
    """Merge the lines recorded after `cutoff` into the current table and write it."""
    old, batch = split_at(read_feeds(spark, path).order_lines, "modified_date", cutoff)
    return runs.merge_changes(old, batch, "detail_id", work_folder(spark, "current-lines"))


def current_payment_dates(spark: SparkSession, path: str) -> DataFrame:
    return _current_payment_dates(read_feeds(spark, path).payment_receipts)


def holiday_table_build(spark: SparkSession, path: str, extra=("2026-01-01", "2026-12-25")) -> DataFrame:
    """Write the clean holiday table, with dates added, and return it as written."""
    built = maintenance.holiday_table_build(read_feeds(spark, path).holiday_calendar, list(extra))
    return StoredLedger(spark, work_folder(spark, "holiday-table")).write_table("holidays", built)


def payment_date_fill(spark: SparkSession, path: str, salt: int = 0) -> DataFrame:
    feeds = read_feeds(spark, path)
    return maintenance.payment_date_fill(
        current_versions(feeds.order_headers, "order_id"), _without_payments(feeds).orders, salt
    )


def working_day_calendar(spark: SparkSession, path: str, first="2020-12-01", last="2025-03-31") -> DataFrame:
    return calendar_span(_ledger(read_feeds(spark, path)).holidays, first, last)


def due_date_assignment(spark: SparkSession, path: str, term: int | None = 14) -> DataFrame:
    ledger = _without_payments(read_feeds(spark, path))
    return terms.due_date_assignment(ledger.orders, ledger.holidays, term)


# Terms -------------------------------------------------------------------


def term_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Every ledger order with its 14- or 21-day term and rolled due date."""
    return _stored(spark, path).orders()


def term_seed(spark: SparkSession, path: str, quarter_start=FIRST_QUARTER) -> DataFrame:
    ledger = _ledger(read_feeds(spark, path))
    return terms.seed_terms(ledger.orders, ledger.holidays, quarter_start)


def term_backfill_range(
    spark: SparkSession, path: str, begin="2021-04-01", end="2024-06-30", as_of="2024-09-30"
) -> DataFrame:
    """Backfill the quarters starting in [begin, end) over a ledger seeded in the first quarter."""
    first = require_quarter_start(begin, "begin")
    feeds = read_feeds(spark, path)
    holidays = _ledger(feeds).holidays
    own = StoredLedger(spark, work_folder(spark, "ledger-backfill"))
    runs.store_orders(feeds, own, with_terms=False)
    runs.seed_quarter(own, holidays, FIRST_QUARTER)
    runs.resume_backfill(own, holidays, first, end, as_of, quarters_per_step=100)
    return own.orders()


def _corrected(spark: SparkSession, path: str, cutoff) -> DataFrame:
    """The ledger stored before `cutoff` with later paid dates written over it, terms untouched."""
    _, ledger, late = _stored_before(spark, path, cutoff)
    return refresh.payment_corrections_apply(ledger.orders(), late)


def quarter_refresh(spark: SparkSession, path: str, quarter_start="2022-04-01", cutoff=RECEIPT_CUTOFF) -> DataFrame:
    """Recompute one quarter of the corrected ledger in place."""
    quarter = require_quarter_start(quarter_start)
    loaded, ledger, late = _stored_before(spark, path, cutoff)
    own = StoredLedger(spark, work_folder(spark, "ledger-copy"))
    own.write_orders(refresh.payment_corrections_apply(ledger.orders(), late))
    runs.refresh_quarter(own, loaded.holidays, quarter)
    return own.orders()


def term_assignment(spark: SparkSession, path: str, cutoff=RECEIPT_CUTOFF) -> DataFrame:
    return reports.term_assignment(_corrected(spark, path, cutoff))


def term_drift_orders(spark: SparkSession, path: str, cutoff=RECEIPT_CUTOFF) -> DataFrame:
    return reports.term_drift_orders(_corrected(spark, path, cutoff))


def payment_corrections_apply(spark: SparkSession, path: str, cutoff=RECEIPT_CUTOFF) -> DataFrame:
    """Write later paid dates over the stored ones; only quarters with a correction are written."""
    _, ledger, late = _stored_before(spark, path, cutoff)
    own = _copy(spark, ledger)
    runs.correct_payments(own, late)
    return own.orders()


def payment_correction_refresh(spark: SparkSession, path: str, cutoff=RECEIPT_CUTOFF) -> DataFrame:
    """Apply later receipts to the stored ledger and refresh the quarters they reach."""
    loaded, ledger, late = _stored_before(spark, path, cutoff)
    own = _copy(spark, ledger)
    runs.refresh_payments(own, loaded.holidays, late)
    return own.orders()


def late_order_refresh(spark: SparkSession, path: str, cutoff=HEADER_CUTOFF) -> DataFrame:
    """Merge later header versions into the stored ledger and refresh the quarters they reach."""
    feeds = read_feeds(spark, path)
    early, late = split_at(feeds.order_headers, "modified_date", cutoff)
    early_feeds = feeds.replace(order_headers=early)
    loaded = _ledger(early_feeds)
    own = _copy(spark, runs.stored_ledger(spark, path, early_feeds, f"headers up to {cutoff}"))
    runs.refresh_orders(own, current_versions(early, "order_id"), late, loaded.customers.select("customer_id"), feeds.payment_receipts, loaded.holidays)
    return own.orders()


def ledger_snapshot_diff(spark: SparkSession, path: str, cutoff=RECEIPT_CUTOFF) -> DataFrame:
    _, old, _ = _stored_before(spark, path, cutoff)
    return refresh.ledger_snapshot_diff(old.orders(), _stored(spark, path).orders())


def qualifying_order_counts(spark: SparkSession, path: str) -> DataFrame:
    return terms.qualifying_order_counts(term_backfill(spark, path))


def extended_term_customers(spark: SparkSession, path: str, begin=LAST_QUARTER_BEGIN, end=LAST_QUARTER_END) -> DataFrame:
    # Terms follow from the quarter before, so that one is read as well.
    before = previous_quarter_bounds(lit_date(begin))[0]
    return reports.extended_term_customers(_stored(spark, path).orders(before, end), _ledger(read_feeds(spark, path)).customers, begin, end)


def stored_extended_term_customers(
    spark: SparkSession, path: str, begin=LAST_QUARTER_BEGIN, end=LAST_QUARTER_END
) -> DataFrame:
    return reports.stored_extended_term_customers(_stored(spark, path).orders(begin, end), begin, end)


def customers_by_term(spark: SparkSession, path: str, since=LAST_QUARTER_BEGIN, term: int = 21) -> DataFrame:
    return reports.customers_by_term(_stored(spark, path).orders(since), since, term)


def customer_orders(spark: SparkSession, path: str, customer_id: int = 70000) -> DataFrame:
    return reports.customer_orders(term_backfill(spark, path), customer_id)


def quarterly_term_mix(spark: SparkSession, path: str) -> DataFrame:
    return reports.quarterly_term_mix(term_backfill(spark, path))


def customer_term_history(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_term_history(term_backfill(spark, path))


def due_date_roll_audit(spark: SparkSession, path: str) -> DataFrame:
    return reports.due_date_roll_audit(term_backfill(spark, path), _ledger(read_feeds(spark, path)).holidays)


def due_date_check(spark: SparkSession, path: str) -> DataFrame:
    return reports.due_date_check(term_backfill(spark, path), _ledger(read_feeds(spark, path)).holidays)


# Payments ----------------------------------------------------------------


def overdue_payments(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    """Orders placed in [begin, end] and paid after their due date, with days overdue."""
    return reports.overdue_payments(_stored(spark, path).orders(begin, end), begin, end)


def unpaid_orders(spark: SparkSession, path: str, as_of="2024-09-30") -> DataFrame:
    return reports.unpaid_orders(term_backfill(spark, path), as_of)


def receivables_aging(spark: SparkSession, path: str, as_of="2024-09-30") -> DataFrame:
    """Open receivables per customer, split into days-past-due buckets as of a date."""
    return reports.receivables_aging(term_backfill(spark, path), as_of)


def days_sales_outstanding(spark: SparkSession, path: str) -> DataFrame:
    """Per quarter: sales, value open at the quarter's end, and days sales outstanding."""
    return reports.days_sales_outstanding(term_backfill(spark, path))


def days_sales_outstanding_by_territory(spark: SparkSession, path: str) -> DataFrame:
    """Days sales outstanding per quarter and sales territory."""
    return reports.days_sales_outstanding_by_territory(term_backfill(spark, path), read_feeds(spark, path).territories)


def customer_concentration(spark: SparkSession, path: str) -> DataFrame:
    """How much of each quarter's open value the ten largest debtors owe."""
    return reports.customer_concentration(term_backfill(spark, path))


def receivables_rollforward(spark: SparkSession, path: str) -> DataFrame:
    """Opening open value, new orders, payments and closing open value per quarter."""
    return reports.receivables_rollforward(term_backfill(spark, path))


def customer_statements(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    """Opening balance, orders and payments of every customer over a date range, with the balance owed."""
    return reports.customer_statements(_stored(spark, path).orders(end=end), begin, end)


def term_change_impact(spark: SparkSession, path: str) -> DataFrame:
    """Value and overdue share of orders whose customer's term changed from one quarter to the next."""
    return reports.term_change_impact(term_backfill(spark, path))


def payment_behaviour_by_quarter(spark: SparkSession, path: str) -> DataFrame:
    return reports.payment_behaviour_by_quarter(term_backfill(spark, path))


def overdue_by_customer_quarter(spark: SparkSession, path: str) -> DataFrame:
    return reports.overdue_by_customer_quarter(term_backfill(spark, path))


def orphan_receipts(spark: SparkSession, path: str) -> DataFrame:
    feeds = read_feeds(spark, path)
    return maintenance.orphan_receipts(feeds.payment_receipts, _without_payments(feeds).orders)


def late_arrivals(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.late_arrivals(read_feeds(spark, path).order_headers)


def orders_without_lines(spark: SparkSession, path: str) -> DataFrame:
    ledger = _without_payments(read_feeds(spark, path))
    return maintenance.orders_without_lines(ledger.orders, ledger.lines)


def credit_exposure(spark: SparkSession, path: str, as_of=LAST_QUARTER_END) -> DataFrame:
    """Open receivables by age beside each customer's credit limit."""
    return credit.credit_exposure(_stored(spark, path).orders(end=as_of), read_feed(spark, path, "credit_limits"), as_of)


def credit_breaches(spark: SparkSession, path: str) -> DataFrame:
    """Every period in which a customer owed more than their limit allowed."""
    return credit.credit_breaches(term_backfill(spark, path), read_feed(spark, path, "credit_limits"))


def cash_application(spark: SparkSession, path: str) -> DataFrame:
    """Orders with the money applied to them, and customers with money left over; both are written.

    Payments that bring no money are written to a table of their own. The job
    fails if money got lost.
    """
    written = StoredLedger(spark, work_folder(spark, "cash-application"))
    payments, set_aside = credit.usable_payments(read_feed(spark, path, "customer_payments"))
    written.write_table("set_aside", set_aside)
    applied = written.write_table("applied", credit.cash_application(_without_payments(read_feeds(spark, path)).orders, payments))
    credit.check_applied(applied, payments)
    return applied


def ledger_history(spark: SparkSession, path: str) -> DataFrame:
    """Every state of every order with the time it was known, as written to the history table."""
    feeds = read_feeds(spark, path)
    rows = history.ledger_history(feeds.order_headers, feeds.payment_receipts, _ledger(feeds).customers.select("customer_id"))
    return StoredLedger(spark, work_folder(spark, "ledger-history")).write_table("history", rows)


def term_policy_comparison(spark: SparkSession, path: str, policies=((14, 21), (14, 30), (21, 30), (30, 45))) -> DataFrame:
    """The ledger replayed under other payment terms, by quarter."""
    return reports.term_policy_comparison(term_backfill(spark, path), _ledger(read_feeds(spark, path)).holidays, policies)


def cash_collection_forecast(spark: SparkSession, path: str, as_of=LAST_QUARTER_END) -> DataFrame:
    """Value of open receivables expected to be paid in each of the 13 weeks after a date, from what was known on it."""
    return collections.cash_collection_forecast(_known(spark, path, as_of), as_of)


def cash_forecast_accuracy(spark: SparkSession, path: str, as_of=LAST_QUARTER_END, tests: int = 3) -> DataFrame:
    """The error that the collection forecast had on earlier dates, 13 weeks apart, whose outcome was known on `as_of`."""
    outcome, day, found = _known(spark, path, as_of), as_date(as_of), []
    for k in range(1, tests + 1):
        then = day - timedelta(days=7 * collections.WEEKS * k)
        known = _known(spark, path, then)
        found.append(collections.forecast_error(collections.cash_collection_forecast(known, then), known, outcome, then))
    return reduce(DataFrame.unionByName, found)


def _known(spark: SparkSession, path: str, as_of) -> DataFrame:
    """Loaded orders as they were known at the end of a day."""
    return stage(_ledger(known_feeds(read_feeds(spark, path), as_of)).orders, "known-orders")


# Customers ---------------------------------------------------------------


def order_receivable_index(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    return reports.order_receivable_index(_stored(spark, path).orders(begin, end), begin, end)


def customer_summary(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    """Per-customer value, count and index, with the established report's inflated value and count."""
    return reports.customer_summary(_stored(spark, path).orders(begin, end), begin, end, corrected=False)


def customer_summary_corrected(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    """Per-customer true value, count and index."""
    return reports.customer_summary(_stored(spark, path).orders(begin, end), begin, end, corrected=True)


def customer_product_quantities(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    ledger, products = _stored_with_lines(spark, path)
    return reports.customer_product_quantities(ledger.orders(begin, end), ledger.lines(begin, end), products, begin, end)


def customer_statistics(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    """The customer report with the established inflated value and count."""
    ledger, products = _stored_with_lines(spark, path)
    return reports.customer_statistics(ledger.orders(begin, end), ledger.lines(begin, end), products, begin, end, corrected=False)


def customer_statistics_corrected(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    """The customer report with true value and count."""
    ledger, products = _stored_with_lines(spark, path)
    return reports.customer_statistics(ledger.orders(begin, end), ledger.lines(begin, end), products, begin, end, corrected=True)


def top_products_per_customer(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    ledger, products = _stored_with_lines(spark, path)
    return reports.top_products_per_customer(ledger.orders(begin, end), ledger.lines(begin, end), products, begin, end)


def customer_quarter_receivables(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_quarter_receivables(term_backfill(spark, path))


def territory_receivables(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    return reports.territory_receivables(_stored(spark, path).orders(begin, end), _ledger(read_feeds(spark, path)).territories, begin, end)


def order_counts_by_customer(spark: SparkSession, path: str, before="2022-01-01") -> DataFrame:
    return reports.order_counts_by_customer(_without_payments(read_feeds(spark, path)).orders, before)


# Products ----------------------------------------------------------------


def product_totals(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    ledger, _ = _stored_with_lines(spark, path)
    return reports.product_totals(ledger.orders(begin, end), ledger.lines(begin, end), begin, end)


def product_averages(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    ledger, products = _stored_with_lines(spark, path)
    return reports.product_averages(ledger.orders(begin, end), ledger.lines(begin, end), products, begin, end)


def product_customer_quantities(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    ledger, _ = _stored_with_lines(spark, path)
    return reports.product_customer_quantities(ledger.orders(begin, end), ledger.lines(begin, end), begin, end)


def product_statistics(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    ledger, products = _stored_with_lines(spark, path)
    return reports.product_statistics(ledger.orders(begin, end), ledger.lines(begin, end), products, begin, end)


def quarterly_reports(spark: SparkSession, path: str, quarter=None, target: str | None = None) -> DataFrame:
    """Write the five standard reports by quarter and list their sizes.

    With `quarter`, only that quarter is read and its reports replaced in the
    folder `target`; by default all quarters go to a new folder.
    """
    ledger, products = _stored_with_lines(spark, path)
    return runs.write_quarterly_reports(ledger, _ledger(read_feeds(spark, path)).customers, products, target or work_folder(spark, "reports"), quarter)


def quarter_close(spark: SparkSession, path: str, first="2021-03-31", last="2024-09-30", target: str | None = None) -> DataFrame:
    """Close every quarter in turn: keep the ledger as known at its end, and report open value and restated orders.

    Closings are kept in the folder `target`; a run that was stopped goes on there.
    """
    closings = closing.closing_dates(as_date(first), as_date(last))
    return closing.closing_report(runs.close_quarters(read_feeds(spark, path), target or work_folder(spark, "closings"), closings), closings)


# Integrity ---------------------------------------------------------------


def primary_key_violations(spark: SparkSession, path: str) -> DataFrame:
    return checks.primary_key_violations(read_feeds(spark, path))


def foreign_key_orphans(spark: SparkSession, path: str) -> DataFrame:
    return checks.foreign_key_orphans(read_feeds(spark, path))


def holiday_date_duplicates(spark: SparkSession, path: str) -> DataFrame:
    return checks.holiday_date_duplicates(read_feeds(spark, path).holiday_calendar)


def column_violations(spark: SparkSession, path: str) -> DataFrame:
    return checks.column_violations(read_feeds(spark, path))


def ledger_integrity_report(spark: SparkSession, path: str) -> DataFrame:
    """Every violation of a key or column rule, as written to the ledger's report."""
    return runs.write_integrity_report(read_feeds(spark, path), StoredLedger(spark, work_folder(spark, "integrity")))


# Approximate -------------------------------------------------------------


def approx_customers_per_quarter(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_customers_per_quarter(_without_payments(read_feeds(spark, path)).orders)


def approx_overdue_days_quantiles(spark: SparkSession, path: str, begin="2021-01-01", end="2024-06-30") -> DataFrame:
    return approx.approx_overdue_days_quantiles(reports.late_orders(term_backfill(spark, path), begin, end))


def approx_product_heavy_hitters(spark: SparkSession, path: str, begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    ledger, _ = _stored_with_lines(spark, path)
    return approx.approx_product_heavy_hitters(ledger.orders(begin, end), ledger.lines(begin, end), begin, end)


# Models ------------------------------------------------------------------


def late_payment_classifier(spark: SparkSession, path: str, as_of=LAST_QUARTER_END) -> DataFrame:
    """Open orders not yet due on a date, scored by their chance of being paid late or not at all."""
    from termledger.operators import models

    return models.late_payment_scores(_backfilled(known_feeds(read_feeds(spark, path), as_of)), as_of)


def payment_delay_ledger(feeds: Feeds, since) -> DataFrame:
    """All orders with the terms that follow from payments known at the end of the day `since`."""
    return _backfilled(feeds.replace(payment_receipts=known_feeds(feeds, since).payment_receipts))


def payment_delay_forecast(spark: SparkSession, path: str, since=LAST_QUARTER_BEGIN) -> DataFrame:
    """Forecast days to payment of the orders placed since a date, from payments known by then.

    Their terms too follow from those payments alone: what a customer paid
    later is hidden from the ledger that gives them.
    """
    from termledger.operators import models

    return models.payment_delay_forecast(payment_delay_ledger(read_feeds(spark, path), since), since)


def customer_payment_segments(spark: SparkSession, path: str, as_of="2024-09-30", k: int = 4) -> DataFrame:
    """Customers grouped into payment-habit segments over all quarters."""
    from termledger.operators import models

    return models.customer_payment_segments(term_backfill(spark, path), as_of, k)
