"""Jobs that write: store the ledger, backfill it, correct it, refresh it.

Each run works on one `StoredLedger`. A result is staged before it replaces
stored quarters, so no run overwrites what it is reading, and only quarters
whose rows change are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termledger.functions.dates import as_date, lit_date, lit_timestamp_ntz, previous_quarter_bounds, quarter_index_of, quarter_start_of_index
from termledger.operators import quarterly, refresh, terms
from termledger.operators.checks import ledger_integrity_report
from termledger.operators.closing import CLOSING
from termledger.operators.load import checked_lines, ledger_orders_from_headers, load_ledger, quarantine_entries, valid_headers
from termledger.operators.maintenance import apply_defaults
from termledger.operators.payments import latest_receipts, usable_receipts
from termledger.operators.versions import current_versions, upsert
from termledger.sources.feeds import Feeds
from termledger.sources.fs import delete_tree, exists, file_states
from termledger.sources.ledger import StoredLedger
from termledger.session import checkpoint_root, fresh_work_dir
from termledger.schema import FEEDS, LEDGER_ORDER
from termledger.sources.store import stage, unstage

# Storing ------------------------------------------------------------------


def write_integrity_report(feeds: Feeds, ledger: StoredLedger, refuse: bool = False) -> DataFrame:
    """Write every violation of a key or column rule, with the time of the report; fail if there are any and `refuse` is set.

    The violations are counted in the written report, so the feeds are not read again for it.
    """
    report = ledger_integrity_report(feeds)
    written = ledger.write_table("violations", apply_defaults(report, {"reported_at": F.localtimestamp()}))
    if refuse and not written.isEmpty():
        raise ValueError(f"{written.count()} integrity violations, for example {written.first().asDict()}")
    return written.select(report.columns)


def store_orders(feeds: Feeds, ledger: StoredLedger, with_terms: bool = True) -> None:
    """Write the valid current orders by quarter, with their terms and due dates if asked."""
    loaded = load_ledger(feeds)
    if not with_terms:
        ledger.write_orders(loaded.orders)
        return
    orders = stage(loaded.orders, "ledger-orders")
    ledger.write_orders(terms.backfill_terms(orders, loaded.holidays))
    unstage(orders)


def store_lines(feeds: Feeds, ledger: StoredLedger) -> None:
    """Write all current lines in one scan: valid ones by their order's quarter, rejected ones with the rules they break."""
    lines = checked_lines(feeds.order_lines, ledger.order_keys(), load_ledger(feeds).products.select("product_id"))
    ledger.write_by_quarter("lines", lines)


def store_ledger(feeds: Feeds, ledger: StoredLedger, with_terms: bool = False, refuse_violations: bool = False) -> StoredLedger:
    """Write all typed ledger tables, and the rows rejected on the way. Running it again gives the same tables.

    With `refuse_violations`, the integrity report is written first and nothing
    else if it has rows.
    """
    if refuse_violations:
        write_integrity_report(feeds, ledger, refuse=True)
    loaded = load_ledger(feeds)
    for name in ("territories", "customers", "products", "holidays"):
        ledger.write_table(name, getattr(loaded, name))
    store_orders(feeds, ledger, with_terms)
    store_lines(feeds, ledger)
    # Rejected lines were written with the lines, so only the other feeds are checked here.
    ledger.write_table("quarantine", loaded.quarantine_without_lines.unionByName(quarantine_entries(ledger.rejected_lines(), "order_lines", "broken")))
    return ledger


# Ledgers stored by this process: what they were made from, and where they are.
_STORED: dict[tuple, StoredLedger] = {}


def stored_ledger(spark: SparkSession, path: str, feeds: Feeds, variant: str = "") -> StoredLedger:
    """The backfilled ledger of the feeds below `path`, stored on first use and read by every later job of this process.

    Its terms are worked out once. When a feed file changes, the ledger is
    stored anew. `variant` tells apart ledgers made from parts of the same feeds.
    """
    states = tuple(file_states(spark, f"{path.rstrip('/')}/{name}.parquet") for name in FEEDS)
    key = (checkpoint_root(spark), path.rstrip("/"), states, variant)
    ledger = _STORED.get(key)
    if ledger is None or not exists(spark, f"{ledger.root}/orders/_SUCCESS"):
        ledger = StoredLedger(spark, fresh_work_dir(spark, "ledger"))
        store_orders(feeds, ledger)
        _STORED[key] = ledger
    return StoredLedger(spark, ledger.root)


def with_lines(ledger: StoredLedger, feeds: Feeds) -> StoredLedger:
    """The ledger with its lines, which are stored on first use."""
    if not ledger.has("lines"):
        store_lines(feeds, ledger)
    return ledger


def remove_stored(spark: SparkSession) -> None:
    """Delete the ledgers that `stored_ledger` stored in this process."""
    while _STORED:
        delete_tree(spark, _STORED.popitem()[1].root)


# Backfilling --------------------------------------------------------------


def seed_quarter(ledger: StoredLedger, holidays: DataFrame, quarter) -> None:
    """Give the stored orders of one quarter the short term and their due dates, for the next quarter to start from."""
    _replace_changed(ledger, terms.seed_terms(ledger.orders(), holidays, quarter))


def resume_backfill(
    ledger: StoredLedger, holidays: DataFrame, begin=None, end=None, as_of=None, quarters_per_step: int = 4, max_steps: int | None = None
) -> int:
    """Give the stored orders their terms, a few quarters at a time, and return the number of steps taken.

    A quarter is done when its orders have due dates. The run starts with the
    first quarter from `begin` on that is not, so one that was stopped goes on
    where it was, and one that was finished does nothing. Without `begin`, the
    first quarter of all is seeded with the short term. `end` bounds the
    quarters' first days (default: all), and nothing happens when it lies after
    `as_of`. Each step reads only its own quarters and the one before.
    `max_steps` stops early.
    """
    quarter = F.trunc("order_date", "quarter")
    is_open = F.col("due_date").isNull() & (F.lit(begin is None) | (F.col("order_date") >= lit_date(begin or dt.date.max)))
    first, last, open_from = ledger.orders().agg(F.min(quarter), F.max("order_date"), F.min(F.when(is_open, quarter))).first()
    if open_from is None:
        return 0
    stop = as_date(end) if end is not None else last + dt.timedelta(days=1)
    if as_of is not None and stop > as_date(as_of):
        return 0
    if begin is None and open_from == first:
        seed_quarter(ledger, holidays, first)
        open_from = quarter_start_of_index(quarter_index_of(first) + 1)
    at, steps = quarter_index_of(open_from), 0
    while quarter_start_of_index(at) < stop and (max_steps is None or steps < max_steps):
        quarters = [q for q in map(quarter_start_of_index, range(at, at + quarters_per_step)) if q < stop]
        known = ledger.orders(quarter_start_of_index(at - 1), quarters[-1])
        done = stage(terms.backfill_range(known, holidays, quarters[0], quarters[-1] + dt.timedelta(days=1)), "backfill")
        ledger.replace_quarters(done, quarters)
        unstage(done)
        at += quarters_per_step
        steps += 1
    return steps


# Corrections and refreshes ------------------------------------------------


def changed_quarters(old: DataFrame, new: DataFrame) -> list[dt.date]:
    """Quarters holding an order that was added, removed or changed between two ledgers.

    One full outer join on order_id with NULL-safe comparisons; an order that
    moved between quarters marks both.
    """
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in old.columns])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in old.columns])
    joined = o.join(n, F.col("o_order_id") == F.col("n_order_id"), "full_outer")
    same = F.lit(True)
    for c in old.columns:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    diff = joined.where(~same)
    quarters = diff.select(F.explode(F.array(F.trunc("o_order_date", "quarter"), F.trunc("n_order_date", "quarter"))).alias("q"))
    # One row per quarter: small and bounded by the calendar.
    return sorted(r.q for r in quarters.where(F.col("q").isNotNull()).distinct().collect())


def _replace_changed(ledger: StoredLedger, new: DataFrame, old: DataFrame | None = None, newest_first: bool = False) -> list[dt.date]:
    """Stage `new` and write the quarters in which it differs from the stored orders, or from `old`, a part of them; return them."""
    staged = stage(new, "refresh")
    quarters = changed_quarters(ledger.orders() if old is None else old, staged)
    if quarters:
        ledger.replace_quarters(staged, quarters, newest_first)
    unstage(staged)
    return quarters


def correct_payments(ledger: StoredLedger, later_receipts: DataFrame) -> list[dt.date]:
    """Write later paid dates over the stored ones, terms untouched; return the quarters that were written."""
    return _replace_changed(ledger, refresh.payment_corrections_apply(ledger.orders(), later_receipts))


def refresh_payments(ledger: StoredLedger, holidays: DataFrame, later_receipts: DataFrame) -> list[dt.date]:
    """Apply receipts recorded after the ledger was stored and refresh the quarters they reach."""
    # A paid date is what tells that a customer has to be refreshed, so it may only change after all that follows from it.
    return _replace_changed(ledger, refresh.payment_correction_refresh(ledger.orders(), holidays, later_receipts), newest_first=True)


def refresh_orders(
    ledger: StoredLedger, current_headers: DataFrame, later_headers: DataFrame, customers: DataFrame, receipts: DataFrame, holidays: DataFrame
) -> list[dt.date]:
    """Merge header versions recorded after the ledger was stored and refresh the quarters they reach."""
    return _replace_changed(ledger, refresh.late_order_refresh(ledger.orders(), current_headers, later_headers, customers, receipts, holidays))


def refresh_quarter(ledger: StoredLedger, holidays: DataFrame, quarter) -> list[dt.date]:
    """Recompute one stored quarter from the one before it; return the quarters that were written."""
    before = previous_quarter_bounds(lit_date(quarter))[0]
    return _replace_changed(ledger, terms.refresh_quarter(ledger.orders(before, quarter), holidays, quarter), ledger.orders(before, quarter))


def merge_changes(current: DataFrame, batch: DataFrame, key: str, path: str) -> DataFrame:
    """Merge a batch into a current table and write the result to the new folder `path`; merging it again changes nothing."""
    upsert(current_versions(current, key), batch, key).write.mode("errorifexists").parquet(path)
    return current.sparkSession.read.parquet(path)


# Reports ------------------------------------------------------------------


def write_quarterly_reports(ledger: StoredLedger, customers: DataFrame, products: DataFrame, path: str, quarter=None) -> DataFrame:
    """Write each standard report below `path`, by quarter, and return its rows and control totals.

    With `quarter`, that quarter alone is read (and the one before it, from
    which terms follow), and only its reports are replaced.
    """
    spark = ledger.spark
    orders, lines = ledger.orders(quarter, quarter), ledger.lines(quarter, quarter)
    with_before = ledger.orders(previous_quarter_bounds(lit_date(quarter))[0], quarter) if quarter else orders
    # Both statistics read these rows, so lines are joined to their orders once.
    bought = stage(quarterly.units_bought(orders, lines), "units-bought")
    reports = {
        "extended_term_customers": quarterly.extended_term_customers(with_before, customers),
        "stored_extended_term_customers": quarterly.stored_extended_term_customers(orders),
        "overdue_payments": quarterly.overdue_payments(orders),
        "customer_statistics": quarterly.customer_statistics(orders, bought, products),
        "product_statistics": quarterly.product_statistics(bought, products),
    }
    in_scope = F.lit(True) if quarter is None else F.col(quarterly.QUARTER) == F.trunc(lit_date(quarter), "quarter")
    written = {}
    for name, rows in reports.items():
        order = quarterly.report_order(name)
        sorted_rows = rows.where(in_scope).repartitionByRange(quarterly.QUARTER, *order).sortWithinPartitions(quarterly.QUARTER, *order)
        sorted_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(quarterly.QUARTER).parquet(f"{path}/{name}")
        schema = T.StructType([f for f in rows.schema if f.name != quarterly.QUARTER] + [T.StructField(quarterly.QUARTER, T.DateType())])
        written[name] = spark.read.schema(schema).parquet(f"{path}/{name}").where(in_scope)
    unstage(bought)
    quarters = quarterly.by_quarter(orders).select(quarterly.QUARTER).distinct()
    return quarterly.list_reports(quarters, written)


# Closings -----------------------------------------------------------------


def _end_of(day: dt.date) -> Column:
    return lit_timestamp_ntz(day + dt.timedelta(days=1))


def close_quarters(feeds: Feeds, path: str, closings: list[dt.date]) -> DataFrame:
    """Store the ledger as known at each closing below `path`, and return all of them with their `closing_date`.

    A closing reads only feed rows recorded since the one before it, and merges
    them into the current headers and receipts that the one before left. The
    ledger is written last: a closing without a finished ledger was stopped and
    is done anew, and those before it are kept. What the closing before left is
    deleted once nothing needs it, if this run wrote it.
    """
    spark = feeds.order_headers.sparkSession
    own, before = set(), None
    for day in closings:
        at = StoredLedger(spark, f"{path}/state/{day.isoformat()}")
        ledger = f"{path}/ledger/{CLOSING}={day.isoformat()}"
        if not exists(spark, f"{ledger}/_SUCCESS"):
            headers = feeds.order_headers.drop("quoted_due_date").where(F.col("modified_date") < _end_of(day))
            receipts = usable_receipts(feeds.payment_receipts.where(F.col("recorded_at") < _end_of(day)))
            if before is not None:
                headers = headers.where(F.col("modified_date") >= _end_of(before[0]))
                receipts = receipts.where(F.col("recorded_at") >= _end_of(before[0]))
                headers = before[1].table("headers").unionByName(headers)
                receipts = before[1].table("receipts").unionByName(receipts)
            # Both tables have one row for each order from here on, so no version has to be picked again.
            headers = at.write_table("headers", current_versions(headers, "order_id"))
            paid = at.write_table("receipts", latest_receipts(receipts)).select("order_id", F.col("paid_date").alias("date_paid"))
            own.add(at.root)
            loaded = load_ledger(feeds)
            valid, _ = valid_headers(headers, loaded.customers.select("customer_id"))
            orders = stage(ledger_orders_from_headers(valid, paid), "closing-orders")
            terms.backfill_terms(orders, loaded.holidays).write.mode("overwrite").parquet(ledger)
            unstage(orders)
        if before is not None and before[1].root in own:
            delete_tree(spark, before[1].root)
        before = day, at
    schema = T.StructType([*LEDGER_ORDER.fields, T.StructField(CLOSING, T.DateType())])
    return spark.read.schema(schema).option("basePath", f"{path}/ledger").parquet(*[f"{path}/ledger/{CLOSING}={day.isoformat()}" for day in closings])
