"""Streaming jobs run to completion over the feeds below a folder.

Each job reads its feeds as file streams with an available-now trigger, so it
processes everything present and stops; with a processing-time trigger the
same queries run continuously. State, stream checkpoints and output tables
go to a new folder below the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termledger.functions.calendar import distinct_holidays
from termledger.operators.load import valid_dimensions
from termledger.sources.store import work_folder
from termledger.sources.feeds import read_feeds
from termledger.streaming import intake
from termledger.streaming.ledger_stream import LedgerMaintainer, read_ledger, read_overdue, start_ledger_stream
from termledger.streaming.sources import feed_stream, state_session


def _feed_file(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def run_header_intake(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Stream order headers from `source` into a current table below `root`; return it."""
    stream = feed_stream(state_session(spark), source, "order_headers", max_files)
    intake.start_feed_intake(stream, "order_headers", "order_id", f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return intake.read_current(spark, f"{root}/table", "order_id")


def run_line_intake(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    stream = feed_stream(state_session(spark), source, "order_lines", max_files)
    intake.start_feed_intake(stream, "order_lines", "detail_id", f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return intake.read_current(spark, f"{root}/table", "detail_id")


def run_payment_intake(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    stream = feed_stream(state_session(spark), source, "payment_receipts", max_files)
    intake.start_payment_intake(stream, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return intake.read_payment_dates(spark, f"{root}/table")


def run_ledger_stream(
    spark: SparkSession,
    static_path: str,
    header_source: str,
    receipt_source: str,
    root: str,
    max_files: int | None = None,
    overdue_range=None,
) -> str:
    """Maintain the ledger from streamed headers and receipts; return `root`."""
    feeds = read_feeds(spark, static_path)
    _, _, customers, _ = valid_dimensions(feeds.territories, feeds.customer_accounts)
    maintainer = LedgerMaintainer(
        root, customers.select("customer_id"), distinct_holidays(feeds.holiday_calendar), overdue_range
    )
    session = state_session(spark)
    headers = feed_stream(session, header_source, "order_headers", max_files)
    receipts = feed_stream(session, receipt_source, "payment_receipts", max_files)
    start_ledger_stream(headers, receipts, maintainer, f"{root}/checkpoint").awaitTermination()
    return root


def streaming_header_intake(spark: SparkSession, path: str) -> DataFrame:
    """Current version of every order, kept by a stream over the header feed."""
    return run_header_intake(spark, _feed_file(path, "order_headers"), work_folder(spark, "header-intake"))


def streaming_line_intake(spark: SparkSession, path: str) -> DataFrame:
    """Current version of every order line, kept by a stream over the line feed."""
    return run_line_intake(spark, _feed_file(path, "order_lines"), work_folder(spark, "line-intake"))


def streaming_payment_intake(spark: SparkSession, path: str) -> DataFrame:
    """Each order's current paid date, kept by a stream over the receipt feed."""
    return run_payment_intake(spark, _feed_file(path, "payment_receipts"), work_folder(spark, "payment-intake"))


def streaming_term_assignment(spark: SparkSession, path: str) -> DataFrame:
    """The backfilled ledger, maintained as headers and receipts stream in."""
    root = run_ledger_stream(
        spark, path, _feed_file(path, "order_headers"), _feed_file(path, "payment_receipts"),
        work_folder(spark, "ledger-stream"),
    )
    return read_ledger(spark, root)


def streaming_overdue_monitor(spark: SparkSession, path: str, begin="2021-01-01", end="2024-06-30") -> DataFrame:
    """Overdue orders, maintained as headers and receipts stream in."""
    root = run_ledger_stream(
        spark, path, _feed_file(path, "order_headers"), _feed_file(path, "payment_receipts"),
        work_folder(spark, "overdue-stream"), overdue_range=(begin, end),
    )
    return read_overdue(spark, root)
