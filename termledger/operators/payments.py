"""Paid dates: from the receipt feed, or made up from the quoted due date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termledger.operators.versions import latest_per_key


def usable_receipts(payment_receipts: DataFrame) -> DataFrame:
    """Receipts that can pay an order: order_id and paid_date both present."""
    return payment_receipts.where(F.col("order_id").isNotNull() & F.col("paid_date").isNotNull())


def latest_receipts(payment_receipts: DataFrame) -> DataFrame:
    """Each order's latest usable receipt.

    Latest means latest recorded_at, then highest receipt_id; a later receipt
    is a correction that supersedes the earlier ones.
    """
    return latest_per_key(
        usable_receipts(payment_receipts),
        "order_id",
        [F.col("recorded_at").desc_nulls_last(), F.col("receipt_id").desc_nulls_last()],
    )


def paid_dates(payment_receipts: DataFrame) -> DataFrame:
    """order_id, date_paid: the paid date of each order's latest receipt."""
    return latest_receipts(payment_receipts).select("order_id", F.col("paid_date").alias("date_paid"))


def current_payment_dates(payment_receipts: DataFrame) -> DataFrame:
    """One row per paid order: current paid_date, receipt_count, corrected, last_recorded_at.

    Receipts without order or paid date are ignored and a re-delivered receipt
    counts once. `corrected` marks orders whose receipts carry more than one
    distinct paid date. One aggregation on order_id does all of it: the
    current receipt is the maximum of (recorded_at, receipt_id, paid_date).
    """
    usable = usable_receipts(payment_receipts)
    # Rows sharing a receipt_id are copies, so after this every row is one receipt.
    per_receipt = usable.select("order_id", "receipt_id", "paid_date", "recorded_at").distinct()
    latest = F.max(F.struct("recorded_at", "receipt_id", "paid_date"))
    return per_receipt.groupBy("order_id").agg(
        latest.getField("paid_date").alias("paid_date"),
        F.count(F.lit(1)).alias("receipt_count"),
        (F.min("paid_date") != F.max("paid_date")).alias("corrected"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def offset_hash(order_id: Column, salt: int) -> Column:
    """A stable 64-bit hash of the order key and a salt."""
    return F.xxhash64(order_id, F.lit(int(salt)).cast("long"))


def stand_in_paid_date(anchor: Column, order_id: Column, salt: int = 0, spread: int = 9) -> Column:
    """One of the 2 * spread + 1 days around `anchor`, chosen by a hash of the order.

    The choice depends only on the order key and the salt, so reruns and task
    retries give the same date.
    """
    width = 2 * spread + 1
    return F.date_add(anchor, (F.pmod(offset_hash(order_id, salt), F.lit(width)) - spread).cast("int"))
