"""Accounting for every delivered row after a load.

Each row of a feed is repeated, superseded, rejected or loaded, and falls in the
first class that fits. Feeds are only counted here, by key and version; what was
rejected is read from the quarantine that the load wrote, and what was loaded is
compared with the written tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termledger.operators.load import KEYS
from termledger.operators.payments import usable_receipts
from termledger.sources.feeds import Feeds
from termledger.sources.ledger import StoredLedger

_CLASSES = ["delivered_rows", "repeated_rows", "superseded_rows", "rejected_rows", "loaded_rows"]


def _row(table: str, counts: DataFrame, written: DataFrame, delivered: Column, repeated: Column, superseded: Column, rejected: Column) -> DataFrame:
    """One report row. The rows left over must be as many as were written, or the job fails."""
    loaded = delivered - repeated - superseded - rejected
    differs = F.concat(F.lit(f"{table}: rows loaded and rows written differ: "), loaded.cast("string"), F.lit(" and "), F.col("written").cast("string"))
    # Both sides are one row of counts.
    both = counts.withColumn("one", F.lit(1)).join(F.broadcast(written.agg(F.count("*").alias("written")).withColumn("one", F.lit(1))), "one")
    checked = F.when(loaded == F.col("written"), loaded).otherwise(F.raise_error(differs).cast("long"))
    values = [F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in zip([delivered, repeated, superseded, rejected, checked], _CLASSES)]
    return both.select(F.lit(table).alias("table_name"), *values)


def _change_feed(rows: DataFrame, table: str, rejected: DataFrame, written: DataFrame) -> DataFrame:
    """Copies share key and version; older versions are superseded; a newest row without a key is rejected."""
    key = KEYS[table]
    versions = rows.groupBy(F.col(key).alias("key"), "modified_date").agg(F.count("*").alias("copies"))
    keys = versions.groupBy("key").agg(F.sum("copies").alias("rows"), F.count("*").alias("versions"))
    sums = keys.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("versions"), F.lit(0)).alias("versions"), F.count("*").alias("keys"), F.count_if(F.col("key").isNull()).alias("no_key"))
    counts = sums.withColumn("one", F.lit(1)).join(F.broadcast(_rejected(rejected, table)), "one").drop("one")
    return _row(table, counts, written, F.col("rows"), F.col("rows") - F.col("versions"), F.col("versions") - F.col("keys"), F.col("rejected") + F.col("no_key"))


def _rejected(quarantine: DataFrame, table: str) -> DataFrame:
    rows = quarantine.where(F.col("table_name") == table).select("row_key").distinct()
    return rows.agg(F.count("*").alias("rejected")).withColumn("one", F.lit(1))


def load_reconciliation(feeds: Feeds, ledger: StoredLedger) -> DataFrame:
    """Per source table: all delivered rows, and how many were repeated, superseded, rejected and loaded.

    `ledger` holds what the load of these feeds wrote. The four classes add up
    to the delivered rows; the job fails where the loaded ones are not as many
    as the written table has, or as the ledger has paid orders.
    """
    quarantine, nothing = ledger.table("quarantine"), F.lit(0)
    out = [
        _change_feed(feeds.order_headers, "order_headers", quarantine, ledger.orders()),
        _change_feed(feeds.order_lines, "order_lines", quarantine, ledger.lines()),
    ]
    for table, written in (("territories", "territories"), ("customer_accounts", "customers"), ("product_catalog", "products")):
        counts = getattr(feeds, table).agg(F.count("*").alias("rows")).withColumn("one", F.lit(1)).join(F.broadcast(_rejected(quarantine, table)), "one").drop("one")
        out.append(_row(table, counts, ledger.table(written), F.col("rows"), nothing, nothing, F.col("rejected")))

    days = feeds.holiday_calendar.groupBy("holiday_date").agg(F.count("*").alias("n"))
    counts = days.agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("holiday_date").isNull(), F.col("n")).otherwise(0)).alias("no_date"), F.count("holiday_date").alias("days"))
    out.append(_row("holiday_calendar", counts.na.fill(0), ledger.table("holidays"), F.col("rows"), F.col("rows") - F.col("no_date") - F.col("days"), nothing, F.col("no_date")))

    # Copies of a receipt are equal, so any of them stands for all.
    receipts = feeds.payment_receipts.groupBy("receipt_id").agg(F.count("*").alias("copies"), F.first("order_id").alias("order_id"), F.first("paid_date").alias("paid_date"))
    all_receipts = receipts.agg(F.sum("copies").alias("rows"), F.count("*").alias("receipts")).withColumn("one", F.lit(1))
    matched = usable_receipts(receipts).join(ledger.orders().select("order_id"), "order_id").groupBy("order_id").agg(F.count("*").alias("n"))
    used = matched.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("used"), F.count("*").alias("paid")).withColumn("one", F.lit(1))
    counts = all_receipts.join(F.broadcast(used), "one").drop("one").na.fill(0)
    paid_orders = ledger.orders().where("date_paid IS NOT NULL")
    out.append(
        _row("payment_receipts", counts, paid_orders, F.col("rows"), F.col("rows") - F.col("receipts"), F.col("used") - F.col("paid"), F.col("receipts") - F.col("used"))
    )
    return reduce(DataFrame.unionByName, out)
