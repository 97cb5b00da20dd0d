"""Every state an order has had in the ledger, with the time it was known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termledger.operators.load import rule_flags, with_parent_check
from termledger.operators.payments import usable_receipts

_VALUES = ["customer_id", "territory_id", "total_due", "order_date"]


def ledger_history(order_headers: DataFrame, payment_receipts: DataFrame, valid_customer_ids: DataFrame) -> DataFrame:
    """One row per order and span of time in which the ledger held it with the same values.

    `known_from` is when the span began, and `known_to` when a value changed or
    the order left the ledger; null while it lasts. The ledger known at a moment
    is the rows whose span holds it. An order has a handful of header versions
    and receipts, so the windows over them stay short.
    """
    flagged = with_parent_check(rule_flags(order_headers, "order_headers"), "customer_id", valid_customer_ids, "customer_id")
    values = F.struct(*[(F.to_date(c) if c == "order_date" else F.col(c)).alias(c) for c in _VALUES])
    header = F.struct((F.size("__broken") == 0).alias("valid"), values.alias("values"))
    receipt = F.struct("receipt_id", "paid_date")
    versions = flagged.where("order_id IS NOT NULL").select("order_id", F.col("modified_date").alias("at"), header.alias("header"))
    payments = usable_receipts(payment_receipts).select("order_id", F.col("recorded_at").alias("at"), receipt.alias("receipt"))
    # Rows of one order and time are copies, but for receipts, of which the highest id counts.
    moments = versions.unionByName(payments, allowMissingColumns=True).groupBy("order_id", "at").agg(F.max("header").alias("header"), F.max("receipt").alias("receipt"))
    in_time = Window.partitionBy("order_id").orderBy("at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = moments.select("order_id", "at", F.last("header", ignorenulls=True).over(so_far).alias("header"), F.last("receipt", ignorenulls=True).over(so_far).alias("receipt"))
    state = F.when(F.col("header.valid"), F.struct("header.values.*", F.col("receipt.paid_date").alias("date_paid")))
    states = known.select("order_id", "at", state.alias("state"))
    changes = states.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    spans = changes.withColumn("known_to", F.lead("at").over(in_time)).where("state IS NOT NULL")
    return spans.select("order_id", "state.*", F.col("at").alias("known_from"), "known_to")
