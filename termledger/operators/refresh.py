"""Incremental maintenance of a backfilled ledger.

Late receipts and late or revised order headers change a few orders. A
change in quarter q can alter the terms of q + 1 onwards for that customer
only, so each job finds the changed orders, takes per customer the first
quarter the change reaches, and recomputes just those customers from there
with `refresh_from`, reading the stored state of the quarter before. Every
other row passes through untouched. The result equals a full backfill over
the complete feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termledger.functions.dates import quarter_index
from termledger.operators.load import ledger_orders_from_headers, valid_headers
from termledger.operators.maintenance import update_where
from termledger.operators.payments import paid_dates
from termledger.operators.terms import refresh_from
from termledger.operators.versions import current_versions
from termledger.schema import LEDGER_COLUMNS
from termledger.sources.store import stage


def _apply_payments(ledger: DataFrame, later_receipts: DataFrame) -> DataFrame:
    """The ledger with `__changed` marking orders whose paid date moves."""
    latest = paid_dates(later_receipts).withColumnRenamed("date_paid", "__new_paid")
    moved = F.col("__new_paid").isNotNull() & ~F.col("__new_paid").eqNullSafe(F.col("date_paid"))
    joined = ledger.join(latest, "order_id", "left").withColumn("__changed", moved)
    return update_where(joined, F.col("__changed"), {"date_paid": F.col("__new_paid")}).drop("__new_paid")


def payment_corrections_apply(ledger: DataFrame, later_receipts: DataFrame) -> DataFrame:
    """Overwrite paid dates from receipts recorded after the ledger was built; terms stay.

    `later_receipts` holds only receipts recorded after the cutoff; their latest
    usable receipt per order supersedes anything recorded before. Receipts of
    orders outside the ledger are ignored.
    """
    return _apply_payments(ledger, later_receipts).select(*LEDGER_COLUMNS)


def payment_correction_refresh(ledger: DataFrame, holidays: DataFrame, later_receipts: DataFrame) -> DataFrame:
    """Apply later receipts, then refresh every quarter the changed paid dates reach."""
    applied = _apply_payments(ledger, later_receipts)
    applied = stage(applied, "paid-orders")
    starts = (
        applied.where("__changed")
        .groupBy("customer_id")
        .agg((F.min(quarter_index(F.col("order_date"))) + 1).alias("from_qi"))
    )
    return refresh_from(applied.select(*LEDGER_COLUMNS), holidays, starts)


def late_order_refresh(
    ledger: DataFrame,
    current_headers: DataFrame,
    later_headers: DataFrame,
    valid_customer_ids: DataFrame,
    payment_receipts: DataFrame,
    holidays: DataFrame,
) -> DataFrame:
    """Merge header versions recorded after the ledger was built and cascade term changes.

    `current_headers` are the current raw header versions the ledger was built
    from, `later_headers` the rows recorded since. Per order the newest version
    wins; an order whose newest version is invalid leaves the ledger. Each
    touched customer is recomputed from the earliest quarter an old or new
    version of a touched order falls in.
    """
    touched = later_headers.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    merged = current_versions(
        current_headers.join(touched, "order_id", "left_semi").unionByName(later_headers), "order_id"
    )
    new_valid, _ = valid_headers(merged, valid_customer_ids)
    # Both the first quarters to recompute and the new ledger read the merged rows.
    new_rows = stage(ledger_orders_from_headers(new_valid, paid_dates(payment_receipts)), "merged-orders")
    old_rows = ledger.join(touched, "order_id", "left_semi")
    starts = (
        old_rows.select("customer_id", "order_date")
        .unionByName(new_rows.select("customer_id", "order_date"))
        .groupBy("customer_id")
        .agg(F.min(quarter_index(F.col("order_date"))).alias("from_qi"))
    )
    base = ledger.join(touched, "order_id", "left_anti").unionByName(new_rows)
    return refresh_from(stage(base, "merged-ledger"), holidays, stage(starts, "refresh-starts"))


def ledger_snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Orders in both ledgers whose term, due date or paid date differ (NULL equals NULL)."""
    o = old.select(
        "order_id",
        "customer_id",
        F.col("term_days").alias("old_term"),
        F.col("due_date").alias("old_due_date"),
        F.col("date_paid").alias("old_date_paid"),
    )
    n = new.select(
        "order_id",
        F.col("term_days").alias("new_term"),
        F.col("due_date").alias("new_due_date"),
        F.col("date_paid").alias("new_date_paid"),
    )
    same = (
        F.col("old_term").eqNullSafe(F.col("new_term"))
        & F.col("old_due_date").eqNullSafe(F.col("new_due_date"))
        & F.col("old_date_paid").eqNullSafe(F.col("new_date_paid"))
    )
    return o.join(n, "order_id").where(~same).select(
        "order_id", "customer_id", "old_term", "new_term", "old_due_date", "new_due_date", "old_date_paid", "new_date_paid"
    )


def apply_order_updates(
    ledger: DataFrame,
    updates: DataFrame,
    valid_customer_ids: DataFrame,
    holidays: DataFrame,
) -> DataFrame:
    """Fold the complete current state of some orders into a backfilled ledger.

    `updates` holds, per touched order_id, its current header version (the
    order_headers columns, NULL when no header has arrived) and `date_paid`, the
    paid date of its latest usable receipt so far (NULL when none). An order
    whose header columns change, appear or become invalid is replaced and its
    customer recomputed from its old or new quarter, whichever is first; an
    order whose paid date alone changes keeps its term and due date and its
    customer is recomputed from the next quarter. Unchanged orders stay.
    """
    headers = updates.where(F.col("order_id").isNotNull() & F.col("modified_date").isNotNull()).drop("date_paid")
    valid, _ = valid_headers(headers, valid_customer_ids)
    new_rows = ledger_orders_from_headers(valid, updates.select("order_id", "date_paid"))
    old_rows = ledger.join(updates.select("order_id"), "order_id", "left_semi")
    o = old_rows.select(*[F.col(c).alias(f"o_{c}") for c in LEDGER_COLUMNS])
    n = new_rows.select(*[F.col(c).alias(f"n_{c}") for c in LEDGER_COLUMNS])
    both = o.join(n, F.col("o_order_id") == F.col("n_order_id"), "full_outer")
    header_cols = ["order_id", "customer_id", "territory_id", "total_due", "order_date"]
    same_header = F.lit(True)
    for c in header_cols:
        same_header = same_header & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    same_paid = F.col("o_date_paid").eqNullSafe(F.col("n_date_paid"))
    diff = stage(both.where(~same_header | ~same_paid).withColumn("__header_changed", ~same_header), "changed-orders")

    def pick(c: str):
        if c == "date_paid":
            return F.col("n_date_paid")
        return F.when(F.col("__header_changed"), F.col(f"n_{c}")).otherwise(F.col(f"o_{c}"))

    replaced = diff.where(F.col("n_order_id").isNotNull()).select(*[pick(c).alias(c) for c in LEDGER_COLUMNS])
    changed_ids = diff.select(F.coalesce("o_order_id", "n_order_id").alias("order_id"))
    base = ledger.join(changed_ids, "order_id", "left_anti").unionByName(replaced)

    def q(c: str):
        return quarter_index(F.col(c))

    starts = (
        diff.where("__header_changed AND o_order_id IS NOT NULL").select(
            F.col("o_customer_id").alias("customer_id"), q("o_order_date").alias("from_qi")
        )
        .unionByName(
            diff.where("__header_changed AND n_order_id IS NOT NULL").select(
                F.col("n_customer_id").alias("customer_id"), q("n_order_date").alias("from_qi")
            )
        )
        .unionByName(
            diff.where("NOT __header_changed").select(
                F.col("n_customer_id").alias("customer_id"), (q("n_order_date") + 1).alias("from_qi")
            )
        )
        .groupBy("customer_id")
        .agg(F.min("from_qi").alias("from_qi"))
    )
    return refresh_from(stage(base, "merged-ledger"), holidays, starts)
