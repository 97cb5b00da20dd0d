"""Table maintenance: holiday table, stand-in paid dates, feed audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termledger.functions.dates import as_date, quarter_end
from termledger.operators.payments import stand_in_paid_date
from termledger.sources.store import stage


def assign_surrogate_keys(existing: DataFrame, added: DataFrame, key: str, order_by: str) -> DataFrame:
    """Number rows of `added` after the largest `key` of `existing`, in `order_by` order and without gaps.

    Supplied ids are kept. The new rows are dealt into ranges of `order_by`;
    each range is numbered on its own and starts after the rows of the ranges
    before it, so no task sees all new rows. Only the number of rows in each
    range is brought together.
    """
    ranges = stage(added.repartitionByRange(order_by).withColumn("__range", F.spark_partition_id()), "surrogate-keys")
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("__range").agg(F.count("*").alias("__rows")).select("__range", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("__top")).withColumn("__one", F.lit(1))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(order_by))
    # One row for each range, and one row: small whatever the tables' size.
    joined = ranges.withColumns({"__place": place, "__one": F.lit(1)}).join(F.broadcast(starts), "__range").join(F.broadcast(top), "__one")
    return joined.withColumn(key, F.col("__top") + F.col("__before") + F.col("__place")).drop("__range", "__before", "__place", "__top", "__one")


def load_holidays(spark, dates, existing: DataFrame | None = None) -> DataFrame:
    """A holiday table from literal dates: one row per distinct date, ids numbered in date order.

    With `existing`, its ids are kept and new dates are numbered after its largest id.
    """
    base = existing if existing is not None else spark.createDataFrame([], "holiday_id long, holiday_date date")
    return holiday_table_build(base, list(dates))


def apply_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Add each absent column of `defaults` with its value; present columns, NULLs included, stay.

    A value may be a Python literal (for example an `as_of` timestamp, so that
    reruns repeat) or a Column such as `F.localtimestamp()`.
    """
    from pyspark.sql import Column

    missing = {
        name: (value if isinstance(value, Column) else F.lit(value))
        for name, value in defaults.items()
        if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def update_where(df: DataFrame, condition, assignments: dict) -> DataFrame:
    """Set columns on rows matching `condition` and leave the other rows as they are."""
    cond = F.coalesce(condition, F.lit(False))
    return df.withColumns(
        {name: F.when(cond, value if not isinstance(value, (int, float, str)) else F.lit(value)).otherwise(F.col(name))
         for name, value in assignments.items()}
    )


def holiday_table_build(holiday_calendar: DataFrame, extra: list | tuple = ()) -> DataFrame:
    """One row per distinct non-null holiday date, keeping the smallest supplied id.

    Dates in `extra` not already present get the next ids after the largest
    existing id, in date order.
    """
    spark = holiday_calendar.sparkSession
    known = (
        holiday_calendar.where(F.col("holiday_date").isNotNull())
        .groupBy("holiday_date")
        .agg(F.min("holiday_id").alias("holiday_id"))
    )
    extra_days = sorted({as_date(d) for d in extra})
    if not extra_days:
        return known.select("holiday_date", "holiday_id")
    added = spark.createDataFrame([(d,) for d in extra_days], "holiday_date date").join(
        known.select("holiday_date"), "holiday_date", "left_anti"
    )
    numbered = assign_surrogate_keys(holiday_calendar, added, "holiday_id", "holiday_date")
    return known.select("holiday_date", "holiday_id").unionByName(numbered.select("holiday_date", "holiday_id"))


def payment_date_fill(current_headers: DataFrame, ledger: DataFrame, salt: int = 0) -> DataFrame:
    """Stand-in paid dates: one of the 19 days within nine days of the quoted due date."""
    quoted = current_headers.select("order_id", F.to_date("quoted_due_date").alias("quoted_due_date"))
    rows = quoted.join(ledger.select("order_id"), "order_id", "left_semi")
    return rows.select(
        "order_id",
        "quoted_due_date",
        stand_in_paid_date(F.col("quoted_due_date"), F.col("order_id"), salt).alias("stand_in_paid_date"),
    )


def late_arrivals(order_headers: DataFrame) -> DataFrame:
    """Orders whose first header version arrived after their order quarter had ended."""
    per_order = order_headers.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("modified_date").alias("first_seen"),
        F.max(F.struct(F.col("modified_date"), F.col("order_date"))).getField("order_date").alias("current_date"),
    )
    dated = per_order.where(F.col("current_date").isNotNull()).withColumn(
        "order_date", F.to_date("current_date")
    )
    days = F.datediff(F.to_date("first_seen"), quarter_end(F.col("order_date")))
    return dated.where(days >= 1).select("order_id", "order_date", "first_seen", days.alias("days_late"))


def orphan_receipts(payment_receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Receipts whose order is NULL or not a ledger order; a re-delivered receipt once."""
    receipts = payment_receipts.select("receipt_id", "order_id", "paid_date", "recorded_at")
    unmatched = receipts.join(ledger.select("order_id"), "order_id", "left_anti").select(
        "receipt_id", "order_id", "paid_date", "recorded_at"
    )
    return unmatched.dropDuplicates(["receipt_id"])


def orders_without_lines(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Ledger orders with no ledger line."""
    return ledger.join(lines.select("order_id"), "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "total_due"
    )
