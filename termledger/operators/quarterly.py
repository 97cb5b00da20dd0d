"""The standard reports for every quarter at once.

Each report is one grouped job whose groups include the quarter, not a job for
every quarter. It is written by quarter, so running it for one quarter again
replaces only that quarter's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termledger.functions.dates import quarter_end
from termledger.functions.money import truncated_quotient
from termledger.operators.reports import receivable_value
from termledger.operators.terms import assign_terms
from termledger.schema import LONG_TERM, WIDE_MONEY

QUARTER = "quarter_start"
# Reports with the column whose sum checks them, if they have one.
REPORTS = {
    "extended_term_customers": None,
    "stored_extended_term_customers": None,
    "overdue_payments": "overdue_days",
    "customer_statistics": "order_qty",
    "product_statistics": "order_qty",
}


def by_quarter(orders: DataFrame) -> DataFrame:
    return orders.withColumn(QUARTER, F.trunc("order_date", "quarter"))


def extended_term_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Known customers whose recomputed term is the long one, in each quarter in which they ordered."""
    extended = by_quarter(assign_terms(orders)).where(F.col("computed_term") == LONG_TERM).select(QUARTER, "customer_id").distinct()
    return extended.join(customers.select("customer_id"), "customer_id", "left_semi")


def stored_extended_term_customers(orders: DataFrame) -> DataFrame:
    return by_quarter(orders).where(F.col("term_days") == LONG_TERM).select(QUARTER, "customer_id").distinct()


def overdue_payments(orders: DataFrame) -> DataFrame:
    late = by_quarter(orders).where(F.col("date_paid") > F.col("due_date"))
    return late.select(QUARTER, "customer_id", "order_id", F.datediff("date_paid", "due_date").alias("overdue_days"))


def units_bought(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """What each customer bought of each product in each quarter: units, lines and value.

    `due_qty` counts the units of orders that fell due by the quarter's end, and
    is null without such an order. Both statistics follow from these rows.
    """
    is_due = F.coalesce(F.col("due_date") <= quarter_end(F.col("order_date")), F.lit(False)).alias("is_due")
    sold = lines.join(by_quarter(orders).select("order_id", "customer_id", QUARTER, is_due), "order_id")
    return sold.groupBy(QUARTER, "product_id", "customer_id").agg(
        F.sum("order_qty").cast("long").alias("order_qty"),
        F.count("*").alias("line_count"),
        F.sum("line_total").alias("value"),
        F.sum(F.when(F.col("is_due"), F.col("order_qty"))).cast("long").alias("due_qty"),
    )


def customer_statistics(orders: DataFrame, bought: DataFrame, products: DataFrame) -> DataFrame:
    """Each quarter's customer report, over its orders that fell due by its end.

    Value and count are inflated as in the established report. Where a
    customer's orders add up to zero, the receivable index is null. `bought`
    comes from `units_bought`.
    """
    due = by_quarter(orders).where(F.col("due_date") <= quarter_end(F.col("order_date")))
    sums = due.groupBy(QUARTER, "customer_id").agg(F.count("*").alias("n"), F.sum("total_due").alias("value"), F.sum(receivable_value()).alias("weighted"))
    n, value = F.col("n"), F.col("value")
    summary = sums.select(
        QUARTER,
        "customer_id",
        (n.cast("decimal(20,0)") * value).cast(WIDE_MONEY).alias("orders_value"),
        (n * n).alias("number_of_orders"),
        truncated_quotient(F.col("weighted"), F.nullif(value, F.lit(0))).alias("receivable_index"),
    )
    units = bought.where(F.col("due_qty").isNotNull()).select(QUARTER, "customer_id", "product_id", F.col("due_qty").alias("order_qty"))
    named = units.join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
    return summary.unionByName(named, allowMissingColumns=True)


def product_statistics(bought: DataFrame, products: DataFrame) -> DataFrame:
    """Each quarter's product report: units and value a line, then the units and lines of each buyer."""
    sums = bought.groupBy(QUARTER, "product_id").agg(F.sum("order_qty").alias("qty"), F.sum("line_count").alias("lines"), F.sum("value").alias("value"))
    summary = sums.join(products.select("product_id", F.col("name").alias("product_name")), "product_id").select(
        QUARTER, "product_id", "product_name", F.expr("qty div lines").cast("long").alias("avg_qty"), truncated_quotient(F.col("value"), F.col("lines")).alias("avg_value")
    )
    return summary.unionByName(bought.drop("value", "due_qty"), allowMissingColumns=True)


def report_order(name: str) -> list[Column]:
    """The order of a report's rows within a quarter."""
    down = lambda column: F.col(column).desc_nulls_last()
    if name == "customer_statistics":
        return [F.col("customer_id"), down("number_of_orders"), down("order_qty")]
    if name == "product_statistics":
        return [F.col("product_id"), down("product_name"), down("order_qty"), F.col("customer_id")]
    return [F.col("customer_id")]


def list_reports(quarters: DataFrame, written: dict[str, DataFrame]) -> DataFrame:
    """Rows and control total of every report in every quarter, also where it is empty."""
    sums = []
    for name, column in REPORTS.items():
        total = F.coalesce(F.sum(column), F.lit(0)) if column else F.lit(None)
        found = written[name].groupBy(QUARTER).agg(F.count("*").alias("row_count"), total.cast("long").alias("control_total"))
        empty = F.lit(0 if column else None).cast("long")
        sums.append(
            quarters.join(found, QUARTER, "left").select(
                QUARTER, F.lit(name).alias("report_name"), F.coalesce("row_count", F.lit(0)).alias("row_count"), F.coalesce("control_total", empty).alias("control_total")
            )
        )
    return reduce(DataFrame.unionByName, sums)
