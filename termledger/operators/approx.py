"""Approximate aggregates with stated error bounds, from Spark's built-in sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termledger.operators.reports import product_totals

# Quantile sketch accuracy: the rank error is at most 1/10000 of the count.
QUANTILE_ACCURACY = 10000


def approx_customers_per_quarter(orders: DataFrame) -> DataFrame:
    """quarter_start, order_count and the number of distinct customers.

    Orders are first counted per quarter and customer, which Spark combines
    before the shuffle, so small quarters are exact and so are large ones.
    """
    per_customer = orders.groupBy(F.trunc("order_date", "quarter").alias("quarter_start"), "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_customer.groupBy("quarter_start").agg(
        F.sum("n").alias("order_count"), F.count("customer_id").cast("double").alias("approx_customers")
    )


def approx_overdue_days_quantiles(overdue: DataFrame) -> DataFrame:
    """Per order quarter of overdue orders: their count, and days-overdue p50, p90, p99.

    `overdue` holds order_date and overdue_days. Each quantile is a value that
    occurs in the quarter, from a mergeable quantile sketch.
    """
    q = F.percentile_approx("overdue_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_quarter = overdue.groupBy(F.trunc("order_date", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("overdue_orders"), q.alias("__q")
    )
    return per_quarter.select(
        "quarter_start",
        "overdue_orders",
        F.col("__q")[0].cast("int").alias("p50"),
        F.col("__q")[1].cast("int").alias("p90"),
        F.col("__q")[2].cast("int").alias("p99"),
    )


def approx_product_heavy_hitters(ledger: DataFrame, lines: DataFrame, begin, end, share: float = 0.01) -> DataFrame:
    """Products holding at least `share` of all units sold in range, with their units.

    Units per product come from a grouped sum that Spark combines on the map
    side, so each task ships at most one row per product it saw; the total is a
    one-row aggregate of that, broadcast to the product rows. The units are
    exact, which is within any error bound.
    """
    units = product_totals(ledger, lines, begin, end).select("product_id", F.col("total_qty").alias("units"))
    total = units.agg(F.sum("units").alias("__total")).withColumn("__one", F.lit(1))
    joined = units.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
    return joined.where(F.col("units") >= F.col("__total") * F.lit(share)).select(
        "product_id", F.col("units").cast("double").alias("approx_units")
    )
