"""Sketch-based jobs against exact brute force, within their stated bounds."""

import os

import pytest
from pyspark.sql import functions as F

from termledger.operators import reports
from termledger.plans import jobs


@pytest.fixture(scope="module")
def path(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_customers_within_five_percent_and_exact_when_small(spark, path):
    got = {r.quarter_start: (r.order_count, r.approx_customers) for r in jobs.approx_customers_per_quarter(spark, path).collect()}
    orders = jobs.ledger_load(spark, path)
    exact = {
        r.q: (r.n, r.c)
        for r in orders.groupBy(F.trunc("order_date", "quarter").alias("q"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("c"))
        .collect()
    }
    assert set(got) == set(exact)
    for q, (n, c) in exact.items():
        assert got[q][0] == n
        assert abs(got[q][1] - c) <= 0.05 * c
        if c < 100:
            assert got[q][1] == c


def test_overdue_quantiles_are_values_within_rank_error(spark, path):
    got = {r.quarter_start: r for r in jobs.approx_overdue_days_quantiles(spark, path).collect()}
    ledger = jobs.term_backfill(spark, path)
    overdue = reports.overdue_payments(ledger, "2021-01-01", "2024-06-30").join(ledger.select("order_id", "order_date"), "order_id")
    per_q = {}
    for r in overdue.select(F.trunc("order_date", "quarter").alias("q"), "overdue_days").collect():
        per_q.setdefault(r.q, []).append(r.overdue_days)
    assert set(got) == set(per_q)
    for q, values in per_q.items():
        values.sort()
        n = len(values)
        assert got[q].overdue_orders == n
        for level, v in ((0.5, got[q].p50), (0.9, got[q].p90), (0.99, got[q].p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - level * n) <= 0.01 * n + 1 for r in ranks), (q, level, v)


def test_heavy_hitters_bounds(spark, path):
    got = {r.product_id: r.approx_units for r in jobs.approx_product_heavy_hitters(spark, path).collect()}
    totals = {r.product_id: r.total_qty for r in jobs.product_totals(spark, path).collect()}
    total = sum(totals.values())
    for p, units in totals.items():
        if units >= 0.01 * total:
            assert p in got and abs(got[p] - units) <= 0.001 * total
        if units < 0.009 * total:
            assert p not in got


def test_stand_in_paid_dates_are_spread_and_stable(spark, path):
    a = jobs.payment_date_fill(spark, path)
    offsets = a.select(F.datediff("stand_in_paid_date", "quoted_due_date").alias("d"))
    counts = {r.d: r["count"] for r in offsets.groupBy("d").count().collect()}
    n = sum(counts.values())
    assert n >= 10000
    assert set(counts) == set(range(-9, 10))
    assert all(0.04 <= c / n <= 0.065 for c in counts.values())
    again = jobs.payment_date_fill(spark, path)
    assert sorted(a.collect()) == sorted(again.collect())
    salted = jobs.payment_date_fill(spark, path, salt=1)
    moved = a.join(salted.withColumnRenamed("stand_in_paid_date", "s"), ["order_id", "quoted_due_date"])
    assert moved.where(F.col("s") != F.col("stand_in_paid_date")).count() > 0.5 * n
