"""Plan checks: no Python UDFs, no cartesian products, pruned scans, limits before shuffles."""

import contextlib
import io
import os

import pytest

from termledger.plans import jobs

JOBS = [
    "term_backfill",
    "overdue_payments",
    "customer_statistics",
    "product_statistics",
    "top_products_per_customer",
    "payment_correction_refresh",
    "late_order_refresh",
    "ledger_integrity_report",
    "territory_receivables",
    "quarterly_term_mix",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_and_has_no_cartesian_product(spark, sample, name):
    text = plan_text(getattr(jobs, name)(spark, sample))
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in text, node


def test_range_report_prunes_columns_and_pushes_the_range(spark, sample):
    text = plan_text(jobs.overdue_payments(spark, sample))
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:date,due_date:date,date_paid:date>" in text
    assert "GreaterThanOrEqual(order_date,2023-01-01)" in text


def test_top_products_limit_each_customer_before_the_shuffle(spark, sample):
    assert "WindowGroupLimit" in plan_text(jobs.top_products_per_customer(spark, sample))


def test_term_recurrence_has_no_single_partition_window(spark):
    import datetime as dt

    from termledger.operators.terms import extended_quarters

    rows = [(c, 2021 * 4 + q, dt.date(2021, 3, 31), dt.date(2021, 3, 1), dt.date(2021, 3, 8), None)
            for c in range(5) for q in range(3)]
    cands = spark.createDataFrame(rows, "customer_id long, qi int, qend date, due14 date, due21 date, date_paid date")
    text = plan_text(extended_quarters(cands))
    assert "Window" in text
    assert "SinglePartition" not in text
