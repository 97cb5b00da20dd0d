"""Streaming jobs fed one file per micro-batch, in shuffled order and across a restart."""

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import multiset_diff, spark_rows
from termledger.operators import reports
from termledger.plans import jobs, streams


def split_feed(data_root, name, folders, parts, seed=0):
    """Write the feed's rows, shuffled, as `parts` files spread over `folders` in order."""
    table = pq.read_table(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    chunks = [order[i::parts] for i in range(parts)]
    for i, chunk in enumerate(chunks):
        folder = folders[min(i * len(folders) // parts, len(folders) - 1)]
        os.makedirs(folder, exist_ok=True)
        pq.write_table(table.take(chunk), os.path.join(folder, f"part-{i:03d}.parquet"))


def same(a, b):
    a = a.select(*b.columns)
    left, right = multiset_diff(spark_rows(a), spark_rows(b))
    assert not left and not right, (left, right)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_header_intake_in_batches_with_restart(spark, data_root, work):
    feed = os.path.join(work, "feed")
    split_feed(data_root, "order_headers", [feed], 4, seed=1)
    first = streams.run_header_intake(spark, feed, os.path.join(work, "state"), max_files=1)
    assert first.count() > 0
    # New files land after the stop; the restarted query reads only those.
    split_feed(data_root, "order_headers", [os.path.join(work, "more")], 3, seed=2)
    for f in sorted(os.listdir(os.path.join(work, "more"))):
        os.rename(os.path.join(work, "more", f), os.path.join(feed, "late-" + f))
    final = streams.run_header_intake(spark, feed, os.path.join(work, "state"), max_files=2)
    same(final, jobs.order_header_upsert(spark, os.path.join(data_root, "sf0.001")))


def test_line_intake_in_batches(spark, data_root, work):
    feed = os.path.join(work, "feed")
    split_feed(data_root, "order_lines", [feed], 3, seed=3)
    got = streams.run_line_intake(spark, feed, os.path.join(work, "state"), max_files=1)
    same(got, jobs.order_line_upsert(spark, os.path.join(data_root, "sf0.001")))


def test_payment_intake_drops_redelivered_receipts(spark, data_root, work):
    feed = os.path.join(work, "feed")
    split_feed(data_root, "payment_receipts", [feed], 3, seed=4)
    # Re-deliver the whole feed once more, long after the first copies.
    split_feed(data_root, "payment_receipts", [os.path.join(work, "again")], 2, seed=5)
    for f in sorted(os.listdir(os.path.join(work, "again"))):
        os.rename(os.path.join(work, "again", f), os.path.join(feed, "z-" + f))
    got = streams.run_payment_intake(spark, feed, os.path.join(work, "state"), max_files=1)
    same(got, jobs.current_payment_dates(spark, os.path.join(data_root, "sf0.001")))


def test_ledger_stream_equals_backfill(spark, data_root, work):
    sample = os.path.join(data_root, "sf0.001")
    heads, pays = os.path.join(work, "headers"), os.path.join(work, "receipts")
    split_feed(data_root, "order_headers", [heads], 3, seed=6)
    split_feed(data_root, "payment_receipts", [pays], 3, seed=7)
    root = streams.run_ledger_stream(
        spark, sample, heads, pays, os.path.join(work, "state"), max_files=1, overdue_range=("2021-01-01", "2024-06-30")
    )
    from termledger.streaming.ledger_stream import read_ledger, read_overdue

    backfill = jobs.term_backfill(spark, sample)
    same(read_ledger(spark, root), backfill)
    same(read_overdue(spark, root), reports.overdue_payments(backfill, "2021-01-01", "2024-06-30"))
    # A late correction rewrites the bucket of its customer only.
    import datetime as dt

    import pyarrow as pa

    target = backfill.where("order_date >= '2024-04-01' and date_paid is not null").orderBy("order_id").first()
    # A made-up correcting receipt, recorded after the feed ends.
    late = pa.table(
        {
            "receipt_id": pa.array([10**12], pa.int64()),
            "order_id": pa.array([target.order_id], pa.int64()),
            "paid_date": pa.array([target.date_paid + dt.timedelta(days=30)], pa.date32()),
            "recorded_at": pa.array([dt.datetime(2024, 12, 1)], pa.timestamp("us")),
        }
    )
    pq.write_table(late, os.path.join(pays, "part-999.parquet"))
    ledger = os.path.join(root, "ledger")
    files = lambda: {b: set(os.listdir(os.path.join(ledger, b))) for b in os.listdir(ledger) if "=" in b}
    before = files()
    streams.run_ledger_stream(spark, sample, heads, pays, os.path.join(work, "state"), max_files=1)
    after = files()
    assert len([b for b in after if after[b] != before.get(b)]) == 1 < len(after)
    got = {r.order_id: r.date_paid for r in read_ledger(spark, root).where(f"order_id = {target.order_id}").collect()}
    assert got == {target.order_id: target.date_paid + dt.timedelta(days=30)}
