import os
import random

from compare import multiset_diff, spark_rows
from termledger.operators.versions import current_versions, split_at, upsert
from termledger.sources.feeds import read_feed


def same(a, b):
    left, right = multiset_diff(spark_rows(a), spark_rows(b.select(*a.columns)))
    assert not left and not right, (left, right)


def test_upsert_reapplied_or_in_pieces_gives_the_same_table(spark, data_root):
    feed = read_feed(spark, os.path.join(data_root, "odd"), "order_headers")
    old, batch = split_at(feed, "modified_date", "2023-06-30 23:59:59")
    target = current_versions(old, "order_id")
    once = upsert(target, batch, "order_id")
    same(once, current_versions(feed, "order_id"))
    same(upsert(once, batch, "order_id"), once)
    pieces = batch.randomSplit([0.3, 0.3, 0.4], seed=3)
    random.Random(1).shuffle(pieces)
    merged = target
    for piece in pieces:
        merged = upsert(merged, piece, "order_id")
    same(merged, once)


def test_line_upsert_keeps_one_row_per_detail(spark, data_root):
    feed = read_feed(spark, os.path.join(data_root, "odd"), "order_lines")
    old, batch = split_at(feed, "modified_date", "2024-03-31 23:59:59")
    out = upsert(current_versions(old, "detail_id"), batch, "detail_id")
    assert out.count() == out.select("detail_id").distinct().count() == feed.select("detail_id").distinct().count()
