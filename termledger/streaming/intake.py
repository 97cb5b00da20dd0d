"""Streaming intake of change feeds into current-version tables.

Each feed stream is reduced by a streaming aggregation keyed on the feed's
key, so the state store keeps exactly one row per key (the newest version)
and every micro-batch touches only the keys it carries. In update mode each
batch emits the keys whose current row changed; `foreachBatch` writes them to
a folder of their own, `<table>/epoch=N`, which a retried batch rewrites
whole. The current table is the newest epoch's row per key. There is no
watermark, so rows of any lateness are accepted, and the checkpoint lets a
stopped query resume without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termledger.operators.payments import usable_receipts
from termledger.schema import FEEDS


def _epoch_writer(table_root: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_root}/epoch={epoch_id}")

    return write


def _start(updates: DataFrame, table_root: str, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = updates.writeStream.outputMode("update").foreachBatch(_epoch_writer(table_root)).option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_version_updates(stream: DataFrame, key: str, version: str = "modified_date") -> DataFrame:
    """Per key, the newest version seen so far (ties broken by the other columns)."""
    others = [c for c in stream.columns if c not in (key, version)]
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("__latest")
    return stream.where(F.col(key).isNotNull()).groupBy(key).agg(latest).select(
        key, *[F.col(f"__latest.{c}").alias(c) for c in [version] + others]
    )


def start_feed_intake(
    stream: DataFrame,
    feed: str,
    key: str,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Keep the current version of every key of a change feed in `table_root`."""
    updates = current_version_updates(stream, key)
    ordered = updates.select(*[f.name for f in FEEDS[feed].fields])
    return _start(ordered, table_root, checkpoint, available_now, name)


def payment_updates(stream: DataFrame) -> DataFrame:
    """Per order, the running summary of its distinct receipts.

    A re-delivered receipt is dropped by streaming deduplication on
    receipt_id, whose state remembers every id, however far apart the copies
    arrive.
    """
    fresh = usable_receipts(stream.dropDuplicates(["receipt_id"]))
    return fresh.groupBy("order_id").agg(
        F.max(F.struct("recorded_at", "receipt_id", "paid_date")).getField("paid_date").alias("paid_date"),
        F.count(F.lit(1)).alias("receipt_count"),
        F.min("paid_date").alias("min_paid_date"),
        F.max("paid_date").alias("max_paid_date"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def start_payment_intake(
    stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Keep each order's current paid date and receipt summary in `table_root`."""
    return _start(payment_updates(stream), table_root, checkpoint, available_now, name)


def read_current(spark: SparkSession, table_root: str, key: str) -> DataFrame:
    """The current table: per key, its row from the newest epoch."""
    rows = spark.read.parquet(table_root)
    newest = Window.partitionBy(key).orderBy(F.col("epoch").desc())
    return rows.withColumn("__rank", F.row_number().over(newest)).where("__rank = 1").drop("__rank", "epoch")


def read_payment_dates(spark: SparkSession, table_root: str) -> DataFrame:
    """current_payment_dates' columns from a payment intake table."""
    cur = read_current(spark, table_root, "order_id")
    return cur.select(
        "order_id",
        "paid_date",
        "receipt_count",
        (F.col("min_paid_date") != F.col("max_paid_date")).alias("corrected"),
        "last_recorded_at",
    )
