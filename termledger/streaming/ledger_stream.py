"""A ledger kept current while order headers and receipts stream in.

Both feeds are read as streams, unioned, and aggregated by order_id in update
mode: the state store keeps, per order, its newest header version, its latest
usable receipt (latest recorded_at, then highest receipt_id) and the customers
it was ever booked on, so re-delivered rows change nothing and rows of any
lateness are merged where they belong. Each micro-batch therefore carries the
complete current state of exactly the orders it touched.

The ledger is one Parquet table partitioned by a hash of the customer. A
customer's terms depend on its own orders alone, so a batch reads and replaces
only the buckets of the customers it touches, and recomputes only those
customers, from the first quarter a change reaches. The overdue orders lie
beside the ledger in the same buckets. A replayed batch applies the same state
again and changes nothing; the stream checkpoint makes a restart resume at the
first unprocessed batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from termledger.operators import reports
from termledger.operators.payments import usable_receipts
from termledger.operators.refresh import apply_order_updates
from termledger.schema import LEDGER_ORDER
from termledger.sources.fs import exists
from termledger.sources.ledger import rebalanced
from termledger.sources.store import stage, unstage

BUCKETS = 64
BUCKET_COLUMN = "customer_bucket"
OVERDUE = T.StructType([LEDGER_ORDER["customer_id"], LEDGER_ORDER["order_id"], T.StructField("overdue_days", T.IntegerType())])

_HEADER_FIELDS = ["modified_date", "customer_id", "territory_id", "total_due", "order_date", "quoted_due_date"]
_RECEIPT_FIELDS = ["recorded_at", "receipt_id", "paid_date"]


def order_state_updates(headers: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per touched order: its current header columns, the paid date of its latest receipt and all its `customers` so far."""
    header = F.struct(*[F.col(c) for c in _HEADER_FIELDS])
    receipt = F.struct(*[F.col(c) for c in _RECEIPT_FIELDS])
    h = headers.where(F.col("order_id").isNotNull()).select(
        "order_id", header.alias("h"), F.lit(None).cast(receipts.select(receipt).schema[0].dataType).alias("r")
    )
    r = usable_receipts(receipts).select(
        "order_id", F.lit(None).cast(headers.select(header).schema[0].dataType).alias("h"), receipt.alias("r")
    )
    state = h.unionByName(r).groupBy("order_id").agg(F.max("h").alias("h"), F.max("r").alias("r"), F.collect_set("h.customer_id").alias("customers"))
    return state.select(
        "order_id",
        *[F.col(f"h.{c}").alias(c) for c in _HEADER_FIELDS],
        F.col("r.paid_date").alias("date_paid"),
        "customers",
    )


class LedgerMaintainer:
    """The `foreachBatch` function that folds each micro-batch of order states into the ledger below `root`."""

    def __init__(self, root: str, valid_customer_ids: DataFrame, holidays: DataFrame, overdue_range=None, buckets: int = BUCKETS):
        self.root = root.rstrip("/")
        self.valid_customer_ids = valid_customer_ids
        self.holidays = holidays
        self.overdue_range = overdue_range
        self.buckets = buckets

    def bucket_of(self, customer: Column) -> Column:
        return F.pmod(F.xxhash64(customer), F.lit(self.buckets)).cast("int")

    def __call__(self, updates: DataFrame, epoch_id: int) -> None:
        # The batch holds only the touched orders; stage it for the several reads below.
        updates = stage(updates, "order-updates")
        touched = updates.select(F.explode("customers").alias("c")).select(self.bucket_of(F.col("c")).alias("b")).distinct()
        # At most one number for each bucket.
        buckets = sorted(r.b for r in touched.collect())
        if buckets:
            before = read_buckets(updates.sparkSession, self.root, "ledger", LEDGER_ORDER, buckets)
            after = stage(apply_order_updates(before, updates.drop("customers"), self.valid_customer_ids, self.holidays), "touched-ledger")
            if self.overdue_range is not None:
                self._replace("overdue", reports.overdue_payments(after, *self.overdue_range), buckets)
            self._replace("ledger", after, buckets)
            unstage(after)
        unstage(updates)

    def _replace(self, table: str, rows: DataFrame, buckets: list[int]) -> None:
        """Put `rows` in the place of everything in `buckets`; other buckets are not touched."""
        keyed = rows.withColumn(BUCKET_COLUMN, self.bucket_of(F.col("customer_id")))
        path = f"{self.root}/{table}"
        rebalanced(keyed, BUCKET_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET_COLUMN).parquet(path)
        filled = {r[0] for r in keyed.select(BUCKET_COLUMN).distinct().collect()}
        for bucket in buckets:
            folder = f"{path}/{BUCKET_COLUMN}={bucket}"
            # Spark leaves a partition alone for which there are no new rows.
            if bucket not in filled and exists(rows.sparkSession, folder):
                rows.limit(0).write.mode("overwrite").parquet(folder)


def read_buckets(spark: SparkSession, root: str, table: str, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame:
    """Rows of a table in the given buckets, or in all; empty before the first batch."""
    path = f"{root.rstrip('/')}/{table}"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BUCKET_COLUMN, T.IntegerType())])).parquet(path)
    return (rows if buckets is None else rows.where(F.col(BUCKET_COLUMN).isin(buckets))).drop(BUCKET_COLUMN)


def start_ledger_stream(
    headers: DataFrame,
    receipts: DataFrame,
    maintainer: LedgerMaintainer,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        order_state_updates(headers, receipts)
        .writeStream.outputMode("update")
        .foreachBatch(maintainer)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger maintained below `root`."""
    return read_buckets(spark, root, "ledger", LEDGER_ORDER)


def read_overdue(spark: SparkSession, root: str) -> DataFrame:
    """The overdue orders of the maintained ledger, in the range that its stream was started with."""
    return read_buckets(spark, root, "overdue", OVERDUE)
