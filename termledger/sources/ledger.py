"""The stored ledger: plain Parquet tables below one folder.

`orders` and `lines` are partitioned by the first day of the quarter in which
the order was placed, so a report on one quarter reads that quarter's files and
a correction replaces only the quarters it changes. Lines that the load rejects
lie in the partition without a quarter, with the rules they break; no report
reads it. `customers`, `territories`, `products`, `holidays`, `quarantine` and
`violations` are small tables of their own.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termledger.functions.dates import as_date
from termledger.schema import LEDGER_LINE, LEDGER_ORDER
from termledger.sources.fs import exists

QUARTER_COLUMN = "order_quarter"
BROKEN_RULES = T.ArrayType(T.StructType([T.StructField("column_name", T.StringType()), T.StructField("rule", T.StringType())]))


def quarter_of(day) -> Column:
    """First day of the quarter holding a date, given as a column or a parameter."""
    return F.trunc(day if isinstance(day, Column) else F.lit(as_date(day)), "quarter")


@dataclass(frozen=True)
class StoredLedger:
    """Reads and writes the ledger tables below `root`."""

    spark: SparkSession
    root: str

    def has(self, table: str) -> bool:
        """Whether `table` was written to its end."""
        return exists(self.spark, f"{self.root}/{table}/_SUCCESS")

    def orders(self, begin=None, end=None) -> DataFrame:
        """Orders of the quarters from that of `begin` to that of `end`; other quarters are not read."""
        return self._of_quarters("orders", LEDGER_ORDER, begin, end)

    def order_keys(self) -> DataFrame:
        """order_id and order_quarter of all orders."""
        return self._read("orders", [f for f in LEDGER_ORDER.fields if f.name == "order_id"]).where(F.col(QUARTER_COLUMN).isNotNull())

    def lines(self, begin=None, end=None) -> DataFrame:
        """Valid lines of the orders of those quarters."""
        return self._of_quarters("lines", LEDGER_LINE, begin, end)

    def _read(self, table: str, fields: list[T.StructField]) -> DataFrame:
        schema = T.StructType([*fields, T.StructField(QUARTER_COLUMN, T.DateType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")

    def _of_quarters(self, table: str, schema: T.StructType, begin, end) -> DataFrame:
        wanted = F.col(QUARTER_COLUMN).isNotNull()
        if begin is not None:
            wanted = wanted & (F.col(QUARTER_COLUMN) >= quarter_of(begin))
        if end is not None:
            wanted = wanted & (F.col(QUARTER_COLUMN) <= quarter_of(end))
        return self._read(table, schema.fields).where(wanted).drop(QUARTER_COLUMN)

    def rejected_lines(self) -> DataFrame:
        """Lines that the load rejected, with `broken`, the columns and rules."""
        rows = self._read("lines", [*LEDGER_LINE.fields, T.StructField("broken", BROKEN_RULES)])
        return rows.where(F.col(QUARTER_COLUMN).isNull()).drop(QUARTER_COLUMN)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table that is not partitioned and read it back."""
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}")
        return self.table(name)

    def write_by_quarter(self, name: str, rows: DataFrame) -> None:
        """Write rows that have a quarter column, replacing the whole table.

        Each task writes one file for each quarter it has rows of. Bringing a
        quarter's rows together first would send the whole table over the
        network once more, to save files that readers combine anyway.
        """
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
        writer.partitionBy(QUARTER_COLUMN).parquet(f"{self.root}/{name}")

    def write_orders(self, orders: DataFrame) -> None:
        """Write all orders. `orders` must not come from this ledger's own files."""
        self.write_by_quarter("orders", _with_quarter(orders))

    def replace_quarters(self, orders: DataFrame, quarters: list[dt.date], newest_first: bool = False) -> None:
        """Put `orders` in the place of the stored rows of `quarters`, and leave all other quarters as they are.

        `orders` must be a staged table, since the files it came from are
        replaced. Spark swaps a quarter's files once the new ones are complete.
        With `newest_first`, the quarters are swapped one after another: a job
        whose changes reach from older quarters to newer ones, and which finds
        its work by comparing with what is stored, can then be stopped and run
        again with the same result.
        """
        keyed = _with_quarter(orders).where(F.col(QUARTER_COLUMN).isin(quarters))
        # One value for each quarter: as many as the calendar has.
        filled = sorted((r[0] for r in keyed.select(QUARTER_COLUMN).distinct().collect()), reverse=True)
        for swapped in [[q] for q in filled] if newest_first else [filled]:
            rows = rebalanced(keyed.where(F.col(QUARTER_COLUMN).isin(swapped)), QUARTER_COLUMN)
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(QUARTER_COLUMN).parquet(f"{self.root}/orders")
        for quarter in set(quarters) - set(filled):
            # Spark leaves a partition alone for which there are no new rows.
            keyed.drop(QUARTER_COLUMN).limit(0).write.mode("overwrite").parquet(f"{self.root}/orders/{QUARTER_COLUMN}={quarter.isoformat()}")


def rebalanced(rows: DataFrame, column: str) -> DataFrame:
    """Bring rows of one partition together before a write, so that it gets few files of even size.

    Adaptive execution splits a partition that is too large for one task and
    joins small ones, from sizes it measures and not from a sample.
    """
    return rows.hint("rebalance", F.col(column))


def _with_quarter(orders: DataFrame) -> DataFrame:
    return orders.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_ORDER.fields], F.trunc("order_date", "quarter").alias(QUARTER_COLUMN))
