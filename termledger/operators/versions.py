"""Change feeds: pick each key's current version and merge batches of changes.

A change feed may repeat rows and deliver revisions out of order. The current
version of a key is its row with the latest version column; rows tied on key
and version are copies, so any one of them stands for all. The window below is
partitioned by the key, whose groups hold a handful of versions each, and
Spark applies the rank limit before the shuffle, so each task forwards at most
one row per key it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_by: list) -> DataFrame:
    """Keep one row per key: the first in `order_by` (columns sorted descending first)."""
    keys = [key] if isinstance(key, str) else list(key)
    rank = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rank", F.row_number().over(rank)).where(F.col("__rank") == 1).drop("__rank")


def current_versions(df: DataFrame, key: str, version: str = "modified_date") -> DataFrame:
    """Per `key`, the row with the latest `version`; NULL keys are dropped."""
    others = [c for c in df.columns if c not in (key, version)]
    # Remaining columns break ties so that the pick does not depend on partitioning.
    order = [F.col(version).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in others]
    return latest_per_key(df.where(F.col(key).isNotNull()), key, order)


def upsert(current: DataFrame, batch: DataFrame, key: str, version: str = "modified_date") -> DataFrame:
    """Merge `batch` into `current`: per key, the newest version over both wins.

    Repeated rows count once, so applying the same batch twice, or in pieces in
    any order, gives the same table.
    """
    return current_versions(current.unionByName(batch), key, version)


def split_at(df: DataFrame, column: str, cutoff) -> tuple[DataFrame, DataFrame]:
    """Rows with `column` at or before `cutoff`, and rows after it."""
    from termledger.functions.dates import lit_timestamp_ntz

    edge = lit_timestamp_ntz(cutoff)
    return df.where(F.col(column) <= edge), df.where(F.col(column) > edge)
