"""Raw feeds: one Parquet table per feed, read with its declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termledger.schema import FEEDS, OTHER_FEEDS


@dataclass(frozen=True)
class Feeds:
    """The seven raw tables a receivables job receives, before any cleaning."""

    territories: DataFrame
    holiday_calendar: DataFrame
    customer_accounts: DataFrame
    product_catalog: DataFrame
    order_headers: DataFrame
    order_lines: DataFrame
    payment_receipts: DataFrame

    def replace(self, **tables: DataFrame) -> "Feeds":
        values = {name: getattr(self, name) for name in FEEDS}
        values.update(tables)
        return Feeds(**values)


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read feed `name` from `<path>/<name>.parquet` with its declared schema."""
    return spark.read.schema((FEEDS | OTHER_FEEDS)[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


def read_feeds(spark: SparkSession, path: str) -> Feeds:
    """All seven feeds below `path`."""
    return Feeds(**{name: read_feed(spark, path, name) for name in FEEDS})


def feeds_from_frames(frames: dict[str, DataFrame]) -> Feeds:
    """Feeds from DataFrames, each cast to its declared schema (missing columns NULL)."""
    from pyspark.sql import functions as F

    out = {}
    for name, schema in FEEDS.items():
        df = frames[name]
        out[name] = df.select(
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
    return Feeds(**out)
