"""Feeds as file streams: every Parquet file that lands in a feed's folder is read once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termledger.schema import FEEDS


def state_session(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state in RocksDB.

    State that holds a row for every order ever seen then lies on the executors'
    disks, backed up to the stream's checkpoint, and not in their memory.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    return session


def feed_stream(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of feed `name` from `location`.

    `location` is either a folder receiving the feed's Parquet files or a
    single `<name>.parquet` file (read as a one-file stream).
    """
    reader = spark.readStream.schema(FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if location.rstrip("/").endswith(".parquet"):
        folder, file_name = location.rstrip("/").rsplit("/", 1)
        # A file stream needs a folder; the glob names the one file inside it.
        return reader.option("basePath", folder).parquet(f"{folder}/{file_name[:-1]}[{file_name[-1]}]")
    return reader.parquet(location)
