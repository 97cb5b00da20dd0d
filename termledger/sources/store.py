"""Staged tables: intermediates written once for the steps that read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termledger.session import fresh_work_dir
from termledger.sources.fs import delete_tree

# Tables written by `stage` in this process and their folders, so that they can be removed once read.
_STAGED: list[tuple[DataFrame, str]] = []


def stage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write `df` as Parquet to a new folder below the checkpoint root and read it back.

    Several branches of a job can then read one computed table, each pruning
    its own columns, and the lineage ends at the written files, so a lost
    executor does not send the job back to the raw feeds.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    staged = spark.read.parquet(path)
    _STAGED.append((staged, path))
    return staged


def unstage(staged: DataFrame) -> None:
    """Delete the folder behind a table that `stage` returned, once nothing reads it any more.

    Jobs that replace a large staged table in every round call this, so that
    only the newest one takes up disk space.
    """
    for entry in [e for e in _STAGED if e[0] is staged]:
        _STAGED.remove(entry)
        delete_tree(staged.sparkSession, entry[1])


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the checkpoint root that `remove_staged` deletes with the staged tables."""
    path = fresh_work_dir(spark, purpose)
    _STAGED.append((None, path))
    return path


def remove_staged(spark: SparkSession) -> int:
    """Delete the folders that `stage` and `work_folder` made in this process; call once their readers are done.

    DataFrames read from them become unreadable afterwards. Returns the number removed.
    """
    removed = 0
    while _STAGED:
        delete_tree(spark, _STAGED.pop()[1])
        removed += 1
    return removed
