import datetime as dt

from pyspark.sql import functions as F

from termledger.functions.dates import previous_quarter_bounds
from termledger.operators.maintenance import apply_defaults, assign_surrogate_keys, load_holidays, update_where

D = dt.date


def test_load_holidays_numbers_distinct_dates_in_order(spark):
    got = sorted(tuple(r) for r in load_holidays(spark, ["20130503", "20110614", "2011-06-15", "20110624", "20110614"]).collect())
    assert got == [(D(2011, 6, 14), 1), (D(2011, 6, 15), 2), (D(2011, 6, 24), 3), (D(2013, 5, 3), 4)]


def test_surrogate_keys_follow_the_largest_existing_id(spark):
    existing = spark.createDataFrame([(7, "a"), (3, "b")], "id long, name string")
    added = spark.createDataFrame([("z",), ("c",)], "name string")
    got = sorted(tuple(r) for r in assign_surrogate_keys(existing, added, "id", "name").select("id", "name").collect())
    assert got == [(8, "c"), (9, "z")]


def test_surrogate_keys_are_dense_over_many_tasks(spark):
    """No window sees all new rows, and ids still have no gaps."""
    existing = spark.createDataFrame([(100,)], "id long")
    added = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("value")).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keyed = assign_surrogate_keys(existing, added, "id", "value")
        assert keyed.groupBy(F.spark_partition_id()).count().count() > 1
        assert sorted((r.value, r.id) for r in keyed.collect()) == [(v, 101 + v) for v in range(5000)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_apply_defaults_fills_only_absent_columns(spark):
    stamp = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, None)], "product_id long, name string")
    out = apply_defaults(df, {"modified_date": stamp, "name": "x"}).first()
    assert out.modified_date == stamp and out.name is None


def test_update_where_leaves_other_rows(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "k long, v int")
    got = sorted(tuple(r) for r in update_where(df, F.col("v") > 15, {"v": F.lit(0)}).collect())
    assert got == [(1, 10), (2, 0), (3, None)]


def test_previous_quarter_bounds(spark):
    df = spark.createDataFrame([(D(2011, 5, 17),), (D(2012, 1, 1),), (D(2011, 12, 31),)], "d date")
    lo, hi = previous_quarter_bounds(F.col("d"))
    got = [tuple(r) for r in df.select(lo, hi).collect()]
    assert got == [(D(2011, 1, 1), D(2011, 3, 31)), (D(2011, 10, 1), D(2011, 12, 31)), (D(2011, 7, 1), D(2011, 9, 30))]


def test_remove_staged_deletes_only_staged_folders(spark):
    import os

    from termledger.sources.store import remove_staged, stage

    keep = spark.range(3)
    staged = stage(spark.range(5), "test-stage")
    folder = staged.inputFiles()[0].split("/part-")[0].replace("file:", "")
    assert staged.count() == 5 and os.path.isdir(folder)
    assert remove_staged(spark) >= 1
    assert not os.path.exists(folder)
    assert keep.count() == 3
