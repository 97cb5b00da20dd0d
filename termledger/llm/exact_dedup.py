"""Exact deduplication with keyed state on disk.

A stream reads the digest of every document and keeps, for each digest, the
smallest document id, the file that holds it and the number of documents seen.
The state never expires and lives in RocksDB on the executors' disks, backed up
to the stream's checkpoint, so it may be far larger than memory. Where a digest
was seen more than once, the full texts are compared before any document goes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termledger.sources.store import stage, work_folder

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "96",
    # Room reserved ahead for each of many small stores would be mostly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def first_seen(spark: SparkSession, digests: str, work_dir: str) -> DataFrame:
    """Run the stream over the folder `digests` and return one row per digest.

    Columns: `digest`, `keep_id`, `file`, `group_size`. The stream's checkpoint
    is in `work_dir`: started again on the same folders, it reads only files
    that have come since and carries on from its state.
    """
    session = spark.newSession()
    for key, value in STATE_SETTINGS.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    arrivals = session.readStream.schema(spark.read.parquet(digests).schema).parquet(digests)
    # A null would be the smallest id, so whether there is one comes first.
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "file"))
    state = arrivals.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size"))
    changes = f"{work_dir}/changes"

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={number}")

    query = (
        state.writeStream.outputMode("update").option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).foreachBatch(save).start()
    )
    query.awaitTermination()
    latest = spark.read.parquet(changes).groupBy("digest").agg(F.max_by(F.struct("first", "group_size"), "batch").alias("s"))
    return latest.select("digest", F.col("s.first.id").alias("keep_id"), F.col("s.first.file").alias("file"), F.col("s.group_size").alias("group_size"))


def find_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Every document with the id of the copy that stays, the number of copies and whether it stays itself.

    Texts are copies when they are equal after `normalised`; the smallest id
    stays. Null and empty texts are copies of each other. Rows that repeat an id
    with its text count as copies and carry the same verdict. A null id stays
    only where no copy has an id. Other columns of `docs` are ignored.

    `digest` may be any function of the text: texts that share a digest but
    differ are told apart by their bytes.
    """
    spark = docs.sparkSession
    work_dir = work_folder(spark, "exact-dedup")
    text = normalised(F.col(text_column))
    docs.select(F.col(id_column).alias("id"), digest(text).alias("digest"), sha256(text).alias("text_sha256"), F.input_file_name().alias("file")).write.parquet(f"{work_dir}/digests")
    seen = stage(first_seen(spark, f"{work_dir}/digests", work_dir).drop("file"), "exact-dedup-seen")
    rows = spark.read.parquet(f"{work_dir}/digests").join(seen, "digest").select("id", "digest", "text_sha256", "keep_id", "group_size")

    # Compare bytes on hits: within a digest, group by the text itself.
    hits = rows.where("group_size > 1").select("id", "digest").distinct()
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    classes = stage(
        texts.alias("t").join(hits.alias("h"), F.col("t.id").eqNullSafe(F.col("h.id")) & (digest(F.col("t.text")) == F.col("h.digest")))
        .groupBy("digest", "text").agg(F.min("t.id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("digest", sha256(F.col("text")).alias("text_sha256"), "keep_id", "group_size"),
        "exact-dedup-classes",
    )
    mixed = classes.groupBy("digest").count().where("count > 1").select("digest")
    if not mixed.isEmpty():
        told_apart = rows.join(mixed, "digest", "left_semi").drop("keep_id", "group_size").join(classes, ["digest", "text_sha256"])
        rows = rows.join(mixed, "digest", "left_anti").unionByName(told_apart)
    return rows.select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """One row of `docs` for each text: the one with the smallest `doc_id`.

    A row that comes several times, with one `doc_id` or none, stays once.
    """
    # An id may come with several texts, so rows are matched to verdicts by both. A null id adds nothing to the key.
    key = lambda digest: F.concat_ws(" ", digest, F.col("doc_id").cast("string")).alias("copy_key")
    dropped = find_copies(docs).where("not kept").select(key(F.col("text_sha256")))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), key(sha256(normalised(F.col("text")))))
    return keyed.join(dropped, "copy_key", "left_anti").dropDuplicates(["copy_key"]).select("doc.*")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all documents of `documents`."""
    return find_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
