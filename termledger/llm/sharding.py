"""Shards that all hold the same mixture, by proportional stratified interleaving.

The rows of each source are shuffled and ranked, and every rank is turned into a
fraction of its source. Sorted by that fraction, the sources are interleaved
evenly: any stretch of the sequence holds each source in proportion. So the
sequence is cut into shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from termledger.sources.store import stage

SHARDS = 8
SEED = 11
# Pieces of a source's queue, and of the interleaved sequence, that are ranked on their own.
PIECES = 4096


def _interleave(rows: DataFrame, shards: int, seed: int) -> DataFrame:
    """`rows` with `shard` and `slot`. `rows`: `id`, `source`, `size`, `text_crc32` and any columns that ride along.

    Ranks are counted in two steps: within a piece, and over the pieces before
    it. A piece holds one part in 4096 of a source, and later of the whole
    sequence, so no task has to hold a large source.
    """
    place = F.xxhash64(F.lit(seed), "id", "size", "text_crc32")
    queued = stage(rows.withColumn("place", place).withColumn("piece", F.pmod(F.shiftrightunsigned("place", 40), F.lit(PIECES))), "sharding")
    pieces = queued.groupBy("source", "piece").agg(F.count("*").alias("rows"))
    before = W.partitionBy("source").orderBy("piece").rowsBetween(W.unboundedPreceding, -1)
    pieces = pieces.select(
        F.col("source").alias("of"), F.col("piece").alias("p"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(W.partitionBy("source")).alias("source_rows")
    )
    inside = F.row_number().over(W.partitionBy("source", "piece").orderBy("place", "id"))
    ranked = queued.withColumn("rank", inside).join(pieces, F.col("source").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("p")))
    # Each source starts at an offset of its own, so that sources of a single row spread over all shards.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(1 << 20)
    fraction = (F.col("before") + F.col("rank") - 1 + offset) / F.col("source_rows")
    sequence = stage(
        ranked.withColumn("fraction", fraction).withColumn("stretch", F.least(F.floor(F.col("fraction") * PIECES), F.lit(PIECES - 1))).drop("of", "p", "piece", "before", "source_rows", "rank"), "sharding"
    )
    # One row for each stretch: at most 4096 rows.
    stretches = sequence.groupBy("stretch").agg(F.count("*").alias("rows"))
    earlier = W.orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)
    stretches = stretches.select("stretch", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(W.partitionBy()).alias("all_rows"))
    position = F.col("before") + F.row_number().over(W.partitionBy("stretch").orderBy("fraction", "source", "place", "id")) - 1
    placed = sequence.join(stretches, "stretch").withColumn("position", position).withColumn("shard", F.floor(F.col("position") * shards / F.col("all_rows")).cast("int"))
    # The first position whose share reaches this shard.
    first = F.ceil(F.col("shard") * F.col("all_rows") / shards)
    return placed.withColumn("slot", (F.col("position") - first).cast("long")).drop("place", "fraction", "stretch", "before", "all_rows", "position")


def _rows(docs: DataFrame, id_column: str, text_column: str, source_column: str, *others) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"), *others
    )


def assign_shards(
    docs: DataFrame, shards: int = SHARDS, seed: int = SEED, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """The shard of every document and its place in it, from 0 without gaps.

    Row counts of shards differ by one at most, and each shard holds every
    source in proportion, give or take a few rows. Sources of very few rows
    spread over the shards by chance. Columns: the id, `size` (bytes of the text
    and one more), `text_crc32`, `shard` and `slot`. Another `seed` gives another
    order; the same one always gives the same.

    A null text counts as empty. Null sources are a source of their own.
    Repeated rows get a place each. Other columns of `docs` are ignored.
    """
    return _interleave(_rows(docs, id_column, text_column, source_column), shards, seed).select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot")


def write_shards(
    docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> None:
    """Write the rows of `docs` to a new folder with one subfolder for each shard, `shard=0` and on, in order of their slots.

    Where `docs` has a column `shard` itself, the folders are named `shard_=0` and on.
    """
    name = "shard"
    while name in docs.columns:
        name += "_"
    placed = _interleave(_rows(docs, id_column, text_column, source_column, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")), shards, seed)
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select(F.col("shard").alias(name), "doc.*").write.partitionBy(name).parquet(path)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents of `documents` dealt to eight shards of equal row counts and mixture."""
    placed = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
