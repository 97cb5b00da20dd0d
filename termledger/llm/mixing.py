"""Mixing sources to target weights by weighted fair queueing.

Each source's documents are shuffled into a queue. A document's virtual time is
the number of words its source has sent, up to the middle of the document,
divided by the source's target. (Counting to the middle and not to the end lets
a source miss its target by half a document at most.) All queues are merged by
that time, which sends every source its share at any moment. The targets add up
to the budget, so the budget is used up at virtual time 1, and the merged
sequence is cut there. (A running count of words would end it almost there, but
a long document of one source would then take words from all others.)

A source may need more words than it has: its queue then runs through its
documents again, up to `max_repeats` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from termledger.sources.store import stage

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
QUEUE_PARTS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each source's words and its target in the mix. `sizes`: `source`, `size`.

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes. No target exceeds `max_repeats` times its source's
    size; what is over goes to the others by weight. So there is one level L
    with target = min(weight * L, limit), found by adding up the sources in the
    order in which they reach their limits. The windows run over one row per
    source, never over documents.
    """
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "rank", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    limited = ranked.withColumn("weight", weight).withColumn("limit", (max_repeats * F.col("source_size")).cast("double"))
    everything = W.partitionBy()
    by_level = W.orderBy(F.col("limit") / F.col("weight"), "rank")
    before = by_level.rowsBetween(W.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything)
    left = budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # The level if all earlier sources are at their limits and the rest are not; the first that fits its own source is L.
    levels = limited.withColumn("level", left / weight_left)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    whole = by_level.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    return levels.withColumn("level", F.first(reached, ignorenulls=True).over(whole)).select(
        "source", "source_size", F.coalesce(F.least(F.col("weight") * F.col("level"), "limit"), "limit").alias("target")
    )


def _queued(docs: DataFrame, id_column: str, text_column: str, source_column: str, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Every document with its source's size and target, and `time`, when its first copy is served. `lap` later comes the next.

    The order within a source is a hash of the id and size, so reruns agree. The
    words before a document are summed in two steps: within one of many parts of
    its source's queue, and over the earlier parts. No task needs a whole source.
    """
    place = F.xxhash64(F.lit("queue"), "id", "size")
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    rows = stage(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"), key.alias("key"))
        .withColumn("place", place).withColumn("part", F.pmod(F.shiftrightunsigned("place", 40), F.lit(QUEUE_PARTS))),
        "mixing",
    )
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(rows, weights, max_repeats)
    earlier = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select("source", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("before_part")).alias("p")
    known = parts.join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select("p.*", "source_size", "target")
    inside = W.partitionBy("source", "part").orderBy("place", "id").rowsBetween(W.unboundedPreceding, -1)
    queued = rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("r")
    joined = queued.join(known.alias("k"), F.col("r.source").eqNullSafe(F.col("k.source")) & (F.col("r.part") == F.col("k.part")))
    target = F.when((F.col("target") > 0) & (F.col("size") > 0), F.col("target"))
    served = F.col("before") + F.col("before_part") + F.col("size") / 2
    return joined.select("r.id", "r.key", "r.size", "source_size", "target", (served / target).alias("time"), (F.col("source_size") / target).alias("lap"))


def _mix(docs: DataFrame, id_column: str, text_column: str, source_column: str, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    queued = _queued(docs, id_column, text_column, source_column, weights, max_repeats)
    copies = sum(F.when(F.col("time") + k * F.col("lap") <= 1, 1).otherwise(0) for k in range(max_repeats))
    return queued.withColumn("copies", copies.cast("long"))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Every document with its size in words, its source's size and target, and how often the mix takes it.

    `copies` is the number of times a document is taken and `taken` the words
    that makes. `virtual_time` is when the first copy is served; each further
    one comes source_size / target later.

    Reruns agree. A null text has size 0 and takes no room. Rows with equal ids
    stand side by side in the queue. Documents without a source form one source
    of their own. Other columns of `docs` are ignored.
    """
    return _mix(docs, id_column, text_column, source_column, weights, max_repeats).select(
        F.col("id").alias(id_column), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", F.col("time").alias("virtual_time")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as it is taken, sorted by virtual time.

    That order is the training order. Written as Parquet, it is the order of the
    files and of the rows in them, which `stored_position` reads back. Documents
    without a word have no place in the mix.
    """
    taken = _mix(docs, "doc_id", "text", "source", WEIGHTS, MAX_REPEATS).where("copies > 0").dropDuplicates(["key"])
    copies = taken.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1))).select("key", (F.col("time") + F.col("copy") * F.col("lap")).alias("time"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64("doc_id", "text").alias("key"))
    return rows.join(copies, "key").repartitionByRange("time", "key").sortWithinPartitions("time", "key").select("doc.*")


def stored_position() -> Column:
    """Where a row stands in a table read from Parquet: by its file and its place in it. Sorting by it gives the order in which the table was written."""
    return F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents of `documents` by source."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
