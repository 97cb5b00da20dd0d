"""Removal of passages that occur more than once in a corpus, by parsing it into phrases.

A rolling hash picks trigger positions in every text: of the places where a
passage of the length asked for can be anchored, the one with the smallest hash.
The choice depends on the passage alone, so copies of a passage are cut at the
same places wherever they stand. A phrase is the stretch of passages with one
trigger, together with the bytes they reach ahead.

Equal phrases are one entry of a dictionary. Most entries settle all their
passages at once: a trigger seen once in the corpus has no repeats, and a phrase
seen twice is all repeats. Only where one trigger stands in different phrases,
at the ends of copied text, are the dictionary's phrases split further: into
blocks of a few neighbouring passages, settled in the same way by the bytes that
all passages of a block share, and only then into the single suffixes of those
blocks where copied text begins or ends. In repetitive text the dictionary is
far smaller than the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termledger.llm.text_arrays import Texts, slices
from termledger.sources.store import stage

PASSAGE_BYTES = 200
_BLOCK = 16
_ROLLING_BYTES = 12
_PLACE_BITS = 30
_PLACE = (1 << _PLACE_BITS) - 1


def phrases(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigger, first passage and number of passages of every phrase, as byte positions in `texts`.

    Each place where `length` bytes of one text begin is in exactly one phrase.
    """
    n = len(texts.data)
    none = np.zeros(0, dtype=np.int64)
    sizes = np.diff(texts.offsets)
    room = np.maximum(sizes - length + 1, 0)
    if not room.any():
        return none, none, none
    if n > _PLACE:
        raise ValueError(f"a text of {n} bytes is too long; split texts over {_PLACE} bytes")
    anchor = max(1, min(length // 3, 64))
    rolling = min(_ROLLING_BYTES, anchor)
    reach = length - anchor + 1
    places = np.arange(n - rolling + 1)
    # The smallest hash wins, and of equal hashes the first place.
    key = texts.hashes(places, places + rolling) >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | places.astype(np.uint64)
    padded = np.full(-(-(n + reach) // reach) * reach, np.uint64(2**64 - 1))
    padded[: len(key)] = key
    rows = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(room.sum()) + np.repeat(texts.offsets[:-1] - (np.cumsum(room) - room), room)
    trigger = (np.minimum(behind[starts], ahead[starts + reach - 1]) & np.uint64(_PLACE)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    return trigger[first], starts[first], np.diff(np.concatenate([first, [len(starts)]]))


def _anchor_bytes(length: int) -> int:
    return max(1, min(length // 3, 64))


def parse(rows: DataFrame, length: int) -> DataFrame:
    """The phrases of all texts.

    `core` and `whole` are fingerprints of the trigger and of the phrase; `id`,
    `at` and `n` are its text, first passage and number of passages, and `lead`
    is how far behind its first byte the trigger begins.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                trigger, start, count = phrases(texts, length)
                if not len(trigger):
                    continue
                of = np.searchsorted(texts.offsets, start, "right") - 1
                yield pa.record_batch(
                    [
                        pa.array(texts.hashes(trigger, trigger + _anchor_bytes(length)).view(np.int64)),
                        pa.array((texts.hashes(start, start + count + length - 1) ^ (trigger - start).astype(np.uint64)).view(np.int64)),
                        part.column("id").take(pa.array(of)),
                        pa.array((start - texts.offsets[of]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array((trigger - start).astype(np.int32)),
                    ],
                    names=["core", "whole", "id", "at", "n", "lead"],
                )

    return rows.mapInArrow(run, f"core long, whole long, id {rows.schema['id'].dataType.simpleString()}, at int, n int, lead int")


def _blocks(texts_with_phrases: DataFrame, length: int, size: int) -> DataFrame:
    """The phrases listed with each text, cut into blocks of up to `size` passages, counted from the trigger.

    `core` is a fingerprint of the bytes that all passages of a block share, and
    `rim` holds the bytes on both sides of them: the passage that begins `k`
    bytes into the block is the core with `size` - 1 bytes of the rim from `k` on.
    `at` and `n` are the block's passages, and `lead` is the first one's `k`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                listed = part.column("phrases")
                of = np.repeat(np.arange(len(texts)), np.diff(listed.offsets.to_numpy()))
                flat = listed.flatten()
                at, n, lead = (flat.field(k).to_numpy().astype(np.int64) for k in ("at", "n", "lead"))
                at = at + texts.offsets[of]
                lowest = -lead // size
                blocks = (n - 1 - lead) // size - lowest + 1
                phrase = np.repeat(np.arange(len(at)), blocks)
                number = np.arange(len(phrase)) - np.repeat(np.cumsum(blocks) - blocks, blocks) + lowest[phrase]
                start = (at + lead)[phrase] + number * size
                first = np.maximum(start, at[phrase])
                end = np.minimum(start + size, (at + n)[phrase])
                beside = np.arange(size - 1)
                rim = start[:, None] + np.concatenate([beside, beside + length])
                inside = (rim >= first[:, None]) & (rim < (end + length - 1)[:, None])
                rim = np.where(inside, texts.data[np.clip(rim, 0, len(texts.data) - 1)], 0).astype(np.uint8)
                rim_ends = np.arange(len(rim) + 1, dtype=np.int32) * rim.shape[1]
                of = of[phrase]
                yield pa.record_batch(
                    [
                        pa.array((texts.hashes(start + size - 1, start + length) ^ number.astype(np.uint64)).view(np.int64)),
                        pa.Array.from_buffers(pa.binary(), len(rim), [None, pa.py_buffer(rim_ends), pa.py_buffer(rim.tobytes())]),
                        part.column("id").take(pa.array(of)),
                        pa.array((first - texts.offsets[of]).astype(np.int32)),
                        pa.array((end - first).astype(np.int32)),
                        pa.array((first - start).astype(np.int32)),
                    ],
                    names=["core", "rim", "id", "at", "n", "lead"],
                )

    kind = texts_with_phrases.schema["id"].dataType.simpleString()
    return texts_with_phrases.mapInArrow(run, f"core long, rim binary, id {kind}, at int, n int, lead int")


def _settle(parts: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """What is known of `parts` (phrases or blocks) from their fingerprints alone.

    Returns the places of those that are repeated as a whole, and the dictionary
    of those that may be repeated in part: one row for each `core` and `whole`,
    where a core stands in different wholes.
    """
    cores = parts.groupBy("core").agg(F.count("*").alias("seen"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("seen > 1")
    # Staged, since Spark splits a core that holds many rows only in a join that reads no aggregate directly.
    cores = stage(cores.select("core", (F.col("low") == F.col("high")).alias("settled")), f"{name}-cores")
    shared = stage(parts.join(cores, "core"), f"{name}-shared")
    unsettled = shared.where("not settled")
    others = [c for c in parts.columns if c not in ("core", "whole")]
    entries = stage(unsettled.groupBy("core", "whole").agg(F.count("*").alias("seen"), F.min(F.struct(*others)).alias("first")), f"{name}-dictionary")
    copied = unsettled.join(entries.where("seen > 1").select("core", "whole"), ["core", "whole"])
    return shared.where("settled").select("id", "at", "n").unionByName(copied.select("id", "at", "n")), entries.select("core", "first.*")


def repeated_places(rows: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """`id`, `at`, `n`: runs of places where a passage begins that also begins elsewhere.

    `rows`: `id` and `text`, each id once.
    """
    rows = rows.where("id is not null")
    whole_phrases, dictionary = _settle(parse(rows, length), "phrases")
    size = max(1, min(_BLOCK, length // 4))
    listed = dictionary.groupBy("id").agg(F.collect_list(F.struct("at", "n", "lead")).alias("phrases"))
    blocks = stage(_blocks(rows.join(listed, "id"), length, size), "passages-blocks")
    whole_blocks, dictionary = _settle(blocks.withColumn("whole", F.xxhash64("rim", "lead", "n")), "blocks")
    single = dictionary.select("core", "rim", "id", "at", "lead", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k"))
    suffix = F.xxhash64("core", F.col("lead") + F.col("k"), F.substring("rim", F.col("lead") + F.col("k") + 1, F.lit(size - 1)))
    suffixes = stage(single.select(suffix.alias("suffix"), "id", (F.col("at") + F.col("k")).alias("at")), "passages-suffixes")
    equal = suffixes.groupBy("suffix").agg(F.count("*").alias("seen")).where("seen > 1").select("suffix")
    return whole_phrases.unionByName(whole_blocks).unionByName(suffixes.join(equal, "suffix").select("id", "at", F.lit(1).alias("n")))


def _cut(texts: Texts, runs: pa.ListArray, length: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """What is left of each text, the bytes removed and the number of runs removed."""
    of = np.repeat(np.arange(len(texts)), np.diff(runs.offsets.to_numpy()))
    flat = runs.flatten()
    at, n = (flat.field(k).to_numpy().astype(np.int64) for k in ("at", "n"))
    edge = np.zeros(len(texts.data) + 1, dtype=np.int32)
    np.add.at(edge, at + texts.offsets[of], 1)
    np.add.at(edge, at + texts.offsets[of] + n + length - 1, -1)
    gone = np.cumsum(edge[:-1]) > 0
    begins = gone & ~np.concatenate([[False], gone[:-1]])
    cuts = texts.offsets[:-1][texts.offsets[:-1] < len(gone)]
    begins[cuts] = gone[cuts]
    left = [texts.data[a:b][~gone[a:b]].tobytes() for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]
    return left, texts.per_text(gone), texts.per_text(begins)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = PASSAGE_BYTES) -> DataFrame:
    """Every document without the bytes of passages of `length` bytes that also begin anywhere else.

    Columns: the id, `kept` (the remaining bytes), `n_bytes`, `n_removed` and
    `n_spans`, the number of runs removed. All copies of a passage go, the first
    one too; passages are judged on the texts as they came and never reach from
    one text into another. `kept` is binary, since a cut may fall inside a
    character. Null and empty texts have nothing to remove. Ids must be unique;
    a row without an id is returned whole, and its passages do not count. Other
    columns of `docs` are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    runs = repeated_places(rows, length).groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("runs"))
    marked = rows.join(runs, "id", "left").withColumn("runs", F.coalesce("runs", F.array().cast("array<struct<at:int,n:int>>")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                left, removed, spans = _cut(texts, part.column("runs"), length)
                yield pa.record_batch(
                    [part.column("id"), pa.array(left, pa.binary()), pa.array(np.diff(texts.offsets)), pa.array(removed), pa.array(spans)],
                    names=[id_column, "kept", "n_bytes", "n_removed", "n_spans"],
                )

    return marked.mapInArrow(run, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What repeated passages take from every document of `documents`, with a digest of the rest."""
    cut = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
