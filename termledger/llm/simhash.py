"""Near-duplicate documents by SimHash, linked with a self-join of a binary trie.

Fingerprints are the leaves of a trie over their 64 bits. The join walks two
nodes of the trie together, adds up the bits in which their paths differ, and
gives up on a pair once that exceeds the distance asked for. The top levels of
the trie deal the work out: every pair of top nodes within the distance is one
task's work, and all deeper levels are walked there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termledger.llm.components import connected_components
from termledger.sources.store import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
LEAVES_PER_NODE = 4096
_BLOCK = 1 << 18


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: each bit is the majority of that bit in the hashes of its shingles."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = max(1, len(parts) - words + 1)
    starts = np.concatenate([[0], blanks + 1])[:n].tolist()
    ends = np.concatenate([blanks, [len(joined)]])[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """`id` and `fp`, the fingerprint as a signed long, for every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in batch.column("text")), dtype=np.uint64, count=batch.num_rows)
            yield pa.record_batch([batch.column("id"), pa.array(found.view(np.int64))], names=["id", "fp"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def trie_pairs(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of a left and a right fingerprint that differ in at most `distance` bits.

    Both arrays are sorted, so a node of the trie is a range of positions. Node
    pairs are split level by level; those of few leaves are compared directly.
    """
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    todo = [(63, np.array([[0, len(left), 0, len(right), 0]], dtype=np.int64))] if len(left) and len(right) else []
    while todo:
        bit, nodes = todo.pop()
        if len(nodes) > _BLOCK:
            todo += [(bit, nodes[at : at + _BLOCK]) for at in range(0, len(nodes), _BLOCK)]
            continue
        a0, a1, b0, b1, spent = nodes.T
        small = ((a1 - a0) * (b1 - b0) <= 16) | (bit < 0)
        a, b = _all_of(nodes[small])
        near = np.bitwise_count(left[a] ^ right[b]) <= distance
        found_a.append(a[near])
        found_b.append(b[near])
        a0, a1, b0, b1, spent = nodes[~small].T
        if not len(a0):
            continue
        a_mid, b_mid = _split(left, a0, a1, bit), _split(right, b0, b1, bit)
        below = np.concatenate(
            [
                np.stack([x0, x1, y0, y1, spent + d], axis=1)
                for x0, x1, y0, y1, d in ((a0, a_mid, b0, b_mid, 0), (a_mid, a1, b_mid, b1, 0), (a0, a_mid, b_mid, b1, 1), (a_mid, a1, b0, b_mid, 1))
            ]
        )
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= distance)]
        if len(below):
            todo.append((bit - 1, below))
    return np.concatenate(found_a), np.concatenate(found_b)


def _all_of(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of leaves of small node pairs."""
    a0, a1, b0, b1, _ = nodes.T
    width = b1 - b0
    size = (a1 - a0) * width
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    width = np.repeat(width, size)
    return np.repeat(a0, size) + within // width, np.repeat(b0, size) + within % width


def _split(keys: np.ndarray, start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
    """Where, in each range of sorted keys that agree above `bit`, the keys with that bit begin."""
    step = np.uint64(1 << bit)
    first_one = (keys[start] >> np.uint64(bit) | np.uint64(1)) * step
    return np.clip(np.searchsorted(keys, first_one), start, end)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position linked to each of n positions."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_links(distinct: DataFrame, distance: int = MAX_DISTANCE, leaves_per_node: int = LEAVES_PER_NODE) -> DataFrame:
    """Links `a`, `b` that connect all fingerprints within `distance` bits of each other.

    `distinct` has one column `fp` without repeats. Each task returns a star for
    every group it finds instead of all its pairs; the stars of all tasks
    together connect just what the pairs would.
    """
    depth = max(0, min(20, (distinct.count() // leaves_per_node).bit_length()))
    # The bits in which two top nodes may differ: none, one, ... up to `distance`.
    masks = [m for m in range(1 << depth) if m.bit_count() <= distance] if depth else [0]
    top = F.shiftrightunsigned("fp", 64 - depth) if depth else F.lit(0).cast("long")
    other = F.explode(F.array(*[F.lit(m).cast("long") for m in masks]))
    dealt = distinct.select("fp", top.alias("own"), other.alias("mask")).select(
        "fp", F.least("own", F.col("own").bitwiseXOR(F.col("mask"))).alias("low"), F.greatest("own", F.col("own").bitwiseXOR(F.col("mask"))).alias("high")
    )

    def join(table: pa.Table) -> pa.Table:
        keys = np.sort(table["fp"].to_numpy().view(np.uint64))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        if low == high:
            a, b = trie_pairs(keys, keys, distance)
        else:
            cut = int(np.searchsorted(keys >> np.uint64(64 - depth), np.uint64(high)))
            a, b = trie_pairs(keys[:cut], keys[cut:], distance)
            b = b + cut
        root = _roots(len(keys), a, b)
        linked = np.flatnonzero(root != np.arange(len(keys)))
        return pa.table({"a": keys[linked].view(np.int64), "b": keys[root[linked]].view(np.int64)})

    return dealt.groupBy("low", "high").applyInArrow(join, "a long, b long")


def group_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Every document with its fingerprint and `component_id`, the smallest id it is linked to.

    Links are transitive. Texts without a word, null ones included, have
    fingerprint zero and are linked like any other. Rows with equal ids are each
    returned. A null id is never the smallest; a group of null ids has a null
    `component_id`. Other columns of `docs` are ignored.
    """
    rows = stage(fingerprints(docs, id_column, text_column, words), "simhash")
    classes = stage(rows.groupBy("fp").agg(F.min("id").alias("least")), "simhash-classes")
    links = connected_components(near_links(classes.select("fp"), distance))
    rooted = classes.join(links, F.col("fp") == F.col("node"), "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stage(rooted.join(least, "root").select("fp", "component_id"), "simhash-groups")
    return rows.join(named, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose `doc_id` is the smallest of their near-duplicate group.

    Rows without a `doc_id` stay, since they can't be matched to a group.
    """
    dropped = group_near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over every document of `documents`."""
    return group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
