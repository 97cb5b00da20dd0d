"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebook of each part is trained by rounds of assigning and averaging. Most
parts keep their entry from one round to the next, and bounds by Drake and
Hamerly show which without measuring. Every part remembers the few entries that
were closest to it, each with a lower bound of its distance, and one outer bound
for all other entries. When entries move, the bounds shrink by how far they
moved. Only entries whose bound is not above the distance to the part's own
entry are measured again, and always in integers, so codes are exactly those of
comparing every part with every entry.

Parts and their bounds are written as a table after every round. A lost executor
repeats its share of one round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termledger.llm.vectors import array_column, integer_rows, is_finite, matrix
from termledger.sources.store import stage, unstage

PARTS = 4
ENTRIES = 256
ROUNDS = 4
MOST_NEAR = 16
LEAST_NEAR = 4
_BLOCK = 8192
# Square roots and sums of moves are rounded; bounds must clear a distance by more than that.
_SLACK = 1e-9


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The exact squared distance of every part to every entry."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * parts.shape[1] * float(largest) ** 2 < 2**53:
        # All sums are integers that a double holds exactly, so the fast matrix product is exact too.
        a, b = parts.astype(float), entries.astype(float)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    return np.stack([((parts - e) ** 2).sum(axis=1) for e in entries], axis=1)


def _below(distance: np.ndarray) -> np.ndarray:
    """Distances as 32-bit numbers that are never larger."""
    short = distance.astype(np.float32)
    return np.where(short > distance, np.nextafter(short, np.float32(-np.inf)), short)


@dataclass
class Bounds:
    """What each part remembers: its closest entries, its own first, their lower bounds, and one bound for all others."""

    near: np.ndarray
    low: np.ndarray
    outer: np.ndarray


def measure_all(parts: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, Bounds]:
    """Compare parts with every entry. Returns squared distances to the nearest, and bounds for the `keep` closest."""
    found = squared_distances(parts, entries)
    own = found.argmin(axis=1)
    rows = np.arange(len(parts))
    best = found[rows, own]
    found[rows, own] = -1
    keep = min(keep, len(entries))
    order = np.argpartition(found, min(keep, len(entries) - 1), axis=1)
    near = order[:, :keep]
    near = np.take_along_axis(near, np.argsort(np.take_along_axis(found, near, axis=1), axis=1, kind="stable"), axis=1)
    found[rows, own] = best
    low = np.sqrt(np.take_along_axis(found, near, axis=1))
    outer = np.sqrt(found[rows, order[:, keep]]) if keep < len(entries) else np.full(len(parts), np.inf)
    return best, Bounds(near, low, outer)


def measure_again(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, bounds: Bounds) -> tuple[np.ndarray, Bounds, np.ndarray]:
    """Find nearest entries after all entries have `moved`, measuring only where bounds leave it open.

    Also returns how many entries were measured for each part; one more than are
    remembered means all of them.
    """
    near, low = bounds.near.copy(), bounds.low.astype(float) - moved[bounds.near]
    outer = bounds.outer.astype(float) - moved.max(initial=0)
    keep = near.shape[1]
    best = ((parts - entries[near[:, 0]]) ** 2).sum(axis=1)
    low[:, 0] = np.sqrt(best)
    # The least bound of each place and all after it, so that one comparison settles the rest of the list.
    beyond = np.minimum.accumulate(np.concatenate([low[:, 1:], outer[:, None]], axis=1)[:, ::-1], axis=1)[:, ::-1]
    depth = 1 + (beyond <= (low[:, :1] * (1 + _SLACK) + _SLACK)).sum(axis=1)
    own = near[:, 0].copy()
    listed = depth <= keep
    for place in range(1, keep):
        rows = np.flatnonzero(listed & (depth > place))
        if not len(rows):
            break
        entry = near[rows, place]
        distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
        low[rows, place] = np.sqrt(distance)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (entry < own[rows]))
        best[rows[closer]], own[rows[closer]] = distance[closer], entry[closer]
    key = np.where(near == own[:, None], -1.0, low)
    order = np.argsort(key, axis=1, kind="stable")
    near, low = np.take_along_axis(near, order, axis=1), np.take_along_axis(low, order, axis=1)
    rest = np.flatnonzero(~listed)
    if len(rest):
        best[rest], fresh = measure_all(parts[rest], entries, keep)
        near[rest], low[rest], outer[rest] = fresh.near, fresh.low, fresh.outer
    return best, Bounds(near, low, outer), depth


def _forget(bounds: Bounds, keep: int) -> Bounds:
    """Remember fewer entries; the others fall under the outer bound."""
    if keep >= bounds.near.shape[1]:
        return bounds
    return Bounds(bounds.near[:, :keep], bounds.low[:, :keep], np.minimum(bounds.outer, bounds.low[:, keep:].min(axis=1)))


def _assign(state: DataFrame, books: list[np.ndarray], moves: list[np.ndarray] | None, keep: int, carried: dict[str, str]) -> DataFrame:
    """One round of assigning: the state table with new codes and bounds. Without `moves`, everything is measured."""
    count = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _BLOCK):
                batch = whole.slice(at, _BLOCK)
                n = batch.num_rows
                vectors = matrix(batch.column("vector"), n).astype(np.int64)
                results = []
                old = [matrix(batch.column(c), n) for c in ("near", "low", "outer")] if moves else []
                for k, parts in enumerate(np.split(vectors, count, axis=1)):
                    if moves is None:
                        best, bounds = measure_all(parts, books[k], keep)
                        depth = np.full(n, keep + 1)
                    else:
                        near, low, outer = (np.split(o, count, axis=1)[k] for o in old)
                        best, bounds, depth = measure_again(parts, books[k], moves[k], Bounds(near.astype(np.int64), low, outer[:, 0]))
                        bounds = _forget(bounds, keep)
                    results.append((bounds.near[:, :1], bounds.near, _below(bounds.low), _below(bounds.outer)[:, None], best[:, None], depth[:, None]))
                codes, near, low, outer, best, depth = (np.concatenate(x, axis=1) for x in zip(*results))
                yield pa.record_batch(
                    [batch.column(c) for c in carried]
                    + [batch.column("vector"), array_column(codes.astype(np.int32)), array_column(near.astype(np.int32)), array_column(low), array_column(outer), pa.array(best.sum(axis=1)), array_column(depth.astype(np.int32))],
                    names=[*carried, "vector", "codes", "near", "low", "outer", "error", "depth"],
                )

    types = ", ".join(f"`{name}` {kind}" for name, kind in carried.items())
    return state.mapInArrow(run, f"{types}, vector array<int>, codes array<int>, near array<int>, low array<float>, outer array<float>, error long, depth array<int>")


def _averages(state: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """New entries: the floored mean of the parts of each; entries without parts stay."""
    count, width = len(books), books[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(b), width + 1), dtype=np.int64) for b in books]
        for batch in batches:
            vectors, codes = matrix(batch.column("vector"), batch.num_rows), matrix(batch.column("codes"), batch.num_rows)
            for k, parts in enumerate(np.split(vectors, count, axis=1)):
                np.add.at(sums[k], codes[:, k], np.concatenate([parts, np.ones((len(parts), 1), parts.dtype)], axis=1))
        used = [np.flatnonzero(s[:, -1]) for s in sums]
        yield pa.record_batch(
            [pa.array(np.repeat(np.arange(count), [len(u) for u in used])), pa.array(np.concatenate(used)), array_column(np.concatenate([s[u] for s, u in zip(sums, used)]))], names=["part", "entry", "sums"]
        )

    totals = [F.sum(F.col("sums")[i]) for i in range(width + 1)]
    new = [b.copy() for b in books]
    for part, entry, *sums, rows in state.select("vector", "codes").mapInArrow(run, "part long, entry long, sums array<long>").groupBy("part", "entry").agg(*totals).collect():
        new[part][entry] = [s // rows for s in sums]
    return new


def _integers(vectors: DataFrame, carried: dict[str, str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = integer_rows(batch.column("vector"))
                if np.abs(whole).max(initial=0) >= 1 << 28:
                    raise ValueError("a component is too large to be squared exactly")
                yield pa.record_batch([batch.column(c) for c in carried] + [array_column(whole.astype(np.int32))], names=[*carried, "vector"])

    types = ", ".join(f"`{name}` {kind}" for name, kind in carried.items())
    return vectors.mapInArrow(run, f"{types}, vector array<int>")


def encode_vectors(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part: `entries` rows of integers, in units of 1/1024.

    The first result has the columns `id`, `label`, `codes` (one entry number
    for each part) and `error`, the sum of the exact squared distances to those
    entries. Codebooks start as the vectors with the smallest ids; with fewer
    vectors than `entries`, they have one entry for each.

    Vectors that are null or hold a null, NaN or infinite component are left
    out. Repeated rows are coded each; null ids come last in the choice of first
    entries. A length that `parts` does not divide is an error. Other columns
    are ignored.
    """
    usable = rows.where(is_finite(F.col(vector_column))).select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    carried = {c: usable.schema[c].dataType.simpleString() for c in ("id", "label")}
    state = stage(_integers(usable, carried), "vector-codes")
    first = state.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first:
        return state.select("id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), []
    if len(first[0].vector) % parts:
        raise ValueError(f"vectors of length {len(first[0].vector)} can't be cut into {parts} equal parts")
    books = np.split(np.array([r.vector for r in first], dtype=np.int64), parts, axis=1)
    moves, keep = None, min(MOST_NEAR, len(first))
    for turn in range(rounds + 1):
        before, state = state, stage(_assign(state, books, moves, keep, carried), "vector-codes")
        unstage(before)
        if turn < rounds:
            new = _averages(state, books)
            moves = [np.sqrt(((a - b) ** 2).sum(axis=1)) for a, b in zip(new, books)]
            if turn:
                keep = _places_worth_keeping(state, keep)
            books = new
    return state.select("id", "label", "codes", "error"), books


def _places_worth_keeping(state: DataFrame, keep: int) -> int:
    """How many entries to remember from now on: as many as 99 in 100 parts had measured, of those that their lists could settle."""
    depths = state.select(F.explode("depth").alias("depth")).where(F.col("depth") <= keep)
    deep = depths.agg(F.percentile_approx("depth", 0.99, 1000)).first()[0]
    return max(min(LEAST_NEAR, keep), min(keep, (deep or keep) + 1))


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' integers by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.reshape(-1).tolist()).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of four bytes for every vector of `embeddings`, with their errors, also summed by label."""
    codes, books = encode_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c.cast("long")), 2, "0")), ""))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
