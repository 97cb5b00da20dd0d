"""Whitening embeddings with covariances found by polarisation.

The covariance of two dimensions follows from three variances:
cov(a, b) = (var(a + b) - var(a) - var(b)) / 2. So the tasks only add up squares:
of every centred dimension, and of the sum of every pair of centred dimensions.
Components are integers and each is centred as n * x - S (n vectors, S the sum
of the dimension), which is an integer too, so all sums are exact in any order.
Only the final matrix, of the size of one vector squared, reaches the driver,
which computes its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termledger.llm.vectors import array_column, integer_rows, is_finite
from termledger.sources.store import stage

SHIFT = 100_000
COMPONENTS = 8
_BLOCK = 4096
_HALF = 25
_WIDE = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into whitened components: all of it is as small as a few vectors."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    """One column for each component: a unit eigenvector divided by the root of its eigenvalue."""
    explained: list[float]


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and the sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = integer_rows(batch.column("vector"), SHIFT).sum(axis=0)
                yield pa.record_batch([pa.array(np.arange(len(sums))), pa.array(np.full(len(sums), batch.num_rows)), pa.array(sums)], names=["dim", "n", "total"])

    found = vectors.select("vector").mapInArrow(run, "dim long, n long, total long").groupBy("dim").agg(F.sum("n"), F.sum("total")).orderBy("dim").collect()
    if len({r[1] for r in found}) > 1:
        raise ValueError("vectors have different lengths")
    return (found[0][1] if found else 0), np.array([r[2] for r in found], dtype=np.int64)


def _square_sums(values: np.ndarray) -> np.ndarray:
    """The exact sum of squares of each column of at most 4096 rows, as Python integers.

    A square may not fit 64 bits, so each value is cut into two halves whose
    products do, summed over the block.
    """
    if len(values) and np.abs(values).max() >= 1 << (2 * _HALF):
        return (values.astype(object) ** 2).sum(axis=0)
    high, low = values >> _HALF, values & ((1 << _HALF) - 1)
    parts = [(a * b).sum(axis=0).astype(object) for a, b in ((high, high), (high, low), (low, low))]
    return (parts[0] << (2 * _HALF)) + (parts[1] << (_HALF + 1)) + parts[2]


def _squares(vectors: DataFrame, n: int, sums: np.ndarray) -> dict[tuple[int, int], int]:
    """For each dimension (i, i) and pair of dimensions (i, j), the sum over all vectors of the squared centred value or sum of both."""
    dims = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(dims - i, dtype=object) for i in range(dims)]
        for batch in batches:
            centred = n * integer_rows(batch.column("vector"), SHIFT).reshape(-1, dims) - sums
            for at in range(0, len(centred), _BLOCK):
                block = centred[at : at + _BLOCK]
                for i in range(dims):
                    pairs = block[:, i:] + block[:, i : i + 1]
                    pairs[:, 0] = block[:, i]
                    totals[i] += _square_sums(pairs)
        first = np.repeat(np.arange(dims), np.arange(dims, 0, -1))
        second = np.concatenate([np.arange(i, dims) for i in range(dims)])
        yield pa.record_batch([pa.array(first), pa.array(second), pa.array([int(t) for row in totals for t in row], _WIDE)], names=["a", "b", "total"])

    partial = vectors.select("vector").mapInArrow(run, "a long, b long, total decimal(38,0)")
    return {(r.a, r.b): int(r.total) for r in partial.groupBy("a", "b").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}


def covariance(squares: dict[tuple[int, int], int], n: int, dims: int) -> np.ndarray:
    """The covariance matrix, each entry the exact fraction rounded once."""
    out = np.zeros((dims, dims))
    for (a, b), total in squares.items():
        cross = 2 * total if a == b else total - squares[a, a] - squares[b, b]
        out[a, b] = out[b, a] = cross / (2 * n**3)
    return out


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all vectors in the column `vector`; None where there are none.

    Eigenvectors come by falling eigenvalue, each with its largest entry
    positive. Directions in which the vectors don't vary can't be scaled to
    variance one: their columns are NaN.
    """
    n, sums = _sums(vectors)
    if not n:
        return None
    matrix = covariance(_squares(vectors, n, sums), n, len(sums))
    values, directions = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")[:components]
    values, directions = values[order], directions[:, order]
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(order))])
    flat = values <= max(values.max(), 0) * len(sums) * np.finfo(float).eps
    total = np.trace(matrix)
    scaled = directions / np.sqrt(np.where(flat, np.nan, values))
    return Whitening(n, sums, scaled, [0.0 if f else float(v / total) for v, f in zip(values, flat)])


def _project(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """`id`, `deviation` and the array `whitened` for every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = fit.n * integer_rows(batch.column("vector"), SHIFT).reshape(-1, len(fit.sums)) - fit.sums
            small = not len(centred) or float(np.abs(centred).max()) ** 2 * len(fit.sums) < 2**62
            squares = ((centred if small else centred.astype(object)) ** 2).sum(axis=1)
            deviation = pa.array([int(s) for s in squares], _WIDE)
            yield pa.record_batch([batch.column("id"), deviation, array_column(centred / fit.n @ fit.directions)], names=["id", "deviation", "whitened"])

    return vectors.mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")


def _identity_error(rows: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened components is from the identity at most, measured on all rows."""
    used = [k for k in range(fit.directions.shape[1]) if fit.explained[k]]
    pairs = [(a, b) for a in used for b in used if a <= b]
    if not pairs:
        return 0.0
    found = rows.agg(*[F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs))


def whiten_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every vector's first whitened components, one row for each.

    Columns: the id, `component` (from 1), `n`, `deviation` (the vector's exact
    squared distance from the mean, times n squared), `whitened`, `explained`
    (the component's share of all variance) and `identity_error`.

    Vectors that are null or hold a null, NaN or infinite component are left
    out. Repeated rows and null ids are vectors like any other. A component
    without variance has a null `whitened`. Vectors of different lengths are an
    error. Other columns are ignored.
    """
    vectors = rows.where(is_finite(F.col(vector_column))).select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    fit = fit_whitening(vectors, components)
    if fit is None:
        empty = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return rows.sparkSession.createDataFrame([], f"`{id_column}` {vectors.schema['id'].dataType.simpleString()}, {empty}")
    projected = stage(_project(vectors, fit), "whitening")
    error = _identity_error(projected, fit)
    return projected.select("id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias(id_column),
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        F.nanvl("value", F.lit(None).cast("double")).alias("whitened"),
        F.element_at(F.array(*[F.lit(e) for e in fit.explained]), F.col("place") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of every vector of `embeddings`."""
    return whiten_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).withColumn("deviation", F.col("deviation").cast("long"))
