"""Whitening of embedding vectors by shifted CholeskyQR.

Whitened vectors have uncorrelated components of variance one.  Their
directions are the eigenvectors of the covariance, which come from a QR
factorisation of the centred vectors ``A = Q R``:

1. One pass over the vectors sums the Gram matrix of ``Q``, which is ``A`` at
   first.  Its Cholesky factor makes the columns of ``Q`` nearly orthogonal by a
   triangular solve, and the next pass starts from there.  A small shift keeps
   the first factorisation possible when the vectors are nearly dependent.
2. The product of the factors is ``R``.  Its singular values and right singular
   vectors are those of ``A``, found without ever squaring the condition number
   of the data for good.

A pass sends one number per pair of dimensions and task through a sum, so
neither the vectors nor the tasks' matrices meet on one machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.session import scratch_path

SCALE = 256
COMPONENTS = 4
# Rows are multiplied in blocks of so many, which bounds a task's memory.
BLOCK_ROWS = 4096
# Columns count as orthogonal when their Gram matrix is this close to a projection.
ORTHOGONAL = 1e-10
# Directions with a smaller share of the largest standard deviation have no variance but rounding.
LEAST_SPREAD = 1e-9


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """The vector in steps of ``1 / scale``, as long integers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long"))


def usable(vector: Column) -> Column:
    """The vector has entries, and all are finite numbers."""
    infinite = F.array(F.lit(float("inf")), F.lit(float("-inf")), F.lit(float("nan"))).cast("array<double>")
    broken = F.exists(vector, lambda c: c.isNull() | F.array_contains(infinite, c.cast("double")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~broken


def matrix_blocks(batches: Iterator[pa.RecordBatch], column: str = "x") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as the rows of a matrix of whole numbers."""
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(begin, BLOCK_ROWS)
            yield part, part[column].flatten().to_numpy().reshape(part.num_rows, -1)


def solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``q`` with ``q @ factor = rows`` for an upper triangular factor."""
    q = np.empty_like(rows)
    for j in range(rows.shape[1]):
        q[:, j] = (rows[:, j] - q[:, :j] @ factor[:j, j]) / factor[j, j]
    return q


def summed_gram(fit: DataFrame, width: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``project(x).T @ project(x)`` over all vectors ``x`` of ``fit``, for projections to ``width`` columns."""
    upper = np.triu_indices(width)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for _, x in matrix_blocks(batches):
            q = project(x)
            gram += q.T @ q
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(gram[upper])], names=["entry", "part"])

    parts = fit.select("x").mapInArrow(partial, "entry bigint, part double")
    # One row per pair of dimensions reaches the driver.
    entries = parts.groupBy("entry").agg(F.sum("part").alias("total")).toPandas()
    gram = np.zeros((width, width))
    gram[upper[0][entries["entry"]], upper[1][entries["entry"]]] = entries["total"]
    return np.triu(gram) + np.triu(gram, 1).T


def cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular factor of ``gram`` with ``shift`` on its diagonal, or ten times as much until there is one."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with sums ``total``, and their main directions with standard deviations ``spread``."""

    n: int
    total: np.ndarray
    directions: np.ndarray
    spread: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.n, self.total) @ self.directions / self.spread


def centred(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    return (n * x - total) / n


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the distinct vectors ``x`` (equally long lists of whole numbers) in ``fit``.

    Gives fewer than ``components`` directions if the vectors vary in fewer, and None if there are no vectors.
    """
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("total"))
    sums = sums.orderBy("pos").toPandas()
    if sums.empty:
        return None
    if sums["n"].nunique() > 1:
        raise ValueError("vectors differ in length")
    n, total, d = int(sums["n"][0]), sums["total"].to_numpy(), len(sums)
    factors: list[np.ndarray] = []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        q = centred(x, n, total)
        for factor in factors:
            q = solve_triangular(q, factor)
        return q

    gram = summed_gram(fit, d, orthogonalised)
    if not gram.any():
        return Whitening(n, total, np.zeros((d, 0)), np.zeros(0), np.zeros(0))
    # The usual shift for a first factorisation: more than rounding can take from the smallest eigenvalue.
    shift = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps * np.trace(gram)
    settled = False
    while not settled:
        factors.append(cholesky(gram, shift))
        gram, shift = summed_gram(fit, d, orthogonalised), 0.0
        settled = np.abs(gram @ gram - gram).max() < ORTHOGONAL
    composed = cholesky(gram, shift)
    for factor in reversed(factors):
        composed = composed @ factor
    _, singular, directions = np.linalg.svd(composed)
    kept = min(components, int((singular > LEAST_SPREAD * singular[0]).sum()))
    variance = singular**2
    return Whitening(
        n, total, directions[:kept].T, np.sqrt(variance[:kept] / n), variance[:kept] / variance.sum()
    )


def identity_error(fit: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    width = len(whitening.spread)
    return float(np.abs(summed_gram(fit, width, whitening.apply) / whitening.n - np.eye(width)).max()) if width else 0.0


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int]:
    """The exact sum of ``(n * x - total) ** 2`` over the dimensions of each row."""
    squares, products = (x * x).sum(axis=1).tolist(), (x * total).sum(axis=1).tolist()
    own = sum(t * t for t in total.tolist())
    return [n * n * s - 2 * n * p + own for s, p in zip(squares, products)]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable vector of ``vec_id, embedding``, one row per vector and component.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``.  Vectors that are null, empty or
    hold a null or non-finite entry are left out.  Repeated vectors count once in the fit, and each of their rows gets
    its result.  Directions without variance have no component, so equal vectors alone give no rows, as does an
    empty table.  Vectors of different lengths are an error.
    """
    spark = embeddings.sparkSession
    path = scratch_path(spark, "distinct-vectors")
    rows = embeddings.where(usable(F.col("embedding"))).select("vec_id", whole_numbers(F.col("embedding")).alias("x"))
    rows.select("x").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    whitening = fit_whitening(fit, components)
    schema = (
        "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
    if whitening is None:
        return spark.createDataFrame([], schema)
    error, width = identity_error(fit, whitening), len(whitening.spread)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in matrix_blocks(batches):
            vector = np.repeat(np.arange(len(x)), width)
            deviation = pa.array(deviations(x, whitening.n, whitening.total), pa.int64())
            columns = [
                part["vec_id"].take(pa.array(vector)),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(vector), whitening.n)),
                deviation.take(pa.array(vector)),
                pa.array(whitening.apply(x).ravel()),
                pa.array(np.tile(whitening.explained, len(x))),
                pa.array(np.full(len(vector), error)),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            )

    return rows.mapInArrow(transform, schema)
