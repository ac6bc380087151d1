"""Whitening of embedding vectors: their leading principal components, scaled
to unit variance.

The covariance is summed up on the executors from centred vectors. Only that
matrix, whose size is set by the vectors' dimensions, reaches the driver. There
it is reduced to three diagonals by Householder reflections; bisection with Sturm
counts finds the largest eigenvalues, and inverse iteration their directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewpay.llm.tables import written
from crewpay.llm.vectors import usable

# Vector entries are compared and summed as whole multiples of 1 / SCALE.
SCALE = 256
# Rows multiplied at once; bounds the memory of a task.
ROWS = 4096
RESULT = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
    "identity_error double"
)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal and the one beside it of a symmetric matrix after Householder
    reflections, and the reflections' unit vectors, first to last."""
    a, mirrors = matrix.copy(), []
    for k in range(len(a) - 2):
        v = np.zeros(len(a))
        v[k + 1 :] = a[k + 1 :, k]
        v[k + 1] += np.copysign(np.linalg.norm(v), v[k + 1])
        length = np.linalg.norm(v)
        if length:
            v /= length
            w = a @ v
            w -= v * (v @ w)
            a -= 2 * (np.outer(v, w) + np.outer(w, v))
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def smaller_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, x: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are below ``x``, by the signs
    of its Sturm sequence."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    found, q = 0, 1.0
    for d, squared in zip(diagonal.tolist(), [0.0, *(beside**2).tolist()], strict=True):
        q = d - x - squared / q
        if abs(q) < least:
            q = -least
        found += q < 0
    return found


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their
    unit eigenvectors as columns."""
    diagonal, beside, mirrors = tridiagonal(matrix)
    size = len(diagonal)
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    lowest, highest = float((diagonal - reach).min()), float((diagonal + reach).max())
    norm = max(abs(lowest), abs(highest)) or 1.0
    values = []
    for rank in range(min(count, size)):
        low, high = lowest - 1e-9 * norm, (values[-1] if values else highest) + 1e-9 * norm
        while low < (middle := (low + high) / 2) < high:
            if smaller_eigenvalues(diagonal, beside, middle) <= size - 1 - rank:
                low = middle
            else:
                high = middle
        values.append(middle)
    band = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    vectors = np.zeros((size, len(values)))
    start = np.random.default_rng(11)
    for n, value in enumerate(values):
        # Directions of nearly equal eigenvalues are kept at right angles.
        near = [m for m in range(n) if values[m] - value <= 1e-3 * norm]
        # A step beside the eigenvalue, so that the system has a solution.
        shifted = band - (value + (n + 1) * 4 * np.finfo(float).eps * norm) * np.eye(size)
        y = start.standard_normal(size)
        for _ in range(6):
            y = np.linalg.solve(shifted, y / np.linalg.norm(y))
            for _ in range(2):
                y -= vectors[:, near] @ (vectors[:, near].T @ y)
        vectors[:, n] = y / np.linalg.norm(y)
    for v in reversed(mirrors):
        vectors -= 2 * np.outer(v, v @ vectors)
    return np.array(values), vectors


def _rows(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The vectors in column ``x``, some thousand at a time."""
    for at in range(0, len(batch), ROWS):
        part = batch.column("x").slice(at, ROWS)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _total(fit: DataFrame, f: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the arrays that ``f`` gives for blocks of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(f(x) for batch in batches for x in _rows(batch))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "part": total.ravel()})

    parts = fit.select("x").mapInArrow(run, f"place long, part {kind}")
    return parts.groupBy("place").agg(F.sum("part").alias("part")).toPandas().sort_values("place").part.to_numpy()


def whitened_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """The leading components of every vector in ``vectors(vec_id, embedding)``.

    Entries count as whole multiples of 1 / SCALE, rounded down. Means and
    covariances are those of the distinct vectors, so that copies don't weigh
    more. One row for each input row and component, numbered from 1 by falling
    variance:

    - ``n``: how many distinct vectors there are
    - ``deviation``: squared distance from the mean, in multiples, times n squared
    - ``whitened``: the centred vector's component, scaled to unit variance
    - ``explained``: the component's share of the whole variance
    - ``identity_error``: by how much the covariance of all whitened components
      differs from the identity at most

    Left out are vectors that are null or empty, that hold null, NaN or infinite
    entries, or whose length isn't the most common one (of two, the larger).
    Repeated rows give repeated results. A component without variance is 0.
    """
    spark = vectors.sparkSession
    whole = usable(vectors).select("vec_id", F.transform("x", lambda c: F.floor(c * SCALE)).alias("x"))
    fit = written(whole.select("x").distinct(), "distinct-vectors")
    lengths = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return spark.createDataFrame([], RESULT)
    length, n = lengths
    fit, whole = fit.where(F.size("x") == length), whole.where(F.size("x") == length)
    total = _total(fit, lambda x: x.sum(0), "long")

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - total) / n

    covariance = _total(fit, lambda x: (y := centred(x)).T @ y, "double").reshape(length, length) / n
    values, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
    trace = float(np.trace(covariance))
    flat = values <= length * np.finfo(float).eps * trace
    scaled = np.where(flat, 0, directions / np.sqrt(np.where(flat, 1, values)))
    explained = [0.0 if none else float(value / trace) for value, none in zip(values, flat, strict=True)]
    count = len(values)
    spread = _total(fit, lambda x: (y := centred(x) @ scaled).T @ y, "double").reshape(count, count) / n
    error = float(np.abs(spread - np.eye(count)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sum(s * s for s in total.tolist())
        for batch in batches:
            at = 0
            for x in _rows(batch):
                # In Python's integers, as the products may pass 64 bits.
                squares, products = (x * x).sum(1).tolist(), (x * total).sum(1).tolist()
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch.column("vec_id").slice(at, len(x)),
                        "deviation": [str(n * n * s - 2 * n * p + own) for s, p in zip(squares, products, strict=True)],
                        "parts": list(centred(x) @ scaled),
                    }
                )
                at += len(x)

    found = whole.mapInArrow(run, "vec_id long, deviation string, parts array<double>")
    return found.select("vec_id", "deviation", F.posexplode("parts").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        F.element_at(F.array(*map(F.lit, explained)), F.col("place") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
