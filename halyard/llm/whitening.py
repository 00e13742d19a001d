"""Whitening of fixed-point vectors: decorrelated components of unit variance.

The covariance's factor is found by pivoted Cholesky; one-sided Jacobi rotations
then make the factor's columns orthogonal.  Their squared norms are the
eigenvalues and their directions the components, so no product of the factor
with itself blurs the small ones.

Vectors hold integers (scale them first).  Sums of integers are exact in any
order, so neither the partitioning nor a rerun changes a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``, one column per rank, largest remaining diagonal first."""
    rest = np.diag(matrix).astype(float)
    smallest = rest.max(initial=0.0) * len(rest) * np.finfo(float).eps
    factor = np.zeros(matrix.shape)
    for k in range(len(rest)):
        pivot = int(rest.argmax())
        if rest[pivot] <= smallest:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        column[rest == -np.inf] = 0.0
        factor[:, k] = column
        rest -= column**2
        rest[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; each step turns disjoint pairs at once."""
    columns = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    seats = np.arange(columns.shape[1])
    half = seats.size // 2
    for _ in range(sweeps):
        turned = False
        for _ in range(seats.size - 1):
            p, q = seats[:half], seats[:half - 1:-1]
            a, b = columns[:, p], columns[:, q]
            inner, norm_a, norm_b = (a * b).sum(axis=0), (a * a).sum(axis=0), (b * b).sum(axis=0)
            skewed = np.abs(inner) > 4e-16 * np.sqrt(norm_a * norm_b)
            if skewed.any():
                turned = True
                ratio = (norm_b - norm_a) / np.where(skewed, 2 * inner, 1.0)
                tangent = np.where(skewed, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
                cosine = 1 / np.hypot(1.0, tangent)
                columns[:, p], columns[:, q] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            seats = np.r_[seats[0], seats[-1], seats[1:-1]]
        if not turned:
            break
    return columns[:, :factor.shape[1]]


@dataclass
class Whitening:
    """A fitted transformation: ``n`` distinct vectors with per-dimension ``sums``, and the leading components."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @classmethod
    def fit(cls, n: int, sums: np.ndarray, covariance: np.ndarray, most: int) -> Whitening:
        columns = orthogonal_columns(pivoted_cholesky(covariance))
        variances = (columns**2).sum(axis=0)
        order = np.argsort(-variances, kind="stable")[:most]
        components, variances = columns[:, order] / np.sqrt(variances[order]), variances[order]
        components = components * np.sign(components[np.abs(components).argmax(axis=0), np.arange(order.size)])
        scaled = components / np.sqrt(variances)
        # The whitened vectors are a linear image of the fitted ones, and so is their covariance.
        error = np.abs(scaled.T @ covariance @ scaled - np.eye(order.size)).max(initial=0.0)
        return cls(n, sums, components, variances, variances / np.trace(covariance), float(error))


def vector_rows(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def summed_products(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sum of the outer products of ``(1, vector - centre)`` over all rows.

    Every task adds up its own rows; the partial sums are added line by line in parallel.
    """
    size = centre.size + 1

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = np.ones((batch.num_rows, size))
            rows[:, 1:] = vector_rows(batch.column(0)) - centre if batch.num_rows else 0
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([x.tobytes() for x in total], pa.binary())],
                                         names=["line", "values"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, values in zip(*(c.to_pylist() for c in batch.columns)):
                total[line] = total.get(line, 0) + np.frombuffer(values)
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                                             names=["line", "values"])

    kind = "line int, values binary"
    total = np.zeros((size, size))
    for row in vectors.mapInArrow(multiply, kind).repartition("line").mapInArrow(add, kind).collect():
        total[row["line"]] = np.frombuffer(row["values"])
    return total


def usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose ``vector`` is whole and has the most frequent length (the least of several), and that length."""
    whole = vectors.filter(F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
    length = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    size = length["length"] if length else 0
    return whole.filter(F.size("vector") == size), size


def fit_whitening(vectors: DataFrame, size: int, most: int = 16) -> Whitening | None:
    """Fit on the distinct values of ``vector`` (lists of ``size`` integers); None without rows."""
    everything = summed_products(vectors.select("vector"), np.zeros(size))
    if not everything[0, 0]:
        return None
    # Subtracting a whole number near the mean keeps all products small and exact; what is left of the mean follows below.
    centre = np.rint(everything[0, 1:] / everything[0, 0]).astype(np.int64)
    products = summed_products(vectors.select("vector").distinct(), centre)
    exact = np.rint(products).astype(np.int64).astype(object)
    n, offsets = int(exact[0, 0]), exact[0, 1:]
    covariance = ((n * exact[1:, 1:] - np.outer(offsets, offsets)) / (n * n)).astype(float)
    return Whitening.fit(n, (offsets + n * centre.astype(object)).astype(np.int64), covariance, most)


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Each vector on each of the leading components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``vector`` (a list of long).  The mean and the
    components come from the distinct vectors; every row is transformed, and
    repeated rows give repeated results.  Returns ``vec_id, component`` (from 1, by
    falling variance), ``n`` (distinct vectors), ``deviation`` (squared distance
    from the mean, times ``n**2``), ``whitened, explained`` (share of the total
    variance) and ``identity_error`` (largest entry by which the whitened vectors'
    covariance misses the identity).

    Rows drop out whose vector is null, empty, holds a null or differs in length
    from most others.  Directions without variance have no component, so a table
    of equal vectors gives no rows, like an empty one.
    """
    rows, size = usable(vectors.select("vec_id", "vector"))
    model = fit_whitening(rows, size, most) if size else None
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None or not batch.num_rows or not model.variances.size:
                continue
            count = model.variances.size
            shifted = model.n * vector_rows(batch.column(1)) - model.sums
            whitened = (shifted / model.n) @ (model.components / np.sqrt(model.variances))
            every = np.repeat(np.arange(batch.num_rows), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(every)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(every.size, model.n)), pa.array((shifted * shifted).sum(axis=1)[every]), pa.array(whitened.ravel()),
                pa.array(np.tile(model.explained, batch.num_rows)), pa.array(np.full(every.size, model.identity_error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(transform, f"vec_id {id_type}, component int, n long, deviation long, whitened double, "
                                      "explained double, identity_error double")
