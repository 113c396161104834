"""Embedding whitening: principal components from a pivoted Cholesky factor, turned by one-sided Jacobi.

Entries are first put on a grid of 1/256, so sums are whole numbers and do not depend on the order in
which tasks add them. Each distinct vector counts once. Spark sums the centred scatter matrix; what reaches the
driver is that matrix, whose size depends on the number of dimensions alone. There its pivoted
Cholesky factor has the same singular vectors as the data, so rotating pairs of its columns until all are
at right angles gives the answer without ever squaring it again: the columns' squared norms are the
eigenvalues, and the columns of length one are the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stimmung.session import scratch_path

GRID = 256
COMPONENTS = 4
# Convergence is quadratic: about ten sweeps are enough for any matrix.
SWEEPS = 60


@dataclass
class Whitening:
    """``count`` distinct vectors with the ``sums`` of their entries, the leading ``components`` (one per
    column) with their ``eigenvalues``, and the ``variance`` of all dimensions together."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float
    identity_error: float = 0.0

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.count) @ self.components / np.sqrt(self.eigenvalues)


def whiten_embeddings(table: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                      components: int = COMPONENTS) -> DataFrame:
    """One row per vector and leading component: the id, ``component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (decimal: the squared distance from the mean, times ``n`` squared, exact), ``whitened`` (the centred
    vector on that component, scaled to variance 1), ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of all whitened vectors is from the identity).

    Vectors that are null or hold a null or non-finite entry are passed over, and so are those of another length
    than most. Repeated rows are all returned but count once in the fit. Dimensions without
    variance have no component, so equal vectors, a single one or none give an empty result."""
    value = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    usable = F.forall("v", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    rows = (table.select(F.col(id_col).alias("id"), value.alias("v")).filter(F.col("v").isNotNull() & usable)
            .select("id", F.transform("v", lambda c: F.floor(c * GRID)).alias("x")))
    path = scratch_path(table.sparkSession, "distinct-vectors")
    rows.select("x").distinct().write.parquet(path)
    fit = table.sparkSession.read.parquet(path)
    lengths = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head(1)
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, component int, squares long, products long, "
              "whitened double, explained double")
    if not lengths or not lengths[0]["length"]:
        model = None
        rows = rows.limit(0)
    else:
        size = F.size("x") == lengths[0]["length"]
        rows = rows.filter(size)
        model = fit_whitening(fit.filter(size), lengths[0]["length"], lengths[0]["count"], components)
    count, sums, error = (model.count, model.sums, model.identity_error) if model else (0, np.zeros(0, np.int64), 0.0)
    exact = "decimal(38,0)"
    deviation = (F.col("squares").cast(exact) * F.lit(Decimal(count * count))
                 - F.col("products").cast(exact) * F.lit(Decimal(2 * count))
                 + F.lit(Decimal(sum(int(s) ** 2 for s in sums))))
    return rows.mapInArrow(_projecting(model), schema).select(
        F.col("id").alias(id_col), "component", F.lit(count).cast("long").alias("n"), deviation.cast(exact).alias("deviation"),
        "whitened", "explained", F.lit(error).alias("identity_error"))


def fit_whitening(fit: DataFrame, dimensions: int, count: int, components: int = COMPONENTS) -> Whitening:
    """Learn from ``fit``, whose only column ``x`` holds distinct vectors of whole numbers."""
    sums = _total(fit, lambda x: x.sum(axis=0, keepdims=True), (1, dimensions), "long")[0]
    middle = np.rint(sums / count).astype(np.int64)

    def centred_products(x: np.ndarray) -> np.ndarray:
        near = (x - middle).astype(float)
        return near.T @ near

    # Centred on whole numbers the products are whole too; the rest of the way to the mean is at most one half.
    shift = (sums - count * middle) / count
    covariance = _total(fit, centred_products, (dimensions, dimensions), "double") / count - np.outer(shift, shift)
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (turned * turned).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")[:components]
    model = Whitening(count, sums, turned[:, order] / np.sqrt(eigenvalues[order]), eigenvalues[order],
                      float(np.trace(covariance)))
    kept = len(order)
    if kept:
        def whitened_products(x: np.ndarray) -> np.ndarray:
            whitened = model.whiten(x)
            return whitened.T @ whitened

        found = _total(fit, whitened_products, (kept, kept), "double") / count
        model.identity_error = float(np.abs(found - np.eye(kept)).max())
    return model


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with ``matrix = L @ L.T``, triangular but for the order of its rows. The largest remaining diagonal
    entry leads each step; the factor has as many columns as the matrix has rank."""
    left = np.diag(matrix).copy()
    order = np.arange(len(matrix))
    factor = np.zeros_like(matrix)
    least = len(matrix) * np.finfo(float).eps * max(left.max(initial=0.0), 0.0)
    for k in range(len(matrix)):
        best = k + int(np.argmax(left[order[k:]]))
        order[[k, best]] = order[[best, k]]
        row, rest = order[k], order[k + 1:]
        if left[row] <= least:
            return factor[:, :k]
        factor[row, k] = np.sqrt(left[row])
        factor[rest, k] = (matrix[rest, row] - factor[rest, :k] @ factor[row, :k]) / factor[row, k]
        left[rest] -= factor[rest, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are at right angles. Each step turns disjoint pairs at once, and
    a sweep of steps meets every pair."""
    out = factor.copy()
    width = out.shape[1]
    seats = np.arange(width + width % 2)
    for _ in range(SWEEPS):
        worst = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            real = (a < width) & (b < width)
            a, b = a[real], b[real]
            left, right = out[:, a], out[:, b]
            norm_a, norm_b, product = (left * left).sum(0), (right * right).sum(0), (left * right).sum(0)
            cosine = np.abs(product) / np.sqrt(norm_a * norm_b)
            worst = max(worst, cosine.max(initial=0.0))
            turn = cosine > 1e-17
            ratio = (norm_b - norm_a) / np.where(turn, 2 * product, 1.0)
            tangent = np.where(turn, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            cos = 1 / np.hypot(1.0, tangent)
            sin = cos * tangent
            out[:, a], out[:, b] = cos * left - sin * right, sin * left + cos * right
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst <= 1e-15 * max(width, 8):
            break
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int], kind: str) -> np.ndarray:
    """The sum over all vectors of the matrix that ``measure`` gives for some of them. Each task adds up its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            rows, columns = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(v.reshape(-1)) for v in (rows, columns, total)], ["i", "j", "part"])

    out = np.zeros(shape, np.int64 if kind == "long" else float)
    parts = fit.select("x").mapInArrow(run, f"i int, j int, part {kind}")
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("part")).collect():
        out[i, j] = total
    return out


def _projecting(model: Whitening | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["id", "component", "squares", "products", "whitened", "explained"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None or not len(batch):
                continue
            x = _matrix(batch.column(1))
            whitened = model.whiten(x)
            kept = whitened.shape[1]
            at = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array((x * x).sum(axis=1)[at]), pa.array((x @ model.sums)[at]), pa.array(whitened.reshape(-1)),
                 pa.array(np.tile(model.eigenvalues / model.variance, len(x)))], names)
    return run
