"""Whitening of integer vectors by their strongest principal components.

The covariance of the distinct vectors is added up in tasks from vectors that
are centred on the nearest whole mean, so that all sums are exact.  Its
eigenvectors are first found in single precision, then refined by the
matrix-multiplication iteration of Ogita and Aishima in extended precision.
Eigenvalues too close to be told apart at one step form a cluster: the problem
is solved again inside the space that a cluster spans, where their differences
are no longer small against the values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

STEPS = 12
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Vectors fitted, their sums, and unit eigenvectors (columns) by falling eigenvalue."""

    rows: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors of a symmetric matrix, from approximate eigenvectors.

    Products are formed in extended precision, where the machine has it.  The
    result is in order of falling eigenvalue.
    """
    exact = matrix.astype(np.longdouble)
    x = vectors.astype(np.longdouble)
    size = np.sqrt((exact**2).sum()) or np.longdouble(1)
    last = np.inf
    for _ in range(STEPS):
        lack = np.eye(x.shape[1], dtype=np.longdouble) - x.T @ x
        seen = x.T @ (exact @ x)
        seen, lack = (seen + seen.T) / 2, (lack + lack.T) / 2
        values = np.diag(seen) / (1 - np.diag(lack))
        rest = seen - np.diag(values)
        blur = 2 * (np.sqrt((rest**2).sum()) + size * np.sqrt((lack**2).sum()))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > blur
        step = np.where(apart, (seen + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
        np.fill_diagonal(step, np.diag(lack) / 2)
        x = x + x @ step
        x = _solve_clusters(exact, x, values, blur)
        change = float(np.abs(step).max())
        if change < 1e-17 or (change < 1e-8 and change > last / 2):  # down to the noise of the products
            break
        last = change
    values = np.diag(x.T @ (exact @ x)) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    x = x / np.sqrt((x**2).sum(axis=0))
    return values[order].astype(np.float64), x[:, order].astype(np.float64)


def _solve_clusters(matrix: np.ndarray, x: np.ndarray, values: np.ndarray, blur: np.longdouble) -> np.ndarray:
    """Turn the vectors of eigenvalues closer than ``blur`` inside the space that they span."""
    order = np.argsort(-values, kind="stable")
    cuts = np.flatnonzero(-np.diff(values[order]) > blur) + 1
    for cluster in np.split(order, cuts):
        if len(cluster) > 1:
            span = x[:, cluster]
            centre = values[cluster].mean()
            small = span.T @ (matrix @ span - centre * span)
            scale = np.abs(small).max()
            if scale > 0:
                _, turn = np.linalg.eigh(((small + small.T) / (2 * scale)).astype(np.float64))
                x[:, cluster] = span @ turn.astype(np.longdouble)
    return x


def _sum_of_products(rows: DataFrame, centre: np.ndarray, turn: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sums and sums of products of the centred vectors, turned by a matrix if one is given."""
    width = len(centre) if turn is None else turn.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for vectors in _matrices(batches):
            own = (vectors - centre).astype(np.float64)
            own = own if turn is None else own @ turn
            total[:width] += own.T @ own
            total[width] += own.sum(axis=0)
        if total.any():
            lines = pa.ListArray.from_arrays(np.arange(width + 2, dtype=np.int32) * width, pa.array(total.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1, dtype=np.int32)), lines], ["line", "sums"])

    # Tasks' matrices are added up line by line, so the driver gets one matrix.
    parts = rows.select("vector").mapInArrow(add, "line int, sums array<double>").select("line", F.posexplode("sums").alias("at", "sum"))
    total = np.zeros((width + 1, width))
    for line, at, value in parts.groupBy("line", "at").agg(F.sum("sum").alias("sum")).collect():
        total[line, at] = value
    return total[width], total[:width]


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            lists = batch.column("vector").slice(start, BLOCK_ROWS)
            yield lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def fit_whitening(vectors: DataFrame, components: int, column: str = "vector") -> Whitening:
    """Learn the components of a column of long arrays; each distinct vector counts once.

    Null and empty vectors take no part.  Vectors differ in length only by
    mistake: the most frequent length counts, of equally frequent ones the
    largest.  Components without variance are left out, so a table with fewer
    than two distinct vectors has none.
    """
    given = vectors.select(F.col(column).alias("vector")).filter(F.size("vector") > 0)
    lengths = given.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    most = lengths.agg(F.max_by("length", F.struct("n", "length"))).first()[0] or 0
    distinct = stored(given.filter(F.size("vector") == most).distinct(), "distinct-vectors")
    rows = distinct.count()
    if not rows:
        return Whitening(0, [], np.zeros((most, 0)), np.zeros(0), 0.0, 0.0)
    sums = distinct.select(F.posexplode("vector").alias("at", "value")).groupBy("at").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("sum"))
    sums = [int(total) for _, total in sorted(sums.collect())]  # one number per dimension
    centre = np.array([round(total / rows) for total in sums], np.int64)
    shift, products = _sum_of_products(distinct, centre)
    shift = shift.astype(np.longdouble) / rows
    covariance = products.astype(np.longdouble) / rows - np.outer(shift, shift)
    trace = float(np.trace(covariance))
    _, start = np.linalg.eigh(covariance.astype(np.float32))
    values, axes = refine(covariance, start)
    kept = np.flatnonzero(values > max(trace, 0.0) * most * np.finfo(np.float64).eps)[:components]
    values, axes = values[kept], axes[:, kept]
    error = 0.0
    if len(kept):
        mean, products = _sum_of_products(distinct, centre, axes / np.sqrt(values))
        error = float(np.abs(products / rows - np.outer(mean / rows, mean / rows) - np.eye(len(kept))).max())
    return Whitening(rows, sums, axes, values, trace, error)


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", column: str = "vector") -> DataFrame:
    """id, component (from 1), deviation, whitened and explained, one row for each vector and component.

    ``deviation`` is the exact squared distance of n times the vector from the
    sums, as decimal(38,0).  Vectors of another length than the fitted ones
    and null ones give no rows; repeated rows give theirs repeatedly.
    """
    spark, length = vectors.sparkSession, len(model.sums)
    schema = f"{id_column} long, deviation decimal(38,0), whitened array<double>"
    shared = spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        centre = np.array([round(total / own.rows) for total in own.sums], np.int64)
        # n x - S = n (x - centre) - (S - n centre), with small numbers on the right.
        rest = [total - own.rows * int(c) for total, c in zip(own.sums, centre)]
        mean = np.array(rest, np.float64) / own.rows
        turn = own.vectors / np.sqrt(own.values)
        for batch in batches:
            matrices = _matrices(iter([batch]))
            ids = batch.column(id_column)
            for start, matrix in zip(range(0, batch.num_rows, BLOCK_ROWS), matrices):
                near = matrix - centre
                white = (near - mean) @ turn
                largest = own.rows * (int(np.abs(near).max()) + 1)
                kind = np.int64 if largest**2 * length < 1 << 63 else object
                deviation = ((near.astype(kind) * own.rows - np.array(rest, kind)) ** 2).sum(axis=1)
                exact = pa.array(deviation).cast(pa.decimal128(38, 0)) if kind is np.int64 else _decimals(deviation)
                offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                lists = pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([ids.slice(start, len(white)), exact, lists], [id_column, "deviation", "whitened"])

    given = vectors.select(F.col(id_column).cast("long").alias(id_column), F.col(column).alias("vector")).filter(F.size("vector") == (length or -1))
    found = given.mapInArrow(project, schema).select(id_column, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.values]).cast("array<double>")
    return found.select(id_column, (F.col("at") + 1).alias("component"), "deviation", "whitened", F.element_at(shares, F.col("at") + 1).alias("explained"))


def _decimals(numbers: np.ndarray) -> pa.Array:
    from decimal import Decimal

    return pa.array([Decimal(int(n)) for n in numbers], pa.decimal128(38, 0))
