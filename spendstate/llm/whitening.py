"""Whitening of embeddings: uncorrelated components of unit variance.

Spark adds up the vectors' covariance. Its eigenvectors are first computed in
single precision, then corrected in extended precision by matrix products alone
(the refinement of Ogita and Aishima), which doubles the correct digits each time.
Eigenvalues too close to be told apart at first form a cluster; its small block is
solved by itself, where their differences are large.

Vectors hold whole numbers (see ``vector_search.whole_vectors``), so sums are exact
however the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstate.llm.columns import prepare_text_session, shared

MAX_REFINEMENTS = 12
# An eigenvalue below this share of the largest one is rounding, not variance.
NO_VARIANCE = 1e-14


@dataclass
class Whitening:
    """A fitted transform: the ``axes`` are the columns of a matrix, by falling variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        near_mean = np.rint(self.sums / self.n).astype(np.int64)
        rest = (self.sums - self.n * near_mean) / self.n
        return ((vectors - near_mean) - rest) @ self.axes / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Squared distance from the mean times n squared; null beyond 64 bits."""
        scaled = self.n * vectors - self.sums
        exact = (scaled * scaled).sum(axis=1)
        fits = ((scaled.astype(np.float64) ** 2).sum(axis=1) < 1.5 * 2.0**63) & (exact >= 0)
        return pa.array(exact, mask=~fits)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moments(vectors: DataFrame, size: int, prepare: Callable[[], Callable]) -> np.ndarray:
    """Sums of products of the prepared rows, a leading one added to each row.

    Entry (0, 0) is the number of rows and row 0 their sums. Each task sends one
    matrix. Whole numbers add up exactly below 2**53.
    """

    def run(batches):
        function, total = prepare(), np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                rows = function(_matrix(batch.column(0)))
                rows = np.column_stack([np.ones(len(rows)), rows])
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])

    cells = vectors.select("vector").mapInArrow(run, "cell bigint, total double")
    total = np.zeros((size + 1) ** 2)
    for cell, value in cells.groupBy("cell").agg(F.sum("total")).collect():
        total[cell] = value
    return total.reshape(size + 1, size + 1)


def _covariance(moments: np.ndarray) -> np.ndarray:
    moments = moments.astype(np.longdouble)
    mean = moments[0, 1:] / moments[0, 0]
    return moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric matrix in extended precision."""
    matrix = matrix.astype(np.longdouble)
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(len(matrix), np.longdouble), np.eye(len(matrix), dtype=np.longdouble)
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    identity, norm = np.eye(len(matrix), dtype=np.longdouble), np.linalg.norm(matrix)
    for _ in range(MAX_REFINEMENTS):
        lack = identity - vectors.T @ vectors
        image = vectors.T @ matrix @ vectors
        image = (image + image.T) / 2  # rounding apart, it is symmetric
        values = np.diag(image) / (1 - np.diag(lack))
        doubt = 2 * (np.linalg.norm(image - np.diag(values)) + norm * np.linalg.norm(lack))
        if doubt < 8 * len(matrix) * norm * np.finfo(np.longdouble).eps:
            break
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= doubt
        change = np.where(close, lack / 2, (image + values * lack) / np.where(close, 1, gaps))
        vectors = vectors + vectors @ change
        order = np.argsort(-values)
        vectors, values = vectors[:, order], values[order]
        for cluster in np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > doubt) + 1):
            if len(cluster) > 1:
                vectors[:, cluster] = _turned(matrix, vectors[:, cluster])
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values)
    return values[order] * scale, vectors[:, order]


def _turned(matrix: np.ndarray, cluster: np.ndarray) -> np.ndarray:
    """The basis of a cluster's subspace turned to its eigenvectors.

    Without what its eigenvalues have in common, the block shows their differences
    to all digits.
    """
    block = cluster.T @ matrix @ cluster
    block -= np.trace(block) / len(block) * np.eye(len(block))
    width = np.abs(block).max()
    if not width:
        return cluster
    turn = np.linalg.eigh((block / width).astype(np.float64))[1].astype(np.longdouble)
    # Orthogonal to all digits of the wider type.
    return cluster @ (turn @ (3 * np.eye(len(block)) - turn.T @ turn) / 2)


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening:
    """Learn the transform to the ``components`` directions of most variance.

    ``vectors`` has ``vector``, an array of whole numbers without nulls, equally
    long in all rows; every row counts, repeats too. Directions without variance are
    left out, so there may be fewer components, or none if all rows are equal or there
    are no rows.
    """
    prepare_text_session(vectors.sparkSession)
    cells = vectors.select(F.posexplode("vector").alias("place", "x"))
    found = sorted(cells.groupBy("place").agg(F.sum("x"), F.count("x")).collect())
    if not found:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    sums, n = np.array([row[1] for row in found], dtype=np.int64), found[0][2]
    near_mean = np.rint(sums / n).astype(np.int64)
    covariance = _covariance(_moments(vectors, len(sums), lambda: lambda rows: rows - near_mean))
    values, axes = refined_eigenvectors(covariance)
    kept = int((values > NO_VARIANCE * values[0]).sum()) if values[0] > 0 else 0
    kept = min(kept, components)
    model = Whitening(n, sums, axes[:, :kept].astype(np.float64), values[:kept].astype(np.float64), float(np.trace(covariance)))
    if not kept:
        return model
    whitened = _covariance(_moments(vectors, kept, lambda: model.apply))
    return replace(model, identity_error=float(np.abs(whitened - np.eye(kept)).max()))


def add_whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id`` and ``vector`` with ``whitened`` and ``deviation``.

    ``whitened`` is the vector's distance from the mean along each component in
    standard deviations. ``deviation`` is n squared times its squared distance from
    the mean, an exact whole number, or null if that needs more than 64 bits.
    """
    prepare_text_session(vectors.sparkSession)
    fitted = shared(vectors.sparkSession, model)

    def run(batches):
        model = fitted()
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(1))
            whitened = model.apply(rows)
            ends = pa.array(np.arange(len(rows) + 1) * whitened.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))
            columns = [batch.column(0), batch.column(1), lists, model.deviations(rows)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "whitened", "deviation"])

    schema = "vec_id bigint, vector array<bigint>, whitened array<double>, deviation bigint"
    return vectors.select("vec_id", "vector").mapInArrow(run, schema)
