"""Whitening of embeddings along the leading components of their covariance.

Spark sums the means and the covariance over all distinct vectors. Its leading
eigenvalues are isolated by slicing the spectrum: the signs of the pivots of an LDLᵀ
factorisation of the shifted matrix count the eigenvalues on either side of the shift.
Within its slice, Rayleigh quotient iteration converges cubically to the eigenvalue and
its vector, and the counts certify which one it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.tables import read_table, with_fields, written

COMPONENTS = 4
SCALE = 256
MAX_STEPS = 200
LARGEST_LONG = 2**63 - 1


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    work = matrix.copy()
    for k in range(len(work) - 2):
        mirror = work[k + 1:, k].copy()
        size = np.linalg.norm(mirror)
        mirror[0] += size if mirror[0] >= 0 else -size
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            work[k + 1:] -= 2 * np.outer(mirror, mirror @ work[k + 1:])
            work[:, k + 1:] -= 2 * np.outer(work[:, k + 1:] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: positive pivots in the LDLᵀ factorisation of the shifted tridiagonal matrix."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    above, pivot = 0, 1.0
    for value, square in zip((diagonal - shift).tolist(), np.append(0, beside**2).tolist()):
        pivot = value - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def _refine(matrix: np.ndarray, guess: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``guess``, at right angles to the vectors already ``found``."""
    size = len(matrix)
    vector = np.random.default_rng(5).standard_normal(size)
    value, best = guess, np.inf
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - value * (1 + 4e-16) * np.eye(size) - 1e-300 * np.eye(size), vector)
        for _ in range(2):
            vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        error = np.linalg.norm(matrix @ vector - (vector @ matrix @ vector) * vector)
        if step > 2 and error >= best / 2:
            break
        best = min(best, error)
        if step:  # the first step turns the vector towards the slice, and only then the shift may move
            value = vector @ matrix @ vector
    return float(vector @ matrix @ vector), vector


def leading_components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero to rounding have no component. Equal eigenvalues get any
    vectors at right angles that span their space.
    """
    size = len(covariance)
    values, vectors = np.zeros(0), np.zeros((0, size))
    top = np.abs(covariance).sum(axis=1).max(initial=0) * (1 + 1e-12)
    smallest = top * size * np.finfo(float).eps
    if not top:
        return values, vectors
    sliced = tridiagonal(covariance)
    for number in range(1, min(most, size) + 1):
        low, high = smallest, top
        if count_above(*sliced, low) < number:
            break
        value = vector = None
        for _ in range(MAX_STEPS):
            middle = (low + high) / 2
            if count_above(*sliced, middle) >= number:
                low = middle
            else:
                high = middle
            alone = count_above(*sliced, low) == number and count_above(*sliced, high) == number - 1
            narrow = high - low <= 4 * smallest
            if narrow or (alone and high - low < 0.01 * high):
                value, vector = _refine(covariance, (low + high) / 2, vectors)
                if narrow or low <= value <= high:
                    break
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, summary, values: str) -> np.ndarray:
    """Sum over all rows of an array per row set: each task adds up its own rows, Spark adds the tasks' sums.

    ``summary`` maps a matrix of vectors to numbers of a fixed count; only their total is gathered.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = summary(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], names=["place", "value"])

    sums = rows.mapInArrow(add, f"place long, value {values}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sums.orderBy("place").collect()])


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each entry times ``scale``, rounded down to a long."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long"))


def whiten(embeddings: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", components: int = COMPONENTS,
           scale: int = SCALE) -> DataFrame:
    """One row per vector and component, with the vector's place along it in standard deviations.

    Vectors are taken as whole numbers (``scale`` times their entries, rounded down), and each distinct one
    counts once for the means and the covariance. Returned are the id, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (exact squared distance from the mean times ``n`` squared;
    null beyond a long), ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity).

    Left out are vectors that are null or empty, hold null or non-finite entries, or have another length than
    most (the shorter one on a tie). Repeated rows stay. Fewer components come back where the vectors vary in
    fewer directions, none where all are equal.
    """
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    usable = embeddings.where(F.col(vector).isNotNull() & ~bad & (F.size(vector) > 0))
    rows = usable.select(F.col(vec_id).alias("id"), whole_numbers(F.col(vector), scale).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = with_fields(embeddings.select(vec_id), "component int, n long, deviation long, whitened double, "
                                                    "explained double, identity_error double")
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    size = lengths["size"]
    rows = rows.where(F.size("x") == size)
    fit = written(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = _summed(fit, lambda x: x.sum(axis=0), "long")
    mean = sums / n

    def products(y: np.ndarray) -> np.ndarray:
        return y.T @ y

    covariance = _summed(fit, lambda x: products(x - mean), "double").reshape(size, size) / n
    covariance = (covariance + covariance.T) / 2
    values, vectors = leading_components(covariance, components)
    count = len(values)
    if not count:
        return embeddings.sparkSession.createDataFrame([], schema)
    weights = (vectors / np.sqrt(values)[:, None]).T
    explained = values / np.trace(covariance)
    middle = _summed(fit, lambda x: ((x - mean) @ weights).sum(axis=0), "double") / n
    spread = _summed(fit, lambda x: products((x - mean) @ weights - middle), "double").reshape(count, count) / n
    identity_error = float(np.abs(spread - np.eye(count)).max())
    names = schema.names

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            if (np.abs(n * x.astype(float) - sums)**2).sum(axis=1).max(initial=0) < LARGEST_LONG / 2:
                deviation = ((n * x - sums)**2).sum(axis=1).tolist()
            else:
                deviation = [d if d <= LARGEST_LONG else None
                             for d in ((n * x.astype(object) - sums.astype(object))**2).sum(axis=1)]
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)), pa.array(deviation, pa.int64()).take(pa.array(each)),
                pa.array(((x - mean) @ weights).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), identity_error))], names=names)

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four leading components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
